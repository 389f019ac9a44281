"""Reference SQL of the jobs in :mod:`canopy.jobs`, for DuckDB over the source tables.

Each ``*_SQL`` constant states what the job of the same name returns, written as plain
SQL over views named after the source tables, with the default clock. The tests run
both and compare the rows. The SQL is rendered from the declared schemas by the small
helpers below, which spell out each definition once: CLEANSE, COERCE, RAW, STAGED, NORM.

Entity decoding is written as a fixed list of replacements: the references that occur
in the app's text, each decoded once, with '&amp;' last so nothing is decoded twice.
Title-casing uses Unicode letter classes; the library follows Python's wider notion of
cased characters, which agrees on letters.
"""

from __future__ import annotations

from canopy.schemas import APP_TABLES, OUTPUT_COLUMNS, source_schema
from canopy.session import DEFAULT_NOW

NOW = f"TIMESTAMP '{DEFAULT_NOW}'"

#: HTML character references decoded by the reference SQL, in replacement order:
#: non-breaking space, en dash (also as the legacy code 150), less-than, greater-than,
#: apostrophe, copyright (with and without ';'), quotation mark, apostrophe by number,
#: middle dot, and the ampersand last.
ENTITY_REPLACEMENTS = [
    ("&nbsp;", "\u00a0"),
    ("&#8211;", "–"),
    ("&#150;", "–"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&apos;", "'"),
    ("&copy;", "©"),
    ("&copy", "©"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&middot;", "·"),
    ("&amp;", "&"),
]

CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip_sql(e: str) -> str:
    return f"regexp_replace({e}, '<[^>\\n]*>', '', 'g')"


def decode_sql(e: str) -> str:
    for src, dst in ENTITY_REPLACEMENTS:
        e = f"replace({e}, {lit(src)}, {lit(dst)})"
    return e


def clean_sql(e: str) -> str:
    return decode_sql(strip_sql(e))


def title_sql(e: str) -> str:
    runs = f"regexp_extract_all({e}, '[{CASED}]+|[^{CASED}]+')"
    return f"array_to_string(list_transform({runs}, lambda w: upper(w[1]) || lower(w[2:])), '')"


def prefix_sql(e: str, delimiter: str) -> str:
    return f"split_part({e}, {lit(delimiter)}, 1)"


def norm_sql(e: str) -> str:
    return title_sql(prefix_sql(prefix_sql(e, " -"), "-"))


def parse_sql(e: str) -> str:
    shape = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?"
    return f"CASE WHEN regexp_full_match({e}, '{shape}') THEN TRY_CAST({e} AS TIMESTAMP) END"


class Rel:
    """A SQL query and the (name, type) of its columns; types are Spark simple names."""

    def __init__(self, sql: str, columns: list[tuple[str, str]]):
        self.sql = sql
        self.columns = columns

    def select(self, exprs: list[tuple[str, str, str]], distinct: bool = False) -> Rel:
        """``exprs`` are (expression, name, type)."""
        body = ", ".join(f"{e} AS {ident(n)}" for e, n, _ in exprs)
        sql = f"SELECT {'DISTINCT ' if distinct else ''}{body} FROM ({self.sql}) AS t"
        return Rel(sql, [(n, t) for _, n, t in exprs])


def source(name: str) -> Rel:
    fields = source_schema(name).fields
    return Rel(f"SELECT * FROM {ident(name)}", [(f.name, f.dataType.simpleString()) for f in fields])


def fill_exprs(rel: Rel, exempt=()) -> list[tuple[str, str, str]]:
    out = []
    for n, t in rel.columns:
        c = ident(n)
        if n in exempt:
            e = c
        elif t in ("bigint", "int", "smallint", "tinyint"):
            e = f"coalesce({c}, 0)"
        elif t in ("double", "float"):
            e = f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"
        elif t == "string":
            e = f"coalesce({c}, '-')"
        elif t == "timestamp_ntz":
            e = f"coalesce({c}, {NOW})"
        else:
            e = c
        out.append((e, n, t))
    return out


def fill(rel: Rel, exempt=()) -> Rel:
    return rel.select(fill_exprs(rel, exempt))


def cleanse(rel: Rel, exempt=()) -> Rel:
    """CLEANSE: fill by type, clean all text, distinct rows."""
    exprs = [(clean_sql(e) if t == "string" else e, n, t) for e, n, t in fill_exprs(rel, exempt)]
    return rel.select(exprs, distinct=True)


def coerce(rel: Rel) -> Rel:
    """COERCE: floats truncated, time columns parsed, audit times defaulted."""
    out = []
    for n, t in rel.columns:
        c = ident(n)
        if t in ("double", "float"):
            out.append((f"CAST(trunc(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS BIGINT)", n, "bigint"))
            continue
        if n in ("created_at", "updated_at", "last_watered_at"):
            e = parse_sql(c) if t == "string" else c
            if n != "last_watered_at":
                e = f"coalesce({e}, {NOW})"
            out.append((e, n, "timestamp_ntz"))
            continue
        out.append((c, n, t))
    return rel.select(out)


def raw(name: str | Rel) -> Rel:
    """RAW of a source table (by name) or of any relation."""
    rel = source(name) if isinstance(name, str) else name
    return coerce(cleanse(rel, exempt=("last_watered_at",)))


def staged(name: str | Rel) -> Rel:
    """STAGED of a source table (by name) or of any relation."""
    r = raw(name)
    emptied = r.select([(f"nullif({ident(n)}, '')" if t == "string" else ident(n), n, t) for n, t in r.columns])
    return cleanse(emptied, exempt=("last_watered_at",))


def count_sql(label: str, sql: str) -> str:
    return f"SELECT {lit(label)} AS table_name, count(*) AS \"rows\" FROM ({sql})"


def with_staged(names: list[str], body: str, extra: dict[str, Rel] | None = None) -> str:
    """``WITH s_<name> AS (STAGED(name)), ... body``; ``extra`` adds staged relations by name."""
    parts = [f"{ident('s_' + n)} AS ({staged(n).sql})" for n in names]
    parts += [f"{ident('s_' + n)} AS ({staged(rel).sql})" for n, rel in (extra or {}).items()]
    return f"WITH {', '.join(parts)} {body}"


def cols(names) -> str:
    return ", ".join(ident(n) for n in names)


# Cleansing operators.

CLEANSE_TABLE_SQL = cleanse(source("plant_faqs")).sql
FILL_NULLS_BY_TYPE_SQL = fill(source("users")).sql
FILL_FACT_SENTINEL_SQL = source("watering_histories").select([
    (f"coalesce({ident(n)}, -1)" if t == "bigint" else ident(n), n, t)
    for n, t in source("watering_histories").columns]).sql
CLEAN_TEXT_COLUMNS_SQL = source("plant_instructions").select([
    (clean_sql(ident(n)) if t == "string" else ident(n), n, t)
    for n, t in source("plant_instructions").columns]).sql
TRUNCATE_FLOATS_SQL = source("plant_characteristics").select([
    (f"CAST(trunc(CASE WHEN isnan({ident(n)}) THEN NULL ELSE {ident(n)} END) AS BIGINT)" if t == "double"
     else ident(n), n, t) for n, t in source("plant_characteristics").columns]).sql
DEFAULT_AUDIT_TIMESTAMPS_SQL = (
    "SELECT id, plant_id, user_id, "
    f"coalesce(created_at, {NOW}) AS created_at, coalesce(updated_at, {NOW}) AS updated_at "
    "FROM watering_histories")
COERCE_TYPES_SQL = coerce(source("user_plant_histories")).sql
PARSE_TIMESTAMP_SQL = (
    f"SELECT id, created_at AS created_at_text, {parse_sql('created_at')} AS created_at "
    "FROM user_plant_histories")
COUNT_DUPLICATE_ROWS_SQL = (
    "SELECT count(*) AS \"rows\", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM watering_histories)) "
    "AS duplicate_rows FROM watering_histories")
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM watering_histories"

# Column functions.

STRIP_HTML_TAGS_SQL = f"SELECT id, {strip_sql('description')} AS description FROM plants"
DECODE_HTML_ENTITIES_SQL = f"SELECT id, {decode_sql('additional_tips')} AS additional_tips FROM plants"
PREFIX_BEFORE_DELIMITER_SQL = f"SELECT id, name, {prefix_sql('name', ' -')} AS prefix FROM plants"
TITLE_CASE_SQL = f"SELECT id, name, {title_sql('name')} AS title_name FROM users"
NORMALIZE_NAME_SQL = f"SELECT id, {norm_sql('name')} AS plant_name FROM plants"

# Table operators.

ATTACH_DISTINCT_COUNTS_SQL = (
    "SELECT *, (SELECT count(DISTINCT user_id) FROM watering_histories) AS user_count, "
    "(SELECT count(DISTINCT plant_id) FROM watering_histories) AS plant_count FROM watering_histories")


def profile_sql(name: str, table_name: bool = False) -> str:
    parts = []
    for n, t in source(name).columns:
        present = f"CASE WHEN NOT isnan({ident(n)}) THEN 1 END" if t == "double" else ident(n)
        head = f"{lit(name)} AS table_name, " if table_name else ""
        parts.append(
            f"SELECT {head}{lit(n)} AS column_name, {lit(t)} AS data_type, count(*) AS \"rows\", "
            f"count({present}) AS non_null, count({present}) < count(*) AS has_missing FROM {ident(name)}")
    return " UNION ALL ".join(parts)


PROFILE_TABLE_SQL = profile_sql("plants")
PROFILE_ALL_TABLES_SQL = " UNION ALL ".join(profile_sql(n, table_name=True) for n in APP_TABLES)
DUPLICATE_REPORT_ALL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT {lit(n)} AS table_name, count(*) AS \"rows\", "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {ident(n)})) AS duplicate_rows FROM {ident(n)}"
    for n in APP_TABLES)

LEFT_LOOKUP_JOIN_SQL = (
    "SELECT w.id, w.plant_id, w.user_id, w.created_at, w.updated_at, u.name, u.email, u.password, "
    "u.is_active, u.otp, u.url_image, u.created_at AS created_at_user, u.updated_at AS updated_at_user, "
    "u.fcm_token FROM watering_histories w LEFT JOIN users u ON w.user_id IS NOT DISTINCT FROM u.id")


def conform_sql(name: str) -> str:
    rel = source(name)
    return rel.select([(parse_sql(ident(n)) if n in ("created_at", "updated_at") and t == "string" else ident(n),
                        n, t) for n, t in rel.columns]).sql


CONFORM_LOAD_SCHEMA_SQL = conform_sql("user_plant_histories")

# Raw and staged layers.

RAW_USERS_SQL = raw("users").sql
RAW_PLANTS_SQL = raw("plants").sql
RAW_USER_PLANTS_SQL = raw("user_plants").sql
RAW_USER_PLANT_HISTORIES_SQL = raw("user_plant_histories").sql
RAW_WATERING_HISTORIES_SQL = raw("watering_histories").sql
RAW_PLANT_FAQS_SQL = raw("plant_faqs").sql
RAW_PLANT_CHARACTERISTICS_SQL = raw("plant_characteristics").sql
RAW_CUSTOMIZE_WATERING_REMINDERS_SQL = raw("customize_watering_reminders").sql
STAGED_PLANT_FAQS_SQL = staged("plant_faqs").sql
STAGED_PLANT_INSTRUCTIONS_SQL = staged("plant_instructions").sql

# Dimensions.


def _s(n: str) -> str:
    return ident("s_" + n)


DIM_USERS_BODY = (
    "SELECT id AS user_id, name AS user_name, email, password, is_active, otp, url_image, created_at, "
    f"updated_at, fcm_token FROM {_s('users')}")
DIM_USERS_SQL = with_staged(["users"], DIM_USERS_BODY)
DIM_USERS_WITHOUT_SECRETS_SQL = with_staged(
    ["users"], f"SELECT id AS user_id, name AS user_name, email, is_active, url_image, created_at, updated_at "
               f"FROM {_s('users')}")

MY_PLANTS_BODY = (
    f"SELECT up.id AS my_plant_id, u.name AS user_name, {norm_sql('p.name')} AS plant_name, up.created_at, "
    f"up.updated_at, up.last_watered_at FROM {_s('user_plants')} up "
    f"LEFT JOIN {_s('users')} u ON up.user_id IS NOT DISTINCT FROM u.id "
    f"LEFT JOIN {_s('plants')} p ON up.plant_id IS NOT DISTINCT FROM p.id")
PLANTING_BODY = (
    f"SELECT h.id AS planting_history_id, u.name AS user_name, {norm_sql('h.plant_name')} AS plant_name, "
    f"h.plant_category, h.created_at, h.updated_at FROM {_s('user_plant_histories')} h "
    f"LEFT JOIN {_s('users')} u ON h.user_id IS NOT DISTINCT FROM u.id")
WATERING_BODY = (
    f"SELECT w.id AS watering_history_id, u.name AS user_name, {norm_sql('p.name')} AS plant_name, "
    f"w.created_at, w.updated_at FROM {_s('watering_histories')} w "
    f"LEFT JOIN {_s('users')} u ON w.user_id IS NOT DISTINCT FROM u.id "
    f"LEFT JOIN {_s('plants')} p ON w.plant_id IS NOT DISTINCT FROM p.id")

DIM_MY_PLANTS_SQL = with_staged(["user_plants", "users", "plants"], MY_PLANTS_BODY)
DIM_PLANTING_HISTORIES_SQL = with_staged(["user_plant_histories", "users"], PLANTING_BODY)
DIM_WATERING_HISTORIES_SQL = with_staged(["watering_histories", "users", "plants"], WATERING_BODY)
DIM_CUSTOMIZE_WATERING_REMINDERS_SQL = with_staged(
    ["customize_watering_reminders"],
    "SELECT id AS customize_watering_reminder_id, my_plant_id, \"time\", recurring, \"type\", created_at, "
    f"updated_at, user_id, plant_id FROM {_s('customize_watering_reminders')}")
PLANTS_BODY = (
    f"SELECT p.id AS plant_id, {norm_sql('p.name')} AS plant_name, p.description, p.is_toxic, "
    "p.harvest_duration, p.sunlight, p.planting_time, c.name AS plant_category, p.climate_condition, "
    f"p.additional_tips, p.created_at, p.updated_at FROM {_s('plants')} p "
    f"LEFT JOIN {_s('plant_categories')} c ON p.plant_category_id IS NOT DISTINCT FROM c.id")
DIM_PLANTS_SQL = with_staged(["plants", "plant_categories"], PLANTS_BODY)
DIM_WATERING_REMINDERS_SQL = with_staged(
    ["plant_reminders"],
    "SELECT id AS watering_reminders_id, watering_frequency, \"each\", watering_amount, unit, watering_time, "
    f"weather_condition, condition_description, created_at, updated_at FROM {_s('plant_reminders')}")
DIM_PLANT_FAQS_SQL = with_staged(
    ["plant_faqs"], f"SELECT id AS plant_faqs_id, question, answer, created_at, updated_at FROM {_s('plant_faqs')}")
INSTRUCTIONS_BODY = (
    "SELECT i.id AS plant_instruction_id, c.name AS name_instruction_categories, i.plant_id, i.step_number, "
    "i.step_title, i.step_description, i.step_image_url, i.additional_tips, i.created_at, i.updated_at "
    f"FROM {_s('plant_instructions')} i LEFT JOIN {_s('plant_instruction_categories')} c "
    "ON i.instruction_category_id IS NOT DISTINCT FROM c.id")
DIM_PLANT_INSTRUCTIONS_SQL = with_staged(
    ["plant_instructions", "plant_instruction_categories"],
    f"SELECT {cols(OUTPUT_COLUMNS['dim_plant_instructions'])} FROM ({INSTRUCTIONS_BODY})")
DIM_PLANT_CHARACTERISTICS_SQL = with_staged(
    ["plant_characteristics"],
    "SELECT id AS plant_characteristic_id, height, height_unit, wide, wide_unit, leaf_color "
    f"FROM {_s('plant_characteristics')}")

# Facts and fan-out reports.

ACTIVITY_TABLES = ["user_plants", "user_plant_histories", "watering_histories", "users", "plants"]
ACTIVITY_CTES = f"a AS ({MY_PLANTS_BODY}), b AS ({PLANTING_BODY}), c AS ({WATERING_BODY})"


def _activity(body: str) -> str:
    return with_staged(ACTIVITY_TABLES, f", {ACTIVITY_CTES} {body}"
                       ).replace(" , a AS", ", a AS")


FACT_USER_ACTIVITIES_SQL = _activity(
    ", ab AS (SELECT coalesce(a.user_name, b.user_name) AS user_name, "
    "coalesce(a.plant_name, b.plant_name) AS plant_name, a.my_plant_id, b.planting_history_id "
    "FROM a FULL OUTER JOIN b ON a.user_name IS NOT DISTINCT FROM b.user_name "
    "AND a.plant_name IS NOT DISTINCT FROM b.plant_name), "
    "abc AS (SELECT ab.my_plant_id, ab.planting_history_id, c.watering_history_id "
    "FROM ab FULL OUTER JOIN c ON ab.user_name IS NOT DISTINCT FROM c.user_name "
    "AND ab.plant_name IS NOT DISTINCT FROM c.plant_name) "
    "SELECT coalesce(my_plant_id, -1) AS my_plant_id, coalesce(planting_history_id, -1) AS planting_history_id, "
    "coalesce(watering_history_id, -1) AS watering_history_id, "
    "(SELECT count(DISTINCT watering_history_id) FROM abc) AS watering_count, "
    "(SELECT count(DISTINCT planting_history_id) FROM abc) AS planting_count, "
    "(SELECT count(DISTINCT my_plant_id) FROM abc) AS user_plant_count FROM abc")

ACTIVITY_FANOUT_BY_KEY_SQL = _activity(
    ", k AS (SELECT user_name, plant_name, 1 AS o, 0 AS p, 0 AS w FROM a UNION ALL "
    "SELECT user_name, plant_name, 0, 1, 0 FROM b UNION ALL SELECT user_name, plant_name, 0, 0, 1 FROM c) "
    "SELECT user_name, plant_name, sum(o)::BIGINT AS owned, sum(p)::BIGINT AS planted, sum(w)::BIGINT AS watered, "
    "(greatest(sum(o), 1) * greatest(sum(p), 1) * greatest(sum(w), 1))::BIGINT AS fact_rows "
    "FROM k GROUP BY user_name, plant_name")

OWNED_VS_PLANTED_SQL = _activity(
    "SELECT coalesce(a.user_name, b.user_name) AS user_name, coalesce(a.plant_name, b.plant_name) AS plant_name, "
    "a.my_plant_id, b.planting_history_id FROM a FULL OUTER JOIN b "
    "ON a.user_name IS NOT DISTINCT FROM b.user_name AND a.plant_name IS NOT DISTINCT FROM b.plant_name")

PLANT_TABLES = ["plants", "plant_categories", "plant_reminders", "plant_faqs", "plant_instructions",
                "plant_instruction_categories", "plant_characteristics"]

FACT_PLANTS_DATA_SQL = with_staged(
    PLANT_TABLES,
    f", dp AS ({PLANTS_BODY}), di AS ({INSTRUCTIONS_BODY}), "
    "f AS (SELECT r.plant_id, q.id AS plant_faqs_id, ch.id AS plant_characteristic_id, "
    "i.plant_instruction_id, r.id AS watering_reminders_id "
    f"FROM {_s('plant_reminders')} r "
    f"JOIN {_s('plant_faqs')} q ON q.plant_id IS NOT DISTINCT FROM r.plant_id "
    "JOIN di i ON i.plant_id IS NOT DISTINCT FROM r.plant_id "
    f"JOIN {_s('plant_characteristics')} ch ON ch.plant_id IS NOT DISTINCT FROM r.plant_id "
    "WHERE r.plant_id IN (SELECT plant_id FROM dp)) "
    "SELECT *, (SELECT count(DISTINCT plant_id) FROM f) AS total_plants FROM f").replace(" , dp AS", ", dp AS")

PLANT_FANOUT_BY_PLANT_SQL = with_staged(
    ["plants", "plant_reminders", "plant_faqs", "plant_instructions", "plant_characteristics"],
    ", ids AS (SELECT DISTINCT id AS plant_id FROM " + _s("plants") + "), "
    + ", ".join(f"{k} AS (SELECT plant_id, count(*) AS n FROM {_s(t)} GROUP BY plant_id)"
                for k, t in [("r", "plant_reminders"), ("q", "plant_faqs"), ("i", "plant_instructions"),
                             ("ch", "plant_characteristics")])
    + " SELECT ids.plant_id, coalesce(r.n, 0)::BIGINT AS reminders, coalesce(q.n, 0)::BIGINT AS faqs, "
    "coalesce(i.n, 0)::BIGINT AS instructions, coalesce(ch.n, 0)::BIGINT AS characteristics, "
    "(coalesce(r.n, 0) * coalesce(q.n, 0) * coalesce(i.n, 0) * coalesce(ch.n, 0))::BIGINT AS fact_rows "
    "FROM ids LEFT JOIN r ON r.plant_id IS NOT DISTINCT FROM ids.plant_id "
    "LEFT JOIN q ON q.plant_id IS NOT DISTINCT FROM ids.plant_id "
    "LEFT JOIN i ON i.plant_id IS NOT DISTINCT FROM ids.plant_id "
    "LEFT JOIN ch ON ch.plant_id IS NOT DISTINCT FROM ids.plant_id").replace(" , ids AS", ", ids AS")

INNER_FANOUT_JOIN_SQL = (
    "SELECT r.plant_id, r.id AS watering_reminders_id, q.id AS plant_faqs_id FROM plant_reminders r "
    "JOIN plant_faqs q ON r.plant_id IS NOT DISTINCT FROM q.plant_id")

PLANT_POPULARITY_SQL = _activity(
    ", k AS (SELECT plant_name, 1 AS o, 0 AS p, 0 AS w FROM a UNION ALL SELECT plant_name, 0, 1, 0 FROM b "
    "UNION ALL SELECT plant_name, 0, 0, 1 FROM c) "
    "SELECT plant_name, sum(o)::BIGINT AS owned, sum(p)::BIGINT AS planted, sum(w)::BIGINT AS watered "
    "FROM k GROUP BY plant_name")

DAILY_WATERING_ACTIVITY_SQL = (
    "SELECT CAST(created_at AS DATE) AS day, count(*) AS waterings, "
    "count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS users, "
    "count(DISTINCT CASE WHEN plant_id <> 0 THEN plant_id END) AS plants "
    "FROM (SELECT DISTINCT * FROM watering_histories) GROUP BY CAST(created_at AS DATE)")

WATERING_LATE_ARRIVALS_SQL = """
WITH e AS (SELECT id, max(created_at) AS created_at FROM watering_histories GROUP BY id),
     l AS (SELECT created_at, max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM e)
SELECT CAST(created_at AS DATE) AS day, count(*) AS events, count(*) FILTER (latest > created_at) AS late_events,
       (max(epoch_us(latest) - epoch_us(created_at)) FILTER (latest > created_at) // 1000000)::BIGINT AS max_delay_seconds
FROM l GROUP BY ALL"""

OVERDUE_WATERINGS_SQL = """
WITH advice AS (
       SELECT plant_id, min(CASE lower(each) WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 END * 86400
                            // watering_frequency) AS seconds
       FROM plant_reminders WHERE watering_frequency >= 1 GROUP BY plant_id),
     latest AS (SELECT user_id, plant_id, max(created_at) AS at FROM watering_histories GROUP BY ALL),
     owned AS (SELECT DISTINCT ON (id) * FROM user_plants),
     due AS (SELECT o.id AS my_plant_id, o.user_id, o.plant_id, greatest(o.last_watered_at, l.at) AS last_watered_at,
                    coalesce(greatest(o.last_watered_at, l.at), o.created_at) + to_seconds(a.seconds) AS due_at
             FROM owned o JOIN advice a ON a.plant_id = o.plant_id AND a.seconds IS NOT NULL
             LEFT JOIN latest l ON l.user_id = o.user_id AND l.plant_id = o.plant_id)
SELECT * FROM due WHERE due_at < TIMESTAMP '2026-07-01 00:00:00'"""

PLANT_COMPANIONS_SQL = """
WITH o AS (SELECT DISTINCT user_id, plant_id FROM user_plants
           WHERE user_id IS NOT NULL AND plant_id IN (SELECT id FROM plants)),
     n AS (SELECT plant_id, count(*) AS owners FROM o GROUP BY plant_id),
     p AS (SELECT a.plant_id, b.plant_id AS companion_id, count(*) AS shared_owners
           FROM o a JOIN o b ON a.user_id = b.user_id AND a.plant_id <> b.plant_id GROUP BY ALL),
     s AS (SELECT p.*, shared_owners / (x.owners + y.owners - shared_owners) AS similarity
           FROM p JOIN n x ON x.plant_id = p.plant_id JOIN n y ON y.plant_id = p.companion_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY similarity DESC, companion_id) AS rank FROM s)
SELECT plant_id, rank, companion_id, shared_owners, similarity FROM r WHERE rank <= 10"""


def _link_sql(table: str, column: str, target: str) -> str:
    return (f"SELECT {lit(table)} AS table_name, {lit(column)} AS column_name, count(*) AS rows, "
            f"count(*) FILTER ({column} IS NULL) AS missing_links, "
            f"count(*) FILTER ({column} NOT IN (SELECT id FROM {target})) AS broken_links FROM {table}")


BROKEN_LINKS_REPORT_SQL = " UNION ALL ".join(
    [_link_sql(t, "user_id", "users") for t in
     ("user_plants", "user_plant_histories", "watering_histories", "customize_watering_reminders")]
    + [_link_sql(t, "plant_id", "plants") for t in
       ("user_plants", "watering_histories", "customize_watering_reminders", "plant_reminders", "plant_faqs",
        "plant_instructions", "plant_characteristics")]
    + [_link_sql("plants", "plant_category_id", "plant_categories"),
       _link_sql("plant_instructions", "instruction_category_id", "plant_instruction_categories")])

USER_RETENTION_SQL = f"""
WITH u AS (SELECT id, date_trunc('month', created_at)::DATE AS cohort_month FROM users WHERE created_at IS NOT NULL),
     a AS (SELECT user_id, created_at AS done FROM user_plants UNION ALL SELECT user_id, created_at FROM watering_histories
           UNION ALL SELECT user_id, {parse_sql("created_at")} FROM user_plant_histories),
     m AS (SELECT cohort_month, datediff('month', cohort_month, done::DATE) AS months_since, count(DISTINCT id) AS active_users
           FROM u JOIN a ON a.user_id = u.id AND done >= cohort_month GROUP BY ALL),
     c AS (SELECT cohort_month, count(*) AS cohort_users FROM u GROUP BY ALL)
SELECT cohort_month, months_since, cohort_users, active_users, active_users / cohort_users AS active_share
FROM m JOIN c USING (cohort_month)"""

WATERING_PRACTICE_SQL = """
WITH t AS (SELECT DISTINCT plant_id, user_id, created_at FROM watering_histories
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND plant_id IN (SELECT id FROM plants)),
     i AS (SELECT plant_id, (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400e6 / (count(*) - 1) AS days
           FROM t GROUP BY plant_id, user_id HAVING count(*) > 1),
     a AS (SELECT plant_id, min(CASE lower(each) WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 END
                                / watering_frequency) AS advised_days
           FROM plant_reminders WHERE watering_frequency >= 1 GROUP BY plant_id)
SELECT i.plant_id, count(*) AS users, median(days) AS typical_days, any_value(advised_days) AS advised_days
FROM i LEFT JOIN a ON a.plant_id = i.plant_id GROUP BY i.plant_id"""

CARE_SEARCH_INDEX_SQL = with_staged(
    ["plants", "plant_faqs", "plant_instructions"],
    ", v AS (" + " UNION ALL ".join(
        f"SELECT {k} AS plant_id, {c} AS value FROM {_s(t)}" for t, k, cs in (
            ("plants", "id", ("name", "description", "additional_tips")), ("plant_faqs", "plant_id", ("question", "answer")),
            ("plant_instructions", "plant_id", ("step_title", "step_description", "additional_tips"))) for c in cs)
    + r"), w AS (SELECT plant_id, lower(unnest(regexp_extract_all(value, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM v "
    + f"WHERE plant_id IN (SELECT id FROM {_s('plants')})), "
    "c AS (SELECT word, plant_id, count(*) AS occurrences FROM w GROUP BY ALL) "
    "SELECT word, plant_id, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY plant_id) "
    f"* ln((SELECT count(*) FROM {_s('plants')}) / count(*) OVER (PARTITION BY word)) AS score FROM c").replace(" , v AS", ", v AS")
