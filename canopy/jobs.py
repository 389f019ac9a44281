"""Ready-to-run jobs over a folder of source tables.

Each job takes ``(spark, source_dir)`` - a folder with one ``<table>.parquet`` per app
table - plus optional keywords, and returns a DataFrame. Jobs that publish a table
(a raw-layer, staged or final table) write it below ``lake_root`` (by default a new
folder under the session's checkpoint folder) and return the table as written.
Staged inputs are derived on the fly: STAGED(t) = CLEANSE(E(COERCE(CLEANSE(t)))).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import text as text_fn
from canopy.functions.time import parse_timestamp as parse_timestamp_fn
from canopy.operators import cleanse as ops
from canopy.operators.distinct import approx_distinct_counts, attach_distinct_counts as attach_counts
from canopy.operators.joins import left_lookup_join as lookup_join
from canopy.operators.overlap import closest_companions
from canopy.operators.profile import profile_table as profile
from canopy.operators.similar_names import closest_names
from canopy.plans import star
from canopy.plans.layers import raw_table, staged_from_source, staged_name
from canopy.plans.links import check_links
from canopy.plans.reports import daily_watering_activity as daily_activity
from canopy.plans.reports import duplicate_report, plant_popularity as popularity, profile_tables
from canopy.plans.masking import masked_copy as write_masked_copy
from canopy.plans.retention import user_retention as retention
from canopy.plans.search_index import word_index
from canopy.plans.watering_reports import late_arrivals, overdue_waterings as overdue, watering_practice as practice
from canopy.runs import run_parallel
from canopy.schemas import APP_TABLES
from canopy.session import DEFAULT_NOW, fresh_dir
from canopy.sinks.warehouse import conform_load_schema as conform
from canopy.sources.tables import LayerFolder, ParquetFolder, read_source_table

#: Columns left out of the user dimension when secrets must not reach the warehouse.
USER_SECRETS = ("password", "otp", "fcm_token")


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, source_dir, name)


def staged_source_table(spark: SparkSession, source_dir: str, name: str, now=DEFAULT_NOW) -> DataFrame:
    """STAGED(t) of one source table, derived on the fly with one deduplication."""
    return staged_from_source(_src(spark, source_dir, name), now)


def _publish(spark: SparkSession, layer: str, name: str, df: DataFrame, lake_root: str | None) -> DataFrame:
    root = lake_root or fresh_dir(spark, "lake")
    folder = LayerFolder(spark, f"{root.rstrip('/')}/{layer}")
    folder.write(name, df)
    return folder.read(name)


# Cleansing operators, each over the table it is usually run on.

def cleanse_table(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """One cleansing pass over the FAQ table."""
    return ops.cleanse_table(_src(spark, source_dir, "plant_faqs"), now)


def fill_nulls_by_type(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Type-driven null filling of the users table."""
    return ops.fill_nulls_by_type(_src(spark, source_dir, "users"), now)


def fill_fact_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null links of the watering history replaced by -1."""
    return ops.fill_fact_sentinel(_src(spark, source_dir, "watering_histories"))


def clean_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags stripped and entities decoded once in every text column of the care steps."""
    return ops.clean_text_columns(_src(spark, source_dir, "plant_instructions"))


def truncate_floats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant sizes truncated to whole numbers."""
    return ops.truncate_floats(_src(spark, source_dir, "plant_characteristics"))


def default_audit_timestamps(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Missing audit times of the watering history set to the run's clock."""
    return ops.default_audit_timestamps(_src(spark, source_dir, "watering_histories"), now)


def coerce_types(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Type repair of the planting history, whose audit times arrive as text."""
    return ops.coerce_types(_src(spark, source_dir, "user_plant_histories"), now)


def parse_timestamp(spark: SparkSession, source_dir: str, fmt: str | None = None) -> DataFrame:
    """The planting history's text ``created_at`` next to its parsed time."""
    df = _src(spark, source_dir, "user_plant_histories")
    return df.select("id", F.col("created_at").alias("created_at_text"),
                     parse_timestamp_fn("created_at", fmt).alias("created_at"))


def count_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and exact repeats of the watering history."""
    return ops.count_duplicate_rows(_src(spark, source_dir, "watering_histories"))


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watering history with exact repeats removed."""
    return ops.drop_duplicate_rows(_src(spark, source_dir, "watering_histories"))


# Column functions.

def strip_html_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant descriptions with tags removed."""
    return _src(spark, source_dir, "plants").select("id", text_fn.strip_html_tags("description").alias("description"))


def decode_html_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant tips with character references decoded once."""
    df = _src(spark, source_dir, "plants")
    return df.select("id", text_fn.decode_html_entities("additional_tips").alias("additional_tips"))


def prefix_before_delimiter(spark: SparkSession, source_dir: str, delimiter: str = " -") -> DataFrame:
    """Plant names cut before the first delimiter."""
    df = _src(spark, source_dir, "plants")
    return df.select("id", "name", text_fn.prefix_before_delimiter("name", delimiter).alias("prefix"))


def title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """User display names title-cased."""
    return _src(spark, source_dir, "users").select("id", "name", text_fn.title_case("name").alias("title_name"))


def normalize_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw plant names reduced to their common names."""
    return _src(spark, source_dir, "plants").select("id", text_fn.normalize_name("name").alias("plant_name"))


# Table operators.

def attach_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watering events with the table-wide numbers of distinct users and plants."""
    return attach_counts(_src(spark, source_dir, "watering_histories"),
                         {"user_count": "user_id", "plant_count": "plant_id"})


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the plant catalog."""
    return profile(_src(spark, source_dir, "plants"))


def left_lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watering events enriched with their user's columns."""
    return lookup_join(_src(spark, source_dir, "watering_histories"), _src(spark, source_dir, "users"),
                       "user_id", "id", suffix="_user")


def conform_load_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The planting history with warehouse types."""
    return conform(_src(spark, source_dir, "user_plant_histories"))


def duplicate_report_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and exact repeats of every app table, before cleansing."""
    return duplicate_report({n: _src(spark, source_dir, n) for n in APP_TABLES})


def profile_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profiles of every app table."""
    return profile_tables({n: _src(spark, source_dir, n) for n in APP_TABLES})


# Raw and staged layer tables.

def _raw_job(spark, source_dir, name, now, lake_root) -> DataFrame:
    return _publish(spark, "raw", name, raw_table(_src(spark, source_dir, name), now), lake_root)


def raw_users(spark: SparkSession, source_dir: str, now=DEFAULT_NOW, lake_root: str | None = None) -> DataFrame:
    """Raw-layer users."""
    return _raw_job(spark, source_dir, "users", now, lake_root)


def raw_plants(spark: SparkSession, source_dir: str, now=DEFAULT_NOW, lake_root: str | None = None) -> DataFrame:
    """Raw-layer plant catalog."""
    return _raw_job(spark, source_dir, "plants", now, lake_root)


def raw_user_plants(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                    lake_root: str | None = None) -> DataFrame:
    """Raw-layer owned plants."""
    return _raw_job(spark, source_dir, "user_plants", now, lake_root)


def raw_user_plant_histories(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                             lake_root: str | None = None) -> DataFrame:
    """Raw-layer planting history."""
    return _raw_job(spark, source_dir, "user_plant_histories", now, lake_root)


def raw_watering_histories(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                           lake_root: str | None = None) -> DataFrame:
    """Raw-layer watering history."""
    return _raw_job(spark, source_dir, "watering_histories", now, lake_root)


def raw_plant_faqs(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                   lake_root: str | None = None) -> DataFrame:
    """Raw-layer FAQs."""
    return _raw_job(spark, source_dir, "plant_faqs", now, lake_root)


def raw_plant_characteristics(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                              lake_root: str | None = None) -> DataFrame:
    """Raw-layer plant sizes."""
    return _raw_job(spark, source_dir, "plant_characteristics", now, lake_root)


def raw_customize_watering_reminders(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                                     lake_root: str | None = None) -> DataFrame:
    """Raw-layer user-made reminders."""
    return _raw_job(spark, source_dir, "customize_watering_reminders", now, lake_root)


def _staged_job(spark, source_dir, name, now, lake_root) -> DataFrame:
    return _publish(spark, "staged", staged_name(name), staged_source_table(spark, source_dir, name, now), lake_root)


def staged_plant_faqs(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                      lake_root: str | None = None) -> DataFrame:
    """Staged FAQs (dim_plant_faqs of the staged layer)."""
    return _staged_job(spark, source_dir, "plant_faqs", now, lake_root)


def staged_plant_instructions(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                              lake_root: str | None = None) -> DataFrame:
    """Staged care steps (dim_plant_instructions of the staged layer)."""
    return _staged_job(spark, source_dir, "plant_instructions", now, lake_root)


# Dimensions and facts. Their staged inputs are written to the lake first and read back,
# so each staged table is computed once however many builders use it, and the plans of
# the builders stay small. Facts also read their dimensions back from the final layer.

def stage(spark: SparkSession, source_dir: str, names, now=DEFAULT_NOW,
          lake_root: str | None = None, parallelism: int = 8) -> dict[str, DataFrame]:
    """Write STAGED(t) of the named source tables to the lake; return the written tables."""
    root = lake_root or fresh_dir(spark, "lake")
    layer = LayerFolder(spark, f"{root.rstrip('/')}/staged")
    names = list(dict.fromkeys(names))
    run_parallel([(lambda n=n: layer.write(staged_name(n), staged_source_table(spark, source_dir, n, now)))
                  for n in names], parallelism)
    return {n: layer.read(staged_name(n)) for n in names}


def dim_users(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """User dimension, credentials kept as the source has them."""
    return star.dim_users(stage(spark, source_dir, ["users"], now)["users"])


def dim_users_without_secrets(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                              drop: tuple[str, ...] = USER_SECRETS) -> DataFrame:
    """User dimension without password hash, one-time code and push token."""
    return star.dim_users(stage(spark, source_dir, ["users"], now)["users"], drop)


def dim_my_plants(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Owned-plant dimension."""
    s = stage(spark, source_dir, ["user_plants", "users", "plants"], now)
    return star.dim_my_plants(s["user_plants"], star.dim_users(s["users"]), s["plants"])


def dim_planting_histories(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Planting dimension."""
    s = stage(spark, source_dir, ["user_plant_histories", "users"], now)
    return star.dim_planting_histories(s["user_plant_histories"], star.dim_users(s["users"]))


def dim_watering_histories(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Watering dimension."""
    s = stage(spark, source_dir, ["watering_histories", "users", "plants"], now)
    return star.dim_watering_histories(s["watering_histories"], star.dim_users(s["users"]), s["plants"])


def dim_customize_watering_reminders(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """User-made reminder dimension."""
    s = stage(spark, source_dir, ["customize_watering_reminders"], now)
    return star.dim_customize_watering_reminders(s["customize_watering_reminders"])


def dim_plants(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Plant dimension."""
    s = stage(spark, source_dir, ["plants", "plant_categories"], now)
    return star.dim_plants(s["plants"], s["plant_categories"])


def dim_watering_reminders(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Watering advice dimension."""
    return star.dim_watering_reminders(stage(spark, source_dir, ["plant_reminders"], now)["plant_reminders"])


def dim_plant_faqs(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """FAQ dimension."""
    return star.dim_plant_faqs(stage(spark, source_dir, ["plant_faqs"], now)["plant_faqs"])


def dim_plant_instructions(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Care-step dimension."""
    s = stage(spark, source_dir, ["plant_instructions", "plant_instruction_categories"], now)
    return star.dim_plant_instructions(s["plant_instructions"], s["plant_instruction_categories"])


def dim_plant_characteristics(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Plant size dimension."""
    s = stage(spark, source_dir, ["plant_characteristics"], now)
    return star.dim_plant_characteristics(s["plant_characteristics"])


ACTIVITY_SOURCES = ["users", "plants", "user_plants", "user_plant_histories", "watering_histories"]


def activity_dims(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                  lake_root: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The owned, planting and watering dimensions, written to the final layer and read back."""
    root = lake_root or fresh_dir(spark, "lake")
    s = stage(spark, source_dir, ACTIVITY_SOURCES, now, root)
    users = star.dim_users(s["users"])
    final = LayerFolder(spark, f"{root.rstrip('/')}/final")
    built = {
        "dim_my_plants": lambda: star.dim_my_plants(s["user_plants"], users, s["plants"]),
        "dim_planting_histories": lambda: star.dim_planting_histories(s["user_plant_histories"], users),
        "dim_watering_histories": lambda: star.dim_watering_histories(s["watering_histories"], users, s["plants"]),
    }
    run_parallel([(lambda n=n, b=b: final.write(n, b())) for n, b in built.items()])
    return tuple(final.read(n) for n in built)


def fact_user_activities(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                         lake_root: str | None = None) -> DataFrame:
    """Activity fact, written to the final layer."""
    root = lake_root or fresh_dir(spark, "lake")
    return _publish(spark, "final", "fact_user_activities",
                    star.fact_user_activities(*activity_dims(spark, source_dir, now, root)), root)


def activity_fanout_by_key(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Per user and plant name, the rows that meet in the activity fact."""
    return star.activity_fanout_by_key(*activity_dims(spark, source_dir, now))


def owned_vs_planted(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Owned plants matched with planting events by user and plant name."""
    root = fresh_dir(spark, "lake")
    s = stage(spark, source_dir, ["users", "plants", "user_plants", "user_plant_histories"], now, root)
    users = star.dim_users(s["users"])
    # Both sides are read several times: for their keys' counts, for missing rows and for the match.
    return star.owned_vs_planted(*run_parallel([
        lambda: _publish(spark, "final", "dim_my_plants", star.dim_my_plants(s["user_plants"], users, s["plants"]), root),
        lambda: _publish(spark, "final", "dim_planting_histories",
                         star.dim_planting_histories(s["user_plant_histories"], users), root)]))


def plant_popularity(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Per normalised plant name, how often it is owned, planted and watered."""
    s = stage(spark, source_dir, ["plants", "user_plants", "user_plant_histories", "watering_histories"], now)
    plants = star.plant_names(s["plants"])
    return popularity(lookup_join(s["user_plants"].select("plant_id"), plants, "plant_id"),
                      s["user_plant_histories"].select(text_fn.normalize_name("plant_name").alias("plant_name")),
                      lookup_join(s["watering_histories"].select("plant_id"), plants, "plant_id"))


def daily_watering_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, waterings and the distinct users and plants behind them."""
    return daily_activity(ops.drop_duplicate_rows(_src(spark, source_dir, "watering_histories")))


def activity_counts_approx(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Estimates of the activity fact's three distinct counts, from the ids of the source tables alone."""
    def ids(name: str) -> tuple[DataFrame, str]:
        return ops.fill_nulls_by_type(_src(spark, source_dir, name).select("id"), now), "id"

    return approx_distinct_counts({"watering_count": ids("watering_histories"), "planting_count": ids("user_plant_histories"),
                                   "user_plant_count": ids("user_plants")})


def watering_distinct_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates of the distinct users and plants in the watering history."""
    df = _src(spark, source_dir, "watering_histories")
    return approx_distinct_counts({"user_count": (df, "user_id"), "plant_count": (df, "plant_id")})


PLANT_SOURCES = ["plants", "plant_categories", "plant_reminders", "plant_faqs", "plant_instructions",
                 "plant_instruction_categories", "plant_characteristics"]


def fact_plants_data(spark: SparkSession, source_dir: str, now=DEFAULT_NOW,
                     lake_root: str | None = None) -> DataFrame:
    """Plant fact, written to the final layer."""
    root = lake_root or fresh_dir(spark, "lake")
    s = stage(spark, source_dir, PLANT_SOURCES, now, root)
    plants = _publish(spark, "final", "dim_plants", star.dim_plants(s["plants"], s["plant_categories"]), root)
    fact = star.fact_plants_data(
        plants, s["plant_reminders"], s["plant_faqs"],
        star.plant_instructions_with_sections(s["plant_instructions"], s["plant_instruction_categories"]),
        s["plant_characteristics"])
    return _publish(spark, "final", "fact_plants_data", fact, root)


def plant_fanout_by_plant(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Per plant, its child counts and the plant-fact rows they yield."""
    s = stage(spark, source_dir, ["plants", "plant_reminders", "plant_faqs", "plant_instructions",
                                  "plant_characteristics"], now)
    return star.plant_fanout_by_plant(s["plants"], s["plant_reminders"], s["plant_faqs"],
                                      s["plant_instructions"], s["plant_characteristics"])


def inner_fanout_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reminder paired with every FAQ of the same plant, raw rows as they are."""
    return star.inner_fanout_join(_src(spark, source_dir, "plant_reminders"), _src(spark, source_dir, "plant_faqs"))


# Reports over the source tables.

def watering_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how many watering events arrived after later ones, and by how much."""
    return late_arrivals(_src(spark, source_dir, "watering_histories"))


def overdue_waterings(spark: SparkSession, source_dir: str, as_of="2026-07-01 00:00:00") -> DataFrame:
    """Owned plants that the catalog's advice would have watered before ``as_of``."""
    return overdue(*[_src(spark, source_dir, n) for n in ("user_plants", "watering_histories", "plant_reminders")], as_of)


def plant_companions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each catalog plant, the ten plants most typically owned by the same users."""
    catalog = _src(spark, source_dir, "plants").select(F.col("id").alias("plant_id"))
    owned = _src(spark, source_dir, "user_plants").join(catalog, "plant_id", "left_semi")
    return closest_companions(owned, "user_id", "plant_id") \
        .withColumnsRenamed({"item": "plant_id", "companion": "companion_id"})


def broken_links_report(spark: SparkSession, source_dir: str, broken_rows: str | None = None) -> DataFrame:
    """Missing and broken links between the app's tables; rows to mend are listed in ``broken_rows``."""
    return check_links({n: _src(spark, source_dir, n) for n in APP_TABLES}, broken_rows or fresh_dir(spark, "broken-links"))


def user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sign-up month, how many users are still active in the months after."""
    return retention(_src(spark, source_dir, "users"),
                     [_src(spark, source_dir, n) for n in ("user_plants", "user_plant_histories", "watering_histories")])


def watering_practice(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often owners water each catalog plant, beside the catalog's advice."""
    return practice(*[_src(spark, source_dir, n) for n in ("watering_histories", "plants", "plant_reminders")])


def care_search_index(spark: SparkSession, source_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The words of the catalog's texts, FAQs and care steps by plant."""
    s = stage(spark, source_dir, ["plants", "plant_faqs", "plant_instructions"], now)
    return word_index(s["plants"], s["plant_faqs"], s["plant_instructions"])


def typed_plant_names(spark: SparkSession, source_dir: str, max_edits: int = 1, now=DEFAULT_NOW) -> DataFrame:
    """The catalog name behind each plant name that users typed."""
    s = stage(spark, source_dir, ["user_plant_histories", "plants"], now)
    typed = s["user_plant_histories"].select("id", text_fn.normalize_name("plant_name").alias("name")).where("name != ''") \
        .groupBy("name").agg(F.count_distinct("id").alias("plantings"))
    known = s["plants"].select(text_fn.normalize_name("name").alias("name"))
    return typed.join(closest_names(typed, known, max_edits), "name", "left") \
        .select(F.col("name").alias("plant_name"), "plantings", F.col("closest").alias("catalog_name"), "edits")


def masked_copy(spark: SparkSession, source_dir: str, key: str, folder: str | None = None) -> DataFrame:
    """All app tables copied without personal data; returns the copy's users."""
    return write_masked_copy(spark, ParquetFolder(spark, source_dir), APP_TABLES, folder or fresh_dir(spark, "masked"), key).read("users")
