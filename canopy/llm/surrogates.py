"""Replacing personal data and secrets in texts by keyed surrogates.

An entity is replaced by another of its kind and format: digits by digits, letters by letters of
the same script and case, names by names of the same gender, card numbers keep a valid check
digit, mail addresses of one domain share the new one. The same entity gets the same surrogate in
every document and notation. All surrogates are compared with each other and with the entities
themselves; one that is taken is drawn again, so different entities stay different.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.session import fresh_dir

_TITLES = {"m": "Mr|Sir|Herr|Monsieur|Señor", "f": "Mrs|Ms|Miss|Madame|Frau|Señora"}

_CARD = r"\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,4}|\d{4}[ -]\d{6}[ -]\d{5}"

#: What counts as an entity, by kind; the first kind that matches at a place is taken.
PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=[=:\s\"'])(?=[_+/-]*[0-9A-Za-z])(?=[\w+/-]{8})"
              r"(?<=\b(?i:token|password|passwd|secret|api_key)\s{0,2}[=:]\s{0,2}[\"']?)[\w+/-]{8,}",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": rf"(?<![\d-])(?:{_CARD})(?![\d-])",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
             r"|\+(?=(?:[ .()-]{0,2}\d){9,15}(?!\d))\d{1,3}(?:[ .-]?\(?\d{1,5}\)?){2,5})(?!\d)",
    "number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<=\s)(?=\p{{Lu}})(?<=\b(?:{'|'.join(_TITLES.values())})\.?\s)\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}

#: Given names that surrogates of known gender use.
GIVEN = {
    "m": "Adam Ben Carl Daniel Eric Felix George Henry Ivan Jack Karl Leo Martin Noah Oscar Paul Robert Simon Thomas Victor",
    "f": "Anna Bella Clara Diana Emma Flora Grace Helen Irene Julia Karen Laura Maria Nora Olivia Paula Rosa Sarah Tina Vera",
}

#: Consonants and vowels of the scripts that names are made up in.
SCRIPTS = {"Latin": ("bdfgklmnprstv", "aeiou"), "Cyrillic": ("бвгдзклмнпрст", "аеиоу"), "Greek": ("βγδκλμνπρστ", "αειου")}

_ANY = "|".join(PATTERNS.values())
_HINT = r"[@\d]|AKIA|[=:]\s{0,2}[\"']?[\w+/-]{8}|\b(?:" + "|".join(_TITLES.values()) + r")\b"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _kind(entity: Column) -> Column:
    """The kind of an entity that was cut out of its text."""
    whole = {"mail": r"^[\w.%+-]+@", "address": r"^(?:\d{1,3}\.){3}\d{1,3}$", "number": r"^\d{3}-\d{2}-\d{4}$",
             "card": f"^(?:{_CARD})$", "phone": r"^\+?[\d(][\d() .-]{8,}$", "name": r"^\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?$"}
    return reduce(lambda rest, k: F.when(entity.rlike(whole[k]), k).otherwise(rest), reversed(whole), F.lit("secret"))


def _same(kind: Column, entity: Column) -> Column:
    """What all notations of an entity have in common."""
    digits = _digits(entity)
    return F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind.isin("card", "number"), digits) \
        .when(kind == "secret", entity).otherwise(F.lower(entity))


def _draw(key: str, *of: Column | str, below: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(key), *of), F.lit(below))


def _letters(text: Column, key: str, seed: Column) -> Column:
    """The text with each letter and digit replaced by one of the same kind and case.

    The letters of hexadecimal numbers stay below g.
    """
    letters = F.when(text.rlike("^[0-9a-fA-F]{16,}$"), 6).otherwise(26)

    def other(c: Column, i: Column) -> Column:
        pick = lambda n: F.pmod(F.xxhash64(F.lit(key), seed, i), n).cast("int")
        return F.when(c.rlike("[0-9]"), pick(F.lit(10)).cast("string")) \
            .when(c.rlike("[a-z]"), F.char(pick(letters) + 97)).when(c.rlike("[A-Z]"), F.char(pick(letters) + 65)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _fill(entity: Column, digits: Column) -> Column:
    """The entity with its digits replaced in turn."""
    return F.array_join(F.transform(F.split(entity, r"\d", -1), lambda p, i: F.concat(p, F.coalesce(F.get(digits, i), F.lit("")))), "")


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid, given the ones before."""
    def part(d: Column, i: Column) -> Column:
        twice = d.cast("int") * F.when((F.size(digits) - i) % 2 == 1, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.pmod(-F.aggregate(F.transform(digits, part), F.lit(0), lambda a, x: a + x), F.lit(10)).cast("string")


def _valid(kind: Column, entity: Column) -> Column:
    """Whether an entity is one: a card number needs a valid check digit, all else is taken as it is."""
    digits = F.filter(F.split(_digits(entity), ""), lambda d: d != "")
    own = F.when(kind == "card", digits).otherwise(F.array(F.lit("0"), F.lit("0")))
    return _check_digit(F.slice(own, F.lit(1), F.size(own) - 1)) == F.element_at(own, -1)


def _surrogate(key: str, kind: Column, same: Column, entity: Column, turn: Column, gender: Column) -> Column:
    """The replacement of an entity in the notation that it has in the text."""
    seed = F.concat_ws("|", kind, same, turn)
    number = lambda n: F.transform(F.sequence(F.lit(1), n), lambda i: F.pmod(F.xxhash64(F.lit(key), seed, i), F.lit(10)).cast("string"))
    own = _digits(entity)
    phone = F.concat(F.split(F.substring(own, F.lit(1), F.length(own) - 10), "(?!^)"),
                     F.array((_draw(key, seed, below=8) + 2).cast("string")), F.slice(number(F.lit(10)), 2, 9))
    phone = F.filter(phone, lambda d: d != "")
    card = F.concat(F.array(F.left(own, F.lit(1))), F.slice(number(F.length(own)), F.lit(2), F.greatest(F.length(own) - 2, F.lit(1))))
    octets = F.concat_ws(".", _draw(key, seed, F.lit("a"), below=222) + 1,
                         *[_draw(key, seed, F.lit(x), below=254) + 1 for x in "bcd"])
    domain = F.regexp_extract(same, r"@(.*)(\.\w+)$", 1)
    # Short entities leave few others to choose from, so later turns make them longer.
    longer = F.repeat(F.lit("a"), F.floor(turn / 4).cast("int"))
    mail = F.concat(_letters(F.concat(F.regexp_extract(entity, "^[^@]+", 0), longer), key, seed), F.lit("@"), _letters(domain, key, domain),
                    F.regexp_extract(entity, r"\.\w+$", 0))

    def surname(script: str) -> Column:
        consonants, vowels = SCRIPTS[script]
        syllables = F.transform(F.sequence(F.lit(1), turn + 3), lambda i: F.concat(
            F.substring(F.lit(consonants), F.pmod(F.xxhash64(F.lit(key), seed, i), F.lit(len(consonants))).cast("int") + 1, F.lit(1)),
            F.substring(F.lit(vowels), F.pmod(F.xxhash64(seed, i, F.lit(key)), F.lit(len(vowels))).cast("int") + 1, F.lit(1))))
        return F.initcap(F.array_join(syllables, ""))

    def given(names: str) -> Column:
        return F.element_at(F.split(F.lit(names), " "), (_draw(key, seed, F.lit("g"), below=len(names.split())) + 1).cast("int"))

    last = F.when(same.rlike(r"^\p{IsCyrillic}"), surname("Cyrillic")).when(same.rlike(r"^\p{IsGreek}"), surname("Greek")) \
        .otherwise(surname("Latin"))
    first = F.when(~same.rlike(r"^\p{IsLatin}"), last).when(gender == "f", given(GIVEN["f"])).otherwise(given(GIVEN["m"]))
    name = F.when(F.contains(same, F.lit(" ")), F.concat_ws(" ", first, last)).otherwise(last)
    secret = F.when(F.startswith(entity, F.lit("AKIA")), F.concat(F.lit("AKIA"), _letters(F.substring(entity, 5, 99), key, seed))) \
        .otherwise(_letters(F.concat(entity, longer), key, seed))
    return F.when(kind == "mail", mail).when(kind == "address", octets).when(kind == "phone", _fill(entity, phone)) \
        .when(kind == "card", _fill(entity, F.concat(card, F.array(_check_digit(card))))) \
        .when(kind == "number", _fill(entity, number(F.lit(9)))).when(kind == "name", name).otherwise(secret)


def _turns(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """For each ``kind`` and ``same``, the ``turn`` whose surrogate no other entity is or has."""
    spark, done = entities.sparkSession, 0
    # Few rows with much to compute: with a given count they stay spread over tasks.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = entities.repartition(spread, "same").withColumn("turn", F.lit(0))
    while True:
        made = _surrogate(key, F.col("kind"), F.col("same"), F.col("entity"), F.col("turn"), F.col("gender"))
        drawn.withColumn("made", _same(F.col("kind"), made)).write.parquet(f"{folder}/turn-{done}")
        drawn = spark.read.parquet(f"{folder}/turn-{done}")
        owner = drawn.groupBy("kind", "made").agg(F.min("same").alias("owner"), F.count("*").alias("n"))
        taken = drawn.select("kind", F.col("same").alias("made"), F.lit(True).alias("real"))
        judged = drawn.join(owner, ["kind", "made"]).join(taken, ["kind", "made"], "left") \
            .withColumn("again", F.col("real").isNotNull() | (F.col("same") != F.col("owner")))
        if not judged.where("again").limit(1).count():
            return drawn.select("kind", "same", "turn")
        drawn = judged.select("kind", "same", "entity", "gender", (F.col("turn") + F.col("again").cast("int")).alias("turn"))
        done += 1


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its personal data and secrets replaced.

    Returns ``doc_id``, ``text`` and ``n_replaced``. ``key`` is the secret that surrogates depend
    on: another key gives others. A null text stays null. A name of two words that was found in a
    document, after a title, is replaced wherever it stands there.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "surrogates")
    text = F.col("text")
    docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .withColumn("entities", F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)))) \
        .withColumn("row", F.monotonically_increasing_id()) \
        .withColumn("n", F.greatest(F.coalesce(F.size("entities"), F.lit(0)), F.lit(0))) \
        .write.option("compression", "zstd").parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    some = rows.where("n > 0").withColumn("pieces", F.split("text", _ANY, -1))
    female = F.get("pieces", F.col("at")).rlike(rf"\b(?:{_TITLES['f']})\.?\s$")
    some.select("row", "pieces", F.posexplode("entities").alias("at", "entity")) \
        .select("row", "at", "entity", F.when(female, "f").otherwise("m").alias("gender")) \
        .withColumn("kind", _kind(F.col("entity"))).withColumn("same", _same(F.col("kind"), F.col("entity"))) \
        .withColumn("real", _valid(F.col("kind"), F.col("entity"))) \
        .write.parquet(f"{folder}/entities")
    found = spark.read.parquet(f"{folder}/entities")
    distinct = found.where("real").groupBy("kind", "same").agg(F.min("entity").alias("entity"), F.min("gender").alias("gender"))
    turns = _turns(distinct, key, folder)
    gender = distinct.select("kind", "same", F.col("gender").alias("usual"))
    made = _surrogate(key, F.col("kind"), F.col("same"), F.col("entity"), F.col("turn"), F.col("usual"))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new = found.repartition(spread, "row", "at").join(turns.join(gender, ["kind", "same"]), ["kind", "same"], "left") \
        .select("row", "at", "kind", "entity", "real", F.when(F.col("real"), made).otherwise(F.col("entity")).alias("made")) \
        .repartition(spread, "row")
    full_name = F.when((F.col("kind") == "name") & F.contains("entity", F.lit(" ")), F.struct("entity", "made"))
    lists = new.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "made"))).alias("new"),
                                   F.collect_set(full_name).alias("names"), F.count_if("real").alias("n_real"))

    def renamed(piece: Column) -> Column:
        return F.aggregate("names", piece, lambda text, name: F.regexp_replace(
            text, F.concat(F.lit(r"(?<!\p{L})"), name["entity"], F.lit(r"(?!\p{L})")), name["made"]))

    whole = F.array_join(F.transform("pieces", lambda p, i: F.concat(renamed(p), F.coalesce(F.get("new", i)["made"], F.lit("")))), "")
    return rows.where("n = 0").select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")) \
        .union(some.join(lists, "row").select("doc_id", whole.alias("text"), "n_real"))
