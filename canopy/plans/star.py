"""The star schema: eleven dimensions and two facts built from staged tables.

Every builder is a pure ``DataFrame -> DataFrame`` function over staged tables (see
:mod:`canopy.plans.layers`). Lookups are null-safe left joins against pruned lookup
sides (an id and a name), so adaptive execution can broadcast them once it has measured
them and split the hot account's partition when it cannot. Plant names are normalised
on the plant catalog before the join, once per plant rather than once per event.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.text import normalize_name
from canopy.operators.cleanse import fill_fact_sentinel, truncate_floats
from canopy.operators.columns import drop_columns, project_columns, rename_columns
from canopy.operators.joins import (DEFAULT_PAIRS_PER_TASK, inner_product, left_lookup_join, materialize,
                                    outer_product, side_counts)
from canopy.plans.layers import staged_name
from canopy.runs import run_parallel
from canopy.schemas import OUTPUT_COLUMNS, WAREHOUSE_TABLES, source_schema
from canopy.sources.csv import row_counts
from canopy.sources.tables import LayerFolder

ACTIVITY_KEYS = ("user_name", "plant_name")


def _out(df: DataFrame, table: str) -> DataFrame:
    return project_columns(df, OUTPUT_COLUMNS[table])


def dim_admins(admins: DataFrame) -> DataFrame:
    """Admins with ``id`` and ``name`` renamed ``admin_id`` and ``admin_name``."""
    return _out(rename_columns(admins, {"id": "admin_id", "name": "admin_name"}), "dim_admins")


def dim_users(users: DataFrame, drop: Iterable[str] = ()) -> DataFrame:
    """Users with ``id`` and ``name`` renamed; ``drop`` lists columns to leave out (secrets)."""
    return drop_columns(_out(rename_columns(users, {"id": "user_id", "name": "user_name"}), "dim_users"), drop)


def user_names(dim_users_df: DataFrame) -> DataFrame:
    """The lookup side for user names: ``user_id, user_name``."""
    return dim_users_df.select("user_id", "user_name")


def plant_names(plants: DataFrame) -> DataFrame:
    """The lookup side for plant names: ``plant_id`` and the normalised ``plant_name``."""
    return plants.select(F.col("id").alias("plant_id"), normalize_name("name").alias("plant_name"))


def dim_my_plants(user_plants: DataFrame, dim_users_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Owned plants with the owner's display name and the normalised plant name."""
    named = left_lookup_join(user_plants, user_names(dim_users_df), "user_id")
    named = left_lookup_join(named, plant_names(plants), "plant_id")
    return _out(named.withColumnRenamed("id", "my_plant_id"), "dim_my_plants")


def dim_planting_histories(histories: DataFrame, dim_users_df: DataFrame) -> DataFrame:
    """Planting events with the user's name and their own typed plant name normalised."""
    named = left_lookup_join(histories, user_names(dim_users_df), "user_id")
    named = named.withColumn("plant_name", normalize_name("plant_name"))
    return _out(named.withColumnRenamed("id", "planting_history_id"), "dim_planting_histories")


def dim_watering_histories(waterings: DataFrame, dim_users_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Watering events with the user's name and the watered plant's normalised name."""
    named = left_lookup_join(waterings, user_names(dim_users_df), "user_id")
    named = left_lookup_join(named, plant_names(plants), "plant_id")
    return _out(named.withColumnRenamed("id", "watering_history_id"), "dim_watering_histories")


def dim_customize_watering_reminders(reminders: DataFrame) -> DataFrame:
    """User-made reminders with the id renamed; times of day stay text."""
    return _out(reminders.withColumnRenamed("id", "customize_watering_reminder_id"),
                "dim_customize_watering_reminders")


def dim_plants(plants: DataFrame, categories: DataFrame) -> DataFrame:
    """Plants with the normalised name and the category's name looked up."""
    lookup = categories.select(F.col("id").alias("plant_category_id"), F.col("name").alias("plant_category"))
    named = left_lookup_join(plants, lookup, "plant_category_id")
    named = named.withColumns({"plant_id": F.col("id"), "plant_name": normalize_name("name")})
    return _out(named, "dim_plants")


def dim_watering_reminders(plant_reminders: DataFrame) -> DataFrame:
    """Watering advice with the id renamed and the plant link dropped."""
    return _out(plant_reminders.withColumnRenamed("id", "watering_reminders_id"), "dim_watering_reminders")


def dim_plant_faqs(faqs: DataFrame) -> DataFrame:
    """Questions and answers with the id renamed and the plant link dropped."""
    return _out(faqs.withColumnRenamed("id", "plant_faqs_id"), "dim_plant_faqs")


def plant_instructions_with_sections(instructions: DataFrame, sections: DataFrame) -> DataFrame:
    """Care steps with their section name, still carrying ``plant_id``."""
    lookup = sections.select(F.col("id").alias("instruction_category_id"),
                             F.col("name").alias("name_instruction_categories"))
    named = left_lookup_join(instructions, lookup, "instruction_category_id")
    return named.withColumnRenamed("id", "plant_instruction_id")


def dim_plant_instructions(instructions: DataFrame, sections: DataFrame) -> DataFrame:
    """Care steps with their section name; both links dropped."""
    return _out(plant_instructions_with_sections(instructions, sections), "dim_plant_instructions")


def dim_plant_characteristics(characteristics: DataFrame) -> DataFrame:
    """Sizes and leaf colour with the id renamed; measures whole numbers, units left mixed."""
    whole = truncate_floats(characteristics)
    return _out(whole.withColumnRenamed("id", "plant_characteristic_id"), "dim_plant_characteristics")


def _activity_sides(my_plants: DataFrame, plantings: DataFrame, waterings: DataFrame) -> list[DataFrame]:
    keys = list(ACTIVITY_KEYS)
    return [
        my_plants.select(*keys, "my_plant_id"),
        plantings.select(*keys, "planting_history_id"),
        waterings.select(*keys, "watering_history_id"),
    ]


def activity_fanout_by_key(my_plants: DataFrame, plantings: DataFrame, waterings: DataFrame) -> DataFrame:
    """Per (user name, plant name): owned, planted and watered rows and the fact rows they yield."""
    counts = side_counts(_activity_sides(my_plants, plantings, waterings), ACTIVITY_KEYS,
                         ["owned", "planted", "watered"])
    fact_rows = (F.greatest("owned", F.lit(1)) * F.greatest("planted", F.lit(1))
                 * F.greatest("watered", F.lit(1)))
    return counts.select(*ACTIVITY_KEYS, "owned", "planted", "watered", fact_rows.cast("bigint").alias("fact_rows"))


def fact_user_activities(my_plants: DataFrame, plantings: DataFrame, waterings: DataFrame,
                         pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Owned, planted and watered ids matched by user name and plant name.

    For each key every combination of one row from each side that has rows, missing
    sides null; then the table-wide distinct counts of each id; only then nulls become
    -1. An outer match loses no id, so each count is taken from its own input rather
    than from the (much larger) product.
    """
    sides = _activity_sides(my_plants, plantings, waterings)
    counts = materialize(side_counts(sides, ACTIVITY_KEYS, ["owned", "planted", "watered"]))
    product = outer_product(sides, ACTIVITY_KEYS, counts, ["owned", "planted", "watered"], pairs_per_task)
    ids = product.select("my_plant_id", "planting_history_id", "watering_history_id")
    with_counts = ids.withColumns({
        "watering_count": sides[2].select(F.count_distinct("watering_history_id")).scalar(),
        "planting_count": sides[1].select(F.count_distinct("planting_history_id")).scalar(),
        "user_plant_count": sides[0].select(F.count_distinct("my_plant_id")).scalar(),
    })
    return _out(fill_fact_sentinel(with_counts), "fact_user_activities")


def owned_vs_planted(my_plants: DataFrame, plantings: DataFrame,
                     pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Full outer match of owned plants and planting events on user name and plant name."""
    sides = [my_plants.select(*ACTIVITY_KEYS, "my_plant_id"),
             plantings.select(*ACTIVITY_KEYS, "planting_history_id")]
    return outer_product(sides, ACTIVITY_KEYS, pairs_per_task=pairs_per_task)


def _plant_children(dim_plants_df: DataFrame, reminders: DataFrame, faqs: DataFrame,
                    instructions: DataFrame, characteristics: DataFrame) -> list[DataFrame]:
    catalog = dim_plants_df.select(F.col("plant_id").alias("__catalog_id"))
    children = [
        reminders.select("plant_id", F.col("id").alias("watering_reminders_id")),
        faqs.select("plant_id", F.col("id").alias("plant_faqs_id")),
        instructions.select("plant_id", "plant_instruction_id"),
        characteristics.select("plant_id", F.col("id").alias("plant_characteristic_id")),
    ]
    return [c.join(catalog, F.col("plant_id").eqNullSafe(F.col("__catalog_id")), "left_semi") for c in children]


PLANT_CHILD_COUNTS = ["reminders", "faqs", "instructions", "characteristics"]


def fact_plants_data(dim_plants_df: DataFrame, reminders: DataFrame, faqs: DataFrame,
                     instructions_with_plant: DataFrame, characteristics: DataFrame,
                     pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Per catalog plant, every reminder x FAQ x care step x characteristic combination.

    Children of no catalog plant and plants lacking any child give no rows. ``total_plants``
    is the number of plants with all four, counted from the per-plant counts.
    """
    children = _plant_children(dim_plants_df, reminders, faqs, instructions_with_plant, characteristics)
    counts = materialize(side_counts(children, ["plant_id"], PLANT_CHILD_COUNTS))
    product = inner_product(children, ["plant_id"], counts, PLANT_CHILD_COUNTS, pairs_per_task)
    complete = counts.where(" AND ".join(f"{n} > 0" for n in PLANT_CHILD_COUNTS))
    total = complete.select(F.count(F.lit(1))).scalar()
    return _out(product.withColumn("total_plants", total), "fact_plants_data")


def plant_fanout_by_plant(plants: DataFrame, reminders: DataFrame, faqs: DataFrame,
                          instructions: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Per staged plant id: its child row counts and the plant-fact rows they yield."""
    children = [reminders, faqs, instructions, characteristics]
    counts = side_counts([c.select("plant_id") for c in children], ["plant_id"], PLANT_CHILD_COUNTS)
    ids = plants.select(F.col("id").alias("plant_id")).distinct()
    c = counts.withColumnRenamed("plant_id", "__child_plant_id")
    joined = ids.join(c, F.col("plant_id").eqNullSafe(F.col("__child_plant_id")), "left")
    cols = {n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in PLANT_CHILD_COUNTS}
    fact_rows = cols["reminders"] * cols["faqs"] * cols["instructions"] * cols["characteristics"]
    return joined.select("plant_id", *[v.alias(k) for k, v in cols.items()], fact_rows.alias("fact_rows"))


def inner_fanout_join(reminders: DataFrame, faqs: DataFrame,
                      pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Every (reminder, FAQ) pair of the same plant, null plant ids matching each other."""
    sides = [reminders.select("plant_id", F.col("id").alias("watering_reminders_id")),
             faqs.select("plant_id", F.col("id").alias("plant_faqs_id"))]
    return inner_product(sides, ["plant_id"], pairs_per_task=pairs_per_task)


#: Source tables of the activity fact and of the plant fact.
ACTIVITY_TABLES = ("users", "plants", "user_plants", "user_plant_histories", "watering_histories")
PLANT_TABLES = ("plants", "plant_categories", "plant_reminders", "plant_faqs", "plant_instructions",
                "plant_instruction_categories", "plant_characteristics")

#: Source tables that a snapshot may lack; their outputs are then empty.
OPTIONAL_TABLES = ("admins",)


def _staged_table(spark: SparkSession, staged: LayerFolder, present: set[str], name: str) -> DataFrame:
    if staged_name(name) in present:
        return staged.read(staged_name(name))
    if name in OPTIONAL_TABLES:
        return spark.createDataFrame([], source_schema(name))
    raise ValueError(f"the staged table {staged_name(name)} is missing; no warehouse table was written from it")


#: Final tables that hold rows of single accounts.
ACCOUNT_OUTPUTS = ("dim_users", "dim_my_plants", "dim_planting_histories", "dim_watering_histories",
                   "dim_customize_watering_reminders", "fact_user_activities")


def build_star_schema(spark: SparkSession, staged_folder: str, final_folder: str,
                      pairs_per_task: int = DEFAULT_PAIRS_PER_TASK, parallelism: int = 8,
                      staged_names: Iterable[str] | None = None,
                      outputs: Iterable[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Write the 13 warehouse tables from the staged layer; report ``table_name, rows``.

    Tables are written side by side; each fact starts once its own dimensions are
    written and reads them back instead of recomputing them. An optional table that is
    missing gives an empty output with the declared columns; any other missing table is an
    error raised before anything is written. ``staged_names`` lists the staged tables to use
    (by default all that the folder holds). ``outputs`` limits what is written and reported;
    a fact needs its dimensions in the final folder, written now or earlier.
    """
    staged = LayerFolder(spark, staged_folder)
    final = LayerFolder(spark, final_folder)
    present = set(staged.names() if staged_names is None else staged_names)
    wanted = set(outputs)

    def s(name: str) -> DataFrame:
        return _staged_table(spark, staged, present, name)

    for name in (*ACTIVITY_TABLES, *PLANT_TABLES, "customize_watering_reminders"):
        s(name)
    users = dim_users(s("users"))

    def write_all(builds: dict) -> None:
        run_parallel([(lambda n=n, b=b: final.write(n, b())) for n, b in builds.items() if n in wanted], parallelism)

    def activity_branch() -> None:
        write_all({
            "dim_my_plants": lambda: dim_my_plants(s("user_plants"), users, s("plants")),
            "dim_planting_histories": lambda: dim_planting_histories(s("user_plant_histories"), users),
            "dim_watering_histories": lambda: dim_watering_histories(s("watering_histories"), users, s("plants")),
        })
        write_all({"fact_user_activities": lambda: fact_user_activities(
            final.read("dim_my_plants"), final.read("dim_planting_histories"),
            final.read("dim_watering_histories"), pairs_per_task)})

    def plant_branch() -> None:
        write_all({"dim_plants": lambda: dim_plants(s("plants"), s("plant_categories"))})
        write_all({"fact_plants_data": lambda: fact_plants_data(
            final.read("dim_plants"), s("plant_reminders"), s("plant_faqs"),
            plant_instructions_with_sections(s("plant_instructions"), s("plant_instruction_categories")),
            s("plant_characteristics"), pairs_per_task)})

    others = {
        "dim_admins": lambda: dim_admins(s("admins")),
        "dim_users": lambda: users,
        "dim_customize_watering_reminders": lambda: dim_customize_watering_reminders(
            s("customize_watering_reminders")),
        "dim_watering_reminders": lambda: dim_watering_reminders(s("plant_reminders")),
        "dim_plant_faqs": lambda: dim_plant_faqs(s("plant_faqs")),
        "dim_plant_instructions": lambda: dim_plant_instructions(s("plant_instructions"),
                                                                 s("plant_instruction_categories")),
        "dim_plant_characteristics": lambda: dim_plant_characteristics(s("plant_characteristics")),
    }
    # Each fact waits only for its own dimensions, which it reads back once written.
    run_parallel([activity_branch, plant_branch, *[(lambda n=n, b=b: write_all({n: b})) for n, b in others.items()]],
                 parallelism)
    return row_counts({n: final.read(n) for n in WAREHOUSE_TABLES if n in wanted})


__all__ = [
    "activity_fanout_by_key",
    "build_star_schema",
    "dim_admins",
    "dim_customize_watering_reminders",
    "dim_my_plants",
    "dim_plant_characteristics",
    "dim_plant_faqs",
    "dim_plant_instructions",
    "dim_planting_histories",
    "dim_plants",
    "dim_users",
    "dim_watering_histories",
    "dim_watering_reminders",
    "fact_plants_data",
    "fact_user_activities",
    "inner_fanout_join",
    "owned_vs_planted",
    "plant_fanout_by_plant",
    "plant_instructions_with_sections",
]
