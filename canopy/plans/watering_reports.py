"""Reports on watering: late arrivals and overdue plants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.median import median_by
from canopy.operators.running import BLOCK_POSITIONS, maximum_before
from canopy.session import now_literal

#: Days between waterings for advice of one watering "each" such period.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30}


def late_arrivals(waterings: DataFrame, block_positions: int = BLOCK_POSITIONS) -> DataFrame:
    """Per day, how many watering events arrived after events created later than them.

    Events arrive in the order of ``id``; rows with an equal id are copies of one event. An event is
    late if one with a smaller id has a later ``created_at``; its delay is the time to the latest
    such one. Events without ``created_at`` are never late, make none late, and share the null day.

    Returns ``day``, ``events``, ``late_events`` and ``max_delay_seconds`` (whole seconds, null if
    none is late).
    """
    events = waterings.groupBy("id").agg(F.max("created_at").alias("created_at"))
    delay = F.expr("CAST(CAST(latest - created_at AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    late = maximum_before(events, "id", F.col("created_at"), "latest", block_positions) \
        .select(F.to_date("created_at").alias("day"), F.when(F.col("latest") > F.col("created_at"), delay).alias("delay"))
    return late.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.count("delay").alias("late_events"),
                                   F.floor(F.max("delay")).cast("bigint").alias("max_delay_seconds"))


def _period_days() -> Column:
    """The days of the period that a reminder's ``each`` names; null for any other."""
    return F.create_map(*[F.lit(x) for pair in PERIOD_DAYS.items() for x in pair])[F.lower("each")]


def advised_intervals(reminders: DataFrame) -> DataFrame:
    """Per plant, the shortest time between waterings that its advice gives: ``plant_id, interval_seconds``.

    Advice is ``watering_frequency`` waterings ``each`` Day, Week or Month (30 days), in any case.
    Any other period and a frequency that is null or below 1 count as no advice.
    """
    seconds = F.when(F.col("watering_frequency") >= 1, F.expr("(period * 86400L) div watering_frequency"))
    return reminders.withColumn("period", _period_days().cast("bigint")).where("plant_id IS NOT NULL") \
        .groupBy("plant_id").agg(F.min(seconds).alias("interval_seconds")).where("interval_seconds IS NOT NULL")


def overdue_waterings(user_plants: DataFrame, waterings: DataFrame, reminders: DataFrame, as_of=None) -> DataFrame:
    """Owned plants whose next watering, by the catalog's advice, was due before ``as_of``.

    A plant was last watered at the latest of its own ``last_watered_at`` and the watering events of
    the same user and plant. It is due the advised interval after that, or after it was added if it
    was never watered. Rows of ``user_plants`` with an equal id are copies; null links match nothing.

    The events are first brought down to the latest per user and plant, so an account that waters a
    large share of all plants joins as one row per plant.

    Returns ``my_plant_id``, ``user_id``, ``plant_id``, ``last_watered_at`` and ``due_at``.
    """
    owned = user_plants.select(F.col("id").alias("my_plant_id"), "user_id", "plant_id", "created_at", "last_watered_at") \
        .dropDuplicates(["my_plant_id"])
    latest = waterings.where("user_id IS NOT NULL AND plant_id IS NOT NULL AND created_at IS NOT NULL") \
        .groupBy("user_id", "plant_id").agg(F.max("created_at").alias("latest_event"))
    advised = owned.join(advised_intervals(reminders), "plant_id").join(latest, ["user_id", "plant_id"], "left")
    watered = advised.withColumn("last_watered_at", F.greatest("last_watered_at", "latest_event"))
    due = F.coalesce("last_watered_at", "created_at") + F.make_dt_interval(secs=F.col("interval_seconds").cast("decimal(18, 6)"))
    return watered.withColumn("due_at", due).where(F.col("due_at") < now_literal(as_of)) \
        .select("my_plant_id", "user_id", "plant_id", "last_watered_at", "due_at")


def watering_practice(waterings: DataFrame, plants: DataFrame, reminders: DataFrame) -> DataFrame:
    """How often owners water each catalog plant, beside what the catalog advises.

    A user's interval is the time from their first to their last watering of a plant, divided by the
    number of different times less one; users with one time don't count. Events come down to one
    row per user and plant before anything else.

    Returns ``plant_id``, ``users``, ``typical_days`` (the median interval) and ``advised_days`` (the
    shortest that the plant's advice gives, null if none does).
    """
    times = waterings.where("user_id IS NOT NULL AND created_at IS NOT NULL") \
        .join(plants.select(F.col("id").alias("plant_id")), "plant_id", "left_semi") \
        .select("plant_id", "user_id", "created_at").distinct() \
        .groupBy("plant_id", "user_id").agg(F.count(F.lit(1)).alias("times"), F.min("created_at").alias("first"),
                                            F.max("created_at").alias("last")).where("times > 1")
    seconds = F.expr("CAST(CAST(last - first AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    typical = median_by(times.withColumn("days", seconds / 86400 / (F.col("times") - 1)), "plant_id", "days", 1.0)
    advised = reminders.where("watering_frequency >= 1").groupBy("plant_id") \
        .agg(F.min(_period_days() / F.col("watering_frequency")).alias("advised_days"))
    return typical.join(advised, "plant_id", "left") \
        .select("plant_id", F.col("n").alias("users"), F.col("median").alias("typical_days"), "advised_days")
