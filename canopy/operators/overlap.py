"""Items that belong to the same owners, ranked by how much their sets of owners overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.joins import DEFAULT_PAIRS_PER_TASK, key_counts, materialize, product_join

#: Parts into which the companions of one item are dealt.
COMPANION_SLICES = 8


def items_with_common_owners(owned: DataFrame, owner: str, item: str,
                             pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Every two different items with a common owner, both ways round, and how much their owners overlap.

    See :func:`closest_companions` for what counts. Returns ``item``, ``companion``, ``shared_owners`` and
    ``similarity``.

    An owner who has very many items pairs them in several tasks. Where there can be more than
    ``pairs_per_task`` different pairs, they are dealt out by item and slice of the companions, into as
    many tasks as their number asks for, so no task has to hold more of them when the input grows.
    Fewer pairs are counted where they arise, and only the counts are exchanged.
    """
    known = owned.select(F.col(owner).alias("owner"), F.col(item).alias("item")) \
        .where("owner IS NOT NULL AND item IS NOT NULL").distinct().checkpoint()
    owners = known.groupBy("item").agg(F.count(F.lit(1)).alias("owners"))
    links = known.join(owners, "item").select("owner", "item", "owners").checkpoint()
    companions = links.select("owner", F.col("item").alias("companion"), F.col("owners").alias("companion_owners"))
    counts = materialize(key_counts(links, ["owner"], "__left_rows").withColumn("__right_rows", F.col("__left_rows")))
    pairs = product_join(links, companions, "owner", counts, pairs_per_task=pairs_per_task).where("item <> companion") \
        .select("item", F.pmod(F.hash("companion"), F.lit(COMPANION_SLICES)).alias("slice"), "companion",
                (F.col("owners") + F.col("companion_owners")).alias("both_owners"))
    paired = counts.agg(F.sum(F.col("__left_rows").cast("double") * F.col("__right_rows"))).first()[0] or 0
    if min(paired, owners.count() ** 2) > pairs_per_task:
        # Counting a pair takes several times the memory of passing it on.
        pairs = pairs.repartition(4 * (int(paired // pairs_per_task) + 1), "item", "slice")
    similarity = F.col("shared_owners") / (F.col("both_owners") - F.col("shared_owners"))
    return pairs.groupBy("item", "slice", "companion", "both_owners").agg(F.count(F.lit(1)).alias("shared_owners")) \
        .select("item", "companion", "shared_owners", similarity.alias("similarity"))


def closest_companions(owned: DataFrame, owner: str, item: str, most: int = 10,
                       pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """For each item, the ``most`` others with the most similar set of owners.

    ``owned`` links owners to items; a repeated link counts once, one with a null not at all. Every
    owner counts, however many items they have. Similarity is the number of common owners divided by
    that of owners of at least one of the two. Ties go to the smaller companion. An item that shares
    no owner with another gives no row.

    Returns ``item``, ``rank`` (from 1), ``companion``, ``shared_owners`` and ``similarity``.
    """
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "companion")
    return items_with_common_owners(owned, owner, item, pairs_per_task) \
        .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most) \
        .select("item", "rank", "companion", "shared_owners", "similarity")
