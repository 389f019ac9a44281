"""Running maxima over a whole table in order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.cleanse import qcol

#: Consecutive positions that one window handles.
BLOCK_POSITIONS = 1_000_000


def maximum_before(df: DataFrame, position: str, value: Column, name: str,
                   block_positions: int = BLOCK_POSITIONS) -> DataFrame:
    """Add the column ``name``: the largest ``value`` of all rows with a smaller ``position``.

    ``position`` is a whole-number column without repeats or nulls. Null values don't count; a row
    with none before it gets null.

    Positions are cut into blocks of ``block_positions``. A window runs within each block, and each
    block's maximum is handed to the blocks after it. If there are still many blocks, the same is
    done to them, and so on. As positions don't repeat, no window holds more than twice
    ``block_positions`` rows, however they lie.
    """
    if block_positions < 2:
        raise ValueError("a block needs at least two positions")
    low, high = df.agg(F.min(qcol(position)), F.max(qcol(position))).first()
    return _before(df.withColumn("__value", value), position, name, low or 0, high or 0, block_positions).drop("__value")


def _block(position: int, width: int) -> int:
    """A position's block, cut toward zero as SQL's ``div`` does."""
    return position // width if position >= 0 else -(-position // width)


def _before(rows: DataFrame, position: str, name: str, low: int, high: int, width: int) -> DataFrame:
    first, last = _block(low, width), _block(high, width)
    blocks = rows.withColumn("__block", F.expr(f"`{position}` div {width}L"))
    within = Window.partitionBy("__block").orderBy(qcol(position)).rowsBetween(Window.unboundedPreceding, -1)
    inner = blocks.withColumn(name, F.max("__value").over(within))
    if first == last:
        return inner.drop("__block")
    maxima = blocks.groupBy(F.col("__block").alias("__of")).agg(F.max("__value").alias("__value"))
    earlier = _before(maxima, "__of", "__carried", first, last, width) \
        .select(F.col("__of").alias("__block"), F.col("__carried").alias("__earlier"))
    return inner.join(earlier, "__block", "left") \
        .withColumn(name, F.greatest(name, "__earlier")).drop("__block", "__earlier")
