"""Finding the closest name of a list for names that were typed with slips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortened(names: DataFrame, most: int) -> DataFrame:
    """``name`` with every ``short`` form that is left of it, in lower case, without up to ``most`` characters."""
    forms = F.array(F.lower("name"))
    for _ in range(most):
        fewer = F.transform(forms, lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(s), F.lit(1))), lambda i: F.concat(
            F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.char_length(s)))))
        forms = F.array_distinct(F.concat(forms, F.flatten(fewer)))
    return names.select("name", F.explode(forms).alias("short"))


def closest_names(typed: DataFrame, known: DataFrame, max_edits: int = 1) -> DataFrame:
    """For each distinct ``name`` in ``typed``, the closest ``name`` in ``known`` within ``max_edits``.

    Edits are characters to insert, delete or replace, ignoring case. Of several names at the smallest
    distance, an equal one is taken, else the first in code-point order.

    Two names within that distance have a form in common if up to as many characters are left out
    of each. Names meet on such forms, so unlike names are never compared.

    Returns ``name``, ``closest`` and ``edits`` for names that have one.
    """
    wanted = _shortened(typed.select("name").where("name != ''").distinct(), max_edits)
    listed = _shortened(known.select("name").where("name != ''").distinct(), max_edits).withColumnRenamed("name", "closest")
    edits = F.levenshtein(F.lower("name"), F.lower("closest")).cast("bigint")
    pairs = wanted.join(listed, "short").withColumn("edits", edits).where(F.col("edits") <= max_edits)
    best = F.min(F.struct("edits", (F.col("name") != F.col("closest")).alias("other"), "closest"))
    return pairs.groupBy("name").agg(best.alias("best")).select("name", "best.closest", "best.edits")
