"""Null-safe equi-joins: lookups, outer matches and skew-aware fan-out products.

Every join here matches a null key to a null key (``<=>``), as the warehouse has always
done. Spark still plans ``<=>`` as an equi-join, so these stay hash or sort-merge joins.

The fan-out joins produce every combination of rows per key, which is what the two facts
are. One key can hold a large share of a table (a test account waters a tenth of all
plants; a null name collects every orphan), so a plain join would give one task the
whole product of that key. :func:`product_join` first counts rows per key on both sides
(an aggregation combined map-side), gives each key whose product is large a grid of
``p x q`` tasks, splits that key's left rows into ``p`` buckets and right rows into
``q`` buckets by a hash of the row, and copies each row once per bucket of the other
side. Each task then builds ``1/(p*q)`` of the key's product. Buckets come from a hash
of the row, not from a random number, so a retried task rebuilds exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from canopy.operators.cleanse import qcol

#: Output rows one task should build for one key before the key is split further.
DEFAULT_PAIRS_PER_TASK = 2_000_000


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def null_safe_condition(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    """``l.k1 <=> r.k1 AND ...`` over paired key lists.

    Columns are referred to by name, so callers give the two sides distinct names; that
    also keeps joins of frames derived from the same table unambiguous.
    """
    return reduce(lambda a, b: a & b,
                  [qcol(lk).eqNullSafe(qcol(rk)) for lk, rk in zip(left_keys, right_keys)])


def left_lookup_join(left: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                     lookup_on: str | Sequence[str] | None = None, suffix: str = "_lookup") -> DataFrame:
    """Enrich ``left`` from ``lookup``, keeping unmatched left rows.

    Output: the left columns, then the lookup columns except its key. A lookup column
    whose name the left side already has gets ``suffix``. One row per left row and
    matching lookup row; a left row without a match gets nulls. Null keys match.
    Whether the lookup is broadcast is left to the planner and adaptive execution, which
    measure its size; the lookup's unused columns are pruned before that measurement.
    """
    left_keys = _as_list(on)
    right_keys = _as_list(lookup_on) if lookup_on is not None else left_keys
    taken = set(left.columns)
    renamed: list[tuple[str, str]] = []
    for c in lookup.columns:
        if c in right_keys:
            continue
        renamed.append((c, c + suffix if c in taken else c))
    key_alias = [f"__lookup_key{i}" for i in range(len(right_keys))]
    right = lookup.select(
        *[qcol(k).alias(a) for k, a in zip(right_keys, key_alias)],
        *[qcol(c).alias(n) for c, n in renamed],
    )
    joined = left.join(right, null_safe_condition(left_keys, key_alias), "left")
    return joined.select(*[qcol(c) for c in left.columns], *[qcol(n) for _, n in renamed])


def full_outer_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str],
                    suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Many-to-many full outer join on shared key names, null keys matching.

    Keys are coalesced into one column each; other names present on both sides get the
    suffixes. For wide, skewed inputs prefer :func:`outer_product`, which splits hot keys.
    """
    keys = _as_list(keys)
    both = (set(left.columns) & set(right.columns)) - set(keys)
    lcols = [(c, c + suffixes[0] if c in both else c) for c in left.columns if c not in keys]
    rcols = [(c, c + suffixes[1] if c in both else c) for c in right.columns if c not in keys]
    r_alias = [f"__right_key{i}" for i in range(len(keys))]
    r = right.select(*[qcol(k).alias(a) for k, a in zip(keys, r_alias)], *[qcol(c).alias(n) for c, n in rcols])
    l_alias = [f"__left_key{i}" for i in range(len(keys))]
    lsel = left.select(*[qcol(k).alias(a) for k, a in zip(keys, l_alias)], *[qcol(c).alias(n) for c, n in lcols])
    joined = lsel.join(r, null_safe_condition(l_alias, r_alias), "full")
    return joined.select(
        *[F.coalesce(qcol(a), qcol(b)).alias(k) for k, a, b in zip(keys, l_alias, r_alias)],
        *[qcol(n) for _, n in lcols],
        *[qcol(n) for _, n in rcols],
    )


def key_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key, a null key being a key of its own."""
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def _grid(left_n: Column, right_n: Column, pairs_per_task: int) -> tuple[Column, Column]:
    """Splits ``p`` of the left rows and ``q`` of the right rows of one key.

    ``p * q`` covers the key's product at ``pairs_per_task`` each, and the split follows
    the sides' sizes so that the copies made (``left_n * q + right_n * p``) stay small.
    """
    ln, rn = left_n.cast("double"), right_n.cast("double")
    tasks = F.greatest(F.ceil(ln * rn / F.lit(float(pairs_per_task))), F.lit(1)).cast("double")
    q = F.least(F.greatest(F.round(F.sqrt(tasks * rn / ln)), F.lit(1.0)), rn, tasks).cast("bigint")
    p = F.least(F.greatest(F.ceil(tasks / q), F.lit(1)), ln).cast("bigint")
    return p, q


def _output_stats(left_n: Column, right_n: Column, pairs_per_task: int) -> tuple[Column, Column]:
    """Over the rows per key: grid cells of the keys that are split, and pairs of all keys."""
    p, q = _grid(left_n, right_n, pairs_per_task)
    return F.sum(F.when(p * q > 1, p * q)), F.sum(left_n.cast("double") * right_n.cast("double"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and read it from there.

    Used for per-key counts that several later steps read: they are computed once, the
    later plans stay short, and a lost executor does not recompute them.
    """
    return df.checkpoint(eager=True)


def product_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str],
                 counts: DataFrame | None = None, left_rows: str = "__left_rows",
                 right_rows: str = "__right_rows",
                 pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
                 stats: tuple[int, float] | None = None) -> DataFrame:
    """Null-safe inner join emitting every (left, right) pair per key, hot keys split.

    ``left`` and ``right`` share the key names and no other names. ``counts`` may give
    the rows per key of each side (columns ``keys``, ``left_rows``, ``right_rows``),
    ideally materialized, when the caller already has them; otherwise they are
    aggregated and materialized here. Output: the keys, the left columns, then the right
    columns.

    Tasks are sized by what they put out: all pairs are summed first (a small action on the
    counts, or ``stats`` = (grid cells of hot keys, pairs of all keys) when the caller has
    them), and the join gets a partition for every ``pairs_per_task`` at least. A result that
    fits one task is a plain join. The hot keys' split plan is joined as its measured size
    allows: adaptive execution broadcasts it or splits the skewed side.
    """
    keys = _as_list(keys)
    if counts is None:
        lc = key_counts(left, keys, left_rows)
        rc = key_counts(right, keys, right_rows).select(
            *[qcol(k).alias(f"__rc_key{i}") for i, k in enumerate(keys)], right_rows)
        counts = materialize(
            lc.join(rc, null_safe_condition(keys, [f"__rc_key{i}" for i in range(len(keys))]), "inner")
            .select(*[qcol(k) for k in keys], left_rows, right_rows))
    p, q = _grid(F.col(left_rows), F.col(right_rows), pairs_per_task)
    g_keys = [f"__grid_key{i}" for i in range(len(keys))]
    grid = (counts.select(*[qcol(k).alias(g) for k, g in zip(keys, g_keys)], p.alias("__p"), q.alias("__q"))
            .where(F.col("__p") * F.col("__q") > 1))
    if stats is None:
        stats = tuple(x or 0 for x in counts.agg(*_output_stats(F.col(left_rows), F.col(right_rows), pairs_per_task)).first())
    cells, pairs = stats

    left_cols = [c for c in left.columns if c not in keys]
    right_cols = [c for c in right.columns if c not in keys]
    r_keys = [f"__right_key{i}" for i in range(len(keys))]

    if pairs <= pairs_per_task:
        r = right.select(*[qcol(k).alias(a) for k, a in zip(keys, r_keys)], *[qcol(c) for c in right_cols])
        joined = left.join(r, null_safe_condition(keys, r_keys), "inner")
        return joined.select(*[qcol(c) for c in [*keys, *left_cols, *right_cols]])

    key_types = {f.name: f.dataType for f in left.schema.fields}
    one = F.lit(1).cast("bigint")

    def tag(side: DataFrame, own: str, other: str, prefix: str) -> DataFrame:
        if cells:
            with_grid = side.join(grid, null_safe_condition(keys, g_keys), "left").select(
                *[qcol(c) for c in side.columns],
                F.coalesce(F.col("__p"), one).alias("__p"),
                F.coalesce(F.col("__q"), one).alias("__q"),
            )
        else:
            with_grid = side.withColumns({"__p": one, "__q": one})
        own_n, other_n = ("__p", "__q") if own == "__i" else ("__q", "__p")
        row_hash = F.xxhash64(*[qcol(c) for c in side.columns])
        # Null-safe keys as plain columns (value with nulls replaced, plus a null flag), so
        # that the join can use the explicit partitioning below as it is.
        flat = [(_non_null(qcol(k), key_types[k]).alias(f"{prefix}k{i}"), qcol(k).isNull().alias(f"{prefix}n{i}"))
                for i, k in enumerate(keys)]
        return with_grid.select(
            *[qcol(c) for c in side.columns],
            *[c for pair in flat for c in pair],
            F.pmod(row_hash, F.col(own_n)).alias(f"{prefix}{own}"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_n) - 1)).alias(f"{prefix}{other}"),
        )

    def part_cols(prefix: str) -> list[str]:
        return [c for i in range(len(keys)) for c in (f"{prefix}k{i}", f"{prefix}n{i}")] + [f"{prefix}__i",
                                                                                          f"{prefix}__j"]

    # An explicit partition count: adaptive execution sizes partitions by input bytes and
    # would merge a hot key's cells back into one task when its rows are few but its
    # product is large; a shuffle with a given count is left as it is.
    parts = max(_shuffle_partitions(left), int(cells), int(pairs // pairs_per_task) + 1)
    lt = tag(left, "__i", "__j", "__l").repartition(parts, *part_cols("__l"))
    rt = tag(right, "__j", "__i", "__r")
    rt = rt.select(*[qcol(c) for c in right_cols], *part_cols("__r")).repartition(parts, *part_cols("__r"))
    cond = reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(part_cols("__l"), part_cols("__r"))])
    joined = lt.join(rt, cond, "inner")
    return joined.select(*[qcol(c) for c in [*keys, *left_cols, *right_cols]])


def _shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    spark = df.sparkSession
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else spark.sparkContext.defaultParallelism


def _non_null(c: Column, data_type) -> Column:
    """``c`` with nulls replaced by a fixed value of its type (the null flag tells them apart)."""
    if isinstance(data_type, StringType):
        return F.coalesce(c, F.lit(""))
    if isinstance(data_type, NumericType):
        return F.coalesce(c, F.lit(0).cast(data_type))
    return F.coalesce(c.cast("string"), F.lit(""))


def side_counts(sides: Sequence[DataFrame], keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Rows per key on each side, in one aggregation over the union of the sides' keys.

    One row per key present on any side; a side without the key counts 0.
    """
    tagged = reduce(DataFrame.unionByName, [
        s.select(*[qcol(k) for k in keys], F.lit(i).alias("__side")) for i, s in enumerate(sides)
    ])
    return tagged.groupBy(*[qcol(k) for k in keys]).agg(*[
        F.count(F.when(F.col("__side") == i, F.lit(1))).alias(n) for i, n in enumerate(names)
    ])


def outer_product(sides: Sequence[DataFrame], keys: str | Sequence[str], counts: DataFrame | None = None,
                  count_names: Sequence[str] | None = None,
                  pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Chained full outer join of several sides on shared keys, as a product per key.

    For a key with ``n_i`` rows on side ``i`` the result holds every combination of one
    row from each side that has rows, with the missing sides null:
    ``prod(max(n_i, 1))`` rows. This equals chaining null-safe full outer joins, but a
    side missing a key is first given one null row for it, which turns the chain into
    inner products that :func:`product_join` can split when a key is hot.
    ``counts``, if given, is read several times and should be materialized.
    Output: the keys, then each side's other columns in side order.
    """
    keys = _as_list(keys)
    names = list(count_names or [f"__n{i}" for i in range(len(sides))])
    counts = counts if counts is not None else materialize(side_counts(sides, keys, names))

    filled = []
    for side, n in zip(sides, names):
        payload = [f for f in side.schema.fields if f.name not in keys]
        absent = counts.where(F.col(n) == 0).select(
            *[qcol(k) for k in keys], *[F.lit(None).cast(f.dataType).alias(f.name) for f in payload])
        filled.append(side.select(*[qcol(k) for k in keys], *[qcol(f.name) for f in payload]).unionByName(absent))
    return _chain(filled, keys, counts, names, floor=1, pairs_per_task=pairs_per_task)


def inner_product(sides: Sequence[DataFrame], keys: str | Sequence[str], counts: DataFrame | None = None,
                  count_names: Sequence[str] | None = None,
                  pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Chained null-safe inner joins of several sides on shared keys, hot keys split.

    For a key present on every side with ``n_i`` rows each, ``prod(n_i)`` rows; a key
    missing from any side gives none. ``counts``, if given, is read several times and should
    be materialized. Output: the keys, then each side's other columns.
    """
    keys = _as_list(keys)
    names = list(count_names or [f"__n{i}" for i in range(len(sides))])
    counts = counts if counts is not None else materialize(side_counts(sides, keys, names))
    present = reduce(lambda a, b: a & b, [F.col(n) > 0 for n in names])
    return _chain(list(sides), keys, counts.where(present), names, floor=0, pairs_per_task=pairs_per_task)


def _chain(sides: list[DataFrame], keys: list[str], counts: DataFrame, names: Sequence[str], floor: int,
           pairs_per_task: int) -> DataFrame:
    steps = []
    for i in range(1, len(names)):
        left_n = reduce(lambda a, b: a * b, [F.greatest(F.col(s), F.lit(floor)) for s in names[:i]])
        steps.append((left_n, F.greatest(F.col(names[i]), F.lit(floor))))
    # The output of every step, summed in one pass over the per-key counts.
    row = counts.agg(*[c for left_n, right_n in steps for c in _output_stats(left_n, right_n, pairs_per_task)]).first()
    result = sides[0]
    for i, ((left_n, right_n), side) in enumerate(zip(steps, sides[1:])):
        step_counts = counts.select(*[qcol(k) for k in keys], left_n.alias("__left_rows"),
                                    right_n.alias("__right_rows"))
        result = product_join(result, side, keys, step_counts, pairs_per_task=pairs_per_task,
                              stats=(row[2 * i] or 0, row[2 * i + 1] or 0))
    return result
