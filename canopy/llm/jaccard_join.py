"""Exact join of similar documents by the Jaccard similarity of their word n-grams.

Two sets that are similar enough share one of their first elements in any fixed order, so only
these are spread over the cluster, rarest first. The join then works on groups:

1. Each document is compared with two others per shared element; documents found similar form
   a group.
2. A token-group matrix says which groups hold which elements. A document is compared with
   another group only where they share one, and the group is opened only if its token union
   overlaps the document enough. One link joins two groups, so members that are linked already
   are never compared with each other.

Before any two sets are compared, sketches of a bit per element bound their difference from below,
which rules out nearly all pairs that only share a passage. Documents with equal sets are one node
throughout. Sets are read again from the texts where they are needed and never spread as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.llm.components import connected_components
from canopy.llm.hashed_text import SPACE, mix, span_hashes, text_slices, word_spans
from canopy.session import fresh_dir

#: Counters of the element frequencies (4 bytes each); they only decide the order of elements.
_COUNTER_BITS = 21

#: Least bits of a set's sketch, which has as many as the set has elements, rounded up to a power of 2.
_SKETCH_BITS = 256

#: Bits that tell which nodes' sets are wanted; a set that passes by chance is dropped later.
_FILTER_BITS = 24

#: Documents of a group that one task compares at a time.
BLOCK_DOCUMENTS = 1_000


def _shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, row after row, and each row's offsets into them.

    A row with fewer words has one element, the whole sequence; a row without words has none.
    """
    starts, ends, bounds = word_spans(data, offsets, ~SPACE)
    words = span_hashes(data, starts, ends)
    counts = np.diff(bounds)
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        runs[:len(words) - k] += mix(words[k:] + np.uint64(k + 1))
    first = np.minimum(counts, np.maximum(counts - width + 1, 1))
    short = np.flatnonzero((counts > 0) & (counts < width))
    for row in short.tolist():
        own = words[bounds[row]:bounds[row + 1]]
        runs[bounds[row]] = mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)).sum() + np.uint64(len(own))
    keep = np.repeat(bounds[:-1] - np.cumsum(first) + first, first) + np.arange(first.sum())
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(first)])


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct elements of each text."""
    for _, _, data, offsets in text_slices(column):
        runs, edges = _shingles(data, offsets, width)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            own = np.sort(runs[a:b])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own


def _node(own: np.ndarray) -> int:
    return int((mix(own).sum() + np.uint64(len(own))).view(np.int64))


def _sketch(own: np.ndarray) -> np.ndarray:
    """Bits that each element flips one of; two sets differ in at least as many elements as bits."""
    bits = max(_SKETCH_BITS, 1 << (len(own) - 1).bit_length())
    flips = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).view(np.int64)


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches (of the structs ``a`` and ``b``) allow enough similarity."""
    sizes, sketches = ([F.col(f"{x}.{part}") for x in (a, b)] for part in ("size", "sketch"))
    words = F.least(*map(F.size, sketches))

    def folded(sketch: Column) -> Column:
        return F.when(F.size(sketch) == words, sketch).otherwise(
            F.zip_with(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words), lambda x, y: x.bitwiseXOR(y)))

    bits = F.zip_with(*map(folded, sketches), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    return F.when(100 * F.least(*sizes) >= percent * F.greatest(*sizes),
                  (100 + percent) * differ <= (100 - percent) * (sizes[0] + sizes[1])).otherwise(False)


def _needed(size: int, percent: int) -> int:
    """Elements that a set must share with any set similar to it."""
    return -(-percent * size // 100)


def _frequency_classes(texts: DataFrame, width: int) -> np.ndarray:
    """A class for each hash range of elements: 0 for usual ones, then by doubling frequency."""
    parts = 64

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"], 1 << 20):
                runs, _ = _shingles(data, offsets, width)
                found += np.bincount((runs >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64), minlength=len(found))
        blocks = [zlib.compress(b.astype("<u4"), 1) for b in np.split(found, parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(blocks)], ["part", "counts"])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), "<u4").astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"part": [key[0]], "counts": [total.astype("<i8").tobytes()]})

    rows = texts.select("text").mapInArrow(count, "part int, counts binary") \
        .groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    if not rows:
        return np.zeros(1 << _COUNTER_BITS, np.int8)
    counts = np.concatenate([np.frombuffer(r["counts"], "<i8") for r in sorted(rows, key=lambda r: r["part"])])
    usual = counts.mean() + 4 * counts.mean() ** 0.5 + 4
    return np.ceil(np.log2(np.maximum(counts / usual, 1))).astype(np.int8)


def _first_elements(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``size`` of its set, its ``node``, ``sketch``, and the set's first elements.

    Copies that one task meets again carry neither sketch nor elements.
    """
    classes = _frequency_classes(texts, width)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, sketches, elements = [], [], [], []
            for own in _sets(batch["text"], width):
                sizes.append(len(own))
                node = _node(own) if len(own) else None
                nodes.append(node)
                if node is None or node in seen:
                    elements.append(None)
                    sketches.append(None)
                    continue
                seen.add(node)
                sketches.append(_sketch(own))
                kind = classes[(own >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)]
                if kind.any():
                    own = own[np.argsort(kind, kind="stable")]
                elements.append(own[:len(own) - _needed(len(own), percent) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (sketches, elements))], ["doc_id", "size", "node", "sketch", "elements"])
            if len(seen) > 1 << 20:
                seen.clear()

    return texts.mapInArrow(first, "doc_id long, size long, node long, sketch array<long>, elements array<long>")


def _wanted_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and ``tokens`` (the whole set) of the given nodes, one row each."""
    slots = nodes.select(F.shiftrightunsigned("node", 64 - _FILTER_BITS).alias("slot")).distinct() \
        .groupBy(F.shiftright("slot", 12).alias("page")).agg(F.collect_list(F.col("slot").bitwiseAND(4095)).alias("slots")) \
        .toArrow()
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    for page, own in zip(slots["page"].to_pylist(), slots["slots"].to_pylist()):
        wanted[(page << 12) + np.array(own)] = True
    packed = np.packbits(wanted)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, tokens, held = [], [], 0
            for own in _sets(batch["text"], width):
                if not len(own) or (node := _node(own)) in seen:
                    continue
                slot = (node & (1 << 64) - 1) >> (64 - _FILTER_BITS)
                if packed[slot >> 3] >> (7 - (slot & 7)) & 1:
                    seen.add(node)
                    found.append(node)
                    tokens.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(tokens, pa.binary())], ["node", "tokens"])
            if len(seen) > 1 << 20:
                seen.clear()

    return texts.select("text").mapInArrow(pick, "node long, tokens binary") \
        .join(nodes.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = _overlap(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("of_b")), "b") \
        .join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("of_a")), "a") \
        .select("a", "b", "of_a", "of_b").mapInArrow(verify, "a long, b long")


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    """Common elements of two sorted sets."""
    place = np.searchsorted(y, x)
    return int((y[np.minimum(place, len(y) - 1)] == x).sum())


def _open_groups(queries: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """A link (``a``, ``b``) from each query document to each block of a group that has a similar one.

    Both sides have ``bucket`` and ``block``; ``queries`` also ``a`` and ``tokens``, ``members``
    also ``b`` and ``tokens``.
    """
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        links, groups = [], dict(iter(held.groupby("block"))) if len(held) and len(asked) else {}
        for block, own in asked.groupby("block") if groups else []:
            sets = [np.frombuffer(t, np.uint64) for t in groups[block]["tokens"]]
            nodes, sizes = groups[block]["b"].to_numpy(), np.array([len(s) for s in sets])
            every = np.concatenate(sets)
            starts, union = np.cumsum(sizes) - sizes, np.unique(every)
            for a, tokens in zip(own["a"], own["tokens"]):
                query = np.frombuffer(tokens, np.uint64)
                if _overlap(query, union) < _needed(len(query), percent):
                    continue
                place = np.minimum(np.searchsorted(query, every), len(query) - 1)
                both = np.add.reduceat((query[place] == every).astype(np.int64), starts)
                near = np.flatnonzero(100 * both >= percent * (len(query) + sizes - both))
                if len(near):
                    links.append((a, nodes[near[0]]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return queries.groupBy("bucket").cogroup(members.groupBy("bucket")).applyInPandas(search, "a long, b long")


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` in 100.

    Words are runs without blanks, tabs and line breaks, compared with A-Z lower-cased. A
    document's set holds its distinct runs of ``width`` words; one with fewer words is a single
    element, and one without words or text has none and is linked with nothing.

    Returns per document ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id that links lead to, its own included) and ``node`` (equal for equal sets).
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "jaccard-join")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = kept(_first_elements(texts, width, percent), "documents")
    by_token = Window.partitionBy("token")
    shared = kept(rows.where("elements IS NOT NULL").select(F.explode("elements").alias("token"), "node", "size")
                  .withColumns({"low": F.min("node").over(by_token), "high": F.max("node").over(by_token)})
                  .where("low != high"), "shared")

    # Similar documents form groups around the two outermost nodes of each element.
    about = kept(rows.where("elements IS NOT NULL").groupBy("node").agg(F.first(F.struct("size", "sketch")).alias("about")), "sketches")
    side = lambda name: about.select(F.col("node").alias(name), F.col("about").alias(f"about_{name}"))
    outer = shared.select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other") \
        .select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
    pairs = kept(outer.join(side("a"), "a").join(side("b"), "b").where(_may_be_similar("about_a", "about_b", percent))
                 .select("a", "b"), "pairs")
    sets = kept(_wanted_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")), width), "sets")
    links = kept(_similar(pairs, sets, percent), "links")
    groups = kept(connected_components(links), "groups")

    # The matrix of elements and groups, for elements that join groups and more than their outermost pair.
    matrix = shared.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    open_tokens = matrix.groupBy("token").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.max(
        (F.col("node") != F.col("low")) & (F.col("node") != F.col("high"))).alias("more")).where("x != y AND more")
    members = groups.select(F.col("component").alias("group"), "node")
    counts = members.groupBy("group").agg(F.count("*").alias("members"))
    matrix = kept(matrix.join(open_tokens.select("token"), "token", "left_semi").select("token", "node", "size", "group").distinct()
                  .join(counts, "group", "left").withColumn("members", F.coalesce("members", F.lit(1))), "matrix")
    columns = matrix.where("members > 1").groupBy("token", "group", "members") \
        .agg(F.min("size").alias("least"), F.max("size").alias("most"))
    met = matrix.withColumnsRenamed({"group": "home", "members": "own"}).join(columns, "token") \
        .where((F.struct("own", "home") < F.struct("members", "group"))
               & (100 * F.col("most") >= percent * F.col("size")) & (percent * F.col("least") <= 100 * F.col("size"))) \
        .select(F.col("node").alias("a"), "group", "members")
    # Documents without a group are compared by their sketches, which only they carry to the elements.
    alone = kept(matrix.where("members = 1").select("token", "node").join(side("node"), "node"), "alone")
    pairs = alone.alias("one").join(alone.alias("other"), F.col("one.token") == F.col("other.token")) \
        .where((F.col("one.node") < F.col("other.node")) & _may_be_similar("one.about_node", "other.about_node", percent)) \
        .select(F.col("one.node").alias("a"), F.col("other.node").alias("group"), F.lit(1).cast("long").alias("members"))
    asked = kept(met.union(pairs).distinct(), "groups-met")
    # Of the groups met, those with a member that the sketches don't rule out.
    alike = asked.join(side("a"), "a").join(members.join(side("node"), "node"), "group") \
        .where(_may_be_similar("about_a", "about_node", percent)).select("a", "group", "members").distinct()
    asked = kept(alike.union(asked.where("members = 1")), "asked")
    if asked.isEmpty():
        more = links
    else:
        searched = asked.select("group", "members").distinct()
        members = searched.join(members, "group").union(searched.where("members = 1").select("group", "members", "group"))
        sets = kept(_wanted_sets(texts, members.select("node").union(asked.select("a")), width), "more-sets")
        bucket = F.pmod("block", F.lit(sets.count() // BLOCK_DOCUMENTS + 1)).alias("bucket")
        parts = F.floor(F.col("members") / BLOCK_DOCUMENTS) + 1
        queries = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))) \
            .withColumn("block", F.xxhash64("group", "part")) \
            .join(sets.withColumnRenamed("node", "a"), "a").select(bucket, "block", "a", "tokens")
        held = members.withColumn("block", F.xxhash64("group", F.pmod(F.xxhash64("node"), parts))) \
            .join(spark.read.parquet(f"{folder}/more-sets"), "node").select(bucket, "block", F.col("node").alias("b"), "tokens")
        more = kept(_open_groups(queries, held, percent), "more")

    found = connected_components(links.union(more))
    placed = rows.select("doc_id", "size", "node").join(found, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "node")


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents with one of each group of similar ones, the one with the smallest id.

    Rows that repeat an id go or stay together; rows without an id stay.
    """
    found = join_similar(docs, width, percent, id_col, text_col)
    gone = found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where("NOT stays") \
        .select(F.col("doc_id").alias("gone_id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(id_col).cast("long").alias("own_id"))
    return rows.join(gone, F.col("own_id") == F.col("gone_id"), "left_anti").select("document.*")
