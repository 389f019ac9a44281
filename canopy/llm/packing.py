"""Best-fit packing of tokenized documents into sequences of equal length.

Documents longer than a sequence are cut from their end, so only the first piece can be
shorter. Full pieces are sequences by themselves; the others are placed online by best fit
among a fixed number of open sequences, the longest of every few thousand first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.cached_encoding import worker_encoder
from canopy.session import fresh_dir

#: Sequences that are open at a time in one task.
OPEN_SEQUENCES = 1024

#: Pieces that one task places; each task leaves a few sequences part empty.
PIECES_PER_TASK = 250_000

#: Pieces that a task looks at together, the longest placed first.
LOOKAHEAD = 4_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit). A null or empty text is one piece with ``end_id``.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            keys = batch["doc_id"].to_pylist()
            for row, ids, offsets in encoder.encode(batch["text"]):
                out, edges = [], offsets.tolist()
                for key, a, b in zip(keys[row:], edges, edges[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    at, k, end = 0, 0, len(own) % capacity or capacity
                    while at < len(own):
                        out.append((key, k, at, end - at, own[at:end].tobytes()))
                        at, k, end = end, k + 1, end + capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(sizes: Iterable[int], capacity: int, open_bins: int = OPEN_SEQUENCES) -> tuple[list[int], list[int]]:
    """Bin and offset of each size, in the order given, with at most ``open_bins`` open at a time.

    Bit ``f`` of a bitset says that an open bin has ``f`` free places, so the tightest bin that
    fits is the lowest bit from the size upward. When a bin must close, it is the fullest.
    """
    free, by_free = 0, [[] for _ in range(capacity + 1)]
    bins, offsets, opened, count = [], [], 0, 0
    for size in sizes:
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = by_free[room].pop()
            if not by_free[room]:
                free ^= 1 << room
        else:
            if opened == open_bins:
                fullest = (free & -free).bit_length() - 1
                by_free[fullest].pop()
                if not by_free[fullest]:
                    free ^= 1 << fullest
                opened -= 1
            chosen, room = count, capacity
            count, opened = count + 1, opened + 1
        bins.append(chosen)
        offsets.append(capacity - room)
        left = room - size
        if left:
            by_free[left].append(chosen)
            free |= 1 << left
        else:
            opened -= 1
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", content: Column | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``, the piece's place
    in its sequence. ``content`` is what to carry of a piece's ``ids``: the ids unless given, or
    an expression over them. The pieces are written once below the checkpoint folder, so texts
    are encoded once; placing them moves only their lengths.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "packing")
    token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col) \
        .select("doc_id", "piece", "start", "length", (F.col("ids") if content is None else content).alias("content"),
                F.monotonically_increasing_id().alias("key")).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    short = pieces.where(F.col("length") < capacity).select("key", "length")
    tasks = short.count() // PIECES_PER_TASK + 1

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order", kind="stable", ignore_index=True)
        rows = rows.assign(turn=rows.index // LOOKAHEAD, shorter=-rows["length"]).sort_values(["turn", "shorter"], kind="stable")
        bins, offsets = best_fit(rows["length"].tolist(), capacity)
        return pd.DataFrame({"key": rows["key"].to_numpy(), "sequence_id": np.array(bins, np.int64) * tasks + group[0],
                             "offset": np.array(offsets, np.int64)})

    placed = short.withColumn("order", F.xxhash64("key")).withColumn("task", F.pmod("order", F.lit(tasks))) \
        .groupBy("task").applyInPandas(place, "key long, sequence_id long, offset long")
    return pieces.join(placed, "key", "left").select(
        "doc_id", "piece", "start", "length", "content",
        F.coalesce("sequence_id", -1 - F.col("key")).alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset"))
