"""Tokenized documents as length-delimited binary records with a separate offset index.

A record holds one document: an unsigned 64-bit length, a masked CRC-32 of those 8 bytes, the
payload, a masked CRC-32 of the payload, and a line feed. The payload is one byte with the
width of an id (2 or 4; 128 is added when the document has no id), the document's id as a
signed 64-bit integer, and the token ids. All integers are little-endian.

Spark's own writer commits the files, so a lost executor leaves no half-written record. The
index lists where each record starts, for reads in any other order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.cached_encoding import worker_encoder

#: Text bytes that go to one file on average; a file is read back as a whole.
SHARD_BYTES = 24 << 20

_HEAD = struct.Struct("<QI")
_DOCUMENT = struct.Struct("<Bq")


def _masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without the closing line feed."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    payload = _DOCUMENT.pack(width + 128 * (doc_id is None), doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", _masked(length)) + payload + struct.pack("<I", _masked(payload))


def frames(content: memoryview) -> Iterator[tuple[int, int, memoryview]]:
    """(offset, length, payload) of each record of a file; raises on a damaged one."""
    at = 0
    while at < len(content):
        if at + _HEAD.size > len(content):
            raise ValueError(f"damaged record at byte {at}: the file ends in it")
        size, check = _HEAD.unpack_from(content, at)
        end = at + _HEAD.size + size + 4
        if _masked(content[at:at + 8]) != check or end + 1 > len(content):
            raise ValueError(f"damaged record at byte {at}: its length is wrong")
        payload = content[at + _HEAD.size:end - 4]
        if _masked(payload) != struct.unpack_from("<I", content, end - 4)[0]:
            raise ValueError(f"damaged record at byte {at}: its content is wrong")
        yield at, end + 1 - at, payload
        at = end + 1


def document(payload: memoryview) -> tuple[int | None, np.ndarray]:
    """The document id and token ids of a record's payload."""
    width, doc_id = _DOCUMENT.unpack_from(payload)
    return None if width & 128 else doc_id, np.frombuffer(payload, f"<u{width & 127}", offset=_DOCUMENT.size)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write records in ascending id order.

    Files lie in ``folder/records/shard=N``, each with a range of ids; ``folder/index`` has a
    row per record. A null text counts as empty; null ids come first; equal ids stay together.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(int(size // SHARD_BYTES) + 1, F.col("doc_id").asc_nulls_first()) \
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.length("text"), "text") \
        .withColumn("shard", F.spark_partition_id())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            keys, shards = batch["doc_id"].to_pylist(), batch["shard"]
            for row, ids, offsets in encoder.encode(batch["text"]):
                edges = offsets.tolist()
                records = [frame(key, np.append(ids[a:b], np.uint32(end_id)))
                           for key, a, b in zip(keys[row:], edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [shards.slice(row, len(records)), pa.array(records, pa.binary())], ["shard", "record"])

    ordered.mapInArrow(encode, "shard int, record binary") \
        .select("shard", F.col("record").cast("string").alias("value")) \
        .write.partitionBy("shard").text(f"{folder}/records")
    _records(rows.sparkSession, folder, False).write.parquet(f"{folder}/index")


def _records(spark: SparkSession, folder: str, with_ids: bool) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/records") \
        .select(F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"), "content")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                before, rows, held = 0, [], 0
                for offset, length, payload in frames(memoryview(content.as_buffer())):
                    doc_id, ids = document(payload)
                    row = [shard, doc_id, offset, length, before, len(ids)]
                    rows.append(row + [ids.astype("<u4").tobytes()] if with_ids else row)
                    before, held = before + len(ids), held + length
                    if held > 1 << 21:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    names = ["shard", "doc_id", "offset", "length", "tokens_before", "n_tokens"]
    types = [pa.int32(), *[pa.int64()] * 5]
    if with_ids:
        names, types = [*names, "ids"], [*types, pa.binary()]

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "shard int, doc_id long, offset long, length long, tokens_before long, n_tokens long"
    return files.mapInArrow(read, schema + ", ids binary" * with_ids)


def read_token_records(spark: SparkSession, folder: str, content: Column | None = None) -> DataFrame:
    """Every record of ``folder``, checked against its checksums.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers, or ``content``, an expression over them, when that is all that is wanted.
    """
    totals = spark.read.parquet(f"{folder}/index").groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return _records(spark, folder, True).withColumn("ids", F.col("ids") if content is None else content).join(totals.select("shard", before.alias("earlier")), "shard") \
        .withColumn("start", F.col("earlier") + F.col("tokens_before")).drop("earlier", "tokens_before")


def read_chosen_records(spark: SparkSession, folder: str, chosen: DataFrame) -> DataFrame:
    """The payloads of the documents whose ids are in ``chosen`` (``doc_id``), found by the index."""
    places = spark.read.parquet(f"{folder}/index").join(chosen.select("doc_id").distinct(), "doc_id", "left_semi") \
        .groupBy("shard").agg(F.collect_list(F.struct("doc_id", "offset", "length")).alias("places"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/records") \
        .select(F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"), "content")
    return files.join(places, "shard").select(F.explode("places").alias("p"), "content").select(
        "p.doc_id", F.expr("substring(content, int(p.offset) + 13, int(p.length) - 17)").alias("payload"))
