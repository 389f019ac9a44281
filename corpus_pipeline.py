"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm import exact_dedup, jaccard_join, language, mixing, packing
from canopy.llm.queries import SEQUENCE_TOKENS, source_weight, tokenizer_file
from canopy.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without any text in a language."""
    model = language.fit_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    return language.drop_undetermined(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the newest document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return jaccard_join.keep_one_of_similar(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs, source_weight())


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences: a sequence is its pieces' ids by ``offset``."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, 0).withColumnRenamed("content", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
