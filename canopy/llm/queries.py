"""The operators applied to whole tables of a folder, with the parameters used in production.

Each function takes ``(spark, source_dir)``; the folder holds ``documents.parquet`` (doc_id, text,
lang, source, n_chars), ``labels.parquet`` (doc_id, quality), ``embeddings.parquet`` (vec_id, embedding, label) and
``benchmark.parquet`` (item_id, text). Tokenizer files are taken from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (embedding_dedup, exact_dedup, jaccard_join, language, licenses, mixing, packing, quality,
                        ranked_search, surrogates, token_records)
from canopy.session import fresh_dir

#: The weights that sources have in a mix, by their place in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A tokenizer file's path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weight() -> Column:
    """A source's weight by its ``rank``."""
    return F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("rank") % len(SOURCE_WEIGHTS)).cast("int"))


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_dedup.mark_copies(_documents(spark, source_dir))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs, labels = _documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.score_quality(docs, quality.fit_quality(docs, labels))


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    return licenses.scan_licenses(_documents(spark, source_dir)).drop("places")


def private_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    They depend on the secret in ``SURROGATE_KEY``; without it, each run has a secret of its own.
    """
    return surrogates.replace_personal_data(_documents(spark, source_dir), os.environ.get("SURROGATE_KEY") or token_hex())


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = packing.pack_documents(_documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, 0,
                                    content=F.crc32("ids"))
    return packed.withColumnRenamed("content", "ids_crc32")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word runs."""
    return jaccard_join.join_similar(_documents(spark, source_dir)).drop("node")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors of equal label with a cosine of at least 0.93."""
    return embedding_dedup.link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a third, told by a checksum of the id, is held out from learning."""
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = _documents(spark, source_dir)
    model = language.fit_languages(docs.where(part != 1), tokenizer_file("piece_bpe_32k.model"))
    return language.identify_languages(docs, model).select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"),
                                                           "lang_pred", "score")


def token_record_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and tell each one's place and checksum."""
    folder = fresh_dir(spark, "token-records")
    token_records.write_token_records(_documents(spark, source_dir), folder, tokenizer_file("word_bpe_49k.json"), 2)
    return token_records.read_token_records(spark, folder, F.crc32("ids")) \
        .select("doc_id", "start", "n_tokens", F.col("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(_documents(spark, source_dir), source_weight()).drop("source", "order")


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
