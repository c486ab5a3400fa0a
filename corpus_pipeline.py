"""A five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except
the last returns documents with the same columns as its input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from barsmith.llm.jaccard_join import drop_near_duplicates
from barsmith.llm.language_id import filter_by_language, train_language_model
from barsmith.llm.packing import tokenize_and_split, pack_pieces
from barsmith.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    is_held_out,
    read_table,
    get_tokenizer_path,
)
from barsmith.llm.secret_scan import SecretLedger
from barsmith.llm.sentence_dedup import remove_repeated_passages
from barsmith.storage.scratch import materialize_result, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or cannot be confidently assigned a known language.

    The classifier is trained on the labelled documents in ``sf_dir``, excluding the held-out set.
    """
    return filter_by_language(
        docs, train_language_model(read_table(spark, sf_dir).filter(~is_held_out()))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and keep the document with the smallest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, then drop null or blank documents."""
    return _recompute_char_counts(
        remove_repeated_passages(docs).filter(col("text").rlike(r"\S"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are preserved, and null text stays null."""
    return _recompute_char_counts(
        SecretLedger(spark, create_scratch_folder(spark, "ledger")).redact(docs)
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence."""
    chunks = tokenize_and_split(docs, get_tokenizer_path(BYTE_PAIR_TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
