"""Queries that run the corpus operators with production settings on the full tables of a data directory.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    transform,
    xxhash64,
)

from barsmith.functions.scalar import null_to_false
from barsmith.llm.documents import text_or_empty
from barsmith.llm.jaccard_join import cluster_near_duplicates
from barsmith.llm.language_id import identify_language, train_language_model
from barsmith.llm.nearest_neighbours import GraphIndex
from barsmith.llm.packing import tokenize_and_split, pack_pieces
from barsmith.llm.piece_encoding import decode_ids, encode
from barsmith.llm.piece_model import PieceModel
from barsmith.llm.quality_rules import apply_quality_rules, learn_quality_rules
from barsmith.llm.resharding import Shards, document_bytes, reshard
from barsmith.llm.secret_scan import BASE_RULES, SecretLedger
from barsmith.llm.sentence_dedup import remove_repeated_passages
from barsmith.llm.text_statistics import compute_text_statistics
from barsmith.llm.token_counts import count_tokens
from barsmith.storage.scratch import materialize, create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
N_SHARDS = 24
CONTEXT_TOKENS = 4096


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language classifier training."""
    return null_to_false(crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    ledger = SecretLedger(spark, create_scratch_folder(spark, "ledger"))
    return ledger.scan(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            array_size(filter_by_kind(rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        sha2(
            format_spans(filter_by_kind(*(rule.kind for rule in BASE_RULES))), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the base rules and the rules learned from the ``labels`` table."""
    stats_df = materialize(compute_text_statistics(read_table(spark, data_dir)))
    rules = learn_quality_rules(stats_df, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(stats_df, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode(read_table(spark, data_dir), model).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (xxhash64(decode_ids(col("ids"), model)) == col("text_hash")).alias(
            "round_trips"
        ),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many others share 80% of five-word shingles with it."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table to equal byte sizes, co-locating identical texts, and return each document's location."""
    old = Shards.one_per_file(spark, f"{data_dir}/documents.parquet")
    new = reshard(
        old,
        [1] * N_SHARDS,
        f"{create_scratch_folder(spark, 'shards')}/files",
        together=text_or_empty(),
    )
    df = new.read(
        doc_id=col("doc_id"),
        size=document_bytes(),
        text_crc32=crc32(text_or_empty().cast("binary")),
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and SentencePiece tokens of each document and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir),
        PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir)),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence and offset of every document piece, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir),
        get_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a classifier trained on those outside the holdout set."""
    docs = read_table(spark, data_dir)
    prediction = identify_language(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("verdict")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        col("verdict.language").alias("lang_pred"),
        "verdict.score",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and count the characters removed from each document."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text"), count_as="n_removed_chars"
    )
