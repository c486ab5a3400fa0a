"""Filter documents with interpretable rules: two fixed base rules, then a decision list learned from labels.

Both steps take the output of :func:`barsmith.llm.text_statistics.compute_text_statistics`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from barsmith.llm.decision_list import DecisionList, learn_decision_list
from barsmith.llm.sampling import SAMPLE_HASH, bounded_sample
from barsmith.operators.joins import join_lookup
from barsmith.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def quality_features() -> dict[str, Column]:
    """Return the feature expressions that rules can test. A ratio with a zero denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": col("n_words").cast("double"),
    }


def fails_base_rules() -> Column:
    """Return a predicate that is true for texts too short or too repetitive to evaluate further."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def learn_quality_rules(
    stats_df: DataFrame, labels_df: DataFrame, *, max_examples: int = 100_000
) -> DecisionList:
    """Learn rules that reject documents similar to those with a ``quality`` of 0 in ``labels_df``.

    Training uses at most ``max_examples`` labelled documents, sampled by hash from those that pass the base
    rules. Labels with a null id or quality are ignored, and the lowest is used when an id has several.
    The list is empty unless both classes are present. ``stats_df`` should be materialized.
    """
    valid_labels = labels_df.select(
        "doc_id", col("quality").cast("int").alias("quality")
    ).dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.min("quality") <= 0).alias("is_bad"))
    )
    features = quality_features()
    examples = join_lookup(
        stats_df.filter(~fails_base_rules()), doc_labels, ["doc_id"]
    ).select("doc_id", "is_bad", *(expr.alias(name) for name, expr in features.items()))
    sample = (
        bounded_sample(examples, max_examples, lit(examples.count()))
        .toArrow()
        .sort_by(SAMPLE_HASH)
    )
    return learn_decision_list(
        {name: sample[name].to_numpy() for name in features},
        sample["is_bad"].to_numpy(),
    )


def apply_quality_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the columns ``base_failed``, ``kept`` and ``rejected_by`` (the learned rule that rejected the row, if any).

    Null and empty texts fail the base rules. Each row is evaluated on its own counts, regardless of its id.
    """
    rejected_by = when(~fails_base_rules(), rules.first_match(quality_features()))
    flagged_df = stats_df.withColumns(
        {"base_failed": fails_base_rules(), "rejected_by": rejected_by}
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
