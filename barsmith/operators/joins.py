"""Joins that handle key skew in the left table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from barsmith import settings
from barsmith.functions.scalar import all_of, column, null_to_false
from barsmith.operators.keys import drop_null_keys
from barsmith.operators.windows import running_max, with_window_aggregates

_SALT = "_salt"
_SAMPLES_PER_HOT_KEY = 32
_KEY = "_key"
_WORD = "_word"
_BITS = "_bits"
_MAY_MATCH = "_may_match"
_BITS_PER_KEY = 3


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    size: int | None = None,
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small enough and salting hot keys otherwise.

    ``size`` is the lookup's row count, or its total number of array elements if it has arrays. If omitted,
    ``lookup`` is evaluated an extra time to count it, so it should be materialized or cheap to compute.
    """
    if (lookup.count() if size is None else size) <= settings.get_max_broadcast_rows(
        df.sparkSession
    ):
        return df.join(broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table of any size with few rows per key, salting the hot keys of ``df`` to spread them over all tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The salt is a hash of the row, so
    partitioning is deterministic across task retries.
    """
    hot_hashes = _hot_key_hashes(df, on)
    if not hot_hashes:
        return df.join(lookup, list(on), how)
    n_salts = settings.get_shuffle_partitions(df.sparkSession)
    is_hot = xxhash64(
        *(column(name).cast(df.schema[name].dataType) for name in on)
    ).isin(hot_hashes)
    salted = df.withColumn(
        _SALT, when(is_hot, pmod(_row_hash(df), n_salts).cast("int")).otherwise(0)
    )
    replicated = lookup.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` with a null-safe Bloom filter built from ``keys``, without shuffling ``df``.

    Use it to shrink a table before an exact join. All matches are kept; false positives grow with the number of keys.
    """
    return _with_bloom_flag(df, keys, on).filter(_MAY_MATCH).drop(_MAY_MATCH)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``df`` with ``keys`` on all columns of ``keys``, using null-safe equality.

    At most the rows passing :func:`bloom_prefilter` are shuffled. Both inputs may be read twice, so materialize them.
    """
    key_structs = keys.select(struct("*").alias(_KEY))
    join_condition = all_of(
        column(name).eqNullSafe(col(_KEY)[name]) for name in keys.columns
    )
    if keys.count() <= settings.get_max_broadcast_rows(df.sparkSession):
        return df.join(broadcast(key_structs), join_condition, "left_anti")
    flagged = _with_bloom_flag(df, keys, keys.columns)
    # Use a left join because Spark would push an anti join below the Bloom filter and shuffle every row.
    false_positives = (
        flagged.filter(_MAY_MATCH)
        .join(key_structs.hint("merge"), join_condition, "left")
        .filter(col(_KEY).isNull())
    )
    return (
        flagged.filter(~col(_MAY_MATCH))
        .unionByName(false_positives.drop(_KEY))
        .drop(_MAY_MATCH)
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    *,
    time: str,
    known_from: str,
    best: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each row to the highest-ranked version of its key that was known as of the row's time.

    Candidates are the ``versions`` whose ``known_from`` is at or before the row's ``time``. The new
    struct column ``name`` holds the ``best`` columns of the candidate that ranks highest by those
    columns, or null if there is none. Both tables are unioned into one timeline per key and scanned
    once, which avoids a many-to-many join.
    """
    # At equal times, versions sort before left rows. The hash tie-breaker lets a large tie be split across slices.
    order_cols = ["_time", "_asks", "_tie"]
    left_rows = df.select(*on, time, lit(True), _row_hash(df), struct("*")).toDF(
        *on, *order_cols, "_row"
    )
    version_rows = (
        drop_null_keys(versions, [*on, known_from])
        .select(*on, known_from, lit(False), xxhash64(*best), struct(*best))
        .toDF(*on, *order_cols, "_version")
    )
    timeline = left_rows.unionByName(version_rows, allowMissingColumns=True)
    joined = with_window_aggregates(
        timeline, on, order_cols, {name: running_max(col("_version"))}
    )
    return joined.filter("_asks").select("_row.*", name)


def _with_bloom_flag(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Flag rows that pass a Bloom filter of ``keys``, built as a table of 64-bit words small enough to broadcast."""
    key_hash = xxhash64(
        *(column(name).try_cast(df.schema[name].dataType) for name in on)
    )
    n_words = max(settings.get_max_broadcast_rows(df.sparkSession), 1)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(n_words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
    joined = df.withColumn(_WORD, word_index).join(
        broadcast(bloom_filter), _WORD, "left"
    )
    return joined.withColumn(
        _MAY_MATCH, null_to_false(col(_BITS).bitwiseAND(mask) == mask)
    ).drop(_WORD, _BITS)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    return xxhash64(
        *(
            column(name)
            for name, dtype in df.dtypes
            if not re.search(r"\b(map<|variant\b)", dtype)
        )
    )


def _hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return hashes of keys that exceed the average partition size in a sample; there are fewer than partitions."""
    spark = df.sparkSession
    min_rows = settings.get_min_slice_rows(spark)
    sample_rate = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts = (
        df.select(xxhash64(*on).alias("key"))
        .sample(sample_rate, seed=0)
        .groupBy("key")
        .count()
    )
    avg_partition_rows = key_counts.agg(
        F.sum("count")
    ).scalar() / settings.get_shuffle_partitions(spark)
    hot_keys = key_counts.filter(
        col("count") > greatest(avg_partition_rows, lit(min_rows * sample_rate))
    )
    return [row.key for row in hot_keys.collect()]
