"""Feature drift and feature-label correlation metrics. All results are exact.

Each metric requires ranks. To handle skew, rows are first counted per distinct value, which reduces even
a very frequent value to one row. Cumulative counts over those values are then computed slice by slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    atan,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    nanvl,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from barsmith.functions.scalar import as_double, is_finite
from barsmith.functions.times import TimestampLike, timestamp_literal
from barsmith.operators.joins import join_lookup
from barsmith.operators.windows import running_sum, series_sum, with_window_aggregates
from barsmith.schemas import BAR_KEY, feature_columns
from barsmith.storage.scratch import materialize

PSI_BINS = 10
# Lower bound on a bin's share of rows, since an empty bin would make the PSI infinite.
PSI_MIN_SHARE = 0.0001

_DISTRIBUTION_KEY = ("feature_set_version", "feature")
_PERIODS = ("before", "after")
# Values are binned by atan((value - median) / IQR), so a feature has at most about pi times this many bins.
_BINS_PER_RADIAN = 2048
_SCALE_SAMPLE_RATE = 0.01


def unpivot_features(snapshot: DataFrame, *id_cols: str | Column) -> DataFrame:
    """Unpivot a snapshot into long format with ``feature`` and ``value`` columns, retaining ``id_cols``."""
    id_names = {name for name in id_cols if isinstance(name, str)}
    feature_structs = [
        struct(lit(name).alias("feature"), as_double(name).alias("value"))
        for name in feature_columns(snapshot.schema)
        if name not in id_names
    ]
    return snapshot.select(*id_cols, inline(array(*feature_structs)))


def ks_drift(snapshot: DataFrame, split_ts: TimestampLike) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov statistic ``ks`` between the periods before and after ``split_ts``.

    Bin counts give the CDF distance at each bin's upper edge and an upper bound on the distance within the bin.
    Individual values are ranked only in bins whose bound exceeds the largest distance at any edge.
    """
    values = _binned_values(snapshot, split_ts)
    bin_key = [*_DISTRIBUTION_KEY, "bin"]
    bins = materialize(_cumulative_bin_counts(values))
    # A struct join key makes the join null-safe.
    join_key = struct(*bin_key).alias("place")
    candidate_bins = bins.filter("is_open").select(
        join_key, "n_before", "n_after", "before_start", "after_start"
    )
    counts = (
        join_lookup(
            values.select("*", join_key),
            candidate_bins.select("place"),
            ["place"],
            "left_semi",
        )
        .groupBy(*bin_key, "value")
        .agg(*(F.sum(period).alias(period) for period in _PERIODS))
    )
    cumulative = with_window_aggregates(
        materialize(counts),
        bin_key,
        ["value"],
        {f"{p}_within": running_sum(col(p)) for p in _PERIODS},
    )
    distance = _cdf_distance(
        *(col(f"{period}_start") + col(f"{period}_within") for period in _PERIODS)
    )
    group_cols = [*_DISTRIBUTION_KEY, "n_before", "n_after"]
    in_bin_distances = join_lookup(
        cumulative.select("*", join_key), candidate_bins, ["place"]
    ).select(*group_cols, distance.alias("gap"))
    means = [
        (F.sum(f"{period}_sum") / F.sum(period)).alias(f"mean_{period}")
        for period in _PERIODS
    ]
    distances = bins.unionByName(in_bin_distances, allowMissingColumns=True)
    return distances.groupBy(*group_cols).agg(*means, F.max("gap").alias("ks"))


def population_stability(snapshot: DataFrame, baseline_end: TimestampLike) -> DataFrame:
    """Compute the population stability index ``psi`` per post-baseline snapshot and feature, using baseline deciles."""
    in_baseline = col("event_ts") < timestamp_literal(baseline_end)
    deciles = materialize(
        _deciles(unpivot_features(snapshot.filter(in_baseline), "feature_set_version"))
    )
    post_baseline = unpivot_features(
        snapshot.filter(~in_baseline), "feature_set_version", "snapshot_id"
    )
    cumulative_counts = [
        count_if(col("value") <= col("edges")[k]["value"]) for k in range(PSI_BINS - 1)
    ]
    counts = (
        join_lookup(post_baseline, deciles, _DISTRIBUTION_KEY)
        .groupBy("feature_set_version", "snapshot_id", "feature")
        .agg(count("*").alias("n_rows"), array(*cumulative_counts).alias("reached"))
    )
    shares = zip(
        _bin_shares(col("reached"), col("n_rows")),
        _bin_shares(col("edges.reached"), col("n_reference")),
    )
    psi = sum(
        (actual - expected) * ln(actual / expected) for actual, expected in shares
    )
    return join_lookup(counts, deciles, _DISTRIBUTION_KEY).select(
        "feature_set_version",
        "snapshot_id",
        "feature",
        "n_reference",
        "n_rows",
        psi.alias("psi"),
    )


def label_correlations(
    snapshot: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Compute each feature's ``pearson`` and ``spearman`` correlation with a label; null if either is constant."""
    labelled = materialize(
        snapshot.join(
            labels.select(*BAR_KEY, col(label_col).alias("_label")), list(BAR_KEY)
        )
    )
    label_counts = labelled.groupBy("feature_set_version", "_label").agg(
        count("*").alias("n")
    )
    label_scores = _with_centred_values_and_ranks(
        label_counts, ["feature_set_version"], "_label"
    ).select("feature_set_version", "_label", struct("offset", "rank").alias("_scores"))
    scored = join_lookup(
        labelled, materialize(label_scores), ["feature_set_version", "_label"]
    ).drop("_label")

    label_sums = []
    for score_name in ("offset", "rank"):
        score = col("_scores")[score_name]
        label_sums += [
            F.sum(score).alias(f"label_{score_name}"),
            F.sum(score * score).alias(f"label_{score_name}_squared"),
        ]
    counts = (
        unpivot_features(scored, "feature_set_version", "_scores")
        .groupBy(*_DISTRIBUTION_KEY, "value")
        .agg(count("*").alias("n"), *label_sums)
    )

    def correlation(score_name: str) -> Column:
        feature_score = col(score_name)
        denominator = sqrt(F.sum(col("n") * feature_score * feature_score)) * sqrt(
            F.sum(f"label_{score_name}_squared")
        )
        both_vary = (count("*") > 1) & (F.sum("label_rank_squared") > 0)
        return when(
            both_vary,
            try_divide(F.sum(feature_score * col(f"label_{score_name}")), denominator),
        )

    return (
        _with_centred_values_and_ranks(counts, _DISTRIBUTION_KEY, "value")
        .groupBy(*_DISTRIBUTION_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            correlation("offset").alias("pearson"),
            correlation("rank").alias("spearman"),
        )
    )


def _binned_values(snapshot: DataFrame, split_ts: TimestampLike) -> DataFrame:
    """Return each ``value`` with an order-preserving ``bin`` and 0/1 indicators for before and after ``split_ts``.

    Sampling only determines the bin edges, which do not affect the drift result.
    """
    value = col("value")
    is_before = col("event_ts") < timestamp_literal(split_ts)
    sampled = unpivot_features(
        snapshot.sample(_SCALE_SAMPLE_RATE, seed=0), "feature_set_version"
    ).filter(is_finite(value))
    quartiles = sampled.groupBy(*_DISTRIBUTION_KEY).agg(
        percentile_approx(value, [0.25, 0.5, 0.75], 100).alias("quartiles")
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    scale = when(is_finite(q3 - q1) & (q3 > q1), q3 - q1).otherwise(1.0)
    # NaN sorts above every number, so map it to 2, which is above the range of atan.
    angle = nanvl(atan((value - coalesce(median, lit(0.0))) / scale), lit(2.0))
    values = unpivot_features(snapshot, "feature_set_version", "event_ts")
    return join_lookup(
        values, materialize(quartiles), _DISTRIBUTION_KEY, "left"
    ).select(
        *_DISTRIBUTION_KEY,
        value,
        floor(angle * _BINS_PER_RADIAN).alias("bin"),
        *(
            when(in_period, 1).otherwise(0).alias(period)
            for period, in_period in zip(_PERIODS, (is_before, ~is_before))
        ),
    )


def _cumulative_bin_counts(values: DataFrame) -> DataFrame:
    """Compute each period's cumulative counts at the bin edges, and flag bins that may hold a larger CDF distance."""
    bins = values.groupBy(*_DISTRIBUTION_KEY, "bin").agg(
        *(F.sum(period).alias(period) for period in _PERIODS),
        *(
            F.sum(col("value") * col(period)).alias(f"{period}_sum")
            for period in _PERIODS
        ),
    )
    feature_window = Window.partitionBy(*_DISTRIBUTION_KEY)
    for period in _PERIODS:
        end = F.sum(period).over(feature_window.orderBy("bin"))
        bins = bins.withColumns(
            {
                f"n_{period}": F.sum(period).over(feature_window),
                f"{period}_start": end - col(period),
                f"{period}_end": end,
            }
        )
    starts, ends = (
        [col(f"{period}_{edge}") for period in _PERIODS] for edge in ("start", "end")
    )
    upper_bound = greatest(
        _cdf_distance(ends[0], starts[1]), _cdf_distance(starts[0], ends[1])
    )
    distances = bins.filter("n_before > 0 AND n_after > 0").withColumn(
        "gap", _cdf_distance(*ends)
    )
    return distances.withColumn(
        "is_open", upper_bound > F.max("gap").over(feature_window)
    )


def _cdf_distance(before: Column, after: Column) -> Column:
    return F.abs(
        try_divide(before, col("n_before")) - try_divide(after, col("n_after"))
    )


def _with_centred_values_and_ranks(
    counts: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each distinct value's ``offset`` from the mean and centred average ``rank``, weighting by the count ``n``."""
    n = col("n")
    aggregates = {
        "reached": running_sum(n),
        "total": series_sum(n),
        "mass": series_sum(n * col(value_col)),
    }
    return with_window_aggregates(
        materialize(counts), by, [value_col], aggregates
    ).withColumns(
        {
            "offset": col(value_col) - col("mass") / col("total"),
            "rank": col("reached") - (n + col("total")) / 2,
        }
    )


def _deciles(values: DataFrame) -> DataFrame:
    """Return each feature's ``n_reference`` and nine decile ``edges``, each with its cumulative count ``reached``."""
    counts = materialize(
        values.groupBy(*_DISTRIBUTION_KEY, "value").agg(count("*").alias("n"))
    )
    n, cumulative_count = col("n"), col("reached")
    cumulative = with_window_aggregates(
        counts,
        _DISTRIBUTION_KEY,
        ["value"],
        {"reached": running_sum(n), "n_reference": series_sum(n)},
    )

    def count_edges_up_to(rank: Column) -> Column:
        return least(
            call_function("div", rank * PSI_BINS, col("n_reference")), lit(PSI_BINS - 1)
        )

    # A repeated value can span several decile boundaries, so emit one edge for each.
    n_edges = (
        count_edges_up_to(cumulative_count) - count_edges_up_to(cumulative_count - n)
    ).cast("int")
    edges = cumulative.select(
        *_DISTRIBUTION_KEY,
        "n_reference",
        explode(array_repeat(struct("value", cumulative_count), n_edges)).alias("edge"),
    )
    return edges.groupBy(*_DISTRIBUTION_KEY, "n_reference").agg(
        sort_array(collect_list("edge")).alias("edges")
    )


def _bin_shares(cumulative_counts: Column, total: Column) -> list[Column]:
    bounds = [lit(0), *(cumulative_counts[k] for k in range(PSI_BINS - 1)), total]
    return [
        greatest((upper - lower) / total, lit(PSI_MIN_SHARE))
        for lower, upper in pairwise(bounds)
    ]
