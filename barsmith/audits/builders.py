"""Feature builder audits on real data. Each runs the builder twice and expects matching output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when, xxhash64

from barsmith.audits.diff import diff_snapshots, drop_matching_buckets
from barsmith.functions.times import TimestampLike, timestamp_literal
from barsmith.schemas import BAR_KEY, PRICE_COLUMNS, SNAPSHOT_METADATA_COLUMNS
from barsmith.storage.scratch import materialize

Builder = Callable[[DataFrame], DataFrame]
"""A function that transforms bars into one row per symbol and timestamp."""


@dataclass(frozen=True)
class AuditResult:
    """The result of an audit, which passes if ``differences`` is empty."""

    first_build: DataFrame
    differences: DataFrame


def reordered(bars: DataFrame) -> DataFrame:
    """Materialize a copy of the bars with a different file layout and row order."""
    return materialize(
        bars.repartition(xxhash64(*BAR_KEY)).sortWithinPartitions(F.hash(*BAR_KEY))
    )


def audit_reproducibility(
    bars: DataFrame,
    builder: Builder,
    reorder: Callable[[DataFrame], DataFrame] = reordered,
) -> AuditResult:
    """Check that the output, including metadata, does not depend on the physical order of the bars.

    Pass a cached ``reorder`` to share one reordered copy of the bars across audits of several builders.
    """
    shuffled = reorder(bars)
    first_build = builder(bars)
    metadata = [
        name
        for name in SNAPSHOT_METADATA_COLUMNS
        if name in first_build.columns and name not in BAR_KEY
    ]
    return _compare(first_build, builder(shuffled), metadata)


def audit_future_append(
    bars: DataFrame, builder: Builder, cutoff: TimestampLike
) -> AuditResult:
    """Check that appending bars at or after ``cutoff`` leaves earlier output rows unchanged."""
    is_before_cutoff = col("event_ts") < timestamp_literal(cutoff)
    return _compare(
        builder(bars.filter(is_before_cutoff)).filter(is_before_cutoff),
        builder(bars).filter(is_before_cutoff),
    )


def audit_future_change(
    bars: DataFrame, builder: Builder, cutoff: TimestampLike, price_factor: float = 1.5
) -> AuditResult:
    """Check that scaling prices and halving volumes at or after ``cutoff`` leaves earlier output rows unchanged."""
    is_before_cutoff = col("event_ts") < timestamp_literal(cutoff)
    perturbations = {name: col(name) * price_factor for name in PRICE_COLUMNS} | {
        "volume": shiftright("volume", 1)
    }
    perturbed_bars = bars.withColumns(
        {
            name: when(is_before_cutoff, col(name)).otherwise(value)
            for name, value in perturbations.items()
        }
    )
    return _compare(
        builder(bars).filter(is_before_cutoff),
        builder(perturbed_bars).filter(is_before_cutoff),
    )


def _compare(
    first_build: DataFrame, second_build: DataFrame, metadata: Sequence[str] = ()
) -> AuditResult:
    """Diff two builds, materializing each so that Spark neither shares work between them nor recomputes them."""
    baseline = materialize(first_build)
    return AuditResult(
        baseline,
        diff_snapshots(
            *drop_matching_buckets(baseline, materialize(second_build), metadata),
            metadata=metadata,
        ),
    )
