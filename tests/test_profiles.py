"""Approximate aggregates stay within their error bounds of the exact values."""

from __future__ import annotations

import numpy as np
import pytest

from barsmith.queries import monitoring
from barsmith.queries import shared_sql as sql
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir, data_root) -> str:
    """Return the path to the edge-case dataset, or to one too large for the sketches to retain every row."""
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def assert_is_quantile(estimate: float, values: np.ndarray, probability: float) -> None:
    assert estimate in values
    assert (
        np.mean(values < estimate) <= probability + 0.002
        and np.mean(values <= estimate) >= probability - 0.002
    )


def test_feature_quantiles(spark, data_dir):
    unpivoted_pdf = run_sql(
        sql.unpivot_desk_features("feature_rows"), data_dir
    ).to_pandas()
    groups = dict(
        list(
            unpivoted_pdf.groupby(
                ["feature_set_version", "snapshot_id", "feature"]
            ).value
        )
    )
    profile = monitoring.approx_feature_quantiles(spark, data_dir).collect()

    assert sorted(row[:3] for row in profile) == sorted(groups)
    for row in profile:
        values = groups[row[:3]].to_numpy()
        finite = values[np.isfinite(values)]
        assert (row.n_finite, row.n_nonfinite) == (
            len(finite),
            len(values) - len(finite),
        )
        if not len(finite):
            assert set(row[5:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (finite.min(), finite.max())
        for percentile in (1, 25, 50, 75, 99):
            assert_is_quantile(row[f"p{percentile:02d}"], finite, percentile / 100)


def test_snapshot_profile(spark, data_dir):
    query = """
        SELECT if(grouping(snapshot_id) = 1, 'all', 'snapshot'), coalesce(snapshot_id, '*'), count(*),
               min(event_ts), max(event_ts), count(DISTINCT symbol), count(DISTINCT (symbol, event_ts))
        FROM market_bars WHERE snapshot_id IS NOT NULL AND symbol IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY ROLLUP (snapshot_id)"""
    estimates = sorted(
        collect_rows(monitoring.approx_snapshot_profile(spark, data_dir))
    )

    for estimate, exact in zip(
        estimates, sorted(collect_rows(run_sql(query, data_dir))), strict=True
    ):
        assert estimate[:5] == exact[:5]
        assert estimate[5:] == pytest.approx(exact[5:], rel=0.05, abs=2)


def test_ingest_delay(spark, data_dir):
    first_versions_sql = sql.latest("valid", "symbol, event_ts", "ingested_at, row_id")
    query = f"WITH {sql.ACCEPTED} SELECT source, (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS delay"
    delays = dict(
        list(
            run_sql(f"{query} FROM ({first_versions_sql})", data_dir)
            .to_pandas()
            .groupby("source")
            .delay
        )
    )
    profile = monitoring.approx_ingest_delay(spark, data_dir).collect()

    assert sorted(row.source for row in profile) == sorted(delays)
    for row in profile:
        values = delays[row.source].to_numpy()
        assert (row.n_bars, row.max_delay) == (len(values), values.max())
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}"], values, percentile / 100)


def test_calibration_bins(spark, data_dir):
    scored_pdf = run_sql(
        f"WITH {sql.OUTCOMES} SELECT * FROM scored", data_dir
    ).to_pandas()
    bins = monitoring.approx_calibration_bins(spark, data_dir).collect()

    assert sum(row.n_rows for row in bins) == len(scored_pdf)
    for row in bins:
        model_pdf = scored_pdf[scored_pdf.model_id == row.model_id]
        bin_pdf = model_pdf[
            model_pdf.predicted.between(row.min_predicted, row.max_predicted)
        ]
        exact = (len(bin_pdf), bin_pdf.predicted.mean(), bin_pdf.outcome.mean())
        assert (row.n_rows, row.mean_predicted, row.mean_outcome) == pytest.approx(
            exact, rel=1e-9
        )
        assert (model_pdf.predicted < row.max_predicted).mean() <= row.bin / 10 + 0.005
        assert (model_pdf.predicted <= row.max_predicted).mean() >= row.bin / 10 - 0.005
