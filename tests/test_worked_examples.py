"""Edge-case tests that run queries on small synthetic datasets and check hand-computed results."""

from __future__ import annotations

import math
import statistics
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barsmith.queries import (
    bar_quality,
    csv_exports,
    feature_quality,
    intake,
    monitoring,
    serving,
    streams,
    training,
)
from tests.building import CSV_HEADER, bar, day, feature_row
from tests.comparing import assert_same_rows

DESK_FEATURES = (
    "spread_bps",
    "order_imbalance",
    "implied_vol",
    "news_score",
    "turnover_ratio",
    "quote_count",
)
# Close prices alternate between +25% and -20%, so each day's label is known.
ALTERNATING_BARS = [
    bar(day_offset, 125.0 if day_offset % 2 else 100.0, 1000 + day_offset)
    for day_offset in range(32)
]


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Run a query on tables given as lists of rows, using each row's index as its default ``row_id``."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            rows_with_ids = [
                {"row_id": i, "export_id": 1, "batch_id": 1} | row
                for i, row in enumerate(rows)
            ]
            schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows_with_ids, schema),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def make_desk_feature_row(day_offset: float, spread: float = 1.0, **overrides) -> dict:
    return (
        feature_row(day_offset)
        | dict.fromkeys(DESK_FEATURES, 1)
        | {"spread_bps": spread}
        | overrides
    )


def model(
    model_id: int, target: str = "volatility", stage: str = "production", **overrides
) -> dict:
    metadata = {
        "model_id": model_id,
        "target": target,
        "stage": stage,
        "feature_set_version": "v1",
    }
    return (
        metadata
        | {"intercept": 0.0, "weights": [], "registered_at": day(0)}
        | overrides
    )


def predictions(model_id: int, values: list[float], first_id: int = 0) -> list[dict]:
    common_fields = {"model_id": model_id, "symbol": "AAA", "scored_at": day(0)}
    return [
        common_fields
        | {
            "prediction_id": 1000 * model_id + first_id + i,
            "event_ts": day(i),
            "predicted": value,
        }
        for i, value in enumerate(values)
    ]


def export(file_id: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 5)
    ]


def test_bars_as_of_excludes_rows_ingested_after_cutoff(run):
    cutoff = day(181)
    visible_bars = [bar(0), bar(0, 101.0, ingested_at=cutoff), bar(1)]
    late_bars = [bar(1, 500.0, ingested_at=day(181.001)), bar(2, ingested_at=day(200))]
    assert_same_rows(
        run(intake.bars_as_of, market_bars=visible_bars + late_bars),
        [tuple(row.values()) for row in visible_bars[1:]],
    )


def test_revision_history_ignores_resends_but_records_reverts(run):
    rows = [
        bar(0, close, ingested_at=day(ingest_day))
        for close, ingest_day in [(10.0, 1), (10.0, 2), (11.0, 3), (10.0, 3)]
    ]
    history_df = run(intake.bar_revision_history, market_bars=rows).select(
        "revision", "close", "known_from", "known_to"
    )
    assert_same_rows(
        history_df,
        [(1, 10.0, day(1), day(3)), (2, 11.0, day(3), day(3)), (3, 10.0, day(3), None)],
    )


def test_bar_inputs_union_breaks_ties_between_origins(run):
    def make_csv_line(day_offset: int, close: int, hour: int = 23) -> str:
        return f"2025-01-0{day_offset + 1},AAA,{close},99,1,{close},5,feed,s1,2025-01-0{day_offset + 1}T{hour}:00:00Z"

    combined_df = run(
        intake.bar_inputs_union,
        curated_bars=[bar(0, 10.0), bar(3, 10.0, ingested_at=day(3))],
        market_bars=[bar(0, 20.0), bar(1, 20.0), bar(1, 21.0), bar(2, 20.0, volume=-1)],
        csv_lines=export(
            1,
            CSV_HEADER,
            make_csv_line(0, 30),
            make_csv_line(1, 30),
            make_csv_line(3, 30, 10),
            make_csv_line(2, 30),
        )
        + export(2, CSV_HEADER, make_csv_line(2, 31), make_csv_line(2, 32)),
    )
    expected = [
        (day(0), 10.0, "view"),
        (day(1), 21.0, "parquet"),
        (day(2), 32.0, "csv"),
        (day(3), 30.0, "csv"),
    ]
    assert_same_rows(combined_df.select("event_ts", "close", "origin"), expected)


def test_psi_counts_duplicate_bin_edges(run):
    # The bin edges are seven zeros and two ones, so 0 falls in bin 0, 1 in bin 7 and 2 in bin 9.
    reference_rows = [
        make_desk_feature_row(-i, spread) for i, spread in enumerate([0, 0, 0, 1], 1)
    ]
    current_rows = [
        make_desk_feature_row(i, spread) for i, spread in enumerate([0, 0.5, 1, 2])
    ]
    psi = sum(
        (current - reference) * math.log(current / reference)
        for current, reference in [(0.25, 0.75), (0.5, 0.25), (0.25, 0.0001)]
    )
    drift_df = run(
        monitoring.feature_drift_psi, feature_rows=reference_rows + current_rows
    )
    assert_same_rows(
        drift_df.filter("psi != 0"), [("v1", "s1", "spread_bps", 4, 4, psi)]
    )


def test_ks_statistic_groups_tied_values(run):
    rows = [
        make_desk_feature_row(i, spread)
        for i, spread in enumerate([1, 2, 2, 3, 2, 4], 269)
    ]
    drift_df = run(monitoring.feature_drift_ks, feature_rows=rows)
    assert_same_rows(
        drift_df.filter("ks != 0"), [("v1", "spread_bps", 4, 2, 2.0, 3.0, 0.5)]
    )


def test_spearman_uses_average_rank_for_ties(run):
    spreads = [1, 1, 5, 2]
    abs_returns = [0.25, 0.2, 0.25, 0.2]
    rows = [make_desk_feature_row(i, spread) for i, spread in enumerate([*spreads, 9])]
    correlations_df = run(
        monitoring.feature_label_correlation,
        feature_rows=rows,
        market_bars=ALTERNATING_BARS[:5],
    )
    spearman = statistics.correlation([1.5, 1.5, 4, 3], [3.5, 1.5, 3.5, 1.5])
    constant_feature_rows = [("v1", name, 4, None, None) for name in DESK_FEATURES[1:]]
    assert_same_rows(
        correlations_df,
        [
            (
                "v1",
                "spread_bps",
                4,
                statistics.correlation(spreads, abs_returns),
                spearman,
            ),
            *constant_feature_rows,
        ],
    )


def test_auc_gives_half_credit_for_ties(run):
    prediction_log = predictions(1, [0.8, 0.5, 0.5, 0.1, 1.5])
    tables = {
        "market_bars": ALTERNATING_BARS,
        "model_registry": [model(1, "direction")],
        "prediction_log": prediction_log,
    }
    brier = (0.2**2 + 0.5**2 + 0.5**2 + 0.1**2) / 4
    assert_same_rows(
        run(monitoring.direction_model_quality, **tables),
        [(1, date(2025, 1, 1), 4, 0.75, brier, 0.875)],
    )


def test_rolling_mae_requires_twenty_rows_and_uses_latest_prediction(run):
    prediction_log = predictions(1, [0.0] * 21) + predictions(1, [4.25], first_id=100)
    errors_df = run(
        monitoring.rolling_prediction_error,
        market_bars=ALTERNATING_BARS,
        model_registry=[model(1)],
        prediction_log=prediction_log,
    )
    assert errors_df.count() == 21
    assert_same_rows(
        errors_df.dropna().select("event_ts", "rolling_mae"),
        [(day(19), 0.4125), (day(20), 0.225)],
    )


def test_promotion_requires_thirty_common_bars_and_strictly_lower_error(run):
    registry = [
        model(1),
        *(model(model_id, stage="candidate") for model_id in (2, 3, 4)),
        model(5, "direction", "candidate"),
    ]
    prediction_specs = {1: (0.0, 31), 2: (0.25, 29), 3: (0.25, 30), 4: (0.0, 30)}
    prediction_log = [
        row
        for model_id, (value, count) in prediction_specs.items()
        for row in predictions(model_id, [value] * count)
    ]
    decisions_df = run(
        serving.promotion_gate,
        market_bars=ALTERNATING_BARS,
        model_registry=registry,
        prediction_log=prediction_log,
    )
    assert_same_rows(
        decisions_df,
        [
            (2, 1, 29, 14 * 0.05**2 / 29, (15 * 0.25**2 + 14 * 0.2**2) / 29, False),
            (3, 1, 30, 0.00125, 0.05125, True),
            (4, 1, 30, 0.05125, 0.05125, False),
            (5, None, 0, None, None, False),
        ],
    )


def test_baselines_purge_training_example_with_label_in_test_period(run):
    folds = [
        {
            "fold_id": 1,
            "train_start": day(0),
            "test_start": day(12),
            "test_end": day(13),
        }
    ]
    scores_df = run(
        training.naive_baseline_scores, market_bars=ALTERNATING_BARS, eval_folds=folds
    )
    volatility = statistics.stdev([-0.2, 0.25, -0.2, 0.25, -0.2])
    expected_errors = {
        "train_mean": 0.025,
        "last_move": 0.05,
        "recent_volatility": 0.25 - volatility,
        "up_share": 0.5,
    }
    assert_same_rows(
        scores_df,
        [(1, name, 2, 1, error, error) for name, error in expected_errors.items()],
    )


def test_per_symbol_regression_requires_thirty_training_examples(run):
    closes = [100.0 + i**2 % 17 for i in range(42)]
    returns = [
        None,
        *(close / prev_close - 1 for prev_close, close in zip(closes, closes[1:])),
    ]
    volatility = {i: statistics.stdev(returns[i - 4 : i + 1]) for i in range(9, 41)}
    regression = statistics.linear_regression(
        [volatility[i] for i in range(9, 39)],
        [abs(daily_return) for daily_return in returns[10:40]],
    )
    expected_error = abs(
        regression.intercept + regression.slope * volatility[40] - abs(returns[41])
    )

    bars = [bar(i, close, 1000 + i) for i, close in enumerate(closes)]
    folds = [
        {
            "fold_id": split_day,
            "train_start": day(0),
            "test_start": day(split_day),
            "test_end": day(99),
        }
        for split_day in (39, 40)
    ]
    models_df = run(
        training.per_symbol_volatility_models, market_bars=bars, eval_folds=folds
    )
    assert_same_rows(
        models_df,
        [(40, "AAA", 30, regression.intercept, regression.slope, 1, expected_error)],
    )


def test_csv_header_check_detects_schema_drift(run):
    drifted_header = "symbol,note,event_ts,open,high,low,Close,volume,source,snapshot_id,ingested_at,note"
    lines = (
        export(1, f'{CSV_HEADER},"open"', "x", "")
        + export(2, drifted_header)
        + export(3, "", CSV_HEADER)
    )
    assert_same_rows(
        run(csv_exports.csv_header_check, csv_lines=lines),
        [
            (1, [], [], False, 1),
            (2, ["close"], ["note", "Close", "note"], True, 0),
            (3, CSV_HEADER.split(","), [], False, 1),
        ],
    )


def test_bom_in_archived_header_is_part_of_first_column_name(run):
    validation_df = run(
        csv_exports.csv_file_verdicts,
        csv_lines=export(1, f"\ufeff{CSV_HEADER}") + export(2, CSV_HEADER),
    )
    assert_same_rows(
        validation_df,
        [(1, 0, False, "Missing required columns: ['event_ts']"), (2, 0, True, None)],
    )


def test_stream_inference_scores_latest_valid_row(run):
    duplicate_weights = [{"feature": "spread_bps", "weight": 0.5}] * 2
    registry = [
        model(1, weights=duplicate_weights, intercept=1.0),
        model(2, "direction"),
        model(3, stage="candidate"),
    ]
    rows = [
        make_desk_feature_row(1, 2.0),
        make_desk_feature_row(1, 3.0),
        make_desk_feature_row(2, math.nan),
        make_desk_feature_row(0, 9.0, generated_at=day(9)),
    ]
    scores_df = run(
        streams.stream_inference, feature_rows=rows, model_registry=registry
    )
    assert_same_rows(
        scores_df, [(1, day(1), "AAA", "s1", 4.0), (2, day(1), "AAA", "s1", 0.5)]
    )


def test_bar_contract_report_counts_every_violated_rule(run):
    rows = [
        bar(1, open=-math.inf),
        bar(1, source="\t") | {"close": math.nan},
        bar(2, symbol="BBB"),
        bar(0, volume=-1),
    ]
    report_df = run(
        bar_quality.bar_contract_report, market_bars=[*rows, bar(0, symbol=None)]
    )
    column_rules = [
        ("infinite", "open"),
        ("nonpositive", "open"),
        ("missing", "close"),
        ("missing", "symbol"),
    ]
    column_rules += [("blank", "source"), ("negative", "volume")]
    table_rules = [
        (rule, "*") for rule in ("ohlc", "duplicate_key", "time_order", "row_order")
    ]
    assert_same_rows(
        report_df.filter("n_bad > 0"),
        [(*rule, 1) for rule in column_rules + table_rules],
    )


def test_feature_contract_report_checks_duplicates_globally_and_order_per_batch(run):
    rows = [
        make_desk_feature_row(1),
        make_desk_feature_row(0, math.inf),
        make_desk_feature_row(0, batch_id=2),
        make_desk_feature_row(-1, batch_id=3, snapshot_id=" "),
    ]
    report_df = run(
        feature_quality.feature_contract_report,
        feature_rows=[*rows, *[make_desk_feature_row(0, symbol=None)] * 2],
    )
    rules_violated_once = [
        ("nonfinite", "spread_bps"),
        ("row_order", "*"),
        ("duplicate_key", "*"),
        ("blank", "snapshot_id"),
    ]
    assert_same_rows(
        report_df.filter("n_bad > 0"),
        [("missing", "symbol", 2), *((*rule, 1) for rule in rules_violated_once)],
    )
