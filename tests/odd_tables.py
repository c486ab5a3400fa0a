"""Copy a data directory, adding hot keys and edge-case rows. The added rows are synthetic and often corrupt."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import CSV_HEADER, bar, day

LONG_SERIES_SYMBOL = "LONG"
DUPLICATED_SYMBOL = "COPY"
N_LONG, N_COPIES = 900, 500


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> str:
    """Add edge-case rows to each table and write it as three Parquet files in random row order."""
    rng = random.Random(seed)
    extra_rows_by_table = {
        "market_bars": _bars(rng),
        "curated_bars": [
            bar(-330 + index / 4, 50 + rng.random(), rng.randint(1, 99))
            for index in range(300)
        ],
        "csv_lines": _make_csv_lines(rng),
        "feature_rows": _make_feature_rows(rng),
        "prediction_log": _make_predictions(rng),
        "model_registry": _make_models(),
        "eval_folds": _make_folds(),
    }
    for name, rows in extra_rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        shuffled_indices = rng.sample(range(len(table)), len(table))
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(shuffled_indices[part::3]),
                target_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(target_dir)


def _long_series_day_offset(index: int) -> float:
    """Return a long-series bar's offset in days from the start of the year. Spacing is irregular, with a two-month gap."""
    return index * 0.33 + (index % 3) * 1e-9 + (60 if index > 400 else 0)


def _bars(rng: random.Random) -> list[dict]:
    rows, close = [], 100.0
    for index in range(N_LONG):
        if rng.random() > 0.1:
            close = round(
                close * math.exp(rng.gauss(0, 0.03 if index % 90 < 20 else 0.01)), 2
            )
        event_day = _long_series_day_offset(index)
        # One range of bars is ingested in reverse event-time order; others arrive late at random.
        ingestion_day = (
            340 - index / 100
            if 500 <= index < 650
            else event_day + rng.choice([0.1] * 9 + [rng.uniform(0, 90)])
        )
        volume = (
            rng.choice([0, 7, 7, 7]) if 200 <= index < 260 else rng.randint(1, 2**40)
        )
        rows.append(
            bar(
                event_day,
                close,
                volume,
                symbol=LONG_SERIES_SYMBOL,
                ingested_at=day(ingestion_day),
                export_id=1,
            )
        )
    rows += [
        bar(index, 20.0 + index % 5, 5 + index, symbol=DUPLICATED_SYMBOL, export_id=2)
        for index in range(170, 190)
    ]
    for _ in range(N_COPIES):
        ingestion_day = day(180 + rng.randrange(170))
        rows.append(
            bar(
                180,
                rng.choice([20.0, 21.0]),
                9,
                symbol=DUPLICATED_SYMBOL,
                ingested_at=ingestion_day,
                export_id=3,
            )
        )
    for original_row in rng.sample(rows[:N_LONG], 40):
        rows.append(
            original_row
            | {
                "volume": rng.choice([0, 5]),
                "ingested_at": day(rng.uniform(300, 360)),
                "export_id": 4,
            }
        )

    # These symbols are in code-point order, which differs from their UTF-16 sort order.
    rows += [
        bar(1, symbol=symbol, export_id=5)
        for symbol in ("Z", "a", "~x", "\uff21", "\U0001f4c8")
    ]
    snapshot_ids = [
        "007",
        "7",
        "__HIVE_DEFAULT_PARTITION__",
        "a/b=c",
        "x" * 400,
        "snap-2025-06 ",
        "\x1c",
        "\u200b",
        "*",
    ]
    for index, snapshot_id in enumerate(snapshot_ids * 3):
        rows.append(
            bar(
                index,
                30.0 + index % 4,
                3 + index,
                symbol="IDS",
                snapshot_id=snapshot_id,
                export_id=6,
            )
        )
    closes = [
        0.0,
        5.0,
        -0.0,
        5.0,
        0.0,
        0.0,
        -3.0,
        math.inf,
        math.inf,
        2.0,
        math.nan,
        6.0,
    ]
    rows += [
        bar(index, symbol="ZERO", export_id=7) | {"close": close}
        for index, close in enumerate(closes)
    ]
    rows += [
        bar(-20_090.5 + index, 9.0 + index, symbol="OLD", export_id=8)
        for index in range(3)
    ]
    rows += [
        bar(1, 40.0 + index, symbol="OLD", event_ts=None, export_id=9)
        for index in range(3)
    ]
    return [row | {"row_id": -(10**6) + 7 * index} for index, row in enumerate(rows)]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def make_line(row_index: int = 1, **overrides: str) -> str:
        defaults = dict(
            zip(
                CSV_HEADER.split(","),
                ["", "AAA", "10", "12", "9", "11", "5", "feed", "s1", "2025-06-01"],
            )
        )
        defaults |= {
            "event_ts": f"{day(row_index / 3):%Y-%m-%dT%H:%M:%SZ}",
            "close": f"{rng.uniform(9, 12):.2f}",
        }
        return ",".join(
            (defaults | {"volume": str(rng.randint(1, 99))} | overrides).values()
        )

    timestamps = [
        "2025-02-29",
        "2024-02-29",
        "2025-1-01",
        "2025-01-01T24:00:00Z",
        "2025-01-01T10:00:00",
        " 2025-01-01",
    ]
    prices = ["1e1", "+10.", ".1E2", "1e999", "-inf", '"10"', '""']
    prices += ["Inf", "nan", "10d", "0x10", " 10", "1_0", "١٠", "-"]
    volumes = [
        "+5",
        "-0",
        "007",
        "9223372036854775807",
        "9223372036854775808",
        "5.0",
        "5e0",
        "NaN",
    ]
    texts = [
        '"a,b"',
        '"say ""hi"", twice"',
        '""""',
        '","',
        " x ",
        "NaN",
        "\u3000",
        "back\\slash",
        '"NaN"',
    ]
    files = [
        [CSV_HEADER, *(make_line(index) for index in range(400))],
        [CSV_HEADER],
        ["", make_line()],
        ["symbol,open"],
        [
            f"{CSV_HEADER},close,,note,note",
            make_line(1) + ',x,,"a,""b""",c,surplus',
            "",
            make_line(2),
        ],
        [CSV_HEADER, *(make_line(event_ts=timestamp) for timestamp in timestamps)],
        [
            CSV_HEADER,
            *(make_line(index, open=price) for index, price in enumerate(prices)),
        ],
        [
            CSV_HEADER,
            *(make_line(index, volume=volume) for index, volume in enumerate(volumes)),
        ],
        [
            CSV_HEADER,
            *(make_line(index, source=text) for index, text in enumerate(texts)),
            ",",
            " ",
        ],
        [CSV_HEADER, make_line(1, snapshot_id="007"), make_line(2, snapshot_id="1e3")],
        [CSV_HEADER, make_line(1, snapshot_id="007"), make_line(2)],
        [CSV_HEADER, make_line(1, volume="0"), make_line(2)],
        [CSV_HEADER, make_line(1, symbol="B", volume="-1"), make_line(2)],
        [CSV_HEADER, make_line(2, volume="1.5"), make_line(1)],
        [CSV_HEADER, make_line(1), make_line(2), make_line(1)],
        [CSV_HEADER, make_line(1, source="a\rb"), make_line(2) + "\r"],
    ]
    return [
        {
            "file_id": file_index - 3,
            "line_no": -5 + line_index * (1 + file_index % 3),
            "line_text": text,
        }
        for file_index, lines in enumerate(files)
        for line_index, text in enumerate(lines)
    ]


def _make_feature_rows(rng: random.Random) -> list[dict]:
    def make_row(event_day: float, symbol: str, version: str, **overrides) -> dict:
        return {
            "batch_id": 1,
            "event_ts": day(event_day),
            "symbol": symbol,
            "snapshot_id": "s1",
            "feature_set_version": version,
            "generated_at": day(event_day + rng.choice([0.2, 0.2, 5])),
            "spread_bps": rng.uniform(1, 9),
            "order_imbalance": rng.choice([0.0, -0.0, 0.5]),
            "implied_vol": rng.random(),
            "news_score": 0.0,
            "turnover_ratio": 1e6 + rng.random(),
            "quote_count": rng.randint(0, 5),
        } | overrides

    rows = [
        make_row(
            _long_series_day_offset(index),
            LONG_SERIES_SYMBOL,
            rng.choice(["desk_v1", "desk_v2", "flat"]),
        )
        for index in range(N_LONG)
    ]
    rows += [make_row(-index - 1, "AAA", "flat", batch_id=2) for index in range(3)]
    rows += [
        make_row(180, DUPLICATED_SYMBOL, "desk_v1", batch_id=3) for _ in range(N_COPIES)
    ]
    rows += [make_row(180, DUPLICATED_SYMBOL, "single", batch_id=4)]
    return [row | {"row_id": 3 * index} for index, row in enumerate(rows)]


def _make_predictions(rng: random.Random) -> list[dict]:
    bar_keys = [
        (LONG_SERIES_SYMBOL, _long_series_day_offset(index)) for index in range(N_LONG)
    ] * 2 + [(DUPLICATED_SYMBOL, 180)] * N_COPIES
    rows = [
        {
            "prediction_id": index,
            "model_id": rng.choice([102, 102, 104, 106, 107, 3]),
            "symbol": symbol,
            "event_ts": day(event_day),
            "predicted": rng.choice(
                [
                    0.5,
                    0.5,
                    0.0,
                    1.0,
                    1.5,
                    None,
                    math.nan,
                    rng.random(),
                    rng.random() / 50,
                ]
            ),
            "scored_at": day(event_day + 0.2) + timedelta(days=rng.randrange(-1, 3)),
        }
        for index, (symbol, event_day) in enumerate(bar_keys)
    ]
    return rows + rows[-1:] * 100


def _make_models() -> list[dict]:
    def make_model(model_id: int, weights: list, **overrides) -> dict:
        entries = [
            entry and dict(zip(("feature", "weight"), entry)) for entry in weights
        ]
        defaults = {
            "target": "volatility",
            "stage": "candidate",
            "feature_set_version": "desk_v1",
            "intercept": 0.5,
        }
        return (
            defaults
            | {"model_id": model_id, "weights": entries, "registered_at": day(0)}
            | overrides
        )

    return [
        make_model(1, [("spread_bps", 1.0), ("spread_bps", 2.0)], stage="production"),
        make_model(2, []),
        make_model(3, [("news_score", 1.0)], target="liquidity"),
        make_model(4, [None]),
        make_model(5, [(None, 1.0)]),
        make_model(6, [("spread_bps", None)]),
        make_model(7, [("spread_bps", math.inf)]),
        make_model(8, [("row_id", 1.0)]),
        make_model(9, [], intercept=math.nan),
        make_model(10, [("spread_bps", -500.0)], target="direction"),
    ]


def _make_folds() -> list[dict]:
    periods = [(-900, -800, 10), (0, 100.5, 250), (300, 500, 600), (50, 40, 60)]
    columns = ("train_start", "test_start", "test_end")
    return [
        {"fold_id": -index} | dict(zip(columns, map(day, period)))
        for index, period in enumerate(periods)
    ]
