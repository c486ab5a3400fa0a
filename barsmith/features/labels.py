"""Labels derived from each symbol's next close. This is the only module that looks ahead in time.

A label is keyed by the earlier bar. The next bar is the next row in the series, regardless of the time gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barsmith.contracts.order import Position
from barsmith.contracts.verdicts import validate_market_bars
from barsmith.functions.neighbours import WindowAccessor
from barsmith.functions.scalar import as_double, divide, nan_to_null
from barsmith.operators.keys import KeyedRows
from barsmith.operators.windows import with_symbol_windows, with_neighbours
from barsmith.schemas import ABS_RETURN_LABEL, BAR_KEY, DIRECTION_LABEL

LABEL_METADATA = ("event_ts", "symbol", "snapshot_id")
LABEL_VALUES = ("label_ts", ABS_RETURN_LABEL, DIRECTION_LABEL)


def build_next_day_volatility_labels(
    market_bars: DataFrame,
    *,
    validate: bool = True,
    position: Position = None,
    ordered: bool = True,
) -> DataFrame:
    """Label each bar with the absolute return to the next bar, dropping each symbol's last bar.

    See :func:`barsmith.features.builders.build_snapshot` for options.
    """
    if validate:
        validate_market_bars(market_bars, position=position)
    labels_df = compute_labels(market_bars).select(*LABEL_METADATA, ABS_RETURN_LABEL)
    return labels_df.orderBy(*BAR_KEY) if ordered else labels_df


def build_next_day_direction_labels(
    market_bars: DataFrame, *, position: str | None = None, ordered: bool = True
) -> DataFrame:
    """Label each bar 1 if the next close is higher and 0 otherwise, without validating the input.

    Only ``event_ts``, ``symbol``, ``snapshot_id`` and ``close`` are required. Null symbols are dropped
    and null timestamps sort last. A row with an undefined return gets no label but still counts in the
    window. Ties on symbol and time are broken by ``position`` if given, else by ``snapshot_id`` and ``close``.
    """
    order = [
        "_untimed",
        "event_ts",
        *(["snapshot_id", "close"] if position is None else [position]),
    ]
    bars = market_bars.filter(col("symbol").isNotNull()).withColumn(
        "_untimed", col("event_ts").isNull()
    )
    labels_df = with_neighbours(bars, ["symbol"], order, label_columns).filter(
        has_labels()
    )
    if ordered:
        labels_df = labels_df.orderBy("symbol", *order)
    return labels_df.select(*LABEL_METADATA, DIRECTION_LABEL)


def next_bar_columns(bars: WindowAccessor) -> dict[str, Column]:
    """Return expressions for the next bar's timestamp, close and signed return; null where undefined."""
    next_close = bars.ahead("close").cast("double")
    return {
        "next_event_ts": bars.ahead("event_ts"),
        "next_close": next_close,
        "next_day_return": nan_to_null(divide(next_close, as_double("close")) - 1),
    }


def label_columns(bars: WindowAccessor) -> dict[str, Column]:
    """Return expressions for both labels and ``label_ts``, the time at which they become known."""
    next_bar = next_bar_columns(bars)
    return {
        "label_ts": next_bar["next_event_ts"],
        ABS_RETURN_LABEL: F.abs(next_bar["next_day_return"]),
        DIRECTION_LABEL: (next_bar["next_day_return"] > 0).cast("long"),
    }


def with_next_bar(bars: KeyedRows) -> DataFrame:
    """Add :func:`next_bar_columns` to every bar."""
    return with_symbol_windows(bars, next_bar_columns)


def compute_labels(bars: KeyedRows) -> DataFrame:
    """Compute the absolute return and direction labels for every bar that has a next bar."""
    return (
        with_symbol_windows(bars, label_columns)
        .filter(has_labels())
        .select(*LABEL_METADATA, *LABEL_VALUES)
    )


def has_labels() -> Column:
    """Return a predicate that is true where the labels from :func:`label_columns` are defined."""
    return col(ABS_RETURN_LABEL).isNotNull()
