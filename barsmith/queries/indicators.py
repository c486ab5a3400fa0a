"""Individual indicators for every bar, including bars excluded from snapshots. Undefined values are null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.contracts.acceptance import filter_valid_bars
from barsmith.features import definitions
from barsmith.features.definitions import POINT_IN_TIME_FEATURES
from barsmith.functions.neighbours import Formulas, WindowAccessor
from barsmith.functions.scalar import is_finite, nan_to_null
from barsmith.operators.keys import KeyedRows
from barsmith.operators.windows import with_symbol_windows
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import InputTables

_SERIES = "WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)"


def _with_indicators(
    bars: KeyedRows, *names: str, parts: Formulas = lambda window: {}
) -> DataFrame:
    """Add the named point-in-time features and the intermediate columns defined by ``parts``."""

    def build_expressions(window: WindowAccessor) -> dict[str, Column]:
        return {
            **parts(window),
            **{
                name: nan_to_null(POINT_IN_TIME_FEATURES.features[name](window))
                for name in names
            },
        }

    return with_symbol_windows(bars, build_expressions)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-bar and 5-bar trailing returns for each bar."""
    indicators_df = _with_indicators(
        InputTables(spark, data_dir).bars(), "return_1d", "return_5d"
    )
    return indicators_df.select("event_ts", "symbol", "close", "return_1d", "return_5d")


TRAILING_RETURNS_SQL = f"""
WITH {sql.ACCEPTED}
SELECT event_ts, symbol, close, close / lag(close) OVER w - 1 AS return_1d,
       close / lag(close, 5) OVER w - 1 AS return_5d
FROM accepted {_SERIES}"""


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's relative volume change: infinite if volume rises from zero, null if it stays at zero."""
    indicators_df = _with_indicators(
        InputTables(spark, data_dir).bars(),
        "volume_change_1d",
        parts=lambda window: {"previous_volume": window.back("volume")},
    )
    return indicators_df.select(
        "event_ts", "symbol", "volume", "previous_volume", "volume_change_1d"
    )


VOLUME_CHANGE_SQL = f"""
WITH {sql.ACCEPTED}
SELECT event_ts, symbol, volume, lag(volume) OVER w AS previous_volume, {sql.VOLUME_CHANGE} AS volume_change_1d
FROM accepted {_SERIES}"""


def bar_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level features for each valid row: intraday return, relative range and absolute range."""
    return filter_valid_bars(InputTables(spark, data_dir).deliveries()).select(
        "row_id",
        "event_ts",
        "symbol",
        definitions.intraday_return().alias("intraday_return"),
        definitions.relative_range().alias("range_relative"),
        definitions.absolute_range().alias("range_absolute"),
    )


BAR_SHAPE_FEATURES_SQL = f"""
SELECT row_id, event_ts, symbol, close / open - 1 AS intraday_return,
       (high - low) / close AS range_relative, high - low AS range_absolute
FROM market_bars WHERE {sql.IS_VALID_BAR}"""


def moving_average_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-bar and 10-bar moving averages and close-to-average ratios over finite, positive curated closes."""
    close = col("close")
    indicators_df = _with_indicators(
        InputTables(spark, data_dir)
        .table("curated_bars")
        .filter(is_finite(close) & (close > 0)),
        "close_to_ma_5d",
        "close_to_ma_10d",
        parts=lambda window: {
            f"ma_{length}d": window.history("close").mean(length) for length in (5, 10)
        },
    )
    return indicators_df.select(
        "event_ts", "symbol", "ma_5d", "ma_10d", "close_to_ma_5d", "close_to_ma_10d"
    )


MOVING_AVERAGE_RATIOS_SQL = f"""
SELECT event_ts, symbol,
       CASE WHEN row_number() OVER w >= 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma_5d,
       CASE WHEN row_number() OVER w >= 10 THEN avg(close) OVER (w ROWS 9 PRECEDING) END AS ma_10d,
       close / ma_5d AS close_to_ma_5d, close / ma_10d AS close_to_ma_10d
FROM curated_bars WHERE isfinite(close) AND close > 0 {_SERIES}"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's rolling volatility as the sample standard deviation of its last five returns."""
    indicators_df = _with_indicators(
        InputTables(spark, data_dir).bars(), "rolling_volatility_5d"
    )
    return indicators_df.select("event_ts", "symbol", "rolling_volatility_5d")


ROLLING_VOLATILITY_SQL = f"""
WITH {sql.ACCEPTED}, returns AS (SELECT *, close / lag(close) OVER w - 1 AS r FROM accepted {_SERIES})
SELECT event_ts, symbol,
       CASE WHEN row_number() OVER w > 5 THEN stddev_samp(r) OVER (w ROWS 4 PRECEDING) END AS rolling_volatility_5d
FROM returns {_SERIES}"""


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume z-score and the underlying 5-bar rolling mean and standard deviation."""

    def build_volume_stats(window: WindowAccessor) -> dict[str, Column]:
        volumes = window.history("volume")
        return {
            "volume_mean_5d": volumes.mean(5),
            "volume_std_5d": volumes.deviation(5),
        }

    indicators_df = _with_indicators(
        InputTables(spark, data_dir).bars(),
        "volume_zscore_5d",
        parts=build_volume_stats,
    )
    return indicators_df.select(
        "event_ts", "symbol", "volume_mean_5d", "volume_std_5d", "volume_zscore_5d"
    )


VOLUME_ZSCORE_SQL = f"""
WITH {sql.ACCEPTED}
SELECT event_ts, symbol,
       CASE WHEN row_number() OVER w >= 5 THEN avg(volume) OVER (w ROWS 4 PRECEDING) END AS volume_mean_5d,
       CASE WHEN row_number() OVER w >= 5 THEN stddev_samp(volume) OVER (w ROWS 4 PRECEDING) END AS volume_std_5d,
       CASE WHEN row_number() OVER w >= 5 THEN {sql.volume_zscore(5)} END AS volume_zscore_5d
FROM accepted {_SERIES}"""
