"""SQL fragments shared by the reference queries. They are independent of the Spark code they verify."""

from __future__ import annotations

from collections.abc import Iterable

BAR_NAMES = (
    "event_ts",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "source",
    "snapshot_id",
    "ingested_at",
)
PRICE_NAMES = ("open", "high", "low", "close")
TEXT_NAMES = ("symbol", "source", "snapshot_id")
METADATA_NAMES = (
    "event_ts",
    "symbol",
    "snapshot_id",
    "feature_set_version",
    "generated_at",
)
IDENTIFIER_NAMES = ("symbol", "snapshot_id", "feature_set_version")
DESK_NAMES = (
    "spread_bps",
    "order_imbalance",
    "implied_vol",
    "news_score",
    "turnover_ratio",
    "quote_count",
)
BASIC_NAMES = ("return_1d", "volume_change_1d", "intraday_return", "high_low_range")
PIT_NAMES = (
    "return_1d",
    "return_5d",
    "close_to_ma_5d",
    "close_to_ma_10d",
    "rolling_volatility_5d",
    "high_low_range",
    "volume_change_1d",
    "volume_zscore_5d",
)


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated column list."""
    return ", ".join(names)


def names_where(condition: str, names: Iterable[str]) -> str:
    """Build a SQL list of the column names that satisfy ``condition``, where ``$`` stands for the column."""
    cases = render_each(f"CASE WHEN {condition} THEN '$' END", names)
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def quoted_list(list_expr: str) -> str:
    """Build an expression that formats a SQL list as ``['a', 'b']`` for use in messages."""
    return f"printf('[''%s'']', array_to_string({list_expr}, ''', '''))"


def blank(text: str) -> str:
    """Build a predicate that matches empty or whitespace-only strings."""
    return rf"regexp_full_match({text}, '[\pZ\t-\r\x1c-\x1f\x85]*')"


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def beyond_tolerance(old: str, new: str) -> str:
    """Build a predicate that is true when two numbers differ by more than the floating-point tolerance."""
    return f"abs({new} - {old}) > 1e-8 + 1e-5 * abs({old})"


def mean_rank(value: str, partition_by: str) -> str:
    """Build an expression that ranks a value within its partition, giving ties their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + ({tie_count} - 1) / 2"


def latest(table: str, key: str, order: str) -> str:
    """Build a query that deduplicates on ``key``, keeping the first row by ``order``."""
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def latest_bars(table: str) -> str:
    """Build a query for the latest version of each bar."""
    return latest(table, "symbol, event_ts", "ingested_at DESC, row_id DESC")


IS_VALID_BAR = f"""coalesce(
    event_ts IS NOT NULL AND ingested_at IS NOT NULL AND volume >= 0
    AND {render_each(f"NOT {blank('$')}", TEXT_NAMES, " AND ")}
    AND {render_each("isfinite($) AND $ > 0", PRICE_NAMES, " AND ")}
    AND open BETWEEN low AND high AND close BETWEEN low AND high, false)"""

HAS_MISSING_VALUE = f"{render_each('$ IS NULL', BAR_NAMES, ' OR ')} OR {render_each('isnan($)', PRICE_NAMES, ' OR ')}"
HIGH_TOO_LOW = render_each(
    "coalesce(high < $ AND NOT isnan($), false)", ("open", "close", "low"), " OR "
)
LOW_TOO_HIGH = render_each(
    "coalesce(low > $ AND NOT isnan(low), false)", ("open", "close", "high"), " OR "
)

ACCEPTED = f"""
valid AS (SELECT * FROM market_bars WHERE {IS_VALID_BAR}),
accepted AS ({latest_bars("valid")})"""

EARLIER_BARS = f"""
earlier_rows AS (SELECT * FROM valid WHERE ingested_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'),
earlier_bars AS ({latest_bars("earlier_rows")})"""

VOLUME_CHANGE = """CASE WHEN lag(volume) OVER w > 0 THEN volume / lag(volume) OVER w - 1
                        WHEN lag(volume) OVER w = 0 AND volume > 0 THEN 'inf'::DOUBLE END"""


def snapshot_metadata(version: str) -> str:
    """Build a snapshot's literal ``feature_set_version`` and ``generated_at`` columns."""
    return f"'{version}' AS feature_set_version, TIMESTAMPTZ '2026-01-06 00:00:00+00' AS generated_at"


def basic_features(bars: str, partition_prefix: str = "") -> str:
    """Build a query for basic feature rows with no nulls. ``partition_prefix`` must be empty or end in a comma."""
    return f"""
    SELECT {partition_prefix} event_ts, symbol, snapshot_id, {snapshot_metadata("basic_v1")},
           close / nullif(lag(close) OVER w, 0) - 1 AS return_1d, {VOLUME_CHANGE} AS volume_change_1d,
           close / nullif(open, 0) - 1 AS intraday_return, (high - low) / nullif(close, 0) AS high_low_range
    FROM {bars} WINDOW w AS (PARTITION BY {partition_prefix} symbol ORDER BY event_ts)
    QUALIFY volume_change_1d IS NOT NULL"""


def pit_features(bars: str, partition_prefix: str = "") -> str:
    """Build a query for point-in-time feature rows with no nulls."""
    window = f"WINDOW w AS (PARTITION BY {partition_prefix} symbol ORDER BY event_ts)"
    return f"""
    SELECT {partition_prefix} event_ts, symbol, snapshot_id, {snapshot_metadata("pit_features_v1")},
           return_1d, close / lag(close, 5) OVER w - 1 AS return_5d,
           close / avg(close) OVER (w ROWS 4 PRECEDING) AS close_to_ma_5d,
           close / avg(close) OVER (w ROWS 9 PRECEDING) AS close_to_ma_10d,
           stddev_samp(return_1d) OVER (w ROWS 4 PRECEDING) AS rolling_volatility_5d,
           high - low AS high_low_range, {VOLUME_CHANGE} AS volume_change_1d,
           {volume_zscore(5)} AS volume_zscore_5d
    FROM (SELECT *, close / lag(close) OVER w - 1 AS return_1d FROM {bars} {window}) {window}
    QUALIFY row_number() OVER w > 9 AND volume_change_1d IS NOT NULL AND volume_zscore_5d IS NOT NULL"""


def volume_zscore(window_size: int) -> str:
    """Build the rolling volume z-score over window ``w``. It is null when volume is constant in the frame."""
    over = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return f"""CASE WHEN min(volume) {over} < max(volume) {over}
                    THEN (volume - avg(volume) {over}) / stddev_samp(volume) {over} END"""


def finite_only(features_query: str) -> str:
    """Filter a snapshot query to rows whose features are all finite."""
    return f"SELECT * FROM ({features_query}) WHERE isfinite(COLUMNS(* EXCLUDE ({column_list(METADATA_NAMES)})))"


def labels(bars: str) -> str:
    """Build a query for the absolute return and direction labels of each bar that has a next bar."""
    return f"""
    SELECT event_ts, symbol, snapshot_id, lead(event_ts) OVER w AS label_ts,
           abs(lead(close) OVER w / close - 1) AS target_next_day_abs_return,
           (lead(close) OVER w / close - 1 > 0)::BIGINT AS target_next_day_direction
    FROM {bars} WINDOW w AS (PARTITION BY symbol ORDER BY event_ts) QUALIFY label_ts IS NOT NULL"""


LABELS = f"{ACCEPTED}, next_moves AS ({labels('accepted')})"

EXAMPLES = f"""{LABELS},
examples AS (
    SELECT f.* EXCLUDE (feature_set_version, generated_at), label_ts,
           target_next_day_abs_return, target_next_day_direction
    FROM ({finite_only(pit_features("accepted"))}) f JOIN next_moves USING (symbol, event_ts))"""

DESK_FEATURES = f"""
valid_features AS (
    SELECT * FROM feature_rows
    WHERE event_ts IS NOT NULL AND generated_at IS NOT NULL
      AND {render_each(f"NOT {blank('$')}", IDENTIFIER_NAMES, " AND ")}
      AND {render_each("isfinite($::DOUBLE)", DESK_NAMES, " AND ")}),
published_features AS (
    {latest("valid_features", "event_ts, symbol, snapshot_id, feature_set_version", "generated_at DESC, row_id DESC")}),
current_features AS (
    {latest("valid_features", "event_ts, symbol, feature_set_version", "generated_at DESC, row_id DESC")})"""


def unpivot_desk_features(table: str) -> str:
    """Build a query that unpivots delivered features into ``feature`` and ``value``, keeping the input columns."""
    return render_each(
        f"SELECT *, '$' AS feature, $::DOUBLE AS value FROM {table}",
        DESK_NAMES,
        " UNION ALL ",
    )


PREDICTIONS = f"""
finite_predictions AS (SELECT * FROM prediction_log WHERE isfinite(predicted)),
current_predictions AS (
    {latest("finite_predictions", "model_id, symbol, event_ts", "scored_at DESC, prediction_id DESC")})"""

OUTCOMES = f"""{LABELS}, {PREDICTIONS},
scored AS (
    SELECT model_id, event_ts, symbol, target, predicted,
           CASE target WHEN 'volatility' THEN target_next_day_abs_return ELSE target_next_day_direction END AS outcome
    FROM current_predictions JOIN model_registry USING (model_id) JOIN next_moves USING (symbol, event_ts)
    WHERE target IN ('volatility', 'direction'))"""


def bar_failures(
    missing_condition: str, type_checks: dict[str, str] | None = None
) -> str:
    """Build ``WHEN`` branches reporting a group's first bar rule violation. Each column's type check runs first."""
    get_type_check = (type_checks or {}).get
    text_checks = "".join(
        f"{get_type_check(name, '')} WHEN bool_or({blank(name)}) THEN '{name} must be not null' "
        for name in TEXT_NAMES
    )
    price_checks = "".join(
        f"""{get_type_check(name, "")} WHEN bool_or(isinf({name})) THEN '{name} must contain finite values'
            WHEN bool_or({name} <= 0) THEN 'Price column must be positive: {name}' """
        for name in PRICE_NAMES
    )
    return f"""
    WHEN bool_or({missing_condition}) THEN 'Required columns contain null values.'
    {get_type_check("event_ts", "")} {get_type_check("ingested_at", "")}
    WHEN count(DISTINCT (symbol, event_ts)) < count(*) THEN 'Duplicate primary key found: event_ts + symbol.'
    {text_checks} {price_checks}
    WHEN bool_or(goes_back) THEN 'rows must be ordered by symbol and event_ts'
    {get_type_check("volume", "")}
    WHEN bool_or(volume < 0) THEN 'Volume must be non-negative.'
    WHEN bool_or(descends) THEN 'rows must be ordered by symbol and event_ts'
    WHEN bool_or({HIGH_TOO_LOW} OR {LOW_TOO_HIGH}) THEN 'invalid OHLC relationship'"""


def with_order_flags(table: str, partition_by: str, position: str) -> str:
    """Build a query flagging rows out of order by time within a symbol (``goes_back``) or by key (``descends``)."""
    return f"""
    SELECT *, event_ts < lag(event_ts) OVER (PARTITION BY {partition_by}, symbol ORDER BY {position}) AS goes_back,
           symbol < lag(symbol) OVER w OR (symbol = lag(symbol) OVER w AND event_ts < lag(event_ts) OVER w) AS descends
    FROM {table} WINDOW w AS (PARTITION BY {partition_by} ORDER BY {position})"""
