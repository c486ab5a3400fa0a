"""Pass/fail validation that reports the first violated rule for a table or for each delivery in it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from barsmith.contracts.bars import BAR_CONTRACT
from barsmith.contracts.order import (
    Position,
    RowOrder,
    current_key,
    position_columns,
    previous_key,
    infer_row_order,
    time_order_breaks,
    with_position,
    with_previous_key,
)
from barsmith.contracts.rules import (
    DUPLICATE_KEY,
    ROW_ORDER,
    SCHEMA,
    TIME_ORDER,
    Contract,
    ContractViolation,
    Rule,
)
from barsmith.contracts.screening import is_valid_and_strictly_sorted
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT
from barsmith.functions.scalar import null_to_false
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import repeated_keys
from barsmith.schemas import tag_load_columns
from barsmith.storage.scratch import materialize

Search = Callable[[DataFrame], DataFrame]
"""A function that returns the rows or keys violating a rule."""


def validate_market_bars(
    bars: DataFrame, *, position: Position = RowOrder.STORED
) -> None:
    """Validate against the bar contract, raising :class:`ContractViolation` for the first violated rule.

    ``position`` defines the row order: a :class:`RowOrder`, one or more columns, or ``None`` for
    an unordered table such as a database view. Extra columns are allowed.
    """
    validate(bars, BAR_CONTRACT, position=position)


def validate_feature_snapshot(
    snapshot: DataFrame,
    *,
    position: Position = RowOrder.STORED,
    load_columns: Sequence[str] = (),
) -> None:
    """Validate against the snapshot contract, raising :class:`ContractViolation` for the first violated rule.

    See :func:`validate_market_bars` for ``position``. Every non-metadata column is treated as a feature,
    except position columns and ``load_columns``, which record row lineage.
    """
    validate(
        tag_load_columns(snapshot, *load_columns), SNAPSHOT_CONTRACT, position=position
    )


def validate(
    df: DataFrame, contract: Contract, *, position: Position, by: Sequence[str] = ()
) -> None:
    """Raise the first violation in the table or, if ``by`` is given, in the first failing delivery."""
    if position is RowOrder.STORED:
        position = infer_row_order(df)
    can_use_fast_path = isinstance(position, RowOrder) and contract.fits(df.schema)
    if can_use_fast_path and is_valid_and_strictly_sorted(
        df, contract.is_valid_row(df.schema), position, by
    ):
        return
    failed_df = verdicts(df, contract, position=position, by=by).filter(~col("passed"))
    first_message = failed_df.agg(F.min(struct(*by, "message"))["message"]).first()[0]
    if first_message is not None:
        raise ContractViolation(first_message)


def verdicts(
    df: DataFrame, contract: Contract, *, position: Position, by: Sequence[str] = ()
) -> DataFrame:
    """Validate each delivery (``by`` group) independently, returning ``n_rows``, ``passed`` and ``message``."""
    rules = contract.rules(
        tag_load_columns(df, *position_columns(position), *by).schema
    )
    if rules[0].name == SCHEMA:
        position = None
    positioned_df, order = with_position(df, position)
    return apply_rules(positioned_df, rules, contract.key, by=by, order=order)


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    key_columns: Sequence[str],
    *,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Evaluate an ordered list of rules and return one validation result per ``by`` group.

    Rules after a failing schema rule are skipped: they cannot be the first violation and may
    reference the mistyped column.
    """
    last_rank = next(
        (rank for rank, rule in enumerate(rules) if rule.name == SCHEMA), len(rules)
    )
    failures, cross_row_violations = [], {}
    for rank, rule in enumerate(rules[: last_rank + 1]):
        violation = struct(lit(rank).alias("rank"), lit(rule.message).alias("message"))
        if (failure := rule.failure()) is None:
            cross_row_violations[rule.name] = violation
        else:
            failures.append(when(failure, violation))
    checks: dict[str, Search] = {
        DUPLICATE_KEY: lambda rows: repeated_keys(
            rows, list(dict.fromkeys([*by, *key_columns]))
        ),
        TIME_ORDER: lambda rows: time_order_breaks(rows, order, by),
    }

    # Evaluate all row-level rules in a single aggregation.
    results_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"), coalesce(*failures).alias("finding")
    )
    if order and ROW_ORDER in cross_row_violations:
        non_ascending_df = _find_non_ascending_groups(
            df, by, order, cross_row_violations.pop(ROW_ORDER)
        )
        results_df = materialize(
            _get_first_violation(
                [results_df, non_ascending_df], by, bool_or("stalls").alias("stalls")
            )
        )
        rows_to_check = _get_rows_to_check(df, results_df, by, cross_row_violations)
    else:
        rows_to_check = (
            {DUPLICATE_KEY: df} if DUPLICATE_KEY in cross_row_violations else {}
        )

    cross_row_dfs = [
        checks[name](rows).select(*by, cross_row_violations[name].alias("finding"))
        for name, rows in rows_to_check.items()
    ]
    message = col("finding.message")
    return _get_first_violation([results_df, *cross_row_dfs], by).select(
        *by, "n_rows", message.isNull().alias("passed"), message
    )


def _get_first_violation(
    result_dfs: Sequence[DataFrame], by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs
    )
    return combined_df.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), F.min("finding").alias("finding"), *extra_aggs
    )


def _find_non_ascending_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[str], violation: Column
) -> DataFrame:
    """Return groups whose keys are not strictly increasing, reporting ``violation`` only if a key decreases."""
    non_ascending_df = with_previous_key(df, by, order).filter(
        current_key() <= previous_key()
    )
    has_decrease = bool_or(current_key() < previous_key())
    return non_ascending_df.groupBy(*by).agg(
        (count("*") > 0).alias("stalls"), when(has_decrease, violation).alias("finding")
    )


def _get_rows_to_check(
    df: DataFrame,
    results_df: DataFrame,
    by: Sequence[str],
    cross_row_violations: Mapping[str, Column],
) -> dict[str, DataFrame]:
    """Map each rule that needs its own shuffle to the rows of the groups whose result it could still change.

    A strictly increasing group cannot have duplicate keys or out-of-order timestamps, so those
    deliveries are always skipped.
    """
    current_violation = col("finding")
    needs_check = {
        name: col("stalls")
        & ~null_to_false(
            (current_violation < violation)
            | (current_violation["message"] == violation["message"])
        )
        for name, violation in cross_row_violations.items()
    }
    has_candidates = results_df.agg(
        *(bool_or(condition).alias(name) for name, condition in needs_check.items())
    ).first()
    return {
        name: _filter_to_groups(df, results_df.filter(condition), by)
        for name, condition in needs_check.items()
        if has_candidates[name]
    }


def _filter_to_groups(
    df: DataFrame, groups_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the given groups, using a struct join key for null-safe matching."""
    if not by:
        return df
    group_key = struct(*by).alias("_group")
    return join_lookup(
        df.select("*", group_key), groups_df.select(group_key), ["_group"], "left_semi"
    )
