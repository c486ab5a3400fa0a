"""Validate CSV exports against the bar contract. Columns and types can vary from file to file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, size, when

from barsmith.contracts.bars import MESSAGES, build_bar_rules
from barsmith.contracts.rules import ContractViolation, Rule
from barsmith.contracts.verdicts import apply_rules
from barsmith.functions.scalar import listing
from barsmith.operators.joins import join_lookup
from barsmith.schemas import BAR_COLUMNS, BAR_KEY, BAR_STRING_COLUMNS
from barsmith.sources.csv_bars import (
    CsvExports,
    has_type_mismatch,
    detect_header_drift,
    is_unparseable,
)
from barsmith.storage.scratch import materialize


class ValidatedExports:
    """CSV exports with file-level validation results."""

    def __init__(self, exports: CsvExports) -> None:
        self._rows = exports.rows
        self.verdicts = materialize(
            _validate_files(
                self._rows, detect_header_drift(exports), exports.has_literal_text
            )
        )
        """One row per export: ``file_id``, ``n_rows``, ``passed`` and the ``message`` of its first failure."""

    def passing_bars(self) -> DataFrame:
        """Return the bars from exports that passed validation, with their ``file_id``."""
        valid_files = self.verdicts.filter("passed").select("file_id")
        return join_lookup(
            self._rows.select("file_id", *BAR_COLUMNS),
            valid_files,
            ["file_id"],
            "left_semi",
        )

    def raise_first_failure(self) -> None:
        """Raise :class:`ContractViolation` for the first export that failed validation, if any."""
        if (
            first_failure := self.verdicts.filter(~col("passed"))
            .orderBy("file_id")
            .first()
        ):
            raise ContractViolation(f"{first_failure.file_id}: {first_failure.message}")


def _validate_files(
    rows: DataFrame, headers: DataFrame, has_literal_text: bool
) -> DataFrame:
    """Validate each file. Missing columns take precedence and are the only way a file without data rows can fail."""
    rules = list(
        build_bar_rules(_is_missing, partial(_build_type_rules, has_literal_text))
    )
    file_key = "file_id"
    if dict(rows.dtypes)[file_key] == "string":
        # Use a surrogate key: the order check sorts every row, and a path is several times the size of the other columns.
        file_key = "file_no"
        headers = materialize(
            headers.withColumn(file_key, monotonically_increasing_id())
        )
        rows = join_lookup(rows, headers.select("file_id", file_key), ["file_id"]).drop(
            "file_id"
        )
    rule_results = apply_rules(rows, rules, BAR_KEY, by=[file_key], order=["line_no"])
    missing_columns = col("missing_columns")
    message = when(
        size(missing_columns) > 0, listing(MESSAGES["absent"], missing_columns)
    ).otherwise(col("message"))
    return headers.join(rule_results, file_key, "left").select(
        "file_id",
        col("n_data_lines").alias("n_rows"),
        message.isNull().alias("passed"),
        message.alias("message"),
    )


def _is_missing(name: str) -> Column:
    return col(name).isNull() & ~is_unparseable(name)


def _build_type_rules(
    has_literal_text: bool, name: str, family: str, message: str
) -> list[Rule]:
    if has_literal_text and name in BAR_STRING_COLUMNS:
        return []
    return [Rule("wrong_type", name, message, fails=has_type_mismatch(name))]
