"""Run an audit on multiple feature builders and save the differences."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from barsmith.audits.builders import Builder, AuditResult
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.warehouse import Warehouse

Audit = Callable[[DataFrame, Builder], AuditResult]


def audit_builders(
    bars: DataFrame, builders: Mapping[str, Builder], audit: Audit, warehouse: Warehouse
) -> DataFrame:
    """Return one audit summary row per builder and save the mismatched rows to ``audits/differences``."""
    summaries = []
    with scratch_scope(warehouse.spark):
        bars = materialize(bars)
        for name, builder in builders.items():
            result = audit(bars, builder)
            differences = result.differences.withColumn("builder", lit(name))
            summary = warehouse.save_part("audits/differences", name, differences).agg(
                lit(name).alias("builder"),
                lit(result.first_build.count()).cast("long").alias("n_rows"),
                *(
                    count_if(col("change") == kind).alias(f"n_{kind}")
                    for kind in ("added", "removed", "changed")
                ),
                (count("*") == 0).alias("passed"),
            )
            summaries.append(summary)
    return reduce(DataFrame.union, summaries)
