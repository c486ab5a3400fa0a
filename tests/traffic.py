"""Test helpers for counting the rows a job shuffles and writes to Parquet."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@dataclass
class DataMovementMetrics:
    """Written and shuffled row counts by column or nested field name, plus the fields that pass through a sort."""

    written: Counter[str] = field(default_factory=Counter)
    shuffled: Counter[str] = field(default_factory=Counter)
    sorted_fields: set[str] = field(default_factory=set)


@contextmanager
def recorded_traffic() -> Iterator[DataMovementMetrics]:
    """Collect metrics for each Parquet write in the block by executing its plan one extra time."""
    metrics = DataMovementMetrics()
    original_parquet = DataFrameWriter.parquet

    def record_metrics_and_write(writer: DataFrameWriter, path: str) -> None:
        execution = writer._df.select("*")._jdf.queryExecution()
        n_rows = execution.toRdd().count()
        metrics.written.update(
            dict.fromkeys(_get_field_names(execution.executedPlan()), n_rows)
        )
        for node in _walk_plan(execution.executedPlan()):
            if node.nodeName() == "Exchange":
                n_shuffled = node.metrics().apply("shuffleRecordsWritten").value()
                metrics.shuffled.update(
                    dict.fromkeys(_get_field_names(node), n_shuffled)
                )
            elif node.nodeName() == "Sort":
                metrics.sorted_fields |= _get_field_names(node)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_metrics_and_write):
        yield metrics


def _get_field_names(node) -> set[str]:
    return set(re.findall(r"(\w+):", node.schema().catalogString()))


def _walk_plan(node) -> Iterator:
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index))
