"""Replay stored tables through a streaming job, to backfill a new warehouse or test the job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from barsmith.storage.scratch import create_scratch_folder
from barsmith.streaming.batches import run_available_now

DeliveryWriter = Callable[[DataFrame, str], None]


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


class ReplaySource:
    """Writes a table to a landing directory in chunks, ordered by the non-null ``position`` column."""

    def __init__(
        self, df: DataFrame, position: str, deliver: DeliveryWriter = _append_parquet
    ) -> None:
        self.folder = create_scratch_folder(df.sparkSession, "landing")
        self._table = df
        self._position = col(position)
        self._deliver = deliver

    def stream(self) -> DataFrame:
        """Read the landing directory as a stream with the table's schema. Each delivery is one micro-batch."""
        return self._table.sparkSession.readStream.schema(self._table.schema).parquet(
            self.folder
        )

    def deliveries(self, count: int) -> Iterator[None]:
        """Write ``count`` deliveries of roughly equal size, one per iteration."""
        quantiles = [i / count for i in range(count)]
        lower_bounds = (
            self._table.agg(percentile_approx(self._position, quantiles)).first()[0]
            or [0] * count
        )
        bound_predicates = [
            lit(True),
            *(self._position >= bound for bound in lower_bounds[1:]),
            lit(False),
        ]
        for at_or_after_start, at_or_after_end in pairwise(bound_predicates):
            self._deliver(
                self._table.filter(at_or_after_start & ~at_or_after_end), self.folder
            )
            yield


def run_replay(
    writer: DataStreamWriter, *sources: ReplaySource, deliveries: int = 3
) -> None:
    """Run a job once after each delivery from its sources. It stops between runs and resumes from its checkpoint."""
    for _ in zip(*(source.deliveries(deliveries) for source in sources)):
        run_available_now(writer)
