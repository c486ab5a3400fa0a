"""Export bars as CSV that round-trips losslessly, with one directory of sorted files per data version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.contracts.acceptance import get_accepted_bars, invalid_bars
from barsmith.contracts.csv_exports import ValidatedExports
from barsmith.functions.times import format_iso_timestamp
from barsmith.plans.intake import BAR_QUARANTINE
from barsmith.schemas import BAR_COLUMNS, BAR_KEY, BAR_TIMESTAMP_COLUMNS
from barsmith.sources.csv_bars import (
    ISO_TIMESTAMP_PATTERN,
    QUOTED_DIALECT,
    parse_records,
    parse_cell,
    scan_records,
)
from barsmith.storage.layouts import partition_by_snapshot, label_of
from barsmith.storage.scratch import scratch_scope
from barsmith.storage.tables import StoredTable
from barsmith.storage.warehouse import Warehouse

# Cells may contain line breaks, so the files are not splittable. Cap their size to keep read tasks small.
ROWS_PER_FILE = 1_000_000


class CsvSnapshots(StoredTable):
    """A table stored as CSV files, each with a header and sorted by symbol and time.

    Reading the table returns raw CSV records. Use :meth:`bars` for parsed values.
    """

    def __init__(
        self, warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        super().__init__(
            warehouse.spark,
            warehouse.path("exports/csv"),
            partition_by_snapshot(),
            BAR_KEY,
        )
        self._rows_per_file = rows_per_file

    def export(self, bars: DataFrame) -> None:
        """Overwrite all snapshots. If a written file violates the bar contract, raise and keep the existing ones."""
        with scratch_scope(self.spark):
            self.publish(
                bars.select(*BAR_COLUMNS),
                dropping=self.partitions(),
                check=_validate_files,
            )

    def bars(self, snapshot_id: str | None = None) -> DataFrame:
        """Parse the bars from one or all snapshots, keeping each raw timestamp string as ``<name>_text``."""
        partitions = (
            None
            if snapshot_id is None
            else self.partitions(by_snapshot_id=label_of(snapshot_id))
        )
        cells = {name: col("cells")[index] for index, name in enumerate(BAR_COLUMNS)}
        data_rows = self.read(partitions).filter(cells["event_ts"] != "event_ts")
        return data_rows.select(
            *(
                parse_cell(name, cell, ISO_TIMESTAMP_PATTERN).alias(name)
                for name, cell in cells.items()
            ),
            *(cells[name].alias(f"{name}_text") for name in BAR_TIMESTAMP_COLUMNS),
        )

    def folders(self) -> list[str]:
        """Return the export directories, one per snapshot."""
        return [
            f"{self.path}/data/{write_id}/{name}"
            for name, write_id in self.current().partitions.items()
        ]

    def _write_files(self, rows: DataFrame, path: str) -> None:
        formatted = rows.withColumns(
            {name: format_iso_timestamp(col(name)) for name in BAR_TIMESTAMP_COLUMNS}
        )
        writer = formatted.write.partitionBy(*self.layout).options(
            **QUOTED_DIALECT, maxRecordsPerFile=self._rows_per_file
        )
        writer.csv(path, header=True, quoteAll=True)

    def _read_files(self, schema: str, paths: Sequence[str]) -> DataFrame:
        return scan_records(self.spark, paths)


def export_csv_snapshots(deliveries: DataFrame, warehouse: Warehouse) -> CsvSnapshots:
    """Export the accepted bars by ``snapshot_id``, and quarantine the invalid rows."""
    warehouse.save(BAR_QUARANTINE, invalid_bars(deliveries))
    snapshots = CsvSnapshots(warehouse)
    snapshots.export(get_accepted_bars(deliveries))
    return snapshots


def _validate_files(records: DataFrame) -> None:
    ValidatedExports(parse_records(records)).raise_first_failure()
