"""The root output directory for jobs, with one named table per subdirectory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.small_tables import create_local_table
from barsmith.schemas import BAR_KEY
from barsmith.storage.dated import DatePartitionedTable
from barsmith.storage.files import Folder
from barsmith.storage.layouts import PartitionLayout, static_partition, label_of
from barsmith.storage.scratch import create_scratch_folder
from barsmith.storage.tables import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """A directory of :class:`StoredTable` tables, on storage accessible to every executor."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage that lasts until the session ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table or other entry."""
        return f"{self.root.rstrip('/')}/{name}"

    def within(self, name: str) -> Warehouse:
        """Return a warehouse rooted at the given subdirectory."""
        return replace(self, root=self.path(name))

    def table(
        self,
        name: str,
        layout: PartitionLayout | None = None,
        order: Sequence[str] = (),
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), layout, order)

    def dated_table(
        self, name: str, order: Sequence[str] = BAR_KEY
    ) -> DatePartitionedTable:
        """Return a table partitioned by time and symbol, for upserts."""
        return DatePartitionedTable(self.spark, self.path(name), order=order)

    def delivery_number(self, delivery_name: str) -> int:
        """Get or assign a delivery's stable, 1-based sequence number, in first-seen order."""
        folder = Folder(self.spark, self.path("deliveries"))
        entry = f"by_name/{label_of(delivery_name)}"
        if not folder.has(entry):
            number = folder.count_numbered("by_number/{}") + 1
            folder.create_text(f"by_number/{number}", delivery_name)
            folder.create_text(entry, str(number))
        return int(folder.read_text(entry))

    def read(self, name: str) -> DataFrame:
        """Read all published rows of a table."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Overwrite an entire table and read it back."""
        return self.table(name, order=order).overwrite(df)

    def start_parts(self, name: str, schema: str) -> None:
        """Create an empty partitioned table if it does not exist, so it is readable before it has partitions."""
        if not self.table(name).exists():
            self.save_part(name, "none", create_local_table(self.spark, [], schema))

    def save_part(
        self, name: str, partition: str | int, df: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Write a named partition and read it back. Repeated writes overwrite it, so retries add no duplicates."""
        table = self.table(name, static_partition(partition), order)
        partition_value = label_of(str(partition))
        table.publish(df, dropping=table.partitions(by_part=partition_value))
        return table.read(table.partitions(by_part=partition_value))

    def save_part_once(self, name: str, partition: str | int, df: DataFrame) -> None:
        """Like :meth:`save_part`, but skip the write if the partition is already published."""
        if not self.table(name).partitions(by_part=label_of(str(partition))):
            self.save_part(name, partition, df)
