"""Parquet tables that follow the write-audit-publish pattern.

Overwriting Parquet in place loses data when a job fails midway. Instead, every write goes to a new
directory under ``data/``. Publishing adds a numbered JSON file to ``commits/`` that maps each partition
to its current directory, so readers always see a consistent snapshot.

Nothing is overwritten or deleted, and all commit files must be retained. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    concat,
    concat_ws,
    count,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from barsmith.storage.files import Folder, escape_glob
from barsmith.storage.layouts import PartitionLayout

Check = Callable[[DataFrame], None]

# The single partition of an unpartitioned table.
_ROOT_PARTITION = ""
_COMMIT_FILE_TEMPLATE = "{:08d}.json"


@dataclass(frozen=True)
class Commit:
    """Metadata for a published table snapshot."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    """Maps each partition to the ID of the write that contains its data."""
    schemas: dict[str, str] = field(default_factory=dict)
    """Maps each active write ID to its schema. The last entry is for the latest write, even if it was empty."""
    note: dict[str, Any] = field(default_factory=dict)
    """Job progress metadata, committed atomically with the data."""


class StoredTable:
    """A table at ``path``, partitioned by ``layout`` and sorted by ``order`` within each partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._layout = dict(layout or {})
        self.order = tuple(order)
        self._commits = Folder(spark, f"{self.path}/commits")

    @property
    def layout(self) -> PartitionLayout:
        """The table's partition layout."""
        return self._layout

    def current(self) -> Commit:
        """Return the latest commit. Its number is 0 if nothing has been published."""
        latest = self._commits.count_numbered(_COMMIT_FILE_TEMPLATE)
        return (
            Commit(
                **json.loads(
                    self._commits.read_text(_COMMIT_FILE_TEMPLATE.format(latest))
                )
            )
            if latest
            else Commit()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.current().number > 0

    def partitions(self, **filters: str) -> list[str]:
        """List the stored partitions, optionally filtered by partition values such as ``by_model_id="7"``."""
        required = {f"{column}={value}" for column, value in filters.items()}
        return [
            name
            for name in self.current().partitions
            if required <= set(name.split("/"))
        ]

    def partitions_written_after(self, commit_number: int) -> list[str]:
        """List the stored partitions that were written after the given commit."""
        return [
            name
            for name, write_id in self.current().partitions.items()
            if int(write_id.split("-")[0]) > commit_number
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the target partitions of the rows in ``df``."""
        return sorted(
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        )

    def stored_partitions_of(self, df: DataFrame) -> list[str]:
        """List the partitions from :meth:`partitions_of` that already exist in the table."""
        return sorted(set(self.partitions_of(df)) & set(self.partitions()))

    def sizes_of(self, df: DataFrame, key: Sequence[str] = ()) -> dict[str, int]:
        """Count the rows of ``df`` per target partition or, with ``key``, estimate the number of distinct keys."""
        size = approx_count_distinct(xxhash64(*key)) if key else count("*")
        return dict(df.groupBy(self.partition_name()).agg(size).collect())

    def in_partitions(self, partitions: Iterable[str]) -> Column:
        """Return a predicate that matches rows belonging to any of the given partitions."""
        return self.partition_name().isin(list(partitions))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. Partitions that are not requested are pruned before file listing.

        Partitions may have different schemas; missing columns are filled with nulls.
        """
        dfs = self.read_by_schema(partitions)
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def read_by_schema(
        self, partitions: Iterable[str] | None = None
    ) -> list[DataFrame]:
        """Like :meth:`read`, but return one DataFrame per distinct schema, and always at least one."""
        commit = self.current()
        if not commit.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders_by_schema = defaultdict(list)
        for partition in commit.partitions if partitions is None else partitions:
            if write_id := commit.partitions.get(partition):
                folders_by_schema[commit.schemas[write_id]].append(
                    f"{write_id}/{partition}"
                )
        if not folders_by_schema:
            return [self._scan(list(commit.schemas.values())[-1], [])]
        return [
            self._scan(schema, folders) for schema, folders in folders_by_schema.items()
        ]

    def publish(
        self,
        df: DataFrame,
        *,
        dropping: Iterable[str] = (),
        check: Check | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop those listed in ``dropping``.

        ``check`` validates the staged data before it becomes visible; if it raises, the table is
        unchanged. ``note`` is merged into the table's commit metadata in the same commit.
        """
        base = self.current()
        dropped = set(dropping)
        partitions = {
            name: existing_id
            for name, existing_id in base.partitions.items()
            if name not in dropped
        }
        if any(re.findall(r"(\w+)=", name) != list(self.layout) for name in partitions):
            raise ValueError(
                f"the table at {self.path} is not divided by {list(self.layout)}"
            )

        write_id = f"{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        schema = df.schema.toNullable().json()
        written_partitions = self._write(df, write_id)
        if check is not None and written_partitions:
            check(
                self._scan(
                    schema,
                    [f"{write_id}/{partition}" for partition in written_partitions],
                )
            )

        partitions.update(dict.fromkeys(written_partitions, write_id))
        active_write_ids = set(partitions.values())
        schemas = {
            name: stored_schema
            for name, stored_schema in base.schemas.items()
            if name in active_write_ids
        }
        commit = Commit(
            base.number + 1,
            partitions,
            {**schemas, write_id: schema},
            {**base.note, **(note or {})},
        )
        self._commits.create_text(
            _COMMIT_FILE_TEMPLATE.format(commit.number), json.dumps(asdict(commit))
        )

    def overwrite(
        self,
        df: DataFrame,
        *,
        check: Check | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the entire table and read it back."""
        self.publish(df, dropping=self.partitions(), check=check, note=note)
        return self.read()

    def rewrite(
        self,
        df: DataFrame,
        incoming_counts: Mapping[str, int],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the given partitions with ``df``.

        ``incoming_counts`` maps each partition to an approximate upper bound on the number of rows it gains.
        """
        self.publish(df, dropping=incoming_counts, note=note)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or incomplete writes, for a retention job to expire."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        in_use = {
            f"{write_id}/{name}".rstrip("/")
            for name, write_id in self.current().partitions.items()
        }
        depth = max((folder.count("/") for folder in in_use), default=0)
        return [
            f"{data_dir.path}/{folder}"
            for folder in data_dir.find("*" + "/*=*" * depth)
            if folder not in in_use
        ]

    def partition_name(self) -> Column:
        """Return an expression for the name of each row's partition."""
        return concat_ws(
            "/",
            *(
                concat(lit(f"{column}="), value)
                for column, value in self.layout.items()
            ),
        )

    def _write(self, df: DataFrame, write_id: str) -> list[str]:
        """Write ``df`` and return the names of the written partitions."""
        if conflicts := set(self.layout) & {name.lower() for name in df.columns}:
            raise ValueError(
                f"these column names are needed for the table's folders: {sorted(conflicts)}"
            )
        folder = Folder(self.spark, f"{self.path}/data/{write_id}")
        output_df = df.withColumns(self.layout)
        if self.order:
            output_df = self._sorted(output_df)
        self._write_files(output_df, folder.path)
        if not self.layout:
            return [_ROOT_PARTITION]
        return folder.find("/".join(f"{column}=*" for column in self.layout))

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort globally by the partition and sort columns.

        Range partitioning spreads a large partition over many tasks and keeps its file names in sort order.
        """
        return df.orderBy(*self.layout, *self.order)

    def _scan(self, schema_json: str, folders: Sequence[str]) -> DataFrame:
        return self._read_files(
            schema_json,
            [escape_glob(f"{self.path}/data/{folder}") for folder in folders],
        )

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy(*self.layout).parquet(path)

    def _read_files(self, schema_json: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
