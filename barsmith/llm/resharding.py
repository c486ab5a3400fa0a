"""Change the number or sizes of a corpus's shards with minimal data movement.

Rows are hashed into blocks within their old shards. A minimum-cost flow from the old sizes to the new
capacities determines how many bytes move between shards (see :mod:`barsmith.llm.shard_plan`), and blocks are
assigned to those transfers. Only files that lose rows are rewritten. Existing files are never modified or deleted.

The plan has one entry per file and a few hundred per new shard, regardless of the row count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    max_by,
    octet_length,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from barsmith.llm.documents import ROW, text_or_empty
from barsmith.llm.shard_plan import (
    assign_blocks,
    compute_byte_capacities,
    plan_transfers,
)
from barsmith.operators.joins import join_lookup
from barsmith.operators.small_tables import create_local_table
from barsmith.storage.files import escape_glob
from barsmith.storage.scratch import materialize, scratch_scope

_ID_BYTES = 8


class ShardFile(NamedTuple):
    """A Parquet file and the shard it belongs to."""

    shard: int
    uri: str
    n_rows: int


@dataclass(frozen=True)
class Shards:
    """A sharded table. A shard is read file by file in the order of ``files``."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def one_per_file(cls, spark: SparkSession, path: str) -> Shards:
        """Load a Parquet file or flat directory with one shard per non-empty file, numbered in file name order."""
        scan = spark.read.parquet(path)
        files = _list_shard_files(scan, lit(0))
        return cls(
            spark,
            scan.schema,
            tuple(file._replace(shard=shard) for shard, file in enumerate(files)),
        )

    def read(
        self, only: Collection[str] | None = None, **derived_cols: Column
    ) -> DataFrame:
        """Read each row as ``shard``, ``slot`` (its zero-based index in the shard), ``uri`` and a ``row`` struct.

        ``derived_cols`` adds expressions over the table's own columns, and ``only`` lists the file URIs to read.
        """
        file_offsets, row_counts = [], Counter()
        for shard, uri, n_rows in self.files:
            file_offsets += (
                [(uri, shard, row_counts[shard])] if only is None or uri in only else []
            )
            row_counts[shard] += n_rows
        scan = self.spark.read.schema(self.schema).parquet(
            *(escape_glob(unquote(uri)) for uri, _, _ in file_offsets)
        )
        metadata = scan.metadataColumn("_metadata")
        df = scan.select(
            metadata["file_path"].alias("uri"),
            metadata["row_index"].alias("slot"),
            struct("*").alias(ROW),
            *(expr.alias(name) for name, expr in derived_cols.items()),
        )
        joined_df = _join_plan(
            df, file_offsets, "uri string, shard int, first_slot bigint", ["uri"]
        )
        return joined_df.withColumn("slot", col("first_slot") + col("slot")).drop(
            "first_slot"
        )


def document_bytes() -> Column:
    """Return a document's size in bytes: its text (0 if null) plus its id."""
    return octet_length(text_or_empty()).cast("bigint") + _ID_BYTES


def reshard(
    source: Shards,
    capacities: Sequence[float],
    output_dir: str,
    *,
    together: Column | None = None,
    sites: Mapping[int, Hashable] | None = None,
    blocks_per_shard: int = 256,
    tolerance: float = 0.001,
) -> Shards:
    """Redistribute documents across shards whose byte sizes are proportional to ``capacities``.

    Rewritten files go to ``output_dir``, which must not exist. Rows with the same ``together`` value (null-safe)
    are co-located in the shard that holds most of their bytes and move as a group, unless they exceed the
    smallest shard. ``sites`` maps shard numbers to hosts or racks. A shard that exceeds its capacity by no more
    than the fraction ``tolerance`` keeps all its rows.

    All rows and columns are preserved, including rows with null or duplicate ids. With fewer rows than
    shards, some shards have no file.
    """
    group_key = xxhash64(together) if together is not None else lit(None).cast("bigint")
    derived_cols = {"size": document_bytes(), "unit": group_key}
    with scratch_scope(source.spark):
        row_sizes = materialize(source.read(**derived_cols).drop(ROW))
        old_sizes = dict(row_sizes.groupBy("shard").agg(F.sum("size")).collect())
        byte_limits = compute_byte_capacities(capacities, sum(old_sizes.values()))
        min_limit = min(limit for limit in byte_limits if limit)
        group_shards = materialize(_assign_group_shards(row_sizes, min_limit))
        block_bytes = sum(byte_limits) / len(byte_limits) / blocks_per_shard
        block_counts = [
            (shard, math.ceil(size / block_bytes)) for shard, size in old_sizes.items()
        ]

        block_rows = _with_blocks(row_sizes, group_shards, block_counts)
        block_sizes = block_rows.groupBy("origin", "block").agg(F.sum("size")).collect()
        moves = _plan_moves(block_sizes, byte_limits, sites, tolerance)

        def with_destination(df: DataFrame) -> DataFrame:
            return _join_plan(
                df,
                moves,
                "origin int, block bigint, destination int",
                ["origin", "block"],
            )

        rows_to_move = with_destination(block_rows).filter(
            col("destination") != col("shard")
        )
        affected = {uri for (uri,) in rows_to_move.select("uri").distinct().collect()}
        if not affected:
            return source
        new_files = _write(
            with_destination(
                _with_blocks(
                    source.read(affected, **derived_cols), group_shards, block_counts
                )
            ),
            output_dir,
        )
    return Shards(
        source.spark,
        source.schema,
        (*(file for file in source.files if file.uri not in affected), *new_files),
    )


def _assign_group_shards(row_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Assign a ``home`` shard to each group that spans several shards, or null to a group that must be split."""
    shard_sizes = (
        row_sizes.filter(col("unit").isNotNull())
        .groupBy("unit", "shard")
        .agg(F.sum("size").alias("size"))
    )
    dominant_shard = max_by("shard", struct("size", xxhash64("unit", "shard")))
    assigned_shard = when(F.sum("size") <= max_bytes, dominant_shard)
    groups = shard_sizes.groupBy("unit").agg(
        assigned_shard.alias("home"), count("*").alias("n_shards")
    )
    groups_to_reassign = groups.filter(col("home").isNull() | (col("n_shards") > 1))
    return groups_to_reassign.select(
        "unit", "home", col("home").isNull().alias("is_split")
    )


def _with_blocks(
    df: DataFrame, group_shards: DataFrame, block_counts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add each row's ``origin`` shard and ``block``. The square root varies block sizes so they pack tightly."""
    with_origin = join_lookup(df, group_shards, ["unit"], "left").withColumn(
        "origin", coalesce("home", "shard")
    )
    is_ungrouped = col("unit").isNull() | col("is_split")
    hash_fraction = (
        when(is_ungrouped, xxhash64("shard", "slot")).otherwise(col("unit")) / 2.0**64
        + 0.5
    )
    with_counts = _join_plan(
        with_origin, block_counts, "origin int, n_blocks bigint", ["origin"]
    )
    return with_counts.withColumn("block", floor(sqrt(hash_fraction) * col("n_blocks")))


def _plan_moves(
    block_sizes: Sequence[tuple[int, int, int]],
    byte_limits: Sequence[int],
    sites: Mapping[int, Hashable] | None,
    tolerance: float,
) -> list[tuple[int, int, int]]:
    sizes: Counter = Counter()
    for origin, _, size in block_sizes:
        sizes[origin] += size
    relaxed_limits = [
        sizes[i] if limit < sizes[i] <= limit * (1 + tolerance) else limit
        for i, limit in enumerate(byte_limits)
    ]
    blocks = {(origin, block): size for origin, block, size in block_sizes}
    return [
        (*block, dst)
        for block, dst in assign_blocks(
            blocks, plan_transfers(sizes, relaxed_limits, sites)
        ).items()
    ]


def _write(df: DataFrame, output_dir: str) -> list[ShardFile]:
    """Write rows partitioned by destination shard. The rebalance hint lets multiple tasks write a large shard."""
    partition_col = "by_shard"
    while partition_col in (name.lower() for name in df.schema[ROW].dataType.names):
        partition_col += "_"
    rebalanced_df = df.select(ROW, "destination").hint("rebalance", "destination")
    rebalanced_df.select(
        f"{ROW}.*", col("destination").alias(partition_col)
    ).write.partitionBy(partition_col).parquet(output_dir)
    return _list_shard_files(
        df.sparkSession.read.parquet(escape_glob(output_dir)),
        col(partition_col).cast("int"),
    )


def _list_shard_files(scan: DataFrame, shard: Column) -> list[ShardFile]:
    counts = scan.groupBy(
        shard.alias("shard"), scan.metadataColumn("_metadata")["file_path"]
    ).count()
    return sorted(ShardFile(*row) for row in counts.collect())


def _join_plan(
    df: DataFrame, entries: Sequence[tuple], schema: str, join_keys: Sequence[str]
) -> DataFrame:
    return join_lookup(
        df,
        create_local_table(df.sparkSession, entries, schema),
        join_keys,
        size=len(entries),
    )
