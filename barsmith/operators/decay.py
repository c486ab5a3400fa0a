"""Exponentially decayed sums, ``s[t] = decay * s[t-1] + x[t]``, over series of any length.

The recurrence is linear, so it can be parallelised: a slice of ``n`` rows maps an initial sum ``s``
to ``decay**n * s`` plus the slice's own partial sum. The slices of a long series are summarised in
parallel, and a prefix scan over the summaries gives each slice its exact initial state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barsmith.operators.python_tasks import to_utc, register_pickle_by_value
from barsmith.operators.slices import SLICE, Slicing, plan_slices
from barsmith.storage.scratch import materialize

register_pickle_by_value(__name__)

# Rows per chunk, chosen so that the working arrays fit in the CPU cache.
_CHUNK_ROWS = 512
_SUMS = "_sums"

SliceFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def decayed_sums(
    values: np.ndarray, decays: np.ndarray, initial_sums: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the index range and sums of each chunk of ``values``: one row per decay, with the initial sum first."""
    for start in range(0, len(values), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        sums = np.column_stack([initial_sums, np.tile(values[chunk], (len(decays), 1))])
        offset = 1
        while offset < sums.shape[1]:
            sums[:, offset:] += decays[:, None] ** offset * sums[:, :-offset]
            offset *= 2
        initial_sums = sums[:, -1]
        yield chunk, sums


def map_slices_with_state(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    value_col: str,
    decays: np.ndarray,
    func: SliceFunction,
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to consecutive segments of each series, passing the preceding decayed sums of ``value_col``.

    Spark sorts each slice by ``time_col`` and streams it, so a segment never exceeds one Arrow batch.
    ``df`` is read up to three times, so it should be materialized.
    """
    slicing = plan_slices(df, by, [time_col])
    partition_cols = [*by, SLICE]
    sliced = slicing.assign(df).withColumn(_SUMS, lit(None).cast("array<double>"))
    if slicing.marks:
        # Each initial state row has a null time, so it sorts before the slice's data rows.
        sliced = sliced.unionByName(
            materialize(_initial_slice_states(sliced, slicing, value_col, decays)),
            allowMissingColumns=True,
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in _iter_slices(batches, partition_cols):
            sums = np.zeros(len(decays))
            for segment in segments:
                if segment[_SUMS][0].is_valid:
                    sums = np.array(segment[_SUMS][0].as_py())
                    segment = segment[1:]
                if len(segment):
                    yield from func(
                        segment.drop_columns([SLICE, _SUMS]), sums
                    ).to_batches()
                    sums = _advance_sums(segment[value_col].to_numpy(), decays, sums)

    return (
        sliced.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, time_col)
        .mapInArrow(process_partition, schema)
    )


def with_decayed_sum(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    value_col: str,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add the decayed sum of ``value_col`` from the start of the series through each row."""
    decays = np.array([decay])

    def add_sums(segment: pa.Table, initial_sums: np.ndarray) -> pa.Table:
        chunks = decayed_sums(segment[value_col].to_numpy(), decays, initial_sums)
        return segment.append_column(
            output_col, pa.array(np.concatenate([sums[0, 1:] for _, sums in chunks]))
        )

    schema = StructType([*df.schema]).add(output_col, "double")
    return map_slices_with_state(df, by, time_col, value_col, decays, add_sums, schema)


def _iter_slices(
    batches: Iterable[pa.RecordBatch], partition_cols: Sequence[str]
) -> Iterator[Iterator[pa.Table]]:
    """Group a sorted partition by slice, with one segment for each Arrow batch that a slice spans."""

    def iter_keyed_segments() -> Iterator[tuple[dict, pa.Table]]:
        for batch in batches:
            table = to_utc(pa.Table.from_batches([batch]))
            codes = [
                batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
                for name in partition_cols
            ]
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
            keys = table.select(partition_cols).take(starts).to_pylist()
            yield from zip(
                keys,
                (table[start:stop] for start, stop in pairwise([*starts, len(table)])),
            )

    return (
        map(itemgetter(1), segments)
        for _, segments in groupby(iter_keyed_segments(), itemgetter(0))
    )


def _advance_sums(
    values: np.ndarray, decays: np.ndarray, initial_sums: np.ndarray
) -> np.ndarray:
    return (
        decays ** len(values) * initial_sums + np.vander(decays, len(values)) @ values
    )


def _initial_slice_states(
    sliced: DataFrame, slicing: Slicing, value_col: str, decays: np.ndarray
) -> DataFrame:
    """Compute the initial decayed sums for each slice of a split series."""
    partition_cols, (time_col,) = [*slicing.by, SLICE], slicing.order
    schema = StructType(
        [
            *sliced.select(*partition_cols).schema,
            *StructType.fromDDL(f"_n_rows bigint, {_SUMS} array<double>"),
        ]
    )

    def summarise_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _iter_slices(batches, partition_cols):
            sums, n_rows = np.zeros(len(decays)), 0
            for segment in segments:
                sums = _advance_sums(segment[value_col].to_numpy(), decays, sums)
                n_rows = n_rows + len(segment)
            summary = (
                segment.select(partition_cols)[:1]
                .append_column("_n_rows", [[n_rows]])
                .append_column(_SUMS, [[sums]])
            )
            yield from summary.to_batches()

    def accumulate_summaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SLICE)
        initial_sums = [np.zeros(len(decays))]
        for n_rows, partial_sums in zip(
            summaries["_n_rows"].to_pylist(), summaries[_SUMS].to_pylist()
        ):
            initial_sums.append(decays**n_rows * initial_sums[-1] + partial_sums)
        return summaries.drop_columns(_SUMS).append_column(_SUMS, [initial_sums[:-1]])

    long_series = sliced.filter(slicing.in_cut_series()).select(
        *partition_cols, time_col, value_col
    )
    summaries = (
        long_series.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, time_col)
        .mapInArrow(summarise_slices, schema)
    )
    return (
        summaries.groupBy(*slicing.by)
        .applyInArrow(accumulate_summaries, schema)
        .drop("_n_rows")
    )
