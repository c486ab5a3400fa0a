"""Sentence-level deduplication of passages across a corpus.

Every sliding window of a few consecutive sentences, a *span*, is hashed. Spans from all documents are joined
on that hash, and the sentences of every occurrence except the first are removed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from barsmith.llm.arrays import (
    MEGABYTE,
    chunk_by_bytes,
    lengths_to_offsets,
    get_byte_buffer,
)
from barsmith.llm.documents import (
    KEY,
    KEY_SCHEMA,
    ROW,
    count_elements,
    select_keyed_rows,
    select_keyed_texts,
    replace_byte_ranges,
)
from barsmith.operators.joins import join_lookup, join_salted
from barsmith.operators.keys import earliest_per_key, repeated_keys
from barsmith.storage.scratch import materialize, materialize_result

_IS_SPACE, _IS_STOP, _IS_CLOSER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, ".!?", "\"')]")
)


@dataclass(frozen=True)
class SpanSettings:
    """Span length settings.

    A span has ``sentences`` sentences and is extended until it has ``min_words`` words, because a few short
    sentences can repeat by chance. It ends early at ``ample_words``, to detect passages of one or two long sentences.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 32


def remove_repeated_passages(
    docs: DataFrame,
    settings: SpanSettings | None = None,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the sentences of duplicate spans from ``text``, preserving all rows and columns.

    A sentence ends at a newline, or at whitespace after ``.``, ``!`` or ``?`` and an optional closing quote
    or bracket. Spans match if their words match. A sentence is removed with its trailing whitespace. The
    first occurrence is kept, ordered by id (nulls last) and then by position in the text.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Texts of any length are
    searched in full. Rows with the same id and text are treated as one document and get the same result.
    ``count_as`` names a column to add or replace with the number of characters removed from each text.
    """
    ranges_df = materialize_result(
        docs.sparkSession,
        lambda: _find_ranges_to_remove(docs, settings or SpanSettings()),
    )
    joined_df = join_lookup(
        select_keyed_rows(docs),
        ranges_df,
        KEY,
        "left",
        size=count_elements(ranges_df, "starts"),
    )
    original_text = col(ROW)["text"]
    cleaned_df = joined_df.withColumn(
        "after", replace_byte_ranges(original_text, col("starts"), col("ends"))
    )
    row = col(ROW).withField("text", col("after"))
    if count_as:
        n_removed = when(col("starts").isNull(), 0).otherwise(
            length(original_text) - length("after")
        )
        row = row.withField(count_as, n_removed.cast("bigint"))
    return cleaned_df.select(row.alias(ROW)).select(f"{ROW}.*")


def _find_ranges_to_remove(docs: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the byte ranges to remove, for each document that has any."""
    schema = f"{KEY_SCHEMA}, span bigint, start int, end int"
    spans = materialize(
        select_keyed_texts(docs).mapInArrow(partial(_extract_spans, settings), schema)
    )
    # Counting needs only the hashes, which each task partially aggregates before the shuffle.
    duplicate_hashes = materialize(repeated_keys(spans, ["span"]).select("span"))
    occurrences = materialize(
        join_salted(spans, duplicate_hashes, ["span"], "left_semi")
    )
    first_occurrences = earliest_per_key(occurrences, ["span"], [*KEY, "start"])
    byte_range = struct("start", "end")
    tagged = occurrences.select(*KEY, byte_range.alias("any")).unionByName(
        first_occurrences.select(*KEY, byte_range.alias("first")),
        allowMissingColumns=True,
    )
    ranges = tagged.groupBy(*KEY, coalesce("any", "first").alias("place")).agg(
        count("first").alias("n_firsts")
    )
    duplicates = (
        ranges.filter("n_firsts = 0")
        .groupBy(*KEY)
        .agg(sort_array(collect_list("place")).alias("places"))
    )
    return duplicates.select(*KEY, *_merge_ranges(col("places")))


def _merge_ranges(ranges: Column) -> list[Column]:
    """Merge overlapping or adjacent ranges into ``starts`` and ``ends``. Input must be sorted by both start and end."""
    starts = F.filter(
        ranges, lambda x, i: x["start"] > coalesce(get(ranges, i - 1)["end"], lit(-1))
    )
    ends = F.filter(
        ranges, lambda x, i: coalesce(get(ranges, i + 1)["start"] > x["end"], lit(True))
    )
    return [starts["start"].alias("starts"), ends["end"].alias("ends")]


def _extract_spans(
    settings: SpanSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, MEGABYTE):
        data, text_offsets = get_byte_buffer(chunk["text"])
        # Append a newline to each text so its last word and sentence do not run into the next text.
        data = np.insert(data, text_offsets[1:], ord("\n"))
        text_offsets = text_offsets + np.arange(len(text_offsets))
        is_space = _IS_SPACE[data]
        word_starts, word_ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        )
        sentence_bounds = _find_sentence_offsets(data, word_ends)
        starts = word_starts[sentence_bounds[:-1]]
        row_ids = np.searchsorted(text_offsets, starts, "right") - 1
        first, last = _find_span_bounds(sentence_bounds, row_ids, settings)

        # Normalize whitespace to one space after each word before hashing.
        is_space[word_ends], data[word_ends] = False, ord(" ")
        normalized = data[~is_space].tobytes()
        offsets = lengths_to_offsets(word_ends - word_starts + 1)[sentence_bounds]
        passages = map(
            normalized.__getitem__,
            map(slice, offsets[first].tolist(), offsets[last + 1].tolist()),
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, passages), np.uint64, len(first)
        )

        ends = np.minimum(
            np.append(starts, len(data))[1:], text_offsets[row_ids + 1] - 1
        )
        byte_ranges = {
            "start": (starts - text_offsets[row_ids])[first],
            "end": (ends - text_offsets[row_ids])[last],
        }
        yield pa.record_batch(
            {name: chunk[name].take(row_ids[first]) for name in KEY}
            | {"span": hashes.view(np.int64)}
            | {name: offset.astype(np.int32) for name, offset in byte_ranges.items()}
        )


def _find_sentence_offsets(data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Return the index of the first word of each sentence, followed by the total word count."""
    last_bytes = data[word_ends - 1]
    is_sentence_end = _IS_STOP[last_bytes] | (
        _IS_CLOSER[last_bytes] & _IS_STOP[data[word_ends - 2]]
    )
    is_boundary = np.append(True, is_sentence_end)
    is_boundary[
        np.searchsorted(word_ends, np.flatnonzero(data == ord("\n")), "right")
    ] = True
    return np.flatnonzero(is_boundary)


def _find_span_bounds(
    bounds: np.ndarray, row_ids: np.ndarray, settings: SpanSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sentence indices of the spans that start or end at each sentence.

    Using both directions ensures that spans cover a repeated passage from its first full sentence to its last.
    """
    indices = np.arange(len(row_ids))

    def seek_forward(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[:-1] + n_words) - 1

    def seek_back(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[1:] - n_words, "right") - 1

    ends = np.clip(
        indices + settings.sentences - 1,
        seek_forward(settings.min_words),
        seek_forward(settings.ample_words),
    )
    starts = np.clip(
        indices - settings.sentences + 1,
        seek_back(settings.ample_words),
        seek_back(settings.min_words),
    )
    is_new = (starts >= 0) & (ends[np.maximum(starts, 0)] != indices)
    first = np.concatenate([indices, starts[is_new]])
    last = np.concatenate([ends, indices[is_new]])
    in_same_text = (last < len(row_ids)) & (
        row_ids[first] == row_ids.take(last, mode="clip")
    )
    return first[in_same_text], last[in_same_text]
