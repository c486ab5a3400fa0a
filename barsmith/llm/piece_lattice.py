"""Segmenting words into SentencePiece pieces with joins and a fold.

Every substring of a word, up to the length of the longest piece, is joined to the piece table. The
matches are the edges of the word's lattice, and ``aggregate`` folds Viterbi's recurrence over them.

A unigram path scores the sum of its pieces' log probabilities. BPE has no probabilities: it makes the
best merge first, then the next best, and so on. So a BPE path scores the list of the merges that build
its pieces, best first, and lists compare element by element. The best path by that order is the very
segmentation that merging reaches, and one fold serves both kinds of model.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from barsmith import settings
from barsmith.llm.piece_model import PieceModel, get_text_piece_ids
from barsmith.operators.small_tables import create_local_table

# The fold looks through all edges at every character, so its time grows with the square of a word's length.
MAX_NATIVE_WORD_LENGTH = 128
# A word becomes dozens of edges, which should be grouped in memory.
_TASKS_PER_PARTITION = 2


@dataclass(frozen=True)
class _Scoring:
    """How pieces and paths are scored."""

    kind: str
    of_piece: Mapping[str, object]
    nothing: Column
    placed: Callable[[Column, Column], Column]
    """The score of a piece that starts at a given place in its word."""
    combined: Callable[[Column, Column], Column]


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` to a stored table with one row per ``word``, whose other columns are kept.

    Words above :data:`LONGEST_FOLDED_WORD` characters, such as a page-long run of one letter, are
    segmented whole by the SentencePiece library instead, with the same result.
    """
    is_short = F.length("word") <= MAX_NATIVE_WORD_LENGTH
    tasks = settings.get_shuffle_partitions(words.sparkSession) * _TASKS_PER_PARTITION
    library = model.word_encoder()
    scoring = _build_scoring(library)
    edges = _build_lattice_edges(
        words.filter(is_short).repartition(tasks, "word"), library, scoring
    )
    lattices = edges.groupBy(*words.columns).agg(collect_list("edge").alias("edges"))
    folded = lattices.select(
        *words.columns, _best_path(col("edges"), F.length("word"), scoring).alias("ids")
    )
    return folded.unionByName(
        words.filter(~is_short).mapInArrow(
            partial(_encode_with_sentencepiece, model), folded.schema
        )
    )


def _build_lattice_edges(
    words: DataFrame, library: SentencePieceProcessor, scoring: _Scoring
) -> DataFrame:
    """One ``edge`` per substring that is a piece, and per character that has to be spelled in bytes."""
    piece_ids = get_text_piece_ids(library)
    rows = (
        (piece, [piece_ids[piece]], score) for piece, score in scoring.of_piece.items()
    )
    pieces = create_local_table(
        words.sparkSession, rows, f"piece string, ids array<int>, score {scoring.kind}"
    )

    start, stop = col("start"), col("stop")
    substrings = (
        words.withColumn("stop", explode(sequence(lit(1), F.length("word"))))
        .withColumn(
            "start",
            explode(
                sequence(greatest(stop - max(map(len, piece_ids)), lit(0)), stop - 1)
            ),
        )
        .withColumn("piece", substring("word", start + 1, stop - start))
    )
    matched = substrings.join(broadcast(pieces), "piece", "left")
    first_byte_id = library.piece_to_id("<0x00>")
    hex_bytes = regexp_extract_all(F.hex("piece"), lit(".."), 0)
    in_bytes = transform(
        hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + first_byte_id
    )
    score = coalesce(scoring.placed(col("score"), start), scoring.nothing)
    edge = _edge_struct(score, start, stop, coalesce("ids", in_bytes))
    return matched.filter(col("ids").isNotNull() | (stop - start == 1)).select(
        *words.columns, edge.alias("edge")
    )


def _best_path(edges: Column, length: Column, scoring: _Scoring) -> Column:
    """Viterbi: element ``n`` of the state is the best path through ``n`` characters, as its score and last edge."""

    def advance(best: Column, stop: Column) -> Column:
        def scored(edge: Column) -> Column:
            score = scoring.combined(get(best, edge["start"])["score"], edge["score"])
            return _edge_struct(score, edge["start"], stop, edge["ids"])

        arriving = F.filter(edges, lambda edge: edge["stop"] == stop)
        return array_append(best, array_max(transform(arriving, scored)))

    def retrace(path: Column, edge: Column) -> Column:
        longer = _edge_struct(
            path["score"], edge["start"], path["stop"], concat(edge["ids"], path["ids"])
        )
        return when(edge["stop"] == path["start"], longer).otherwise(path)

    def standing_at(place: Column) -> Column:
        kind = f"struct<score: {scoring.kind}, start: int, stop: int, ids: array<int>>"
        return _edge_struct(scoring.nothing, place, place, array()).cast(kind)

    best = aggregate(sequence(lit(1), length), array(standing_at(lit(0))), advance)
    return aggregate(reverse(best), standing_at(length), retrace)["ids"]


def _edge_struct(score: Column, start: Column, stop: Column, ids: Column) -> Column:
    return struct(
        score.alias("score"), start.alias("start"), stop.alias("stop"), ids.alias("ids")
    )


def _build_scoring(library: SentencePieceProcessor) -> _Scoring:
    piece_ids = get_text_piece_ids(library)
    scores = dict(zip(piece_ids, library.get_score(list(piece_ids.values()))))
    if _is_unigram(library):
        return _Scoring(
            "double", scores, lit(0.0), lambda score, _: score, operator.add
        )
    # A merge is one integer: the rank of its score, and below that its place, as the leftmost of equals goes first.
    ranks = {
        score: rank * MAX_NATIVE_WORD_LENGTH
        for rank, score in enumerate(sorted(set(scores.values())), 1)
    }
    priorities = {piece: ranks[score] for piece, score in scores.items()}
    merges = {piece: _get_bpe_merges(piece, priorities) for piece in priorities}
    return _Scoring(
        "array<int>",
        {piece: made for piece, made in merges.items() if len(made) == len(piece) - 1},
        array().cast("array<int>"),
        lambda score, start: transform(score, lambda merge: merge - start),
        lambda path, edge: when(size(edge) == 0, path).otherwise(
            sort_array(concat(path, edge), asc=False)
        ),
    )


def _is_unigram(library: SentencePieceProcessor) -> bool:
    """Only a unigram model can list several segmentations."""
    try:
        return bool(library.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False


def _get_bpe_merges(piece: str, priorities: Mapping[str, int]) -> list[int]:
    """The merges that BPE makes within the characters of one piece. Too few mean that it is never built."""
    symbols, made = list(piece), []
    while True:
        pairs = enumerate(
            zip(
                map("".join, pairwise(symbols)),
                accumulate(map(len, symbols), initial=0),
            )
        )
        options = [
            (priorities[pair] - start, index, pair)
            for index, (pair, start) in pairs
            if pair in priorities
        ]
        if not options:
            return made
        merge, index, pair = max(options)
        symbols[index : index + 2] = [pair]
        made.append(merge)


def _encode_with_sentencepiece(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = model.word_encoder().encode(batch["word"].to_pylist())
        yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))
