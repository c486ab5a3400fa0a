"""Train a language classifier on labelled documents and run inference with it.

Document frequencies are computed over all labelled documents. Weights are fitted on a bounded sample
using parameter averaging: in each epoch, every partition trains from the same state in its own task, and
the updates are averaged. A tenth of the sample is held out to calibrate the probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from barsmith.llm.arrays import MEGABYTE, to_list_array, chunk_by_bytes
from barsmith.llm.documents import limit_arrow_batch_size, text_or_empty
from barsmith.llm.language_model import (
    N_FEATURES,
    Ftrl,
    LanguageModel,
    fit_temperature,
    count_ngrams,
    softmax,
    tf_idf,
)
from barsmith.llm.sampling import SAMPLE_HASH, bounded_sample
from barsmith.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# Training broadcasts two megabytes per language.
MAX_LANGUAGES = 256

_CALIBRATION_SHARE = 10
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``max_examples`` caps the sample size and is split into equal per-language quotas."""

    max_examples: int = 10_000
    examples_per_task: int = 1_000
    epochs: int = 3
    optimizer: Ftrl = Ftrl()


def train_language_model(
    docs: DataFrame, settings: TrainingSettings | None = None
) -> LanguageModel:
    """Train a classifier using only ``text`` and ``lang``, skipping rows with a null ``lang`` or no letters.

    Duplicate examples are sampled once. With no examples, the model has no languages. Raises ``ValueError``
    if there are more than :data:`MAX_LANGUAGES` languages.
    """
    settings = settings or TrainingSettings()
    limit_arrow_batch_size(docs.sparkSession)
    examples = docs.select(
        text_or_empty().alias("text"), col("lang").cast("string").alias("lang")
    )
    examples = examples.filter(col("lang").isNotNull() & _has_letter())
    lang_counts = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(lang_counts))
    idf = _compute_idf(examples, sum(lang_counts.values()))
    model = LanguageModel(
        languages, idf, np.zeros((N_FEATURES, len(languages)), np.float32)
    )
    if not languages:
        return model

    labelled = examples.select(
        "text", (array_position(lit(list(languages)), col("lang")) - 1).alias("label")
    )
    population = lit([lang_counts[language] for language in languages])[col("label")]
    quota = max(1, settings.max_examples // len(languages))
    with scratch_scope(docs.sparkSession):
        sample = materialize(bounded_sample(labelled, quota, population, ["label"]))
        is_holdout = pmod(SAMPLE_HASH, lit(_CALIBRATION_SHARE)) == 0
        n_tasks = math.ceil(
            sum(min(quota, count) for count in lang_counts.values())
            / settings.examples_per_task
        )
        model = replace(
            model, weights=_fit(sample.filter(~is_holdout), model, n_tasks, settings)
        )
        return replace(model, temperature=_calibrate(sample.filter(is_holdout), model))


def identify_language(docs: DataFrame, model: LanguageModel) -> Column:
    """Return a struct with the predicted ``language`` and calibrated ``score`` for each row's full ``text``.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language sort order. No other column is read.
    """
    undetermined = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def classify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        probabilities = softmax(
            _compute_logits(local_model, texts) / local_model.temperature
        )
        languages = pa.array(local_model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, pa.array(probabilities.max(axis=1))], ["language", "score"]
        )

    prediction = arrow_udf(classify, "language string, score double")(text_or_empty())
    return when(_has_letter(), prediction).otherwise(undetermined)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = docs.select(
        struct("*").alias("row"), inline(array(identify_language(docs, model)))
    )
    return predictions.filter(
        col("language").isin(allowed_languages) & (col("score") >= min_score)
    ).select("row.*")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _compute_logits(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    batches = (
        texts.slice(start, _TEXT_BATCH_SIZE).to_pylist()
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
    return model.logits(text for batch in batches for text in batch)


def _sum_to_dense_array(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by index (``place``) in Spark and collect the result as a dense array of length ``size``."""
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)


def _entries(values: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(values)
    return pa.table(
        {"place": indices, "value": values.ravel()[indices].astype(np.float64)}
    )


def _compute_idf(examples: DataFrame, n_examples: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for chunk in chunk_by_bytes(batches, MEGABYTE):
            features = [count_ngrams(text)[0] for text in chunk["text"].to_pylist()]
            doc_freqs += np.bincount(np.concatenate(features), minlength=N_FEATURES)
        yield from _entries(doc_freqs).to_batches()

    doc_freqs = _sum_to_dense_array(
        examples.select("text").mapInArrow(
            count_doc_freqs, "place bigint, value double"
        ),
        N_FEATURES,
    )
    return (1 + np.log((1 + n_examples) / (1 + doc_freqs))).astype(np.float32)


def _fit(
    sample: DataFrame, model: LanguageModel, n_tasks: int, settings: TrainingSettings
) -> np.ndarray:
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(settings.epochs):
        broadcast_state = sample.sparkSession.sparkContext.broadcast((state, model.idf))
        shuffled = sample.withColumn("turn", xxhash64(SAMPLE_HASH, lit(epoch)))
        partitions = shuffled.withColumn("part", pmod("turn", lit(n_tasks))).groupBy(
            "part"
        )
        deltas = partitions.applyInArrow(
            _make_trainer(broadcast_state, settings.optimizer),
            "place bigint, value double",
        )
        state = state + (_sum_to_dense_array(deltas, state.size) / n_tasks).reshape(
            state.shape
        ).astype(np.float32)
        broadcast_state.destroy()
    return settings.optimizer.weights(state)


def _make_trainer(
    broadcast_state: Broadcast, optimizer: Ftrl
) -> Callable[[pa.Table], pa.Table]:
    def train(partition: pa.Table) -> pa.Table:
        initial_state, idf = broadcast_state.value
        state = initial_state.copy()
        partition = partition.sort_by("turn")
        for text, label in zip(partition["text"], partition["label"].to_numpy()):
            optimizer.learn(state, tf_idf(text.as_py(), idf), label)
        return _entries(state - initial_state)

    return train


def _calibrate(holdout: DataFrame, model: LanguageModel) -> float:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.arange(batch.num_rows + 1) * len(model.languages)
            logits = to_list_array(
                _compute_logits(model, batch["text"]).ravel(), offsets
            )
            yield pa.record_batch({"label": batch["label"], "logits": logits})

    scored = holdout.mapInArrow(score, "label bigint, logits array<double>").toArrow()
    logits = (
        pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, len(model.languages))
    )
    return fit_temperature(logits, scored["label"].to_numpy())
