"""Per-symbol GARCH(1,1) with variance targeting: the long-run variance is fixed at the mean squared return.

With ``m`` as that mean, the recursion ``h' = (1 - alpha - beta) m + alpha r^2 + beta h`` unrolls to
``h = m + alpha * s``, where ``s`` is the sum of the earlier ``r^2 - m``, decayed by ``beta``. These sums
can be carried across slices (see :mod:`barsmith.operators.decay`), so the likelihood of the whole
parameter grid is accumulated slice by slice, regardless of series length.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    from_json,
    lit,
    max_by,
    posexplode,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from barsmith.operators.decay import decayed_sums, map_slices_with_state
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import KeyedRows
from barsmith.operators.python_tasks import register_pickle_by_value
from barsmith.operators.windows import with_symbol_windows
from barsmith.storage.scratch import materialize

register_pickle_by_value(__name__)


def _build_parameter_grid() -> np.ndarray:
    """Return stationary pairs in steps of 0.05, with finer steps at typical market values (low alpha, high beta)."""
    coarse = product(range(0, 100, 5), repeat=2)
    fine = product(range(1, 21), range(76, 100, 2))
    # Beta has no effect when alpha is 0.
    pairs = {
        (alpha, beta if alpha else 0)
        for alpha, beta in (*coarse, *fine)
        if alpha + beta < 100
    }
    return np.array(sorted(pairs)).T / 100


ALPHAS, BETAS = _build_parameter_grid()
_DECAYS, _DECAY_OF_PAIR = np.unique(BETAS, return_inverse=True)


def fit_garch(bars: KeyedRows, min_returns: int = 100) -> DataFrame:
    """Find each symbol's ``alpha`` and ``beta`` with the lowest Gaussian ``loss``, and forecast ``next_volatility``.

    Symbols with fewer than ``min_returns`` returns or a constant close price are omitted.
    """
    returns = with_symbol_windows(
        bars, lambda window: {"square": window.history("close").returns().now ** 2}
    )
    squared_returns = materialize(
        returns.select("symbol", "event_ts", "square").filter("square IS NOT NULL")
    )
    stats = squared_returns.groupBy("symbol").agg(
        count("*").alias("n_returns"), avg("square").alias("mean_square")
    )
    eligible_symbols = materialize(
        stats.filter((col("n_returns") >= min_returns) & (col("mean_square") > 0))
    )
    inputs = join_lookup(squared_returns, eligible_symbols, ["symbol"]).withColumn(
        "surprise", col("square") - col("mean_square")
    )

    score_fields = StructType.fromDDL(
        "losses array<double>, next_variances array<double>"
    )
    schema = StructType([*inputs.drop("square", "surprise").schema, *score_fields])
    slice_scores = map_slices_with_state(
        inputs, ["symbol"], "event_ts", "surprise", _DECAYS, _score_grid, schema
    )
    exploded = slice_scores.select(
        "*", posexplode(arrays_zip("losses", "next_variances")).alias("pair", "scores")
    )
    grid_scores = exploded.groupBy(*eligible_symbols.columns, "pair").agg(
        F.sum("scores.losses").alias("loss"),
        max_by("scores.next_variances", "event_ts").alias("next_variance"),
    )
    best = F.min(struct("loss", "pair", "next_variance"))
    return grid_scores.groupBy(*eligible_symbols.columns).agg(
        _array_literal(ALPHAS)[best["pair"]].alias("alpha"),
        _array_literal(BETAS)[best["pair"]].alias("beta"),
        (best["loss"] / col("n_returns")).alias("loss"),
        sqrt(best["next_variance"]).alias("next_volatility"),
    )


def _score_grid(piece: pa.Table, incoming: np.ndarray) -> pa.Table:
    """Reduce a series segment to one row with the total loss and one-step-ahead variance for each parameter pair."""
    squared_returns = piece["square"].to_numpy()
    mean_square = piece["mean_square"][0].as_py()
    losses = np.zeros(len(ALPHAS))
    for row_range, sums in decayed_sums(
        piece["surprise"].to_numpy(), _DECAYS, incoming
    ):
        variances = mean_square + ALPHAS[:, None] * sums[_DECAY_OF_PAIR]
        losses += (
            np.log(variances[:, :-1]) + squared_returns[row_range] / variances[:, :-1]
        ).sum(axis=1)
    summary = piece.drop_columns(["square", "surprise"])[:1]
    return summary.append_column("losses", [[losses]]).append_column(
        "next_variances", [[variances[:, -1]]]
    )


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<double>")
