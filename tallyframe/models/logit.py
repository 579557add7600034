"""Unpenalised logistic regression by Newton's method, with one Spark aggregation per iteration.

`pyspark.ml` provides no coefficient covariance, fits one model at a time, and returns arbitrary coefficients for
separated or collinear data. Here many models share each pass, and a model without a unique finite fit is None.
Terms must be finite, and labels 0 or 1. A fit that fails for any other reason raises `ArithmeticError`.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.functions.columns import nested_literal
from tallyframe.models.blocks import to_matrix
from tallyframe.models.inference import COEFFICIENT_SCHEMA, LogitFit
from tallyframe.operators.joins import broadcast_if_small, null_safe_join
from tallyframe.storage import cached, inline_table, materialize

# Typical data converges in about seven steps, but an outlier x against the overall trend takes ln(x) more.
MAX_STEPS = 1_000
# A fit has converged when the next step would improve the log-likelihood by less than this.
GAIN_TOLERANCE = 1e-12
# At convergence, each gradient component must be below this fraction of its summed absolute row contributions.
MAX_RELATIVE_GRADIENT = 1e-6
# Extrapolation factor: this many steps, each adding 1 to a row's log odds, underflow its weight in double precision.
LEAP = 1_000
# Terms are collinear when their information matrix, scaled to a unit diagonal, has an eigenvalue below this.
RANK_TOLERANCE = 1e-12

# A group gets a distributed fit if it holds more than this fraction of the rows, or more than this many rows.
LARGE_GROUP_SHARE = 0.001
LARGE_GROUP_ROWS = 2_000_000


class _Moments(NamedTuple):
    """Negative log-likelihood, score, summed absolute score contributions (`pull`) and information matrix."""

    loss: float
    score: np.ndarray
    pull: np.ndarray
    information: np.ndarray


class _NewtonSolver:
    """Newton solver for one model. Terms are centred on their `means` to keep the matrices well conditioned.

    Near a true maximum the log-likelihood gains shrink rapidly. If they shrink slowly, the fit of some rows keeps
    improving at no cost to the others: either the data is separated, or those rows are outliers. Extrapolating along
    the step saturates them and distinguishes the cases. Under separation, the remaining rows are then rank deficient.
    """

    def __init__(
        self,
        terms: Sequence[str],
        n: int,
        label_mean: float,
        term_means: Sequence[float],
    ):
        self._terms, self._n = tuple(terms), n
        self.means = np.array(term_means, dtype=np.float64)
        self.fit: LogitFit | None = None
        self.searching = 0 < label_mean < 1
        self.coefficients = np.zeros(len(terms) + 1)
        if self.searching:
            self.coefficients[0] = math.log(label_mean / (1 - label_mean))
        self._steps = 0
        self._loss = math.inf
        self._gain = math.inf
        self._step = np.zeros_like(self.coefficients)
        self._before_leap: tuple | None = None
        self._next_leap, self._has_landed = 0.0, False

    def advance(self, moments: _Moments) -> None:
        """Run one iteration, given the moments at the current coefficients."""
        self._steps += 1
        if not moments.loss <= self._loss * (1 + 1e-9):
            self._retreat()
        elif not np.isfinite(moments.information).all():
            raise ArithmeticError(
                f"Some of {self._terms} are too large for a logistic fit; scale them first."
            )
        elif moments.information[0, 0] == 0:
            self.searching = False
        else:
            self._has_landed |= self._before_leap is not None
            self._go_on(moments)
        if self.searching and self._steps >= MAX_STEPS:
            raise ArithmeticError(
                f"The logistic fit did not converge in {MAX_STEPS} steps."
            )

    def _retreat(self) -> None:
        """Backtrack after the loss increased: halve the step, or roll back an extrapolation."""
        if self._before_leap is None:
            self._step = self._step / 2
            self.coefficients = self.coefficients - self._step
        else:
            # If the extrapolation had been accepted, the outliers contradict the other rows and must keep their weight.
            self._next_leap = math.inf if self._has_landed else self._steps + 10
            (
                self.means,
                self.coefficients,
                self._step,
                self._loss,
            ), self._before_leap = (self._before_leap, None)

    def _go_on(self, moments: _Moments) -> None:
        information, self._loss = moments.information, moments.loss
        offsets = information[0, 1:] / information[0, 0]
        is_off_center = offsets * information[0, 1:] > 0.999 * np.diag(information)[1:]
        if (is_off_center & (self.means + offsets != self.means)).any():
            self._step = np.zeros_like(self._step)
            self._recenter(offsets)
            return

        covariance, has_full_rank = _pseudo_inverse(information)
        self._step = covariance @ moments.score
        self.coefficients = self.coefficients + self._step
        previous_gain, self._gain = self._gain, float(self._step @ moments.score) / 2
        if self._gain < GAIN_TOLERANCE:
            # Exclude contributions caused only by imperfect centring, which would mask a nonzero gradient.
            gradient_scale = moments.pull - np.abs([0, *offsets]) * moments.pull[0]
            is_stationary = (
                np.abs(moments.score) < MAX_RELATIVE_GRADIENT * gradient_scale
            ).all()
            if self._has_landed and not has_full_rank:
                self.searching = False
            elif (
                has_full_rank
                and is_stationary
                and (self._has_landed or self._gain < previous_gain / 10)
            ):
                self.searching, self.fit = False, self._uncentered(covariance)
            elif self._steps >= self._next_leap:
                self._before_leap, self._has_landed = (
                    self.means,
                    self.coefficients,
                    self._step,
                    self._loss,
                ), False
                self.coefficients = self.coefficients + LEAP * self._step
        self._recenter(offsets)

    def _recenter(self, offsets: np.ndarray) -> None:
        """Recentre on the IRLS-weighted means, which an outlier no longer distorts once it is well fitted."""
        shift = np.eye(len(self.coefficients))
        shift[0, 1:] = offsets
        self.means, self.coefficients, self._step = (
            self.means + offsets,
            shift @ self.coefficients,
            shift @ self._step,
        )

    def _uncentered(self, covariance: np.ndarray) -> LogitFit:
        shift = np.eye(len(covariance))
        shift[0, 1:] = -self.means
        covariance = shift @ covariance @ shift.T
        return LogitFit(
            self._terms,
            self._n,
            shift @ self.coefficients,
            (covariance + covariance.T) / 2,
        )


def _pseudo_inverse(information: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the pseudo-inverse of the information matrix, and whether the matrix has full rank."""
    diagonal = np.diag(information)
    scale = np.where(diagonal > 1e-280, diagonal, np.inf) ** -0.5
    scaled = information * scale * scale[:, None]
    has_full_rank = np.linalg.eigvalsh(scaled)[0] >= RANK_TOLERANCE
    inverse = (
        np.linalg.inv(scaled)
        if has_full_rank
        else np.linalg.pinv(scaled, RANK_TOLERANCE, hermitian=True)
    )
    return inverse * scale * scale[:, None], has_full_rank


def _aggregate_moments(
    design: DataFrame, n_terms: int, solvers: dict[int, _NewtonSolver]
) -> dict[int, _Moments]:
    """Compute the moments of every active model in a single pass that stays within whole-stage codegen."""
    states = [None] * (max(solvers) + 1)
    for model_id, solver in solvers.items():
        states[model_id] = {
            "means": solver.means.tolist(),
            "beta": solver.coefficients.tolist(),
        }
    state = get(
        nested_literal(
            states, "array<struct<means: array<double>, beta: array<double>>>"
        ),
        "model",
    )
    size = n_terms + 1
    log_odds = " + ".join(f"state.beta[{i}] * z{i}" for i in range(size))
    moment_exprs = [
        "greatest(-margin, 0) + log1p(exp(-abs(margin)))",
        *(f"sign * miss * z{i}" for i in range(size)),
        *(f"miss * abs(z{i})" for i in range(size)),
        *(
            f"miss * (1 - miss) * z{i} * z{j}"
            for i, j in combinations_with_replacement(range(size), 2)
        ),
    ]
    centered = [f"x{i} - state.means[{i}] AS z{i + 1}" for i in range(n_terms)]
    totals = (
        design.withColumn("state", state)
        .where("state IS NOT NULL")
        .selectExpr("model", "state", "2 * label - 1 AS sign", "1D AS z0", *centered)
        .selectExpr(
            "*", f"sign * ({log_odds}) AS margin", "1 / (1 + exp(margin)) AS miss"
        )
        .groupBy("model")
        .agg(F.expr(f"array({', '.join(f'sum({expr})' for expr in moment_exprs)})"))
    )
    moments = {}
    for model_id, (loss, *values) in totals.collect():
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = values[2 * size :]
        moments[model_id] = _Moments(
            loss,
            *np.reshape(values[: 2 * size], (2, size)),
            upper + np.triu(upper, 1).T,
        )
    return moments


def _fit_indexed_models(
    df: DataFrame, model_col: str, terms: Sequence[str], label: str
) -> dict[int, LogitFit]:
    """Fit one model per value of `model_col` in shared passes. Values are zero-based indices the caller must bound."""
    term_cols = [
        col(term).cast("double").alias(f"x{i}") for i, term in enumerate(terms)
    ]
    columns = (
        col(model_col).alias("model"),
        col(label).cast("double").alias("label"),
        *term_cols,
    )
    with cached(df.select(*columns)) as design:
        stats = (
            design.groupBy("model")
            .agg(count("*"), *map(avg, design.columns[1:]))
            .collect()
        )
        solvers = {
            model_id: _NewtonSolver(terms, n, label_mean, means)
            for model_id, n, label_mean, *means in stats
        }
        while active_solvers := {
            model_id: solver for model_id, solver in solvers.items() if solver.searching
        }:
            for model_id, moments in _aggregate_moments(
                design, len(terms), active_solvers
            ).items():
                solvers[model_id].advance(moments)
    return {model_id: solver.fit for model_id, solver in solvers.items() if solver.fit}


def fit_logit(df: DataFrame, terms: Sequence[str], label: str) -> LogitFit | None:
    """Regress the label on the terms and an intercept. Return None if there is no unique finite fit."""
    return _fit_indexed_models(
        df.withColumn("_model", lit(0)), "_model", terms, label
    ).get(0)


def fit_univariate_logits(df: DataFrame, terms: Sequence[str], label: str) -> DataFrame:
    """Regress the label on each term separately. Return one `COEFFICIENT_SCHEMA` row per term that has a fit."""
    unpivoted = df.select(label, posexplode(array(*terms)).alias("_model", "_value"))
    fits = _fit_indexed_models(unpivoted, "_model", ["_value"], label)
    rows = [
        (terms[model_id], *fit.coefficient_rows()[0][1:])
        for model_id, fit in sorted(fits.items())
    ]
    return inline_table(df.sparkSession, rows, COEFFICIENT_SCHEMA)


def fit_in_memory(
    values: np.ndarray, labels: np.ndarray, terms: Sequence[str]
) -> LogitFit | None:
    """Fit the same model on an in-memory matrix with one column per term, for small groups within a task."""
    solver = _NewtonSolver(terms, len(labels), labels.mean(), values.mean(axis=0))
    while solver.searching:
        signed = (
            np.column_stack([np.ones(len(labels)), values - solver.means])
            * (2 * labels - 1)[:, None]
        )
        margin = signed @ solver.coefficients
        error = np.exp(-np.logaddexp(0, margin))
        information = signed.T @ (signed * (error * (1 - error))[:, None])
        solver.advance(
            _Moments(
                np.logaddexp(0, -margin).sum(),
                error @ signed,
                error @ np.abs(signed),
                information,
            )
        )
    return solver.fit


def fit_per_group(
    df: DataFrame, by: Sequence[str], terms: Sequence[str], label: str
) -> DataFrame:
    """Fit one model per group. Return the `by` columns and `COEFFICIENT_SCHEMA` for groups that have a fit.

    The few large groups share distributed passes. Small groups, however many, are each fitted within a single
    task, which is safe because their row counts are checked first.
    """
    spark = df.sparkSession
    rows = materialize(df.select(*by, *terms, label))
    group_schema = rows.select(*by).schema
    schema = StructType([*group_schema, *StructType.fromDDL(COEFFICIENT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    n_rows = rows.count()
    threshold = min(n_rows * LARGE_GROUP_SHARE, LARGE_GROUP_ROWS)
    large = (
        rows.groupBy(*by)
        .agg(count("*").alias("_n"))
        .where(col("_n") > threshold)
        .collect()
    )
    group_keys = [row[:-1] for row in large]
    id_rows = [(*group_key, model_id) for model_id, group_key in enumerate(group_keys)]
    model_ids = broadcast_if_small(
        inline_table(spark, id_rows, group_schema.add("_model", "integer")), len(large)
    )
    fits = _fit_indexed_models(
        null_safe_join(rows, model_ids, by), "_model", terms, label
    )
    results = [
        (*group_keys[model_id], *row)
        for model_id, fit in fits.items()
        for row in fit.coefficient_rows()
    ]
    large_group_results = inline_table(spark, results, schema)
    if sum(row["_n"] for row in large) == n_rows:
        return large_group_results

    def fit_small_group(group_key: tuple, table: pa.Table) -> pa.Table:
        matrix = to_matrix(table.select([*terms, label]))
        fit = fit_in_memory(matrix[:, :-1], matrix[:, -1], terms)
        records = [
            (*(value.as_py() for value in group_key), *row)
            for row in (fit.coefficient_rows() if fit else [])
        ]
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
        )

    small_group_rows = null_safe_join(rows, model_ids, by, "left_anti")
    return large_group_results.unionByName(
        small_group_rows.groupBy(*by).applyInArrow(fit_small_group, schema)
    )
