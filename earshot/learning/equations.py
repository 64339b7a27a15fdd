"""Solve sparse linear systems with one unknown per word, product or customer, using joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import KeySalter, fits_broadcast
from earshot.operators.tallies import sum_measures, union_all
from earshot.sources.scratch import checkpoint, checkpoint_iteration

_STATIC_COLUMNS = ("node", "diagonal", "tolerance")


def solve_linear_system(
    nodes: DataFrame, links: DataFrame, max_iterations: int = 500
) -> DataFrame:
    """Solve a symmetric positive definite system, and return each ``node`` with its ``solution``.

    ``nodes`` has one row per equation: ``node``, ``diagonal``, the right-hand side ``target``, and the
    residual ``tolerance``. ``links`` has the off-diagonal coefficients, in both directions, as ``node``,
    ``other`` and ``weight``; it is read on every iteration and should be persisted.

    Uses the Jacobi-preconditioned conjugate gradient method in the form of Chronopoulos and Gear
    (1989), which scans the links once and collects three scalars per iteration.
    """
    state = checkpoint(
        nodes.selectExpr(
            *_STATIC_COLUMNS,
            "0D AS solution",
            "target AS residual",
            "0D AS direction",
            "0D AS effect",
        )
    )
    prev_sq_norm = alpha = None
    with _link_joiner(
        links, broadcast=fits_broadcast(state.select("node", "residual"))
    ) as join_links:
        for iteration in range(max_iterations):
            state = checkpoint_iteration(
                _with_matrix_product(state, join_links), iteration
            )
            sq_norm, curvature, max_residual_ratio = state.selectExpr(
                "sum(residual * residual / diagonal)",
                "sum(product * residual / diagonal)",
                "max(abs(residual) / tolerance)",
            ).first()
            if max_residual_ratio is None or max_residual_ratio <= 1:
                return state.select("node", "solution")
            beta = sq_norm / prev_sq_norm if iteration else 0.0
            alpha = (
                sq_norm / (curvature - beta * sq_norm / alpha)
                if iteration
                else sq_norm / curvature
            )
            state, prev_sq_norm = _take_gradient_step(state, beta, alpha), sq_norm
    raise RuntimeError(
        f"the system was not solved to its tolerance in {max_iterations} steps"
    )


@contextmanager
def _link_joiner(
    links: DataFrame, broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the links to one value per ``other``, without reshuffling the links on each call."""
    if broadcast:
        yield lambda values: links.join(F.broadcast(values), "other")
        return
    salter = KeySalter(links, ["other"])
    salted_links = (
        salter.spread(links, ["node"])
        .repartition(*salter.key)
        .sortWithinPartitions(*salter.key)
        .persist()
    )
    try:
        yield lambda values: salted_links.join(
            salter.copy(values).hint("merge"), salter.key
        )
    finally:
        salted_links.unpersist()


def _with_matrix_product(
    state: DataFrame, join_links: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a ``product`` column holding the matrix times the preconditioned residual."""
    diagonal_terms = state.selectExpr("*", "residual AS product")
    preconditioned = state.selectExpr("node AS other", "residual / diagonal AS scaled")
    off_diagonal_terms = join_links(preconditioned).selectExpr(
        "node", "weight * scaled AS product"
    )
    return (
        union_all([diagonal_terms, off_diagonal_terms])
        .groupBy("node")
        .agg(*sum_measures(diagonal_terms.columns[1:]))
    )


def _take_gradient_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Take a step of size ``alpha`` along a new search direction, which includes ``beta`` times the previous one."""
    direction = f"(residual / diagonal + {beta!r}D * direction)"
    matrix_times_direction = f"(product + {beta!r}D * effect)"
    return state.selectExpr(
        *_STATIC_COLUMNS,
        f"solution + {alpha!r}D * {direction} AS solution",
        f"residual - {alpha!r}D * {matrix_times_direction} AS residual",
        f"{direction} AS direction",
        f"{matrix_times_direction} AS effect",
    )
