"""Star rating models, trained only on ``stars``, the observed (non-imputed) customer ratings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.literals import create_small_df
from earshot.learning.equations import solve_linear_system
from earshot.operators.cleaning import has_known_customer
from earshot.operators.pattern_joins import Patterns, match_patterns
from earshot.operators.tallies import sum_measures
from earshot.operators.word_joins import as_table
from earshot.sources.scratch import checkpoint, written

# Maximum number of patterns for which the normal equations are solved as a dense matrix.
DENSE_PATTERNS = 1_000
# Larger systems are solved iteratively, to this tolerance (in stars) on the mean rating of each pattern's reviews.
MEAN_PRECISION = 1e-10


def compute_adjusted_ratings(
    reviews: DataFrame, shrinkage: float = 5.0, tolerance: float = 9e-4
) -> DataFrame:
    """Compute product ratings adjusted for customer rating bias and small sample sizes.

    A rating is modelled as the global mean plus a product offset plus a customer offset, fitted by ridge
    regression with the penalty ``shrinkage``. Anonymous customers have no offset. The normal equations are
    diagonally dominant, so bounding their residuals bounds the error to ``tolerance`` stars.
    """
    pairs = checkpoint(
        reviews.filter("stars IS NOT NULL")
        .groupBy(
            F.expr("'p' || product_name AS product"),
            F.when(has_known_customer(), F.expr("'c' || customer_name")).alias(
                "customer"
            ),
        )
        .agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars"))
    )
    global_mean = pairs.selectExpr("sum(stars) / sum(reviews)").first()[0] or 0.0
    edges = pairs.selectExpr(
        "stack(2, product, customer, customer, product) AS (node, other)",
        "reviews",
        "stars",
    )
    edges = edges.filter("node IS NOT NULL")
    totals = edges.groupBy("node").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("stars").alias("stars"),
        F.expr("sum(if(other IS NULL, reviews, 0)) AS unnamed"),
    )
    equations = totals.selectExpr(
        "node",
        f"reviews + {shrinkage}D AS diagonal",
        f"stars - {global_mean!r}D * reviews AS target",
        f"{tolerance}D * (unnamed + {shrinkage}D) AS tolerance",
    )
    offsets = solve_linear_system(
        equations,
        edges.filter("other IS NOT NULL").selectExpr(
            "node", "other", "reviews AS weight"
        ),
    )
    return (
        totals.filter("startswith(node, 'p')")
        .join(offsets, "node")
        .selectExpr(
            "substring(node, 2) AS product_name",
            "reviews AS review_count",
            "stars / reviews AS avg_rating",
            f"{global_mean!r}D + solution AS adjusted_rating",
        )
    )


def estimate_pain_point_effects(
    reviews: DataFrame, patterns: Patterns, penalty: float = 1.0
) -> DataFrame:
    """Estimate each pain point's effect on the star rating by ridge regression, controlling for the others.

    The row with a null pain point holds the intercept, which is not penalised. Spark aggregates the normal equations,
    with a coefficient only for patterns that co-occur in a review. They are solved on the driver for a short pattern
    list and stay distributed otherwise. The result is empty if there are no rated reviews.
    """
    spark = reviews.sparkSession
    rated, matches = match_patterns(
        reviews.filter("stars IS NOT NULL").select("review_text", "stars"), patterns
    )
    # Each unknown is keyed by 'p' plus its pain point, or by 'i' for the intercept.
    cooccurrences = (
        rated.groupBy(matches.alias("found"))
        .agg(F.count("*").alias("weight"), F.sum("stars").alias("target"))
        .selectExpr(
            "weight",
            "target",
            "array_prepend(transform(found, name -> 'p' || name), 'i') AS nodes",
        )
        .selectExpr("*", "explode(nodes) AS node")
        .selectExpr("*", "explode(nodes) AS other")
        .groupBy("node", "other")
        .agg(*sum_measures(["weight", "target"]))
    )
    use_dense = not isinstance(patterns, DataFrame) and len(patterns) <= DENSE_PATTERNS
    fitted = (
        _solve_dense(cooccurrences, penalty)
        if use_dense
        else _solve_sparse(written(cooccurrences), penalty)
    )
    pattern_nodes = as_table(spark, () if fitted.isEmpty() else patterns).selectExpr(
        "'p' || word AS node"
    )
    return fitted.join(pattern_nodes, "node", "full").selectExpr(
        "if(node = 'i', NULL, substring(node, 2)) AS pain_point",
        "zeroifnull(weight) AS review_count",
        "zeroifnull(solution) AS stars",
    )


def _solve_dense(cooccurrences: DataFrame, penalty: float) -> DataFrame:
    """Solve the normal equations on the driver, returning ``node``, ``weight`` (review count) and ``solution``."""
    entries = cooccurrences.toArrow()
    nodes, row = np.unique(entries["node"].to_numpy(), return_inverse=True)
    column = nodes.searchsorted(entries["other"].to_numpy())
    weights, targets = np.zeros((2, len(nodes), len(nodes)), np.int64)
    weights[row, column], targets[row, column] = (
        entries["weight"].to_numpy(),
        entries["target"].to_numpy(),
    )
    solution = np.linalg.solve(
        weights + np.diag(penalty * (nodes != "i")), targets.diagonal()
    )
    fitted = zip(nodes, weights.diagonal().tolist(), solution.tolist())
    return create_small_df(
        cooccurrences.sparkSession,
        fitted,
        "node string, weight bigint, solution double",
    )


def _solve_sparse(cooccurrences: DataFrame, penalty: float) -> DataFrame:
    """Distributed equivalent of ``_solve_dense``, for any number of nodes."""
    diagonal_df = cooccurrences.filter("node = other")
    diagonal = f"weight + if(node = 'i', 0D, {penalty}D)"
    tolerance = f"weight * {MEAN_PRECISION}D"
    equations = diagonal_df.selectExpr(
        "node", f"{diagonal} AS diagonal", "double(target)", f"{tolerance} AS tolerance"
    )
    links = cooccurrences.filter("node != other").select("node", "other", "weight")
    return diagonal_df.select("node", "weight").join(
        solve_linear_system(equations, links), "node"
    )
