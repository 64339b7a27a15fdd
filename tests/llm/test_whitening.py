"""Tests that whitening with block matrix multiplication matches a dense reference implementation."""

import math

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from earshot.llm import queries, whitening
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def whiten_with_svd(matrix, num_components):
    """Return the whitened rows and explained variance ratios, computed with SVD."""
    u, singular_values, vt = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = [np.sign(max(axis, key=abs)) for axis in vt]
    return (u * signs * math.sqrt(len(matrix)))[:, :num_components], (
        singular_values**2 / (singular_values**2).sum()
    )[:num_components]


def test_matches_svd_with_large_mean_many_blocks_and_invalid_rows(spark, monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) + 1e7
    matrix[200:] = matrix[0]
    rows = [
        (i if i < 200 else None, vector) for i, vector in enumerate(matrix.tolist())
    ]
    vectors = table(
        spark, rows + [(-1, vector) for vector in INVALID_EMBEDDINGS], VECTORS_SCHEMA
    ).repartition(9)
    products = []
    original_multiply = BlockMatrix.multiply
    monkeypatch.setattr(
        BlockMatrix,
        "multiply",
        lambda *args: products.append(original_multiply(*args)) or products[-1],
    )

    model = whitening.fit(vectors, components=2, block_rows=7)
    actual = whitening.project(
        vectors.withColumn("whitened", vectors.vec_id), model, block_rows=7
    )
    assert actual.columns == [*vectors.columns, "whitened"]
    expected, variance_ratios = whiten_with_svd(matrix, 2)
    sorted_rows = actual.orderBy(actual.vec_id.asc_nulls_last()).collect()
    np.testing.assert_allclose(
        [row.whitened for row in sorted_rows], expected, atol=1e-6
    )
    np.testing.assert_allclose(model.explained, variance_ratios)
    assert len(products) == 2
    for product in products:
        product.validate()
        assert sum(map(bool, product.blocks.glom().collect())) >= 4


def test_whiten_builds_row_blocks_once(spark, monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(50, 3)) * [1, 2, 3] + 1e6
    vectors = table(
        spark,
        [*enumerate(matrix.tolist()), *[(-1, vector) for vector in INVALID_EMBEDDINGS]],
        VECTORS_SCHEMA,
    )
    calls = []
    original_row_blocks = whitening._RowBlocks
    monkeypatch.setattr(
        whitening,
        "_RowBlocks",
        lambda *args: calls.append(args) or original_row_blocks(*args),
    )

    actual, model = whitening.whiten(vectors, block_rows=7)
    expected, variance_ratios = whiten_with_svd(matrix, 3)
    assert actual.columns == [*vectors.columns, "whitened"] and len(calls) == 1
    np.testing.assert_allclose(
        [row.whitened for row in actual.orderBy("vec_id").collect()],
        expected,
        atol=1e-6,
    )
    np.testing.assert_allclose(model.explained, variance_ratios)


@pytest.mark.parametrize(
    ("vectors", "error"),
    [
        ([], 0),
        ([[4.0, 8.0], [6.0, 10.0], None], 1),
        ([[2.0, 7.0], [8.0, 7.0], [5.0, 6.0], [5.0, 8.0]], 3.5),
    ],
)
def test_identity_error_detects_correlation_and_non_unit_variance(
    spark, vectors, error
):
    assert whitening.identity_error(
        table(spark, enumerate(vectors), VECTORS_SCHEMA), "embedding"
    ) == pytest.approx(error)


def test_projects_unseen_rows_with_fitted_mean_and_components(spark):
    train_df = table(
        spark,
        enumerate([[3.0, 0.0], [-1.0, 0.0], [1.0, 1.0], [1.0, -1.0]]),
        VECTORS_SCHEMA,
    )
    model = whitening.fit(train_df)
    (row,) = whitening.project(
        table(spark, [(9, [5.0, -1.0]), (10, [1.0])], VECTORS_SCHEMA), model
    ).collect()
    assert row.whitened == pytest.approx([4 / math.sqrt(2), -1 / math.sqrt(0.5)])
    assert whitening.project(train_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], []),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 0.0, 5.0], [1.0, 2.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = table(spark, enumerate(vectors), VECTORS_SCHEMA)
    actual = whitening.project(df, whitening.fit(df)).orderBy("vec_id").collect()
    assert [row.whitened for row in actual] == list(map(pytest.approx, expected))
    whitened_df, _ = whitening.whiten(df)
    assert [row.whitened for row in whitened_df.orderBy("vec_id").collect()] == list(
        map(pytest.approx, expected)
    )


def test_whitened_embeddings_query_matches_dense_reference(spark, sample_dir, sample):
    rows = sample.sql("SELECT vec_id, embedding FROM embeddings ORDER BY vec_id")
    quantised = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    expected, variance_ratios = whiten_with_svd(quantised, 32)

    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(len(quantised), 32)
        for name in actual.column_names
    }
    assert columns["vec_id"][:, 0].tolist() == [row["vec_id"] for row in rows]
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == len(quantised)
    ).all()
    assert (
        columns["deviation"].T
        == ((len(quantised) * quantised - quantised.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(columns["whitened"], expected, atol=1e-8)
    np.testing.assert_allclose(columns["explained"][0], variance_ratios)
    assert 0 < columns["identity_error"].min() == columns["identity_error"].max() < 1e-9
