import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_corpus_df,
    read_rows,
    with_clashing_columns,
    write_data_dir,
)
from tests.support import collect_tuples
from valuerank.llm.vector_search import build_index, nearest_neighbours, search


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: math.fsum(np.multiply(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        neighbour_ids = sorted(
            set(vectors) - {query_id},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )[:k]
        rows += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], rel=1e-12))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_query_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0], 20
    )
    actual = sorted(collect_tuples(nearest_neighbours(spark, sample_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.99
    assert all(
        score == pytest.approx(np.dot(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )


def test_recall_across_blocks_with_skewed_norms_and_duplicate_vectors(cluster_like):
    rng = np.random.default_rng(0)
    matrix = ((rng.normal(size=(1500, 24)) + 2) * rng.lognormal(size=(1500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix.max(axis=0) / 6
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = create_corpus_df(cluster_like, "embeddings", vectors.items())
    actual = collect_tuples(
        search(
            build_index(embeddings),
            embeddings.filter("vec_id % 50 = 0"),
            k=90,
            block_rows=200,
        )
    )
    assert recall(actual, brute_force_knn(vectors, range(0, 1500, 50), 90)) >= 0.99


def test_quantized_estimates_are_unbiased_with_calibrated_errors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 64)) * rng.lognormal(size=(4000, 1))
    query = rng.normal(size=64)
    quantizer = build_index(
        create_corpus_df(spark, "embeddings", enumerate(matrix[:50].tolist()))
    ).quantizer
    (encoded,) = quantizer.encode([pa.record_batch({"embedding": matrix.tolist()})])
    signs = (
        np.array(
            [
                np.unpackbits(np.frombuffer(code, np.uint8))
                for code in encoded["code"].to_pylist()
            ]
        )
        * 2.0
        - 1
    )
    estimates = (
        signs @ (query @ quantizer.rotation) * encoded["scale"].to_numpy()
        + query @ quantizer.centre
    )
    z_scores = (
        (estimates - matrix @ query)
        / np.linalg.norm(query)
        / encoded["error"].to_numpy()
    )
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.15)


def test_skips_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        -20: [1.0, 0.0],
        5: [2.0, 1.0],
        3: [2.0, 1.0],
        7: [-1.0, 0.0],
        9: [2.0**120, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (5, [2.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 20),
    ]
    embeddings = with_clashing_columns(create_corpus_df(spark, "embeddings", rows))
    result_df = search(build_index(embeddings), embeddings, k=20, block_rows=2)
    assert sorted(collect_tuples(result_df)) == brute_force_knn(
        valid_vectors, sorted(valid_vectors), 20
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, tmp_path, rows):
    assert nearest_neighbours(
        spark, write_data_dir(tmp_path, embeddings=rows)
    ).isEmpty()
