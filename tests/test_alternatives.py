"""Test dominance, Pareto frontiers, chain resolution and nearest neighbours against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import create_df, collect_dicts, run_duckdb_query, collect_tuples
from valuerank.operators import pareto
from valuerank.operators.chains import resolve_chains
from valuerank.operators.dominance import find_first_match, with_first_dominating
from valuerank.operators.neighbours import with_neighbours
from valuerank.plans import alternatives
from valuerank.schema import BENCHMARK_NAMES

POINTS = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=40)


def edge_case_points(shape, count=600):
    rng = np.random.default_rng(3)
    points = rng.integers(0, 25, (count, 3)).astype(float)
    if shape == "trade-off":
        points[:, 1] = np.arange(count)
        points[:, 0], points[:, 2] = points[:, 1] + points[:, 0] // 8, -points[:, 1]
    if shape == "copies":
        points[::3] = points[0]
    return points


def create_points_df(session, points):
    rows = [(position, *point) for position, point in enumerate(points, 1)]
    return create_df(session, "position bigint, cost double, x double, y double", rows)


def dominated_mask(objectives):
    """Return a boolean mask of the Pareto-dominated points, where higher is better in every column."""
    return (
        (objectives[:, None] <= objectives[None]).all(2)
        & (objectives[:, None] < objectives[None]).any(2)
    ).any(1)


def reference_pareto_layers(objectives, depth):
    layers, remaining = {}, np.arange(len(objectives))
    for layer in range(1, depth + 1):
        is_dominated = dominated_mask(objectives[remaining])
        layers |= dict.fromkeys(remaining[~is_dominated].tolist(), layer)
        remaining = remaining[is_dominated]
    return layers


@settings(max_examples=300, deadline=None, database=None)
@given(POINTS, POINTS, st.randoms())
def test_find_first_match_equals_linear_search(candidates, queries, rng):
    starts = [rng.randint(0, len(candidates)) for _ in queries]
    actual = find_first_match(
        np.reshape(candidates, (-1, 2)).T,
        np.reshape(queries, (-1, 2)).T,
        np.array(starts, np.int64),
    )
    for (x, y), start, index in zip(queries, starts, actual, strict=True):
        matches = (
            i
            for i in range(start, len(candidates))
            if candidates[i][0] >= x and candidates[i][1] >= y
        )
        assert min(index, len(candidates)) == next(matches, len(candidates))


@pytest.mark.parametrize("shape", ["random", "trade-off", "copies"])
@pytest.mark.parametrize("later_and_higher", [False, True])
def test_first_dominating_row(cluster_like, shape, later_and_higher):
    points = edge_case_points(shape)
    after = col("position") + 2 if later_and_higher else None
    matched_df = with_first_dominating(
        create_points_df(cluster_like, points),
        col("x"),
        col("y"),
        {"match": "position"},
        after,
        later_and_higher,
    )
    positions = np.arange(1, len(points) + 1)
    expected = {}
    for position, (_, x, y) in zip(positions, points, strict=True):
        is_match = (points[:, 1] >= x) & (points[:, 2] >= y)
        if later_and_higher:
            is_match &= (points[:, 1] > x) & (positions > position + 2)
        expected[position] = min(positions[is_match], default=None)
    assert sorted(collect_tuples(matched_df.select("position", "match"))) == list(
        expected.items()
    )


def test_context_windows_compare_exactly_beyond_double_precision(spark):
    schema = "model_id string, avg_cost_per_1m double, avg_benchmark_score double, context_window_tokens bigint"
    rated_df = create_df(
        spark,
        schema,
        [("a", 1, 50, 2**62), ("b", 2, 50, 2**62 + 1), ("c", 3, 50, 2**62 + 1)],
    )
    substitutes_df = alternatives.find_substitutes(rated_df).select(
        "model_id", "substitute_id"
    )
    assert dict(substitutes_df.collect()) == {"a": None, "b": None, "c": "b"}


@pytest.mark.parametrize("shape", ["random", "trade-off", "copies"])
@pytest.mark.parametrize("task_limit", [5, 100_000])
def test_single_task_and_distributed_frontiers_match_reference(
    spark, shape, task_limit, monkeypatch
):
    monkeypatch.setattr(pareto, "MAX_POINTS_IN_ONE_TASK", task_limit)
    points = edge_case_points(shape, 150)
    points_df = create_points_df(spark, points)
    frontier_df = pareto.pareto_frontier(points_df, col("cost"), col("x"), col("y"))
    assert sorted(row.position - 1 for row in frontier_df.collect()) == sorted(
        reference_pareto_layers(points * [-1, 1, 1], 1)
    )
    layers_df = pareto.pareto_layers(points_df, col("cost"), col("x"), depth=3)
    expected = reference_pareto_layers(points[:, :2] * [-1, 1], 3)
    assert sorted(
        (row.position - 1, row.layer) for row in layers_df.collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_cost_quality_frontier_layers_match_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    paid_models = [
        row for row in run_duckdb_query(data_dir, "rated_models") if row["cost_key"] > 0
    ]
    objectives = np.array(
        [(-row["cost_key"], row["score_key"]) for row in paid_models], float
    ).reshape(-1, 2)
    layers_df = alternatives.cost_quality_frontier_layers(spark, data_dir).select(
        "model_id", "layer"
    )
    expected = [
        (paid_models[index]["model_id"], layer)
        for index, layer in reference_pareto_layers(objectives, 10).items()
    ]
    assert sorted(collect_tuples(layers_df)) == sorted(expected)


def test_resolve_chains_handles_long_chains_and_high_fan_in(cluster_like):
    edges = [(node, node + 1) for node in range(70)] + [
        (node, 69) for node in range(100, 400)
    ]
    edges_df = create_df(
        cluster_like, "node bigint, next bigint", [*edges, (70, None), (99, None)]
    )
    actual = sorted(
        collect_tuples(resolve_chains(edges_df, "node", "next").drop("next"))
    )
    assert actual == [
        *((n, 70, 70 - n) for n in range(71)),
        (99, 99, 0),
        *((n, 70, 2) for n in range(100, 400)),
    ]


def assert_exact_neighbours(neighbours_by_id, points_by_id, k):
    point_ids = list(points_by_id)
    coordinates = np.array(list(points_by_id.values()))
    for point_id in point_ids:
        distances = dict(
            zip(
                point_ids,
                np.linalg.norm(coordinates - points_by_id[point_id], axis=1),
                strict=True,
            )
        )
        del distances[point_id]
        neighbours = neighbours_by_id.get(point_id, [])
        assert [distance for distance, _ in neighbours] == pytest.approx(
            sorted(distances.values())[:k]
        )
        assert [distance for distance, _ in neighbours] == pytest.approx(
            [distances[other] for _, other in neighbours]
        )
        assert len({other for _, other in neighbours}) == len(neighbours)


@pytest.mark.parametrize(
    ("shape", "count"),
    [("random", 3000), ("trade-off", 600), ("copies", 600), ("random", 4)],
)
def test_neighbours_are_exact(cluster_like, shape, count):
    points = np.vstack([edge_case_points(shape, count), [1e6, 0, 0]])
    points_df = create_points_df(cluster_like, points).withColumn(
        "name", col("position").cast("string")
    )
    actual = dict(
        with_neighbours(points_df, "name", ["cost", "x", "y"], 5)
        .select("name", "neighbours")
        .collect()
    )
    assert_exact_neighbours(
        actual, {str(position): point for position, point in enumerate(points, 1)}, 5
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_nearest_peer_models_match_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    avg_exprs = ", ".join(
        f"avg(score) FILTER (benchmark_name = '{name}')" for name in BENCHMARK_NAMES
    )
    profiles = run_duckdb_query(
        data_dir,
        f"SELECT model_id, [{avg_exprs}] AS cells FROM benchmarks GROUP BY model_id",
    )
    peers_by_model = {}
    for row in sorted(
        collect_dicts(alternatives.nearest_peer_models(spark, data_dir)),
        key=lambda row: row["peer_rank"],
    ):
        peers_by_model.setdefault(row["model_id"], []).append(
            (row["distance"], row["peer_id"])
        )
    complete_profiles = {
        row["model_id"]: row["cells"] for row in profiles if None not in row["cells"]
    }
    assert set(peers_by_model) == set(complete_profiles)
    assert_exact_neighbours(peers_by_model, complete_profiles, 5)
