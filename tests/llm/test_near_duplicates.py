import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    WORD,
    mutate_text,
    create_corpus_df,
    random_text,
    run_duckdb_query,
    with_clashing_columns,
    random_words,
)
from tests.support import create_df as any_frame
from tests.support import collect_tuples
from valuerank.llm import near_duplicates
from valuerank.llm.components import find_connected_components
from valuerank.llm.near_duplicates import (
    Banding,
    drop_near_duplicates,
    group_near_duplicates,
)
from valuerank.scratch import Workspace

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for u, v in edges:
        merged = components[u] | components[v]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    )


def test_groups_match_brute_force_on_dense_clusters_chains_and_edge_cases(cluster_like):
    base_text = random_text(1, 120)
    shared_prefix = random_text(2, 100)
    chain_words = random_words(3, 600)
    long_text = random_text(4, 150_000)
    texts = [
        *(mutate_text(base_text, seed, seed % 6) for seed in range(120)),
        *(
            f"{shared_prefix} {random_text(seed, 10 + seed % 25)}"
            for seed in range(200, 280)
        ),
        *(" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)),
        *(" ".join(chain_words[start : start + 74]) for start in range(400, 450, 11)),
        *(
            None,
            "",
            " \n\t",
            " ",
            "one",
            "ONE ",
            "one two",
            "two one",
            "É",
            "é",
            "a b",
            "a b",
            "a\0",
            "a",
        ),
        *(
            "a a a a",
            "a a a a a",
            "a " * 500,
            "\0",
            long_text,
            mutate_text(long_text, 0, 1000),
        ),
    ]
    random.Random(0).shuffle(texts)
    texts = {(index - 100) * 2**54: text for index, text in enumerate(texts)}
    result_df = group_near_duplicates(
        create_corpus_df(cluster_like, "documents", texts.items()).repartition(5)
    )
    assert sorted(collect_tuples(result_df)) == brute_force_near_duplicates(texts)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = near_duplicates.near_duplicate_groups(spark, sample_dir)
    assert sorted(collect_tuples(result_df)) == run_duckdb_query(
        sample_dir, near_duplicates.NEAR_DUPLICATE_GROUPS_SQL
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, mutate_text(text, 1, 1)),
        (4, None),
        (5, None),
        (None, text),
        (6, "a"),
        (6, "b"),
    ]
    documents = with_clashing_columns(create_corpus_df(spark, "documents", rows))
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert set(collect_tuples(deduped_df)) <= set(collect_tuples(documents))
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "2",
        "4",
        "5",
        "6",
        "None",
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_corpus_df(spark, "documents", [])).isEmpty()


def test_signature_collision_rate_matches_theoretical_probability():
    pairs = [
        (" ".join(words[:74]), " ".join(words[10:]))
        for words in (random_words(seed, 84) for seed in range(2000))
    ]
    signatures = (
        Banding().signatures(pa.array(side)).field("halves").to_pylist()
        for side in zip(*pairs, strict=True)
    )
    collision_counts = np.equal(*signatures).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(20 * 0.75**2, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        20 * 0.75**2 * (1 - 0.75**2), rel=0.1
    )
    assert collision_counts.min() >= 2
    assert Banding().miss_probability(0.75) < 2e-6


def test_connected_components_match_reference_on_random_graph(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    with Workspace(spark) as workspace:
        labels = dict(
            find_connected_components(
                any_frame(spark, "id bigint, other_id bigint", edges), workspace
            ).collect()
        )
    assert {
        node: labels.get(node, node) for node in range(300)
    } == reference_connected_components(range(300), edges)


def test_dense_cluster_near_threshold_avoids_pair_explosion(spark, monkeypatch):
    base_words = random_words(1, 150)
    rng = random.Random(2)

    def make_variant():
        words = list(base_words)
        for index in rng.sample(range(150), rng.randint(1, 7)):
            words[index] = rng.choice(["", "the", f"typo{rng.random()}"])
        return " ".join(words)

    texts = dict(
        enumerate([" ".join(base_words), *(make_variant() for _ in range(600))])
    )
    original_find_pairs = near_duplicates._pairs_between_components
    pair_counts = []

    def find_and_count_pairs(candidates_df, threshold, workspace):
        pairs_df = workspace.save(
            original_find_pairs(candidates_df, threshold, workspace)
        )
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(
        near_duplicates, "_pairs_between_components", find_and_count_pairs
    )
    assert sorted(
        collect_tuples(
            group_near_duplicates(create_corpus_df(spark, "documents", texts.items()))
        )
    ) == brute_force_near_duplicates(texts)
    assert 0 < sum(pair_counts) < len(texts)
