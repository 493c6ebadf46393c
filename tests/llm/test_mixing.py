from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, lit

from tests.llm.support import (
    WORD,
    create_corpus_df,
    random_text,
    read_rows,
    with_clashing_columns,
    write_data_dir,
)
from tests.support import create_df as any_frame
from tests.support import collect_tuples
from valuerank.llm import mixing


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while weights:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in allocations
            if allocations[source] > 3 * sizes[source]
        }
        targets |= capped or allocations
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    sources = ["hot"] * 30 + [
        "B",
        "a",
        "a",
        "a",
        "a",
        "a",
        None,
        "\U0001f600",
        "\uff21",
        "\uff21",
        "",
    ]
    rows = [
        (doc_id, random_text(doc_id, doc_id % 37), "en", sources[doc_id % len(sources)])
        for doc_id in range(2000)
    ]
    rows += [
        (-1, None, None, "blank"),
        (-2, "a b\vc", None, "tiny"),
        (-3, random_text(0, 50_000), None, "hot"),
    ]
    return write_data_dir(tmp_path_factory.mktemp("mix"), documents=rows)


@pytest.mark.parametrize("tables", ["sample_dir", "skewed_dir"])
def test_full_and_partial_epochs_approximate_source_targets(
    request, cluster_like, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = mixing.source_mix(cluster_like, data_dir).collect()
    by_source = defaultdict(list)
    expected = [
        (row["doc_id"], len(WORD.findall(row["text"] or "")))
        for row in read_rows(data_dir, "documents")
    ]
    assert sorted((row.doc_id, row.size) for row in actual) == sorted(expected)
    for row in actual:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert {row.taken / row.size for row in rows if row.size} <= {
            epochs,
            min(epochs + 1, 3),
        }


def test_sampling_is_quality_weighted_and_deterministic_per_seed(spark, cluster_like):
    def sample_doc_ids(session, num_partitions, seed):
        documents = create_corpus_df(
            session, "documents", [(doc_id, "a b") for doc_id in range(8000)]
        ).repartition(num_partitions)
        weights = any_frame(session, "source string, weight double", [(None, 1)])
        quality = array(lit(3.0), lit(1.0), lit(None), lit(float("nan")))[
            (col("doc_id") % 4).cast("int")
        ]
        plan_df = mixing.plan_mix(documents, weights, quality, share=0.05, seed=seed)
        return sorted(row.doc_id for row in mixing.explode_epochs(plan_df).collect())

    baseline_ids = sample_doc_ids(spark, 1, seed=0)
    high_count, low_count, *unscored_counts = (
        sum(doc_id % 4 == bucket for doc_id in baseline_ids) for bucket in range(4)
    )
    assert (high_count + low_count, unscored_counts) == (400, [0, 0])
    assert 2 < high_count / low_count < 3.6
    assert (
        sample_doc_ids(cluster_like, 7, seed=0)
        == baseline_ids
        != sample_doc_ids(spark, 1, seed=1)
    )


def test_handles_duplicate_rows_unweighted_sources_and_column_collisions(spark):
    rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (None, "c", None, "s"),
        (2, "d " * 100, None, "other"),
    ]
    documents = with_clashing_columns(create_corpus_df(spark, "documents", rows))
    plan_df = mixing.plan_mix(
        documents,
        any_frame(spark, "source string, weight double", [("s", 1), ("absent", 5)]),
    )
    result_df = plan_df.orderBy("doc_id").select(
        "doc_id", "key", "size", "target", "copies"
    )
    assert collect_tuples(result_df) == [
        (None, "own", 1, 15, 3),
        (1, "own", 2, 15, 3),
        (1, "own", 2, 15, 3),
        (2, "own", 100, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert mixing.source_mix(spark, write_data_dir(tmp_path)).isEmpty()
