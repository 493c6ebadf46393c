"""Tests for merging feeds into the store and updating the summary incrementally."""

from collections import Counter
from operator import itemgetter

import pytest

from tests.support import (
    assert_same_records,
    make_feed_row,
    create_df,
    model,
    collect_dicts,
    score,
    run_duckdb_query,
    collect_tuples,
)
from valuerank.ingest import incremental, merge, replay, retire
from valuerank.ingest.quarantine import feed_quarantine_name
from valuerank.schema import BENCHMARKS, MODELS, PRICING, TABLES
from valuerank.sources.store import Draft
from valuerank.sources.tables import (
    read_feeds,
    read_table,
    read_tables,
    create_temp_store_from_dir,
    create_temp_store,
)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_upsert_preserves_existing_ids_and_assigns_higher_ids_to_inserts(
    request, cluster_like, tables
):
    data_dir = request.getfixturevalue(tables)
    get_key = itemgetter(*BENCHMARKS.key)
    stored_ids = {
        get_key(row): row["id"] for row in run_duckdb_query(data_dir, "FROM benchmarks")
    }
    max_id = max(stored_ids.values(), default=0)
    merged_rows = collect_dicts(merge.upsert_scores(cluster_like, data_dir))
    assert len({row["id"] for row in merged_rows}) == len(merged_rows)
    for row in merged_rows:
        row_id, key = row.pop("id"), get_key(row)
        assert row_id == stored_ids[key] if key in stored_ids else row_id > max_id
    assert_same_records(merged_rows, run_duckdb_query(data_dir, "merged_scores"))


@pytest.mark.parametrize(
    ("table", "checked"),
    [
        (MODELS, "checked_models"),
        (BENCHMARKS, "checked_scores"),
        (PRICING, "checked_prices"),
    ],
)
def test_merge_is_idempotent(spark, odd_dir, table, checked):
    store = create_temp_store_from_dir(spark, odd_dir)
    feed_df = read_table(spark, odd_dir, table.feed_name)
    merged_rows = sorted(
        collect_tuples(
            merge.merge_feed(feed_df, table, store.draft()).select(table.stored_columns)
        )
    )
    assert sorted(collect_tuples(store.latest().read(table.name))) == merged_rows

    rerun_df = merge.merge_feed(feed_df, table, store.draft())
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert sorted(collect_tuples(store.latest().read(table.name))) == merged_rows
    quarantined_rows = store.latest().read(feed_quarantine_name(table)).collect()
    invalid_ids = {
        row["feed_id"]
        for row in run_duckdb_query(odd_dir, checked)
        if not row["is_valid"]
    }
    assert sorted(row.feed_id for row in quarantined_rows if row.reason) == sorted(
        invalid_ids
    )


def test_orphan_is_removed_from_quarantine_after_parent_model_is_loaded(spark, odd_dir):
    store = create_temp_store_from_dir(spark, odd_dir)
    feeds = read_feeds(spark, odd_dir)

    def count_quarantined_by_model():
        return Counter(
            row.model_id
            for row in store.latest().read(feed_quarantine_name(PRICING)).collect()
        )

    merge.merge_feed(feeds.pricing, PRICING, store.draft())
    before = count_quarantined_by_model()
    merge.merge_feed(feeds.models, MODELS, store.draft())
    merge.merge_feed(feeds.pricing.filter("model_id = 'new'"), PRICING, store.draft())
    assert before - count_quarantined_by_model() == {"new": 1}
    assert store.latest().read("pricing").filter("model_id = 'new'").count() == 1


def test_summary_resumes_after_failure_and_skips_applied_batches(
    spark, odd_dir, monkeypatch
):
    store = create_temp_store(spark)
    original_update = incremental.update_summary
    inputs = read_tables(spark, odd_dir), *read_feeds(spark, odd_dir)[1:]

    def fail_on_third_batch(scores_df, prices_df, draft):
        original_update(scores_df, prices_df, draft)
        if draft.number == 3:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(incremental, "update_summary", fail_on_third_batch)
        incremental.catch_up_by_year(*inputs, store)
    assert len(store.latest().marks["applied_batches"]) == 2

    for _ in range(2):
        incremental.catch_up_by_year(*inputs, store)
        assert store.latest().number == 3
    summary_df = incremental.read_summary(store.latest())
    assert_same_records(
        collect_dicts(summary_df),
        run_duckdb_query(odd_dir, "incremental_model_summary"),
    )


def score_feed(spark, *entries):
    return create_df(
        spark,
        BENCHMARKS.feed_schema,
        [make_feed_row(feed_id, row) for feed_id, row in entries],
    )


def snapshot_store(store):
    version = store.latest()
    return {
        name: Counter(map(repr, version.read(name).collect()))
        for name in version.datasets
    }


def stop(*_):
    raise OSError("stopped")


def test_summary_applies_same_size_correction_batch_and_resets_on_reload(
    spark, odd_dir
):
    store = create_temp_store(spark)
    tables = read_tables(spark, odd_dir)
    empty_prices_df = create_df(spark, PRICING.feed_schema, [])

    def update_and_get_mean(version, *entries):
        incremental.catch_up_by_year(
            tables, score_feed(spark, *entries), empty_prices_df, store, version
        )
        return (
            incremental.read_summary(store.latest())
            .filter("model_id = 'e4'")
            .first()
            .avg_benchmark_score
        )

    assert update_and_get_mean("1", (1, score("e4", "MATH", 60))) == 60
    assert update_and_get_mean("1", (2, score("e4", "MATH", 90))) == 90
    assert update_and_get_mean("2") == 50


def test_single_row_update_rewrites_only_affected_file(spark, odd_dir):
    draft = create_temp_store_from_dir(spark, odd_dir).draft()
    draft.replace("benchmarks", draft.read("benchmarks").repartition(6))
    before_df = draft.publish().read("benchmarks")
    merge.merge_feed(
        score_feed(spark, (1, score("e4", "MATH", 1))), BENCHMARKS, draft.store.draft()
    )
    after_df = draft.store.latest().read("benchmarks")
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 5
    assert after_df.count() == before_df.count()
    assert [
        (row.model_id, row.score) for row in after_df.exceptAll(before_df).collect()
    ] == [("e4", 1)]


def test_replay_merges_resolved_rows_once_without_overwriting_newer_records(
    spark, odd_dir, monkeypatch
):
    store = create_temp_store_from_dir(spark, odd_dir)
    orphan_scores = [
        ("new", "MATH", 10),
        ("new", "MATH", 20),
        ("new", "GPQA", 30),
        ("new", "MMLU", 500),
        ("never", "MATH", 5),
    ]
    merge.merge_feed(
        score_feed(spark, *enumerate(score(*row) for row in orphan_scores)),
        BENCHMARKS,
        store.draft(),
    )
    merge.merge_feed(
        create_df(spark, MODELS.feed_schema, [make_feed_row(1, model("new"))]),
        MODELS,
        store.draft(),
    )
    merge.merge_feed(
        score_feed(spark, (9, score("new", "GPQA", 40))), BENCHMARKS, store.draft()
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "publish", stop)
        replay.replay_quarantine(store.draft())

    outcomes_df = (
        replay.replay_quarantine(store.draft())
        .orderBy("feed_id")
        .select("outcome", "reason", "stored_value")
    )
    resolved = [
        ("superseded", None, 20),
        ("merged", None, 20),
        ("superseded", None, 40),
    ]
    assert collect_tuples(outcomes_df) == [
        *resolved,
        ("held", "range", None),
        ("held", "reference", None),
    ]
    stored_df = store.latest().read("benchmarks").filter("model_id = 'new'")
    assert [row.score for row in stored_df.orderBy("id").collect()] == [40, 20]
    after = snapshot_store(store)
    assert sorted(
        collect_tuples(replay.replay_quarantine(store.draft()).select("feed_id"))
    ) == [(3,), (4,)]
    assert snapshot_store(store) == after


def test_retire_unlisted_archives_rows_unchanged_and_is_idempotent(
    spark, odd_dir, monkeypatch
):
    store = create_temp_store_from_dir(spark, odd_dir)
    model_feed_df = read_table(spark, odd_dir, "model_feed")
    before = snapshot_store(store)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "publish", stop)
        retire.retire_unlisted(model_feed_df, store.draft())

    first_version = retire.retire_unlisted(model_feed_df, store.draft())
    after = snapshot_store(store)
    for table in TABLES:
        assert after[retire.archive_name(table)]
        assert (
            after[table.name] + after[retire.archive_name(table)] == before[table.name]
        )
    assert (
        retire.retire_unlisted(model_feed_df, store.draft()).datasets
        == first_version.datasets
    )
