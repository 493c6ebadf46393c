"""Tests for merge shuffle volume and correctness on skewed feeds."""

from collections import Counter
from datetime import date, timedelta

from tests.support import (
    make_feed_row,
    create_df,
    model,
    score,
    collect_tuples,
    write_data_dir,
)
from valuerank.ingest.merge import merge_feed
from valuerank.ingest.quarantine import feed_quarantine_name
from valuerank.schema import BENCHMARKS
from valuerank.session import estimate_size_in_bytes, temporary_setting
from valuerank.sources.tables import read_table, create_temp_store_from_dir

MODEL_IDS = [f"m{i}" for i in range(300)]
CATALOGUE = [model(name) for name in MODEL_IDS]
DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(10)]
STORED_SCORES = [score(name, "MATH", 50, day) for name in MODEL_IDS for day in DAYS]


def make_feed_rows(rows):
    return [make_feed_row(feed_id, row) for feed_id, row in enumerate(rows)]


def test_merge_shuffles_each_row_once(cluster_like, tmp_path, shuffled):
    source_rows = [
        score(name, benchmark, 60, day)
        for name in MODEL_IDS
        for benchmark in ("MATH", "GPQA")
        for day in DAYS[:5]
    ]
    store = create_temp_store_from_dir(
        cluster_like,
        write_data_dir(tmp_path, models=CATALOGUE, benchmarks=STORED_SCORES),
    )
    merged_df = merge_feed(
        create_df(cluster_like, BENCHMARKS.feed_schema, make_feed_rows(source_rows)),
        BENCHMARKS,
        store.draft(),
    )
    merged_df.write.parquet(f"{tmp_path}/merged")
    assert shuffled["rows"] <= 1.1 * (
        len(source_rows) + len(STORED_SCORES) + len(CATALOGUE)
    )
    expected = {("unchanged", 50): 1500, ("updated", 60): 1500, ("inserted", 60): 1500}
    assert Counter(collect_tuples(merged_df.select("action", "score"))) == expected


def test_skewed_keys_are_merged_or_quarantined_correctly(cluster_like, tmp_path):
    feed_rows = make_feed_rows(
        score(name, "MATH", value, DAYS[0])
        for value in range(110)
        for name in ("m1", "unknown", None)
    )
    store = create_temp_store_from_dir(
        cluster_like,
        write_data_dir(tmp_path, models=CATALOGUE, benchmarks=STORED_SCORES),
    )
    merged_df = merge_feed(
        create_df(cluster_like, BENCHMARKS.feed_schema, feed_rows * 2),
        BENCHMARKS,
        store.draft(),
    )
    assert collect_tuples(
        merged_df.filter("action != 'unchanged'").select("model_id", "score")
    ) == [("m1", 100)]
    rejected_counts = Counter(
        collect_tuples(
            store.latest()
            .read(feed_quarantine_name(BENCHMARKS))
            .select("model_id", "reason")
        )
    )
    assert rejected_counts == {
        ("m1", "range"): 9,
        ("unknown", "range"): 9,
        ("unknown", "orphan"): 101,
        (None, "missing"): 110,
    }


def test_small_feed_shuffles_only_files_with_matching_keys(
    cluster_like, tmp_path, shuffled
):
    feed_rows = make_feed_rows(
        [score("m1", "MATH", 1, DAYS[0]), score("m1", "GPQA", 2)]
    )
    data_dir = write_data_dir(
        tmp_path, models=CATALOGUE, benchmarks=STORED_SCORES, score_feed=feed_rows
    )
    draft = create_temp_store_from_dir(cluster_like, data_dir).draft()
    feed_df = read_table(cluster_like, data_dir, "score_feed")
    draft.replace("benchmarks", draft.read("benchmarks").repartition(6))
    draft.publish()
    shuffled.clear()
    with temporary_setting(
        cluster_like,
        "spark.sql.autoBroadcastJoinThreshold",
        estimate_size_in_bytes(feed_df),
    ):
        merged_df = merge_feed(feed_df, BENCHMARKS, draft.store.draft())
    assert shuffled["rows"] < len(STORED_SCORES) / 3
    assert Counter(row.action for row in merged_df.collect()) == {
        "unchanged": 2999,
        "updated": 1,
        "inserted": 1,
    }
