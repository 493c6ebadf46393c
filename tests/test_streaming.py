"""Test that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import random
from datetime import date
from operator import methodcaller

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_records,
    make_feed_row,
    edge_case_tables,
    price_row,
    collect_dicts,
    score,
    run_duckdb_query,
    collect_tuples,
)
from valuerank.ingest.incremental import read_summary
from valuerank.ingest.quarantine import feed_quarantine_name
from valuerank.schema import BENCHMARKS, PRICING
from valuerank.sources.store import Draft, Store
from valuerank.sources.tables import read_table
from valuerank.streaming import prices, scores, totals
from valuerank.streaming.runner import read_feed_stream

STREAMS = {
    "stream_score_ingest": (
        scores.start_score_ingest,
        [BENCHMARKS],
        methodcaller("read", scores.SCORES),
    ),
    "stream_benchmark_leaders": (
        scores.start_benchmark_leaders,
        [BENCHMARKS],
        methodcaller("read", scores.BENCHMARK_LEADERS),
    ),
    "stream_value_scores": (
        scores.start_value_scores,
        [BENCHMARKS, PRICING],
        read_summary,
    ),
    "stream_latest_pricing": (
        prices.start_latest_pricing,
        [PRICING],
        methodcaller("read", prices.CURRENT_PRICES),
    ),
    "stream_price_cut_alerts": (
        prices.start_price_cut_alerts,
        [PRICING],
        prices.standing_alerts,
    ),
    "stream_weekly_category_scores": (
        totals.start_weekly_category_scores,
        [BENCHMARKS],
        totals.weekly_scores,
    ),
    "stream_feed_health": (totals.start_feed_health, [BENCHMARKS], totals.feed_health),
}


class StreamHarness:
    """Test harness that writes files to feed directories and streams them into a store."""

    def __init__(self, session, folder, models):
        self.session = session
        self.folder = folder
        self.models = models
        self.store = Store(session, str(folder / "live"))

    def deliver(self, table, rows):
        feed_dir = self.folder / f"{table.feed_name}.parquet"
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(table.feed_schema, rows),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )

    def run(self, start_query, tables):
        feeds = (
            read_feed_stream(self.session, str(self.folder), table, files_per_batch=1)
            for table in tables
        )
        start_query(*feeds, lambda: self.models, self.store).awaitTermination()
        return self.store.latest()


@pytest.fixture
def inbox(cluster_like, tmp_path, odd_dir):
    return StreamHarness(
        cluster_like, tmp_path, read_table(cluster_like, odd_dir, "models")
    )


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_with_failures_before_and_after_publish(
    inbox, name, odd_dir, monkeypatch
):
    start_query, tables, read_result = STREAMS[name]
    for table in tables:
        rows = edge_case_tables()[table.feed_name]
        random.Random(5).shuffle(rows)
        for batch_index in range(3):
            inbox.deliver(table, rows[batch_index::3])

    original_publish = Draft.publish
    for fail_after_publish in (False, True):

        def fail_on_second_batch(draft, fail_after_publish=fail_after_publish):
            if draft.number == 1 or fail_after_publish:
                original_publish(draft)
            if draft.number == 2:
                raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Draft, "publish", fail_on_second_batch)
            inbox.run(start_query, tables)

    version = inbox.run(start_query, tables)
    assert version.number == 3
    assert_same_records(
        collect_dicts(read_result(version)), run_duckdb_query(odd_dir, name)
    )


def test_stream_with_lost_offsets_fails_instead_of_skipping_batches(inbox):
    draft = inbox.store.draft()
    draft.marks["stream_batch"] = 7
    draft.publish()
    inbox.deliver(BENCHMARKS, [make_feed_row(1, score("e1", "MATH", 5))])
    with pytest.raises(
        StreamingQueryException, match="older than its published batches"
    ):
        inbox.run(scores.start_score_ingest, [BENCHMARKS])


def test_duplicate_rejected_rows_are_quarantined_once(inbox):
    for _ in range(2):
        inbox.deliver(
            BENCHMARKS,
            [
                make_feed_row(1, score("nobody", "MATH", 5)),
                make_feed_row(2, score("e1", "MATH", 500)),
            ]
            * 2,
        )
    quarantine_df = inbox.run(scores.start_score_ingest, [BENCHMARKS]).read(
        feed_quarantine_name(BENCHMARKS)
    )
    assert sorted(collect_tuples(quarantine_df.select("feed_id", "reason"))) == [
        (1, "orphan"),
        (2, "range"),
    ]


def test_correction_replaces_leader_and_stale_row_is_ignored(inbox):
    original_row = make_feed_row(2, score("e1", "MATH", 99))
    steps = [
        ([make_feed_row(1, score("e2", "MATH", 90)), original_row], ["e1"]),
        ([make_feed_row(3, score("e1", "MATH", 9))], ["e2"]),
        ([original_row, make_feed_row(4, score("e3", "MATH", 90))], ["e2", "e3"]),
    ]
    for rows, expected in steps:
        inbox.deliver(BENCHMARKS, rows)
        leaders_df = inbox.run(scores.start_benchmark_leaders, [BENCHMARKS]).read(
            scores.BENCHMARK_LEADERS
        )
        assert sorted(row.model_id for row in leaders_df.collect()) == expected


def test_late_arriving_prices_revise_and_withdraw_alert(inbox):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    steps = [
        (
            [
                make_feed_row(1, price_row("e1", 10, 10, january)),
                make_feed_row(2, price_row("e1", 8, 8, march)),
            ],
            ("raised", -20),
        ),
        ([make_feed_row(3, price_row("e1", 16, 16, february))], ("revised", -50)),
        ([make_feed_row(4, price_row("e1", 9, 9, february))], ("withdrawn", -50)),
    ]
    for rows, expected in steps:
        inbox.deliver(PRICING, rows)
        version = inbox.run(prices.start_price_cut_alerts, [PRICING])
        alerts_df = version.read(prices.ALERTS).select(
            "effective_date", "status", "pct_change"
        )
        assert collect_tuples(alerts_df) == [(march, *expected)]
    assert prices.standing_alerts(version).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "stream_weekly_category_scores",
        "stream_latest_pricing",
        "stream_benchmark_leaders",
    ],
)
def test_redelivered_orphan_is_counted_once_after_model_is_added(inbox, name):
    (start_query, (table,), read_result), models_df = STREAMS[name], inbox.models
    feed_row = make_feed_row(
        1, score("e1", "MATH", 5) if table is BENCHMARKS else price_row("e1", 1, 1)
    )
    for inbox.models, expected in (
        (models_df.filter("model_id <> 'e1'"), []),
        (models_df, [1]),
        (models_df, [1]),
    ):
        inbox.deliver(table, [feed_row])
        assert [
            row.get("score_count", 1)
            for row in collect_dicts(read_result(inbox.run(start_query, [table])))
        ] == expected


def test_redelivered_orphan_is_removed_from_quarantine_when_valid(inbox):
    models_df = inbox.models
    for inbox.models, expected in (
        (models_df.filter("model_id <> 'e1'"), [0, 1]),
        (models_df, [1, 0]),
    ):
        inbox.deliver(BENCHMARKS, [make_feed_row(1, score("e1", "MATH", 5))])
        version = inbox.run(scores.start_score_ingest, [BENCHMARKS])
        assert [
            version.read(name).count()
            for name in (scores.SCORES, feed_quarantine_name(BENCHMARKS))
        ] == expected
