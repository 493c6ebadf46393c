"""Test the shuffle volume of a full reload from feeds."""

from tests.support import score, write_data_dir
from tests.test_merge_volume import CATALOGUE, STORED_SCORES, make_feed_rows
from valuerank.ingest.quarantine import feed_quarantine_name
from valuerank.ingest.reload import reload_from_feeds
from valuerank.schema import BENCHMARKS
from valuerank.sources.tables import read_feeds, create_temp_store


def test_reload_shuffles_each_feed_row_once(cluster_like, tmp_path, shuffled):
    feed_rows = make_feed_rows([*STORED_SCORES, score("unknown", "MATH", 1)])
    data_dir = write_data_dir(
        tmp_path, model_feed=make_feed_rows(CATALOGUE), score_feed=feed_rows
    )
    store = create_temp_store(cluster_like)
    reload_from_feeds(read_feeds(cluster_like, data_dir), store.draft())
    assert shuffled["rows"] <= 1.1 * (len(feed_rows) + 3 * len(CATALOGUE))
    assert store.latest().read("benchmarks").count() == len(STORED_SCORES)
    assert [
        row.reason
        for row in store.latest().read(feed_quarantine_name(BENCHMARKS)).collect()
    ] == ["orphan"]
