from pathlib import Path

import pytest

from tests.support import create_df, collect_tuples
from valuerank.errors import ConcurrentWriteError, MissingInputError
from valuerank.sources import store as store_module
from valuerank.sources.store import Store
from valuerank.sources.tables import read_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def test_missing_inputs_raise_descriptive_errors(spark, store, tmp_path):
    with pytest.raises(MissingInputError, match="No store at"):
        store.latest()
    with pytest.raises(MissingInputError, match="no dataset models"):
        store.draft().publish().read("models")
    with pytest.raises(MissingInputError, match="Table models not found"):
        read_tables(spark, str(tmp_path))


def test_readers_have_snapshot_isolation(spark, store):
    first_draft = store.draft()
    first_draft.replace("a", spark.range(1))
    first_draft.replace("b", spark.range(2))
    first_version = first_draft.publish()
    second_draft = store.draft()
    second_draft.replace("a", spark.range(10))
    second_draft.append("b", spark.range(20))
    assert [store.latest().read(name).count() for name in "ab"] == [1, 2]
    second_draft.publish()
    assert [store.latest().read(name).count() for name in "ab"] == [10, 22]
    assert [first_version.read(name).count() for name in "ab"] == [1, 2]


def test_second_concurrent_writer_is_rejected(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.marks["by"] = "winner"
    first_draft.publish()
    with pytest.raises(ConcurrentWriteError):
        second_draft.publish()
    assert store.latest().marks == {"by": "winner"}


def test_upserts_keep_latest_row_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_PARTS", 3)
    for ts in (2, 9, 4, 1, 3):
        draft = store.draft()
        draft.upsert(
            "rows",
            create_df(
                spark, "key string, at bigint", [("shared", ts), (f"own{ts}", ts)]
            ),
            ["key"],
            ["at"],
        )
        version = draft.publish()
    assert len(version.paths("rows")) <= 3
    assert sorted(collect_tuples(version.read("rows"))) == [
        *((f"own{ts}", ts) for ts in (1, 2, 3, 4, 9)),
        ("shared", 9),
    ]
    assert collect_tuples(
        version.read("rows", among=create_df(spark, "key string", [("shared",)]))
    ) == [("shared", 9)]


def test_small_upserts_do_not_rewrite_large_part(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_PARTS", 3)
    first_part_paths = set()
    for size in (50_000, 1, 3, 2, 1):
        draft = store.draft()
        draft.upsert("rows", spark.range(size), ["id"])
        first_part_paths.add(draft.publish().paths("rows")[0])
    assert len(first_part_paths) == 1
    assert sorted(collect_tuples(store.latest().read("rows").filter("id < 4"))) == [
        (0, 5),
        (1, 4),
        (2, 3),
        (3, 1),
    ]


def test_store_is_relocatable(spark, store, tmp_path):
    draft = store.draft()
    draft.replace("a", spark.range(3))
    draft.publish()
    new_path = Path(tmp_path / "a store").rename(tmp_path / "elsewhere")
    assert Store(spark, str(new_path)).latest().read("a").count() == 3


def rows_scanned(df):
    """Return the output row count of the largest file scan in an already executed query."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return max(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


@pytest.mark.parametrize("wanted", [1, 12])
def test_small_key_lookup_skips_most_of_clustered_dataset(spark, tmp_path, wanted):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    draft = Store(session, str(tmp_path)).draft()
    for size in (1_500_000, 5):
        draft.upsert("rows", session.range(size), ["id"], clustered_by="id")
    result_df = draft.publish().read("rows", among=session.range(wanted))
    assert sorted(row.id for row in result_df.collect()) == list(range(wanted))
    assert rows_scanned(result_df) <= 21_000 * wanted


def test_remove_preserves_adopted_files_and_earlier_versions(spark, store, tmp_path):
    spark.range(40, numPartitions=4).write.parquet(f"{tmp_path}/their table")
    draft = store.draft()
    draft.adopt("a", f"file:{tmp_path}/their table", "id bigint")
    first_version = draft.publish()
    for delete_keys_df in (
        spark.range(3, 12),
        spark.range(0, 25),
        spark.range(99, 100),
    ):
        draft = store.draft()
        draft.remove("a", delete_keys_df)
        draft.publish()
    assert sorted(row.id for row in store.latest().read("a").collect()) == list(
        range(25, 40)
    )
    assert first_version.read("a").count() == 40


def test_fixed_path_draft_overwrites_directory_and_backs_up_old_data(
    spark, store, tmp_path
):
    for size in (2, 3):
        draft = store.fixed_path_draft()
        draft.replace("a", spark.range(size))
        assert (
            draft.publish().read("a").count()
            == spark.read.parquet(f"{tmp_path}/a store/a").count()
            == size
        )
    assert len(list(tmp_path.glob("_replaced/*/a"))) == 1


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000])
def test_large_key_lookup_bounds_rows_per_task(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("valuerank.session.ROWS_PER_TASK", 2000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    draft = Store(session, str(tmp_path)).draft()
    for ts in (2, 1):
        df = session.range(30_000).selectExpr("id % 1000 AS owner", "id", f"{ts} AS at")
        draft.upsert("rows", df, ["owner", "id"], ["at"])
    result_df = draft.read("rows", among=session.range(900).toDF("owner"))
    assert sorted(collect_tuples(result_df)) == sorted(
        (key % 1000, key, 2) for key in range(30_000) if key % 1000 < 900
    )
    partition_counts_df = (
        result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) <= 2000
