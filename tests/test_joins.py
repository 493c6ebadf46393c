from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit, when

from tests.support import create_df, collect_tuples
from valuerank.operators.joins import (
    as_of_join,
    can_broadcast,
    join_dimension,
    salt_count,
)
from valuerank.scratch import materialize


def skewed_facts(session):
    """Build a skewed fact table where 90% of the rows have key 0 and some keys are null."""
    key = when(col("id") % 10 > 0, 0).when(col("id") % 70 > 0, col("id") % 997)
    return session.range(9000, numPartitions=16).withColumn("key", key.cast("bigint"))


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_null_safe_join(request, session, how):
    session = request.getfixturevalue(session)
    facts_df = skewed_facts(session)
    dimension_df = create_df(
        session,
        "key bigint, note string",
        [(key, f"n{key}") for key in (None, 0, *range(500))],
    )
    expected_df = facts_df.join(
        dimension_df.toDF("other", "note"), col("key").eqNullSafe(col("other")), how
    ).drop("other")
    assert Counter(
        collect_tuples(join_dimension(facts_df, dimension_df, ["key"], how))
    ) == Counter(collect_tuples(expected_df))


@pytest.mark.parametrize("partitions", [1, 16])
def test_join_dimension_distributes_hot_key_across_partitions(cluster_like, partitions):
    facts_df = skewed_facts(cluster_like).coalesce(partitions)
    joined_df = join_dimension(
        facts_df, cluster_like.range(1000).toDF("key"), ["key"], "left"
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < 6000


def test_salts_low_frequency_key_that_exceeds_partition_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    facts_df = session.range(200_000).select(greatest("id", lit(150)).alias("key"))
    salt_counts = dict(
        facts_df.filter("key < 152")
        .select("key", salt_count(facts_df, ["key"]))
        .collect()
    )
    assert salt_counts == {150: 16, 151: 1}


def test_only_small_tables_are_broadcast(spark, cluster_like):
    assert can_broadcast(materialize(spark.range(100)))
    assert not can_broadcast(spark.range(10**9))
    assert not can_broadcast(cluster_like.range(1))


def test_as_of_join_never_matches_future_records(cluster_like):
    events_df = skewed_facts(cluster_like).withColumn("at", col("id") % 50)
    changes = [
        (key, valid_from, f"{key}@{valid_from}")
        for key in range(0, 997, 2)
        for valid_from in (10, 11, 30)
    ]
    history_df = create_df(
        cluster_like, "key bigint, since bigint, note string", changes
    )
    joined_rows = as_of_join(events_df, history_df, ["key"], "at", "since").collect()
    assert sorted(row.id for row in joined_rows) == list(range(9000))
    for row in joined_rows:
        candidates = [
            change[1:]
            for change in changes
            if change[0] == row.key and change[1] <= row.at
        ]
        assert (row.since, row.note) == max(candidates, default=(None, None))
