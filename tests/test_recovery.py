"""Test that results stay correct when shuffle output is lost and recomputed between downstream tasks."""

from collections import Counter

import pytest

from tests.support import collect_tuples
from valuerank.ingest import feed_audit
from valuerank.plans import deliveries, reports, stability


def lose_all_shuffle_output(session):
    spark_env = session._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query",
    [
        reports.category_rankings,
        deliveries.scores_at_price_in_force,
        feed_audit.orphan_rows,
        stability.bootstrap_resample,
    ],
)
def test_shuffle_recomputation_between_tasks_preserves_results(
    cluster_like, small_dir, query
):
    result_df = query(cluster_like, small_dir)
    rows = []
    for partition in range(result_df.rdd.getNumPartitions()):
        lose_all_shuffle_output(cluster_like)
        rows += cluster_like.sparkContext.runJob(result_df.rdd, list, [partition])
    assert Counter(map(tuple, rows)) == Counter(collect_tuples(result_df))
