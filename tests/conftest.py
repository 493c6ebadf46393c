import os
from collections import Counter
from threading import Lock

import pytest

from tests.support import edge_case_tables, write_data_dir
from valuerank.session import build_session, temporary_setting


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that forces large-data query plans on small inputs and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture
def shuffled(cluster_like, monkeypatch):
    """Accumulate shuffle metrics (``rows`` and ``bytes``) across all DataFrame writes in ``cluster_like``."""
    totals = Counter()
    lock = Lock()
    df_class = type(cluster_like.range(0))
    original_write = df_class.write.fget

    def write_with_metrics(df):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        plan_nodes = [execution.executedPlan()]
        for node in plan_nodes:
            plan_nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
            if node.nodeName() == "Exchange":
                with lock:
                    totals["rows"] += (
                        node.metrics().apply("shuffleRecordsWritten").value()
                    )
                    totals["bytes"] += (
                        node.metrics().apply("shuffleBytesWritten").value()
                    )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_with_metrics))
    with temporary_setting(cluster_like, "spark.sql.adaptive.enabled", False):
        yield totals


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))
