import json
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paysieve.runtime import files
from paysieve.runtime.session import STARTUP_SETTINGS, configure
from tests.builders import make_edge_case_tables, write_tables

# Tests run many tiny queries, so low overhead matters more than peak throughput.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(map=STARTUP_SETTINGS | FAST_STARTUP_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


def sample_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a sample large enough to evaluate models and estimates."""
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(awkward, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in awkward}
    )


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that fails a job just before it commits the first path containing ``path_fragment``."""
    original_touch = files.touch

    @contextmanager
    def fail_before_commit(path_fragment):
        def touch_or_fail(spark, path):
            if path_fragment in path:
                raise InterruptedError("stopped on purpose")
            original_touch(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(files, "touch", touch_or_fail)
            yield

    return fail_before_commit


@pytest.fixture
def rows_shuffled(spark, settings_of, tmp_path_factory):
    """Return a function that runs an action with auto-broadcast off and counts its shuffled rows from an event log."""

    def count_shuffled_rows(action):
        jvm = spark._jvm
        sc = spark._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            with settings_of({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "log").open() as lines:
            task_metrics = [
                json.loads(line)["Task Metrics"]
                for line in lines
                if '"Task Metrics"' in line
            ]
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    return count_shuffled_rows


@pytest.fixture
def settings_of(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
