import pytest
from pyspark.sql import DataFrameReader

from piecework.session import build_session
from piecework.sources import periods, scratch
from piecework.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Optimizing JIT compilation and large memory pages only add overhead for many tiny stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # Keep small inputs in multiple partitions so they behave like large ones.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # This zone's DST gap on 9 March 2025 exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def daily_folders(monkeypatch):
    """Force daily partitioning, as used for large tables, regardless of table size."""
    monkeypatch.setattr(
        periods.TimePartitioning,
        "fit",
        lambda _, time_col, *__: periods.TimePartitioning(time_col),
    )


@pytest.fixture
def opened_paths(monkeypatch):
    """Record the paths of all subsequent Parquet reads."""
    paths, read_parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader, "parquet", lambda r, *p: paths.extend(p) or read_parquet(r, *p)
    )
    return paths


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    originals = {}

    def override_settings(settings):
        for name, value in settings.items():
            originals.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in originals.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Disable size-based broadcast joins, even for tiny inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
