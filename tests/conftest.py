import os
from pathlib import Path

import pytest

from creaseline import runtime
from creaseline.features.queries import match_set
from creaseline.features.tables import MATCH_SET
from creaseline.models.bundle import Bundle, production_bundle
from creaseline.models.training import publish_model
from creaseline.sources import layout
from creaseline.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = runtime.build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, output_dir)
    return output_dir


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def any_data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def published(spark, data_dir, tmp_path_factory) -> Lake:
    """Return a lake with the training table and production model. Tests must not modify it."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("published")))
    lake.replace_together({MATCH_SET: match_set(spark, data_dir)})
    publish_model(lake, lake.read(MATCH_SET))
    return lake


@pytest.fixture(scope="session")
def bundle(spark, published) -> Bundle:
    return Bundle.load(spark, production_bundle(published))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def splitting_hot_keys(configure, monkeypatch, many_partitions):
    """Disable broadcasts and lower the skew thresholds so small tables join like large ones."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")


@pytest.fixture
def cached_columns(spark, monkeypatch) -> set[str]:
    """Record the columns of every DataFrame persisted during a test, except quarantined rows."""
    df_class, columns = type(spark.range(0)), set()
    original_persist = df_class.persist

    def spy_persist(df, *args):
        if not {"reason", "raw_content"} <= set(df.columns):
            columns.update(df.columns)
        return original_persist(df, *args)

    monkeypatch.setattr(df_class, "persist", spy_persist)
    return columns


@pytest.fixture
def sorted_balls(spark, monkeypatch) -> list[int]:
    """Treat all stored files as large and record the delivery count of each range repartition."""
    df_class, row_counts = type(spark.range(0)), []
    original_repartition = df_class.repartitionByRange

    def spy_repartition(df, *keys):
        if "batter" in df.columns:
            row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(df_class, "repartitionByRange", spy_repartition)
    monkeypatch.setattr(layout, "MAX_RESORTED_BYTES", 0)
    return row_counts
