import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import write_edge_case_market
from tickbars.session import CODEGEN_CACHE_CONF
from tickbars.sources.files import FileSystemClient
from tickbars.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=CODEGEN_CACHE_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the path to sample tables large enough for model training."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, samples) -> str:
    """Return the path to the smallest sample tables mixed with synthetic edge-case market data."""
    data_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_market(data_dir, samples / "sf0.001")
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_next_commit(monkeypatch):
    """Return a function that makes the next commit fail just before or after it is published."""
    original_publish = FileSystemClient.publish_text

    def inject_failure(after_publishing: bool = False) -> None:
        def failing_publish(fs, path, text):
            monkeypatch.setattr(FileSystemClient, "publish_text", original_publish)
            if after_publishing:
                original_publish(fs, path, text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(FileSystemClient, "publish_text", failing_publish)

    return inject_failure


@pytest.fixture
def written_frames(spark, monkeypatch) -> list:
    """Capture every DataFrame written during the test so its query plan can be inspected."""
    captured_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def recording_writer(df):
        captured_dfs.append(df)
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(recording_writer))
    return captured_dfs
