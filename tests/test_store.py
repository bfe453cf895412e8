"""Tests for the versioned table store and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import list_data_files, create_df, collect_sorted_rows
from tickbars.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_with_aggregate,
    create_scratch_folder,
)
from tickbars.sources.store import RETAINED_VERSIONS, COMPACTION_FAN_IN, Store

MONDAY = date(2019, 12, 2)
TUESDAY = date(2019, 12, 3)


@pytest.fixture
def days(spark):
    return lambda *rows: create_df(spark, list(rows), "value int, trade_date date")


def test_partition_overwrite_preserves_other_partition_files(store, days):
    with store.commit() as txn:
        txn.append("table", days((1, MONDAY), (2, TUESDAY)), by="trade_date")
    old_snapshot = store.snapshot()
    with store.commit() as txn:
        txn.replace("table", days((3, TUESDAY)), by="trade_date", dates=[TUESDAY])

    assert collect_sorted_rows(store.read("table")) == [(1, MONDAY), (3, TUESDAY)]
    assert collect_sorted_rows(old_snapshot.read("table")) == [
        (1, MONDAY),
        (2, TUESDAY),
    ]
    monday_dfs = [
        snapshot.read("table", [MONDAY])
        for snapshot in (old_snapshot, store.snapshot())
    ]
    assert monday_dfs[0].inputFiles() == monday_dfs[1].inputFiles()


def test_empty_overwrite_clears_partition(store, days):
    with store.commit() as txn:
        txn.append("table", days((1, MONDAY)), by="trade_date")
        txn.replace("table", days(), by="trade_date", dates=[MONDAY])
    assert collect_sorted_rows(store.read("table")) == []


def test_failed_commit_leaves_store_unchanged(spark, store, days):
    with store.commit() as txn:
        txn.append("table", days((1, MONDAY)))
    with pytest.raises(ZeroDivisionError), store.commit() as txn:
        txn.replace("table", days((2, MONDAY)))
        txn.marks["done"] = 1 / 0
    reopened = Store(spark, store.path).snapshot()
    assert (collect_sorted_rows(reopened.read("table")), reopened.marks) == (
        [(1, MONDAY)],
        {},
    )


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_txn:
        with Store(spark, store.path).commit() as quick_txn:
            quick_txn.marks["writer"] = "quick"
        slow_txn.marks["writer"] = "slow"
    assert store.snapshot().marks == {"writer": "quick"}


def test_compacts_small_commits_and_preserves_files_from_previous_runs(
    spark, store, days
):
    with Store(spark, store.path).commit() as txn:
        txn.replace("state", days((-1, MONDAY)))
    previous_run_files = list_data_files(Path(store.path))
    for i in range(30):
        with store.commit() as txn:
            df = days((i, MONDAY), (1, TUESDAY))
            txn.upsert(
                "sums", df, "trade_date", ["trade_date"], ["int(sum(value)) AS value"]
            )
            txn.replace("state", df)

    assert collect_sorted_rows(store.read("sums")) == [(30, TUESDAY), (435, MONDAY)]
    assert len(list(Path(store.path, "sums").iterdir())) == 3 + 6
    assert len(list(Path(store.path, "state").iterdir())) == 1 + RETAINED_VERSIONS
    assert (
        len(list(Path(store.path).glob("_manifests/*.json"))) == 1 + RETAINED_VERSIONS
    )
    assert all(path.exists() for path in previous_run_files)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files
    assert set(written_files) <= {
        path.as_uri() for path in list_data_files(checkpoint_dir)
    }


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("n_rows", [0, 5])
def test_materialize_computes_aggregate_during_write(spark, n_rows):
    df = spark.range(100).distinct().filter(f"id < {n_rows}")
    materialized, count = materialize_with_aggregate(df, F.count("*"))
    assert count == materialized.count() == n_rows


def test_supersede_keeps_latest_row_per_key_before_and_after_compaction(spark, store):
    latest_by_key = {}
    for i in range(COMPACTION_FAN_IN + 1):
        key, value = i % 3, None if i % 4 == 3 else -i
        latest_by_key[key] = value
        with store.commit() as txn:
            txn.supersede(
                "t", create_df(spark, [(key, value)], "key int, value int"), ["key"]
            )
        assert collect_sorted_rows(store.read("t").drop("version")) == sorted(
            latest_by_key.items()
        )
