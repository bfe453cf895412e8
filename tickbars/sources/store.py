"""Versioned Parquet tables with atomic multi-table commits.

Upserts, incremental jobs and streams must tolerate interruption. They write changed rows to new
folders, then publish a single small manifest that records each table's current folders and the
job's progress::

    <path>/<table>/commit=<id>/trade_date=<date>/part-*.parquet
    <path>/_manifests/<version>.json

Readers see the previous version until the manifest is published. Only changed date partitions
are rewritten, and no file is overwritten. A store supports one writer at a time.

To limit small files from frequent commits, every ``COMPACTION_FAN_IN`` folders of a partition are
compacted into one. A running job also deletes the folders it wrote once no retained version
references them.
"""

import copy
import json
import re
from collections import Counter, deque
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.sources.files import FileSystemClient
from tickbars.sources.scratch import materialize_with_aggregate, create_scratch_folder

COMPACTION_FAN_IN = 8
RETAINED_VERSIONS = 3

# Folder name suffix that Spark uses for a null partition value.
_NULL_PARTITION_SUFFIX = "=__HIVE_DEFAULT_PARTITION__"


class Snapshot:
    """A store's tables and progress markers at a specific version."""

    def __init__(self, store: "Store", manifest: dict[str, Any]):
        self._store = store
        self._manifest = manifest

    @property
    def marks(self) -> dict[str, Any]:
        """Job-defined progress markers, such as the last completed batch."""
        return self._manifest["marks"]

    def has(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def dates(self, table: str) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table."""
        return sorted(
            {_parse_partition_date(folder) for folder in self._folders(table)}
        )

    def read(self, table: str, dates: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given date partitions."""
        folders = self._manifest["tables"][table]["folders"]
        return self._read(
            table,
            [f for f in folders if dates is None or _parse_partition_date(f) in dates],
        )

    def plus_stored(
        self, table: str, df: DataFrame, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Union ``df`` with the table's stored rows, if the table exists."""
        if not self.has(table):
            return df
        return df.unionByName(self.read(table, dates).select(*df.columns))

    def _folders(self, table: str) -> list[str]:
        return self._manifest["tables"][table]["folders"] if self.has(table) else []

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        entry = self._manifest["tables"][table]
        base_path = f"{self._store.path}/{table}"
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            return self._store.spark.createDataFrame([], schema).limit(0)
        reader = self._store.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        if "keys" in entry and len(folders) > len(set(map(_get_partition, folders))):
            df = df.groupBy(*entry["keys"]).agg(*map(F.expr, entry["merges"]))
        return df.select(*schema.names)


class Transaction(Snapshot):
    """An uncommitted version of a store. Reads include the transaction's own writes."""

    def append(
        self,
        table: str,
        df: DataFrame,
        by: str | None = None,
        rebalance: bool = True,
        order: Sequence[str] = (),
    ) -> None:
        """Append rows to a table, optionally partitioned by the date column ``by``.

        Disable ``rebalance`` to avoid a shuffle if the input is already grouped by date. Each
        partition's files are sorted by ``order``, so filters on it can skip most Parquet pages.
        """
        new_folders = self._write(table, df, by, rebalance, order)
        self._put(table, df, self._folders(table) + new_folders)
        while to_compact := _find_folders_to_compact(self._folders(table)):
            merged_df = self._read(table, to_compact)
            merged_df = merged_df if by else merged_df.hint("rebalance")
            compacted = self._write(
                table,
                merged_df,
                by,
                order=order,
                tier=_get_compaction_tier(to_compact[0]) + 1,
            )
            self._put(
                table,
                df,
                [f for f in self._folders(table) if f not in to_compact] + compacted,
            )

    def create(self, table: str, df: DataFrame, by: str) -> DataFrame:
        """Create a table from rows with a non-null date in ``by`` and return the null-date rows.

        Null-date rows go to a separate partition in the same write. They remain readable until
        the transaction commits.
        """
        new_folders = self._write(table, df, by)
        self._put(
            table,
            df,
            [
                folder
                for folder in new_folders
                if not folder.endswith(_NULL_PARTITION_SUFFIX)
            ],
        )
        return self._read(
            table,
            [
                folder
                for folder in new_folders
                if folder.endswith(_NULL_PARTITION_SUFFIX)
            ],
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        by: str | None,
        keys: Sequence[str],
        merge_exprs: Sequence[str],
    ) -> None:
        """Upsert rows, combining those with matching ``keys`` using the ``merge_exprs`` aggregates.

        Uses merge-on-read: existing rows are not looked up at write time, and matching keys are
        combined whenever their folders are read together.
        """
        entry = self._manifest["tables"].setdefault(table, {"folders": []})
        entry.update(keys=list(keys), merges=list(merge_exprs))
        self.append(table, df, by)

    def supersede(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows with an added ``version`` column, keeping the latest version of each key."""
        df = df.withColumn("version", F.lit(self._manifest["version"]).cast("long"))
        merge_exprs = [
            f"max_by({name}, version) AS {name}" for name in df.drop(*keys).columns
        ]
        self.upsert(table, df, None, keys, merge_exprs)

    def replace(
        self,
        table: str,
        df: DataFrame,
        by: str | None = None,
        dates: Collection[date] | None = None,
    ) -> None:
        """Replace the whole table, or only the given date partitions, with ``df``."""
        existing_folders = [] if dates is None else self._folders(table)
        retained_folders = [
            folder
            for folder in existing_folders
            if _parse_partition_date(folder) not in dates
        ]
        self._put(table, df, retained_folders + self._write(table, df, by))

    def retire(self, table: str, before: date) -> None:
        """Drop a table's partitions dated earlier than ``before``."""
        retained_folders = [
            folder
            for folder in self._folders(table)
            if _parse_partition_date(folder) >= before
        ]
        self._manifest["tables"][table]["folders"] = retained_folders

    def _put(self, table: str, df: DataFrame, folders: list[str]) -> None:
        entry = self._manifest["tables"].setdefault(table, {})
        entry.update(schema=df.schema.toNullable().jsonValue(), folders=folders)

    def _write(
        self,
        table: str,
        df: DataFrame,
        by: str | None,
        rebalance: bool = True,
        order: Sequence[str] = (),
        tier: int = 0,
    ) -> list[str]:
        fs = self._store.files
        prefix = f"commit=v{self._manifest['version']}-t{tier}-"
        commit_path = fs.new_path(f"{self._store.path}/{table}", prefix)
        if by is None:
            df.write.parquet(commit_path)
            paths = {commit_path}
        else:
            # Rebalancing coalesces small partitions into one file each and splits skewed ones across tasks.
            df = df.hint("rebalance", by) if rebalance else df
            df.sortWithinPartitions(by, *order).write.partitionBy(by).parquet(
                commit_path
            )
            paths = {
                f"{commit_path}/{name}"
                for name in fs.names(commit_path)
                if f"{by}=" in name
            }
        self._store.written[commit_path] = paths
        return sorted(
            path.removeprefix(f"{self._store.path}/{table}/") for path in paths
        )


class Store:
    """A job's versioned tables, stored under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystemClient(spark, path)
        self.written: dict[str, set[str]] = {}
        self._recent: deque[dict[str, Any]] = deque(maxlen=RETAINED_VERSIONS - 1)

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, readable while among the latest ``RETAINED_VERSIONS``."""
        return Snapshot(self, self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically on exit, unless the block raises."""
        base_manifest = self._latest_manifest()
        new_manifest = {
            **copy.deepcopy(base_manifest),
            "version": base_manifest["version"] + 1,
        }
        yield Transaction(self, new_manifest)
        if (new_manifest["tables"], new_manifest["marks"]) != (
            base_manifest["tables"],
            base_manifest["marks"],
        ):
            if self._latest_version() != base_manifest["version"]:
                raise FileExistsError(f"Another writer has changed {self.path}")
            self.files.publish_text(
                self._manifest_path(new_manifest["version"]), json.dumps(new_manifest)
            )
            self._recent.append(base_manifest)
            self._expire([*self._recent, new_manifest])

    def _expire(self, retained_manifests: list[dict[str, Any]]) -> None:
        """Delete files written by this instance that no retained version references."""
        referenced = {
            f"{self.path}/{table}/{folder}"
            for manifest in retained_manifests
            for table, entry in manifest["tables"].items()
            for folder in entry["folders"]
        }
        for commit_path, paths in self.written.items():
            for path in paths - referenced if paths & referenced else [commit_path]:
                self.files.discard(path)
        self.written = {
            c: paths & referenced
            for c, paths in self.written.items()
            if paths & referenced
        }
        self.files.discard(
            self._manifest_path(retained_manifests[-1]["version"] - RETAINED_VERSIONS)
        )

    def _latest_version(self) -> int:
        file_names = self.files.names(f"{self.path}/_manifests")
        versions = (
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )
        return max(versions, default=0)

    def _latest_manifest(self) -> dict[str, Any]:
        if not (version := self._latest_version()):
            return {"version": 0, "marks": {}, "tables": {}}
        return json.loads(self.files.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:012d}.json"


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store that is deleted when the Spark application exits."""
    return Store(spark, create_scratch_folder(spark))


def materialize_with_dates(
    df: DataFrame, column: str = "trade_date"
) -> tuple[DataFrame, set[date]]:
    """Materialize a DataFrame and collect its distinct dates in the same pass."""
    materialized_df, dates = materialize_with_aggregate(
        df, F.collect_set(F.col(column).cast("string"))
    )
    return materialized_df, set(map(date.fromisoformat, dates))


def collect_distinct_dates(df: DataFrame, column: str = "trade_date") -> set[date]:
    """Collect distinct dates. The result size is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _get_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _get_compaction_tier(folder: str) -> int:
    """Return the number of times a folder's rows have been compacted."""
    return int(match[1]) if (match := re.search(r"-t(\d+)-", folder)) else 0


def _find_folders_to_compact(folders: list[str]) -> list[str]:
    """Return the lowest-tier folders whose count per tier and partition reaches the fan-in."""
    counts = Counter(
        (_get_compaction_tier(folder), _get_partition(folder)) for folder in folders
    )
    candidates = [
        f
        for f in folders
        if counts[_get_compaction_tier(f), _get_partition(f)] >= COMPACTION_FAN_IN
    ]
    lowest_tier = min(map(_get_compaction_tier, candidates), default=0)
    return [
        folder for folder in candidates if _get_compaction_tier(folder) == lowest_tier
    ]
