"""A Parquet table with atomic, exactly-once incremental loads.

Overwriting Parquet in place loses data if the job fails midway, and does not record which loads
have been applied. Instead, each load writes only to new folders and then commits a small manifest
of the folders in each partition. Readers use the latest manifest. Concurrent writers are not
supported.

Commit versions are consecutive, and each load records its version in a marker file, so both the
latest commit and a given load's commit can be found without listing the commit log.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.sources.tables import empty_table
from weektally.storage import Folder, escape_glob

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 8

# A partition is compacted once it spans this many folders, or once its pending updates exceed
# this fraction of its base size.
MAX_FOLDERS = 16
MAX_PENDING_RATIO = 0.1

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A manifest: partition -> {folder: size in bytes}, with folders ordered oldest first.
Contents = dict[str, dict[str, int]]


def hash_bucket(*keys: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return the hash bucket of ``keys``. A bucket is rewritten whole and can span many tasks."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


class LoadTable:
    """A manifest-based Parquet table stored under ``root``.

    :param partition: partition expression that gives each row's date or bucket number.
    :param combine: for a keyed table, merges rows into one per key. It must accept its own output
        as input. If omitted, loads are appended.
    :param gather: rebalance each load by partition, so that tasks do not write a small file to
        every partition. Disable it if loads are already range-partitioned by ``partition``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        gather: bool = True,
    ):
        self._spark, self._schema = spark, schema
        self._partition = partition
        self._combine = combine
        self._gather = gather
        self._data = Folder(spark, f"{root}/data")
        self._commits = Folder(spark, f"{root}/commits")
        self._numbers = Folder(spark, f"{root}/loads")

    def n_loads(self) -> int:
        """Return the number of committed loads, using O(log n) file lookups."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_name(version))

        if is_missing(0) and self._commits.names("0"):
            raise OSError(
                f"{self._commits.uri} lacks its first commit, or has an older layout."
            )
        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound), True, bound // 2, key=is_missing)

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads, oldest first."""
        return [self._committed(version)["load"] for version in range(self.n_loads())]

    def partitions(self) -> list[str]:
        return sorted(self._contents())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions of ``df``, at most one per date or bucket."""
        parts = df.select(self._partition.alias("part")).distinct()
        return [
            name or _NULL_PARTITION
            for (name,) in parts.selectExpr("string(part)").collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the latest commit."""
        manifest = self._contents()
        return self._read(manifest, manifest if partitions is None else partitions)

    def add(self, load_id: str, df: DataFrame, opening: Iterable[str] = ()) -> None:
        """Upsert ``df`` (append if the table has no key), unless ``load_id`` is already committed.

        Partitions without new rows are not touched. Updates that are small relative to their
        partition are merged on read, so the cost scales with the size of the load rather than the
        table. The partitions in ``opening`` are created even if they are empty.
        """
        if self._has(load_id):
            return
        manifest = {name: {} for name in opening} | self._contents()
        written = self._write(self._combine(df) if self._combine else df, self._gather)
        for name, folders in written.items():
            manifest[name] = manifest.get(name, {}) | folders
        if to_compact := [
            name for name, folders in manifest.items() if self._is_due(folders)
        ]:
            manifest |= self._write(self._read(manifest, to_compact))
        self._commit(load_id, manifest)

    def replace(self, load_id: str, keys: DataFrame, df: DataFrame) -> None:
        """Replace rows matching ``keys`` with ``df``, unless ``load_id`` is already committed."""
        if self._has(load_id):
            return
        manifest = self._contents()
        affected = self.partitions_of(keys)
        retained_df = self._read(manifest, affected).join(
            keys, keys.columns, "left_anti"
        )
        cleared = {name: {} for name in affected}
        self._commit(
            load_id, manifest | cleared | self._write(retained_df.unionByName(df))
        )

    def unused_paths(self) -> list[str]:
        """List orphaned folders (superseded or never committed) for manual cleanup."""
        used = {folder for folders in self._contents().values() for folder in folders}
        stored = (
            part for name in self._data.names() for part in self._written(name).values()
        )
        return [
            f"{self._data.uri}/{path}"
            for part in stored
            for path in part
            if path not in used
        ]

    def _has(self, load: str) -> bool:
        if "/" in load:
            raise ValueError(f"A load's name cannot hold a slash: {load!r}")
        # The marker is written first. If the load then failed, another load may reuse its version.
        marker = (
            self._numbers.read_text(f"{load}.txt")
            if self._numbers.has(f"{load}.txt")
            else ""
        )
        is_committed = (
            marker.isdecimal() and self._committed(int(marker)).get("load") == load
        )
        if is_committed:
            log.info(
                "Skipping the load %s, which %s holds already", load, self._data.uri
            )
        return is_committed

    def _is_due(self, folders: dict[str, int]) -> bool:
        base_size, *deltas = folders.values() or [0]
        exceeds_ratio = (
            self._combine is not None and sum(deltas) > MAX_PENDING_RATIO * base_size
        )
        return exceeds_ratio or len(folders) >= MAX_FOLDERS

    def _read(self, manifest: Contents, partitions: Iterable[str]) -> DataFrame:
        to_scan, to_merge = [], []
        for folders in (manifest.get(name, {}) for name in partitions):
            (to_merge if self._combine and len(folders) > 1 else to_scan).extend(
                folders
            )
        df = self._scan(to_scan)
        return df.unionByName(self._combine(self._scan(to_merge))) if to_merge else df

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        paths = (escape_glob(f"{self._data.uri}/{folder}") for folder in folders)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, gather: bool = True) -> Contents:
        write_id = uuid.uuid4().hex
        with_partition = df.withColumn("part", self._partition)
        output_df = (
            with_partition.hint("rebalance", "part") if gather else with_partition
        )
        output_df.write.partitionBy("part").parquet(f"{self._data.uri}/{write_id}")
        return self._written(write_id)

    def _written(self, write_id: str) -> Contents:
        return {
            name.removeprefix("part="): {
                f"{write_id}/{name}": self._data.size(f"{write_id}/{name}")
            }
            for name in Folder(self._spark, f"{self._data.uri}/{write_id}").names(
                "part="
            )
        }

    def _commit(self, load_id: str, manifest: Contents) -> None:
        version = self.n_loads()
        commit = {"load": load_id, "contents": manifest}
        self._numbers.write_text(f"{load_id}.txt", str(version))
        self._commits.add_file(_commit_name(version), json.dumps(commit).encode())

    def _committed(self, version: int) -> dict:
        name = _commit_name(version)
        return (
            json.loads(self._commits.read_text(name)) if self._commits.has(name) else {}
        )

    def _contents(self) -> Contents:
        return self._committed(self.n_loads() - 1).get("contents", {})


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"
