"""Parquet tables with atomic commits, for jobs that must be safe to interrupt and rerun.

Each write is staged in a new folder under the table root. A small versioned manifest then records the
table's active folders and committed loads. Readers use the latest manifest, so they never see
uncommitted data from an interrupted run. A table supports one writer at a time.
"""

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillsift.operators.bloom import in_bloom_filter
from tillsift.operators.joins import skew_join
from tillsift.schemas import INTEGER, build_schema
from tillsift.sources.filesystem import Location
from tillsift.sources.scratch import empty_dataframe

_log = logging.getLogger(__name__)

_NUM_BUCKETS = 16_384
_KEY_PRUNING_THRESHOLD = _NUM_BUCKETS // 4
# Marks folders whose rows have a `_bucket` column. Other folders require a full scan.
_BUCKETED_SUFFIX = "-filed"


class LoadId(NamedTuple):
    """Idempotency key used to detect replayed writes. A stream uses one name with increasing numbers."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int | None] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)

    def holds(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.name, -1) >= load_id.number
        )


class StoredTable:
    """A table that supports atomic overwrites and appends.

    With `keys`, rows are hash-bucketed by those columns so that `read_keys` can skip most of the data. Row
    counts are also recorded on write, so planning a read does not require a table scan.

    A long-running writer deletes its own folders once they have been superseded for
    `retention_seconds`. Folders from earlier runs are never deleted.
    """

    most_folders = 16
    retention_seconds = 6 * 3600

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._partition_by = list(partition_by)
        self._keys = list(keys)
        self._known = _Manifest()
        self._removers: dict[str, Callable[[], object]] = {}
        self._superseded_at: dict[str, float] = {}
        self._staged_counts: dict[str, Observation] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._combine(self._manifest().folders)

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`. Runs a small job to find their buckets.

        Parquet dictionaries and page indexes prune the other buckets. Once over a quarter of the buckets match,
        pruning is ineffective, so a Bloom filter drops non-matching rows before the shuffle instead.
        """
        folders = self._manifest().folders
        keys = lookup_df.select(self._keys)
        return self._combine(folders, keys.distinct(), self._touched_by(keys, folders))

    def notes(self) -> Mapping[str, int | None]:
        """Return the latest value of each commit metadata entry."""
        return self._manifest().notes

    def holds(self, load_id: LoadId) -> bool:
        """Return whether the load has been committed."""
        return self._manifest().holds(load_id)

    def last_number(self, name: str) -> int | None:
        """Return the latest committed load number for `name`, or None if there is none."""
        return self._manifest().loads.get(name)

    def live_folders(self) -> list[str]:
        """Return the paths of the table's active Parquet folders. All others are superseded or uncommitted."""
        return [f"{self._root}/{folder}" for folder in self._manifest().folders]

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a new folder, invisible to readers until committed, and return its name."""
        folder = f"write=v{self._known.version + 1}-{uuid4().hex}{_BUCKETED_SUFFIX if self._keys else ''}"
        df = df.select(self._schema.names)
        if self._keys:
            bucketed_df = df.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            observation = self._staged_counts[folder] = Observation()
            df = bucketed_df.sortWithinPartitions(*self._partition_by, "_bucket")
            df = df.observe(observation, F.count("*").alias("rows"))
        self._removers[folder] = Location(
            self._spark, f"{self._root}/{folder}"
        ).make_removable_folder()
        df.write.partitionBy(self._partition_by).parquet(
            f"{self._root}/{folder}", mode="append"
        )
        return folder

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table with `df`, unless the load is already committed."""
        manifest = self._manifest()
        if not manifest.holds(load_id):
            self._commit(manifest, [self.stage(df)], load_id)

    def add(
        self, df: DataFrame, load_id: LoadId | None = None, **notes: int | None
    ) -> None:
        """Atomically append `df` and set `notes` as commit metadata, unless the load is already committed."""
        manifest = self._manifest()
        if not manifest.holds(load_id):
            self._extend(manifest, self.stage(df), load_id, **notes)

    @contextmanager
    def adding(self, df: DataFrame, load_id: LoadId) -> Iterator[DataFrame]:
        """Stage `df`, yield the staged rows, and commit them only if the `with` block succeeds.

        Use the block to update data derived from this table. It reruns after an interruption, so it must be
        idempotent. Once `holds` is true for a load, its downstream updates are guaranteed to be complete.
        """
        manifest = self._manifest()
        if manifest.holds(load_id):
            raise ValueError(f"{self._root} already holds {load_id}")
        folder = self.stage(df)
        yield self._scan([folder])
        self._extend(manifest, folder, load_id)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(_NUM_BUCKETS))

    def _touched_by(self, keys: DataFrame, folders: Sequence[str]) -> Column:
        """Build a pruning predicate that matches all rows for `keys` in `folders`, allowing false positives."""
        if not folders:
            return lit(False)
        approx_distinct_keys = approx_count_distinct(xxhash64(*self._keys))
        buckets, key_count = keys.agg(
            collect_set(self._bucket()), approx_distinct_keys
        ).first()
        if len(buckets) > _KEY_PRUNING_THRESHOLD:
            return self._maybe_among(keys, key_count, folders)
        return (
            expr(f"_bucket IN ({', '.join(map(str, buckets))})")
            if buckets
            else lit(False)
        )

    def _maybe_among(
        self, keys: DataFrame, key_count: int, folders: Sequence[str]
    ) -> Column:
        """Build a Bloom filter for about `key_count` keys, unless they can be broadcast or it would prune few rows."""
        use_bloom_filter = (
            key_count > _KEY_PRUNING_THRESHOLD
            and self._row_count(folders) > 2 * key_count
        )
        return (
            in_bloom_filter(keys, self._keys, key_count)
            if use_bloom_filter
            else lit(True)
        )

    def _row_count(self, folders: Sequence[str]) -> int:
        """Count the rows in `folders`, scanning only the folders with no row count in the manifest."""
        counts = self._known.row_counts
        uncounted = [folder for folder in folders if folder not in counts]
        return sum(counts.get(folder, 0) for folder in folders) + (
            self._scan(uncounted).count() if uncounted else 0
        )

    def _combine(
        self,
        folders: Sequence[str],
        lookup_df: DataFrame | None = None,
        predicate: Column | str = "true",
    ) -> DataFrame:
        return self._among(self._scan(folders, predicate), lookup_df)

    def _among(self, df: DataFrame, lookup_df: DataFrame | None) -> DataFrame:
        return (
            df
            if lookup_df is None
            else skew_join(df, lookup_df, self._keys, "semi", nulls_match=True)
        )

    def _scan(
        self, folders: Sequence[str], predicate: Column | str = "true"
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(
            build_schema(self._schema, _bucket=INTEGER)
        ).option("basePath", self._root)
        df = reader.parquet(*[f"{self._root}/{folder}" for folder in folders])
        is_bucketed = all(folder.endswith(_BUCKETED_SUFFIX) for folder in folders)
        return (df.filter(predicate) if is_bucketed else df).select(self._schema.names)

    def _extend(
        self,
        manifest: _Manifest,
        folder: str,
        load_id: LoadId | None,
        **notes: int | None,
    ) -> None:
        new_manifest = self._commit(
            manifest, [*manifest.folders, folder], load_id, **notes
        )
        if len(new_manifest.folders) > self.most_folders:
            self._fold_newest(new_manifest)

    def _fold_newest(self, manifest: _Manifest) -> None:
        """Compact the newest folders into one, stopping at the first that is larger than all newer ones combined.

        This leaves large, old folders untouched, so a row is rewritten only a logarithmic number of times.
        """
        sizes = [
            Location(self._spark, f"{self._root}/{folder}").usage().size
            for folder in manifest.folders
        ]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self._combine(manifest.folders[start:]).hint(
            "rebalance", *self._partition_by
        )
        self._commit(
            manifest, [*manifest.folders[:start], self.stage(compacted_df)], None
        )

    def _manifest_file(self, version: int) -> Location:
        return Location(self._spark, f"{self._root}/_manifests/{version:012d}.json")

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so an exponential search avoids a file listing."""
        version, step = self._known.version, 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            self._known = _Manifest(
                **json.loads(self._manifest_file(version).read_text())
            )
        return self._known

    def _commit(
        self,
        manifest: _Manifest,
        folders: list[str],
        load_id: LoadId | None,
        **notes: int | None,
    ) -> _Manifest:
        loads = manifest.loads | ({load_id.name: load_id.number} if load_id else {})
        counts = {
            folder: count
            for folder, count in manifest.row_counts.items()
            if folder in folders
        }
        for folder in self._staged_counts.keys() & folders:
            counts[folder] = self._staged_counts.pop(folder).get["rows"]
        new_manifest = _Manifest(
            manifest.version + 1, folders, loads, manifest.notes | notes, counts
        )
        self._manifest_file(new_manifest.version).create(
            json.dumps(asdict(new_manifest))
        )
        self._known = new_manifest
        _log.info("Committed version %d of %s", new_manifest.version, self._root)
        self._expire(set(manifest.folders) - set(folders))
        return new_manifest

    def _expire(self, superseded: set[str]) -> None:
        now = time.monotonic()
        self._superseded_at |= dict.fromkeys(superseded & self._removers.keys(), now)
        for folder, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at >= self.retention_seconds:
                self._removers.pop(folder)()
                del self._superseded_at[folder]


class KeyedTable(StoredTable):
    """A merge-on-read table where new rows replace all earlier rows with the same key. Key matching is null-safe.

    An upsert writes only the keys that it changes. Reads drop the rows superseded by a later folder.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, root, schema, keys=keys)

    def versions(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones. Unlike `read`, this allows full predicate pushdown.

        With `lookup_df`, rows for other keys are pruned on a best-effort basis, without a join.
        """
        folders = self._manifest().folders
        return self._scan(
            folders,
            "true" if lookup_df is None else self._touched_by(lookup_df, folders),
        )

    def _combine(
        self,
        folders: Sequence[str],
        lookup_df: DataFrame | None = None,
        predicate: Column | str = "true",
    ) -> DataFrame:
        layers = [
            self._scan([folder], predicate).withColumn("_layer", lit(i))
            for i, folder in enumerate(folders)
        ]
        df = self._among(
            reduce(DataFrame.union, layers) if layers else self._scan([]), lookup_df
        )
        if len(layers) <= 1:
            return df.select(self._schema.names)
        updates = df.filter(col("_layer") > 0)
        if lookup_df is not None:
            return self._not_superseded(df, updates)
        maybe_stale = (col("_layer") < len(layers) - 1) & self._maybe_among(
            updates, self._row_count(folders[1:]), folders
        )
        return self._not_superseded(df.filter(maybe_stale), updates).union(
            df.filter(~maybe_stale).drop("_layer")
        )

    def _not_superseded(self, df: DataFrame, updates: DataFrame) -> DataFrame:
        latest_layer_by_key = updates.groupBy(self._keys).agg(
            F.max("_layer").alias("_newest")
        )
        joined_df = skew_join(
            df, latest_layer_by_key, self._keys, "left", nulls_match=True
        )
        return joined_df.filter(col("_layer") == coalesce("_newest", lit(0))).select(
            self._schema.names
        )
