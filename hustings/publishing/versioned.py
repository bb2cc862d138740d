"""A versioned Parquet table with atomic overwrites by key.

Plain Parquet cannot be updated in place, and rewriting a large table for a few corrections is too
expensive. Keys are therefore hashed into buckets, and a change rewrites only the affected buckets:

    <path>/0000000007/rows/_bucket=12/   all rows of a bucket that version 7 changed
    <path>/0000000007/manifest.json      the buckets that make up the table after version 7

The bucket count doubles as the table grows, and a bucket is split when it is next rewritten. This
keeps bucket sizes stable, so a change rewrites at most one bucket per key regardless of table
size. Writing the manifest commits a version, so interrupted writes are invisible to readers. A read
is a plain scan of the buckets listed in the manifest.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.operators.skew import (
    filter_by_keys,
    estimate_partition_count,
    get_shuffle_partitions,
)
from hustings.sources import folders

# Maximum average rows per bucket. Smaller buckets make updates cheaper but produce more files.
BUCKET_ROWS_SETTING = "spark.hustings.bucketRows"
DEFAULT_BUCKET_ROWS = 50_000

_MIN_BUCKETS_PER_CORE = 4

# Maximum fill ratio after a row count. The headroom avoids recounting the table frequently.
_BUCKET_FILL_FACTOR = 0.75

# Bucket by the contest and the next key column, such as the question or the line-up. This confines
# a wave's changes to a few buckets while still distributing a very large contest across many.
_BUCKET_COLUMNS = 2


class _Bucket(NamedTuple):
    """A bucket written by ``version``, holding the keys where ``hash % modulus == number``."""

    modulus: int
    number: int
    version: int


class _Manifest(NamedTuple):
    """Version metadata. ``most_rows`` is an upper bound: the last count plus rows added since."""

    schema: dict
    n_buckets: int
    most_rows: int
    buckets: list[_Bucket]


class VersionedTable:
    """A single-writer table that allows any number of rows per ``key``.

    For skewed keys, ``spread_by`` names columns that distinguish rows within a key. ``n_buckets``
    is the minimum bucket count, and defaults to enough to use the cluster's parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        spread_by: Sequence[str] = (),
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.spread_by = spread_by or key
        self.n_buckets = n_buckets

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        for version in folders.iter_folder_numbers_desc(self.spark, f"{self.path}/"):
            if folders.exists(self.spark, self._file(version, "manifest.json")):
                return version
        return None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest_version() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.buckets)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, scanning only their buckets."""
        manifest = self._manifest()
        keys = keys.select(*self.key)
        df = self._scan(manifest, self._touched(manifest, keys))
        return filter_by_keys(df, keys, self.spread_by)

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        version: int | None = None,
        most_rows: int | None = None,
    ) -> None:
        """Overwrite all rows for the keys in ``df``, and delete the rows of any other ``keys``.

        Streaming callers pass their batch ID as ``version``. By default, ``df`` is checkpointed
        and counted first. If ``df`` is deterministic, pass an upper bound on its row count as
        ``most_rows`` to skip the checkpoint.
        """
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"{self.path} is already past version {version}")
        if most_rows is None:
            df = folders.materialize(df)
            most_rows = df.count()
        if latest is None:
            self._write(df, self._with_room(self._blank(df), most_rows), version)
            return

        manifest, affected_keys = self._manifest(), df.select(*self.key)
        if keys is not None:
            affected_keys = affected_keys.union(keys.select(*self.key))
        affected_buckets = self._touched(manifest, affected_keys)
        retained_rows = filter_by_keys(
            self._scan(manifest, affected_buckets),
            affected_keys,
            self.spread_by,
            keep=False,
        )
        unchanged_buckets = [
            bucket for bucket in manifest.buckets if bucket not in affected_buckets
        ]
        manifest = self._with_room(manifest, most_rows)._replace(
            buckets=unchanged_buckets
        )
        self._write(retained_rows.unionByName(df), manifest, version)

    def superseded(self) -> Iterator[str]:
        """Yield the bucket folders superseded by later versions, newest first.

        The library never deletes them. They are safe to delete once no earlier version is in use.
        """
        latest = self.latest_version()
        active_paths = set(map(self._folder, self._manifest().buckets))
        for version in folders.iter_folder_numbers_desc(self.spark, f"{self.path}/"):
            if version < latest and folders.exists(
                self.spark, self._file(version, "rows")
            ):
                written_paths = map(self._folder, self._written(version))
                yield from (
                    folder for folder in written_paths if folder not in active_paths
                )

    def _file(self, version: int, name: str) -> str:
        return f"{folders.numbered(f'{self.path}/', version)}/{name}"

    def _folder(self, bucket: _Bucket) -> str:
        return self._file(bucket.version, f"rows/_bucket={bucket.number}")

    def _written(self, version: int, modulus: int = 0) -> list[_Bucket]:
        names = folders.list_folder(self.spark, self._file(version, "rows"))
        bucket_ids = [
            name.removeprefix("_bucket=")
            for name in names
            if name.startswith("_bucket=")
        ]
        return [_Bucket(modulus, int(bucket_id), version) for bucket_id in bucket_ids]

    def _manifest(self) -> _Manifest:
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no complete version in {self.path}")
        manifest_json = folders.read_text(
            self.spark, self._file(version, "manifest.json")
        )
        manifest = _Manifest(**json.loads(manifest_json))
        return manifest._replace(buckets=[*map(_Bucket._make, manifest.buckets)])

    def _blank(self, df: DataFrame) -> _Manifest:
        cores = self.spark.sparkContext.defaultParallelism
        default_n_buckets = min(
            get_shuffle_partitions(df), _MIN_BUCKETS_PER_CORE * cores
        )
        return _Manifest(
            df.schema.jsonValue(), self.n_buckets or default_n_buckets, 0, []
        )

    def _with_room(self, manifest: _Manifest, n_added: int) -> _Manifest:
        """Double the bucket count as needed, counting the table only if it may exceed capacity."""
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        n_buckets = manifest.n_buckets
        max_rows = manifest.most_rows + n_added
        if max_rows > n_buckets * rows_per_bucket:
            max_rows = self._scan(manifest, manifest.buckets).count() + n_added
            while max_rows > _BUCKET_FILL_FACTOR * n_buckets * rows_per_bucket:
                n_buckets *= 2
        return manifest._replace(n_buckets=n_buckets, most_rows=max_rows)

    def _number(self, manifest: _Manifest) -> Column:
        schema = StructType.fromJson(manifest.schema)
        bucket_cols = [
            F.col(name).cast(schema[name].dataType)
            for name in self.key[:_BUCKET_COLUMNS]
        ]
        return F.pmod(F.xxhash64(*bucket_cols), F.lit(manifest.n_buckets))

    def _touched(self, manifest: _Manifest, keys: DataFrame) -> set[_Bucket]:
        """Return the buckets that ``keys`` hash to. Each older modulus divides the current one."""
        bucket_ids = keys.select(self._number(manifest)).distinct().collect()
        moduli = {bucket.modulus for bucket in manifest.buckets}
        candidates = {
            (modulus, bucket_id % modulus)
            for (bucket_id,) in bucket_ids
            for modulus in moduli
        }
        return {bucket for bucket in manifest.buckets if bucket[:2] in candidates}

    def _scan(self, manifest: _Manifest, buckets: Iterable[_Bucket]) -> DataFrame:
        paths = map(self._folder, sorted(buckets))
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _write(self, df: DataFrame, base_manifest: _Manifest, version: int) -> None:
        """Write and commit a version, rebalanced to one file per small bucket, many per large."""
        bucketed = df.withColumn("_bucket", self._number(base_manifest))
        bucketed = bucketed.hint(
            "rebalance",
            estimate_partition_count(df, base_manifest.most_rows),
            "_bucket",
        )
        with folders.staging(
            self.spark, self._file(version, ""), ["rows"]
        ) as staging_dir:
            bucketed.write.partitionBy("_bucket").parquet(f"{staging_dir}/rows")
        new_buckets = self._written(version, base_manifest.n_buckets)
        manifest_json = json.dumps(
            base_manifest._replace(
                buckets=base_manifest.buckets + new_buckets
            )._asdict()
        )
        folders.write_text(
            self.spark, self._file(version, "manifest.json"), manifest_json
        )
