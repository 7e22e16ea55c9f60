"""Streaming upserts into a keyed Parquet table, reading and writing only the buckets each batch affects."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.expressions import aggregate, derive
from marketlens.operators.sizing import input_bytes
from marketlens.sources.storage import (
    list_complete_versions,
    current_version,
    find_version,
    list_folder,
    new_version,
    read_metadata,
    write_metadata,
)

BUCKET_BYTES = 256 * 2**20

_BATCH_ID_COLUMN = "last_batch"


class _Layout(NamedTuple):
    buckets: int
    batches_folded: int
    columns: str


@dataclass(frozen=True)
class UpsertTable:
    """A hash-bucketed, merge-on-read table. Each bucket is a snapshot plus a change log; reads return the latest row per key.

    Every row stores the ID of the batch that wrote it, so replaying a batch is idempotent, even after
    a partial write. Every `snapshot_every` batches, changed buckets are compacted into a new snapshot
    version. Unchanged buckets stay in the version that last wrote them.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    snapshot_every: int = 20

    def create_if_missing(
        self, initial_df: DataFrame, buckets: int | None = None
    ) -> None:
        """Write the initial snapshot if none exists. The bucket count defaults to an estimate from the input size."""
        if find_version(self.spark, self.location) is None:
            buckets = buckets or estimate_bucket_count(initial_df)
            self._write_snapshot(
                derive(initial_df, **{_BATCH_ID_COLUMN: "-1L"}), buckets, batches=0
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._stamped_rows().drop(_BATCH_ID_COLUMN)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows of only the buckets that the keys in `keys_df` hash to."""
        return self._stamped_rows(self._buckets_of(keys_df)).drop(_BATCH_ID_COLUMN)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace whole rows. `df` must have one row per key."""
        version_dir, (num_buckets, compacted_batches, _) = (
            current_version(self.spark, self.location),
            self._layout(),
        )
        self._write(
            derive(df, **{_BATCH_ID_COLUMN: f"{batch_id}L"}),
            num_buckets,
            f"{version_dir}/changes",
        )
        if batch_id + 1 >= compacted_batches + self.snapshot_every:
            self._write_snapshot(
                self._stamped_rows(self._parts(f"{version_dir}/changes")),
                num_buckets,
                batch_id + 1,
            )

    def merge(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge_exprs: Mapping[str, str],
        *,
        insert: bool,
    ) -> None:
        """Merge a batch of updates, one per key, into the table. New keys are added only if `insert` is true.

        `merge_exprs` maps each column to an aggregate expression over a key's existing row and its update.
        """
        updates_df.persist()
        try:
            # Caching gives Spark the batch size, so a small batch can filter the buckets without a shuffle.
            existing_df = self._stamped_rows(self._buckets_of(updates_df)).join(
                updates_df, list(self.keys), "left_semi"
            )
            combined_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
            merged_df = aggregate(
                combined_df,
                *self.keys,
                **merge_exprs,
                is_due=f"coalesce(max({_BATCH_ID_COLUMN}) < {batch_id}, {insert})",
            )
            self.upsert(merged_df.filter("is_due").drop("is_due"), batch_id)
        finally:
            updates_df.unpersist()

    def _stamped_rows(self, buckets: Collection[int] | None = None) -> DataFrame:
        num_buckets, _, schema = self._layout()
        bucket_ids, snapshot_paths = (
            set(range(num_buckets) if buckets is None else buckets),
            {},
        )
        for version_dir in list_complete_versions(self.spark, self.location):
            snapshot_paths = self._parts(f"{version_dir}/rows") | snapshot_paths
            if bucket_ids <= snapshot_paths.keys():
                break
        change_paths = self._parts(
            f"{current_version(self.spark, self.location)}/changes"
        )
        snapshot_df, changes_df = (
            self.spark.read.schema(schema).parquet(
                *(path for bucket, path in paths.items() if bucket in bucket_ids)
            )
            for paths in (snapshot_paths, change_paths)
        )
        if bucket_ids.isdisjoint(change_paths):
            return snapshot_df
        value_columns = ", ".join(
            name for name in snapshot_df.columns if name not in self.keys
        )
        latest_df = aggregate(
            changes_df,
            *self.keys,
            newest=f"max_by(struct({value_columns}), {_BATCH_ID_COLUMN})",
        )
        return snapshot_df.join(changes_df, list(self.keys), "left_anti").unionByName(
            latest_df.select(*self.keys, "newest.*")
        )

    def _layout(self) -> _Layout:
        return _Layout(
            **read_metadata(
                self.spark, f"{current_version(self.spark, self.location)}/layout.json"
            )
        )

    def _parts(self, folder: str) -> dict[int, str]:
        partition_names = (
            name
            for name in list_folder(self.spark, folder)
            if name.startswith("bucket=")
        )
        return {
            int(name.removeprefix("bucket=")): f"{folder}/{name}"
            for name in partition_names
        }

    def _bucket(self, buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.keys)}), {buckets})"

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in df.selectExpr(self._bucket(self._layout()[0]))
            .distinct()
            .collect()
        ]

    def _write(self, df: DataFrame, buckets: int, folder: str) -> None:
        bucketed_df = derive(df, bucket=self._bucket(buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.mode("append").partitionBy("bucket").parquet(folder)

    def _write_snapshot(self, df: DataFrame, buckets: int, batches: int) -> None:
        with new_version(self.spark, self.location) as version_dir:
            self._write(df, buckets, f"{version_dir}/rows")
            layout = _Layout(buckets, batches, df.schema.toNullable().toDDL())
            write_metadata(self.spark, f"{version_dir}/layout.json", layout._asdict())


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count as one per `BUCKET_BYTES` of input files, with a minimum of one."""
    return max(1, math.ceil(input_bytes(df) / BUCKET_BYTES)) if df.inputFiles() else 1
