"""Intermediate tables in the cluster's shared folder, and atomic publishing of versioned outputs.

Each output is a folder of numbered versions. A version is committed once its marker file exists,
and readers use the latest committed version. A job that fails midway therefore leaves the previous
version intact, and publishing a new version never deletes data.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from uuid import uuid4

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    create_local_shared_folder,
)

_VERSION_NAME = re.compile(r"v\d{8}")
_COMPLETE_MARKER = "_PUBLISHED"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, using it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
        or create_local_shared_folder(spark)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, used as the default output location for jobs."""
    return f"{shared_folder(spark)}/marketlens/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder that is deleted when the application exits."""
    folder = new_output_path(spark, "scratch")
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, to truncate lineage and survive executor loss."""
    return _write_and_read(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def checkpoint_blocks(spark: SparkSession, blocks: RDD) -> RDD:
    """Cache a solver's blocks and checkpoint them to the shared folder so lost blocks can be recovered."""
    shared_folder(spark)
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists on any file system that Spark supports."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def write_metadata(spark: SparkSession, location: str, metadata: dict) -> None:
    """Write metadata to a new JSON file."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as file:
        file.write(json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, location: str) -> dict:
    """Read a JSON file written by `write_metadata`."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as file:
        return json.loads(file.readAllBytes())


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the next version's path and commit it if the block exits without an error."""
    next_version = (
        max((int(name[1:]) for name in _list_version_names(spark, location)), default=0)
        + 1
    )
    folder = f"{location}/v{next_version:08d}"
    yield folder
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{_COMPLETE_MARKER}")
    fs.create(marker_path, False).close()


def list_complete_versions(spark: SparkSession, location: str) -> Iterator[str]:
    """Return the paths of all committed versions, newest first."""
    folders = (
        f"{location}/{name}"
        for name in sorted(_list_version_names(spark, location), reverse=True)
    )
    return (
        folder for folder in folders if exists(spark, f"{folder}/{_COMPLETE_MARKER}")
    )


def find_version(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    return next(list_complete_versions(spark, location), None)


def current_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest committed version, or raise FileNotFoundError."""
    folder = find_version(spark, location)
    if folder is None:
        raise FileNotFoundError(f"Nothing has been published at {location}")
    return folder


def publish(df: DataFrame, location: str) -> DataFrame:
    """Publish a new version of the Parquet table at `location` and read it back."""
    with new_version(df.sparkSession, location) as folder:
        return _write_and_read(df, folder)


def publish_all(
    spark: SparkSession, out_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and publish several tables concurrently, each under its name in `out_dir`."""

    def build_and_publish(name: str) -> DataFrame:
        return publish(builders[name](), f"{out_dir}/{name}")

    published_dfs = run_concurrently(
        spark, (partial(build_and_publish, name) for name in builders)
    )
    return dict(zip(builders, published_dfs, strict=True))


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a published Parquet table."""
    return spark.read.parquet(current_version(spark, location))


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _list_version_names(spark: SparkSession, location: str) -> list[str]:
    return [
        name for name in list_folder(spark, location) if _VERSION_NAME.fullmatch(name)
    ]


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
