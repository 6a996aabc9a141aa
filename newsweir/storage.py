"""Utilities for Hadoop-compatible file systems and scratch space shared by the cluster.

Each output is written to a hidden staging path and renamed once complete, so readers never see
partial output. Like Spark's streaming checkpoints, this requires atomic renames.

A process deletes only the data it wrote. Superseded output from an earlier process is moved to a
``_superseded`` directory, where it is retained but hidden from readers.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SUPERSEDED = "_superseded"

# File name prefixes of Spark's output files.
_SPARK_FILES = ("part-", "_SUCCESS")

# Maps each directory published by this process to the names of the entries it wrote there.
_published: dict[str, list[str]] = {}

_PROCESS_ID = uuid4().hex
_process_folders: set[str] = set()
_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or ``[]`` if it is not a directory."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch as one string, "{a,b}": a Py4J call per name would take seconds for a long-lived table.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def file_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the size in bytes of the file at ``path``, or None for a directory or glob."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Atomically rename a file or directory.

    Raises:
        OSError: If ``new_path`` already exists, which indicates a concurrent writer.
    """
    fs, source = _locate(spark, path)
    _, target = _locate(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not publish {new_path}; is another job writing there?")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def timestamp_name() -> str:
    """Return the current UTC timestamp as a file name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``folder`` if the block succeeds.

    Raises:
        OSError: If ``folder`` exists at commit time, which indicates a concurrent writer.
    """
    with draft_beside(spark, folder) as staging_path:
        yield staging_path
        rename(spark, staging_path, folder)
    _published[qualify_path(spark, folder)] = list_child_names(spark, folder)


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path in the same directory as ``path``, and clean it up on exit."""
    staging_path = (
        f"{qualify_path(spark, path).rpartition('/')[0]}/_draft-{uuid4().hex}"
    )
    try:
        yield staging_path
    finally:
        _delete(spark, staging_path)


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a hidden staging path that replaces ``output`` if the block succeeds.

    The directories are swapped, so readers never see a mix of old and new files. Non-Spark files in
    ``output`` are preserved. The previous Spark files are deleted or backed up, as in ``retire``.
    """
    with draft_beside(spark, output) as staging_path:
        yield staging_path
        written_names = list_child_names(spark, staging_path)
        if exists(spark, output):
            _replace_output(spark, staging_path, output)
        else:
            rename(spark, staging_path, output)
    _published[qualify_path(spark, output)] = written_names


def retire(spark: SparkSession, folder: str) -> None:
    """Delete a superseded directory if this process wrote all of it, or else move it to backup."""
    if _published.pop(qualify_path(spark, folder), None) == list_child_names(
        spark, folder
    ):
        _delete(spark, folder)
    else:
        _move_to_backup(spark, folder)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory, which all executors can access.

    Falls back to the system temporary directory only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def process_folder(spark: SparkSession) -> str:
    """Return this process's subdirectory of the shared directory. It is deleted on JVM exit."""
    folder = f"{shared_folder(spark)}/newsweir-{_PROCESS_ID}"
    if folder not in _process_folders:
        fs, hadoop_path = _locate(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_folders.add(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    folder = f"{process_folder(spark)}/{purpose}-{uuid4().hex}"
    tracked_folders = _scope_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that were created within this scope.

    DataFrames built in the scope may read from those directories, so consume them before it exits.
    """
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            _delete(spark, folder)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer
    accurate size statistics.
    """
    return _write_and_read_back(
        df, scratch_folder(df.sparkSession, "rows"), compression
    )


def materialized[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = SparkSession.active()
        folder = scratch_folder(spark, "rows")
        with scratch_scope(spark):
            return _write_and_read_back(build(*args, **kwargs), folder)

    return wrapper


def _write_and_read_back(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _replace_output(spark: SparkSession, draft: str, output: str) -> None:
    backup_path = _move_to_backup(spark, output)
    rename(spark, draft, output)
    for name in list_child_names(spark, backup_path):
        if not name.startswith(_SPARK_FILES):
            rename(spark, f"{backup_path}/{name}", f"{output}/{name}")
    if _published.get(qualify_path(spark, output)) == list_child_names(
        spark, backup_path
    ):
        _delete(spark, backup_path)


def _move_to_backup(spark: SparkSession, folder: str) -> str:
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    make_folder(spark, f"{parent}/{SUPERSEDED}")
    backup_path = f"{parent}/{SUPERSEDED}/{name}-{timestamp_name()}"
    rename(spark, folder, backup_path)
    return backup_path


def _delete(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
