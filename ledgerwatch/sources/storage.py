"""Helpers for checkpointing, staging, file system access and table writes.

Intermediate results go to the shared folder set by ``spark.checkpoint.dir``, so that they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import map_concurrently


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ledgerwatch-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return output_dir or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing a result that is read several times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialise ``rows`` as Parquet. Unlike ``checkpoint``, this allows column pruning on wide results."""
    return write_table(rows, output_folder(rows.sparkSession, None, name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern on any Hadoop-compatible file system."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if ``path`` exists. Accepts glob patterns."""
    return len(_glob(spark, path)) > 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return True if ``path`` has a ``_SUCCESS`` marker from a committed write."""
    return exists(spark, f"{path}/_SUCCESS")


def put_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step is done. Check for it with ``exists``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a fully written file into ``folder`` under the same name, unless the target already exists."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, f"{folder}/{source.getName()}")
    if not fs.exists(target) and not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {folder}.")


def check_replaceable(rows: DataFrame, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting ``path`` would destroy non-table data or an input of ``rows``."""
    spark = rows.sparkSession
    for target in glob_paths(spark, path):
        if (
            not exists(spark, f"{path}/{{_SUCCESS,_temporary,part-*}}")
            and get_size_bytes(spark, path) > 0
        ):
            raise FileExistsError(
                f"{path} holds something other than a table, so it is not replaced."
            )
        input_paths = (unquote(urlsplit(uri).path) for uri in rows.inputFiles())
        if any(
            input_path.startswith(f"{urlsplit(target).path}/")
            for input_path in input_paths
        ):
            raise FileExistsError(
                f"{path} is an input of this job, so it is not replaced."
            )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing table, and return a DataFrame over the written files."""
    check_replaceable(rows, path)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``<folder>/<name>``."""
    written_dfs = map_concurrently(
        spark, lambda name: write_table(builders[name](), f"{folder}/{name}"), builders
    )
    return dict(zip(builders, written_dfs, strict=True))


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects via the JVM, as PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
