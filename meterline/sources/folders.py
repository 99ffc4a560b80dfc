"""Hadoop FileSystem helpers and scratch directories shared across the cluster."""

import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from meterline.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects, for which PySpark has no wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    # Concatenate the paths in the JVM: one Py4J call per entry is slow for large directories.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\n")
    )
    return [line.rpartition("/")[2] for line in listing.splitlines()]


def discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer partition columns from nested `column=value` subdirectories."""
    for name in list_child_names(spark, path):
        if "=" in name:
            return [
                name.split("=")[0],
                *discover_partition_columns(spark, f"{path}/{name}"),
            ]
    return []


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List relative paths of non-hidden files in a directory and its partition subdirectories."""
    files = []
    for name in list_child_names(spark, path):
        if "=" in name:
            files += [
                f"{name}/{subpath}"
                for subpath in list_data_files(spark, f"{path}/{name}")
            ]
        elif name[0] not in "._":
            files.append(name)
    return files


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small number of lines to a new text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write("\n".join(lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a text file written by `write_lines`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may do without the setting: it gets a temporary folder. Either way,
    `DataFrame.checkpoint` works after this call.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory in the shared directory. It is deleted on application exit."""
    return _create_temp_dir(spark, get_shared_dir(spark))


def _create_temp_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/meterline-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
