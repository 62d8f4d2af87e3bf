"""Directory listing and rename helpers for Hadoop-compatible file systems (HDFS, S3, local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RENAMES_AT_ONCE = 8


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and directories that match a glob `pattern`."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _statuses_to_paths(spark, fs.globStatus(hadoop_path))


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Convert a FileStatus array to paths, fetched as one string to avoid per-entry Py4J calls."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path that starts with `prefix`, and delete it recursively on exit."""
    temp_dir = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileNotFoundException":
            return None
        raise
    with closing(stream):
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file via a temporary file, so readers never see a partial write."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(text.encode())
    replace_file(spark, f"{path}.draft", path)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename the fully written file `source` to `target`, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _get_fs_and_path(spark, target)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(hadoop.Path(source), target_path, options)


def move_directory(spark: SparkSession, source: str, target: str) -> None:
    """Rename the fully written directory `source` to `target`, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_files_to_directory(
    spark: SparkSession, sources: Mapping[str, str], target_dir: str
) -> None:
    """Move fully written files into a new `target_dir`; `sources` maps new names to source paths.

    A new directory has nothing to overwrite, so each file needs only a plain rename, which is much
    cheaper than `replace_file`. Renames run concurrently to hide remote storage latency.
    """
    fs, target_path = _get_fs_and_path(spark, target_dir)
    if fs.exists(target_path):
        raise FileExistsError(target_dir)
    fs.mkdirs(target_path)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def move_file(name: str) -> None:
        if not fs.rename(path_cls(sources[name]), path_cls(f"{target_dir}/{name}")):
            raise OSError(f"could not rename {sources[name]} to {target_dir}/{name}")

    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(pool.map(move_file, sources))
