"""Directory listing and small JSON document I/O for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import RDD
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it can be stored and resolved from anywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_committed_parts(spark: SparkSession, base_dir: str, prefix: str) -> list[int]:
    """Return the sorted numbers N of the ``<prefix>N`` subdirectories that have a ``_SUCCESS`` marker."""
    fs, pattern = _get_fs_and_path(spark, f"{base_dir}/{prefix}*/_SUCCESS")
    dir_names = (
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    )
    return sorted(int(name.removeprefix(prefix)) for name in dir_names)


def list_numbered_parts(spark: SparkSession, base_dir: str, prefix: str) -> list[int]:
    """Return the sorted numbers N of all ``<prefix>N`` subdirectories."""
    fs, pattern = _get_fs_and_path(spark, f"{base_dir}/{prefix}*")
    return sorted(
        int(status.getPath().getName().removeprefix(prefix))
        for status in fs.globStatus(pattern) or ()
    )


def listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` for change detection."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    summary_df = listing_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return "-".join(map(str, summary_df.first()))


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a single JSON file. Intended for summaries whose size does not grow with the data.

    The content is written to a temporary file and renamed, so readers never see a partial write.
    """
    content = json.dumps(document, indent=2, allow_nan=False).encode()
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        # Some file systems cannot overwrite an existing file on rename.
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(fs, temp_path, fs, target_path, True, True, fs.getConf())


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_document`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def discard_checkpoint(rdd: RDD) -> None:
    """Delete this session's checkpoint files for ``rdd``. Call only once nothing depends on them."""
    if checkpoint_dir := rdd.getCheckpointFile():
        fs, hadoop_path = _get_fs_and_path(SparkSession.active(), checkpoint_dir)
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
