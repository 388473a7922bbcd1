"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalized form of ``path``, including its scheme."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
