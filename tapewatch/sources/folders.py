"""Folders on whatever file system their paths name."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, folder: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds `folder`, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a folder and those above it."""
    fs, path = file_system(spark, folder)
    fs.mkdirs(path)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    fs, path = file_system(spark, folder)
    return fs.exists(path)


def finished_folders(spark: SparkSession, parent: str) -> dict[str, str]:
    """Tables below `parent` whose write has finished: path by name."""
    fs, path = file_system(spark, f"{parent}/*/_SUCCESS")
    done = [status.getPath().getParent() for status in fs.globStatus(path) or []]
    return {folder.getName(): folder.toString() for folder in done}
