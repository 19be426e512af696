"""Raw log lines: splitting into the envelope, and reading log files.

A log line is `<time> <pid>@<host> <message>`. File names carry the run's
start time with colons (`fix.log.2024-03-07T10:09:06.121126`), which
Hadoop's checksummed local file system refuses, so local reads go through
the raw local file system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.globs import glob_to_regex
from tapewatch.sources.records import FIXLOG_NAMES

# Reader options that let the local file system open names containing ':'.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _java_literal(text: str) -> str:
    """Regex matching `text` literally."""
    return "".join(ch if ch.isalnum() and ch.isascii() else "\\" + ch for ch in text)


def split_fields(line: Column | str, names: list[str] | tuple[str, ...],
                 delimiter: str = " ") -> list[Column]:
    """Split a line into `len(names)` fields named `names`.

    Earlier fields end at the next delimiter; the last keeps the rest of
    the line, extra delimiters included. Absent fields are NULL, so a line
    without a delimiter is all first field, and a blank line gives `''`
    then NULLs.
    """
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, _java_literal(delimiter), len(names))
    return [F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]


def split_envelope(lines: DataFrame, value_col: str = "value",
                   names: tuple[str, ...] = FIXLOG_NAMES, delimiter: str = " ") -> DataFrame:
    """Add the envelope columns split from each raw line."""
    return lines.select("*", *split_fields(value_col, names, delimiter))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def lines_in_folder(lines: DataFrame, folder: str, name_glob: str,
                    path_col: str = "path") -> DataFrame:
    """Rows of a (path, ...) line table whose file sits directly in `folder`
    and whose name matches `name_glob`; adds `file_name`."""
    prefix = folder.rstrip("/") + "/"
    name = F.substring(F.col(path_col), len(prefix) + 1, 1 << 30)
    return (lines.where(F.col(path_col).startswith(prefix))
            .withColumn("file_name", name)
            .where(~F.col("file_name").contains("/"))
            .where(F.col("file_name").rlike(glob_to_regex(name_glob, star_crosses_slash=False))))


def local_path(uri: Column | str) -> Column:
    """A file URI as a plain path (`file:/tmp/x` becomes `/tmp/x`)."""
    c = F.col(uri) if isinstance(uri, str) else uri
    return F.regexp_replace(c, "^file:(//)?", "")


def with_file_metadata(raw: DataFrame) -> DataFrame:
    """Text rows with their file's URI, name and block offset."""
    return raw.select(F.col("_metadata.file_path").alias("_uri"),
                      F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("_block"), "value")


def number_lines(raw: DataFrame) -> DataFrame:
    """`path, file_name, line_number, value` for rows from `with_file_metadata`.

    A file is split into blocks as usual; each block numbers its own rows
    in read order, and per-block counts turned into per-file offsets (a
    table with one row per block) give the line numbers, so no file is
    funnelled through one task.
    """
    raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    in_block = Window.partitionBy("_uri", "_block").orderBy("_pos")
    numbered = raw.withColumn("_n", F.row_number().over(in_block))
    blocks = numbered.groupBy("_uri", "_block").agg(F.count("*").alias("_rows"))
    offsets = blocks.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(
            Window.partitionBy("_uri").orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = numbered.join(offsets.select("_uri", "_block", "_offset"), ["_uri", "_block"])
    return out.select(local_path("_uri").alias("path"), "file_name",
                      (F.col("_offset") + F.col("_n")).cast("long").alias("line_number"),
                      "value")


def log_file_reader(spark: SparkSession, name_glob: str, recursive: bool = False, stream=False):
    """A text reader (batch or streaming) for log files matching `name_glob`."""
    reader = spark.readStream if stream else spark.read
    reader = reader.options(**RAW_LOCAL_FS_OPTIONS).option("pathGlobFilter", name_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader


def read_log_files(spark: SparkSession, folder: str, name_glob: str = "fix.log.*",
                   line_numbers: bool = True, recursive: bool = False) -> DataFrame:
    """Read every file in `folder` whose name matches `name_glob`.

    Returns `path, file_name, line_number, value` (without line numbers
    when `line_numbers` is false, which skips the numbering shuffle).
    """
    raw = with_file_metadata(log_file_reader(spark, name_glob, recursive).text(folder))
    if not line_numbers:
        return raw.select(local_path("_uri").alias("path"), "file_name", "value")
    return number_lines(raw)
