"""Keeping what was shipped: an archive by log date, and the audit of log files
against the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewatch.functions.times import parse_log_time
from tapewatch.operators.decode import DECODED_SCHEMA, decode_records
from tapewatch.sources.logs import split_envelope
from tapewatch.sources.records import FIXLOG_NAMES, scan_envelopes

ARCHIVE_SCHEMA = T.StructType([
    *DECODED_SCHEMA, T.StructField("shard_id", T.StringType()), T.StructField("sequence_number", T.LongType()),
    T.StructField("arrival_ts", T.TimestampNTZType()), T.StructField("log_date", T.DateType())])


def archive_decoded(records: DataFrame, archive: str) -> None:
    """Write decoded records to `archive`, a folder for each `log_date`, each
    stream record once. Records without a log time have a folder of their own.

    Only the dates found in `records` are replaced, each as a whole, so pass all
    records of a date. Running a date again changes nothing.
    """
    decoded = decode_records(records, keep=("shard_id", "sequence_number", "arrival_ts"))
    dated = decoded.withColumn("log_date", parse_log_time("fixlog_timestamp").cast("date")).dropDuplicates(["shard_id", "sequence_number"])
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's decoded records; a filter on `log_date` reads only those days."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def archive_manifest(archived: DataFrame) -> DataFrame:
    """One row per `log_date`: records, new orders, sessions and times of arrival."""
    return archived.groupBy("log_date").agg(
        F.count("*").alias("records"), F.count_if(F.col("MessageType") == "NewOrderSingle").alias("new_orders"),
        F.count_distinct("fixlog_session").alias("sessions"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))


def shipping_audit(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Lines of log files that no shipped record has: `path, line_number, status,
    value`.

    A line is `altered` if a record has its message with another time or session,
    else `missing`. Lines meet records by a hash and are then compared exactly;
    NULL equals NULL.
    """
    kept = split_envelope(lines.dropDuplicates(["path", "line_number"]).select("path", "line_number", "value"))
    shipped = scan_envelopes(records).select(*[F.col(name).alias(f"_{name}") for name in FIXLOG_NAMES]).distinct()

    def same(names: tuple[str, ...]) -> Column:
        exact = F.xxhash64(*names) == F.xxhash64(*[f"_{name}" for name in names])
        for name in names:
            exact &= F.col(name).eqNullSafe(F.col(f"_{name}"))
        return exact

    absent = kept.join(shipped, same(FIXLOG_NAMES), "left_anti")
    messages = shipped.select("_fixlog_message").where("_fixlog_message IS NOT NULL").distinct()
    found = absent.join(messages, same(FIXLOG_NAMES[2:]), "left")
    status = F.when(F.col("_fixlog_message").isNotNull(), "altered").otherwise("missing")
    return found.select("path", "line_number", status.alias("status"), "value")
