"""Session statistics kept current over the record stream.

A trigger writes only the sessions that it changed, with their new totals. Now
and then the totals of all sessions are merged into one version, so a reader
meets one full version and the few changes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators import stats
from tapewatch.sources.folders import file_system, finished_folders
from tapewatch.sources.records import bind_envelopes

TOTALS_SCHEMA = ("session string, start_time timestamp_ntz, end_time timestamp_ntz, total_msgs bigint, "
                 "total_bytes bigint, file_bytes bigint, batch bigint")


def _versions(spark: SparkSession, sink: str, kind: str) -> dict[int, str]:
    """Folders of `kind` by the micro-batch that wrote them."""
    return {int(name): path for name, path in finished_folders(spark, f"{sink}/{kind}").items()}


def current_totals(spark: SparkSession, sink: str, merging: int | None = None) -> DataFrame:
    """Every session's newest totals. While batch `merging` makes a full version,
    the one that an earlier try of the same batch left doesn't count."""
    merged = _versions(spark, sink, "merged")
    base = max((batch for batch in merged if merging is None or batch < merging), default=-1)
    paths = [merged[base]] if base >= 0 else []
    paths += [path for batch, path in _versions(spark, sink, "changed").items() if batch > base]
    if not paths:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(*paths)
    newest = rows.groupBy("session").agg(F.max_by(F.struct(*rows.columns), "batch").alias("newest"))
    return newest.select("newest.*")


def start_session_stats(spark: SparkSession, records: DataFrame, sink: str, checkpoint: str, trigger: str = "1 second",
                        available_now: bool = False, merge_every: int = 20) -> StreamingQuery:
    """Keep the statistics of a record stream's sessions current in `sink`.

    A micro-batch that is run again after a stop replaces what it had written.
    Versions older than the last two full ones are removed if this run wrote
    them; those of earlier runs stay, and readers pass them over.
    """
    totals = stats.session_totals(bind_envelopes(records).where("is_object"))
    written: set[tuple[str, int]] = set()

    def save(rows: DataFrame, kind: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{sink}/{kind}/{batch}")
        written.add((kind, batch))

    def upsert(changed: DataFrame, batch: int) -> None:
        save(changed.withColumn("batch", F.lit(batch).cast("long")), "changed", batch)
        if (batch + 1) % merge_every:
            return
        session = changed.sparkSession
        before = max((x for x in _versions(session, sink, "merged") if x < batch), default=-1)
        save(current_totals(session, sink, merging=batch), "merged", batch)
        for kind, old in sorted(written):
            if old < before or (old == before and kind == "changed"):
                fs, path = file_system(session, f"{sink}/{kind}/{old}")
                fs.delete(path, True)
                written.remove((kind, old))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_session_stats(spark: SparkSession, sink: str) -> DataFrame:
    """The current statistics, one row per session."""
    return stats.with_rates(current_totals(spark, sink)).select(*stats.SESSION_COLUMNS)
