"""Serving log-shipper flows as lines appear.

Lines come from a stream, either of a lines table or of log files in a watched
folder, each of which is read whole exactly once (appends to a file already read
are not picked up; rotate files instead). A flow says how long lines may wait for
it. Flows of like patience share a query with its own trigger and checkpoint, so
there are few queries however many flows there are. A micro-batch writes its
lines to a folder for each destination and batch; a batch that is run again after
a failure replaces these folders, so no line is lost or sent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.flows import route
from tapewatch.sources.logs import log_file_reader, number_lines, with_file_metadata

LINES_SCHEMA = "path string, line_number bigint, value string"
#: How long lines wait for a flow that doesn't say so.
PATIENCE_MS = 60_000


def stream_lines(spark: SparkSession, table: str) -> DataFrame:
    """Numbered lines arriving as Parquet files of a lines table."""
    return spark.readStream.schema(LINES_SCHEMA).parquet(table)


def stream_logs(spark: SparkSession, watch_folder: str, name_glob: str = "fix.log.*",
                recursive: bool = False) -> DataFrame:
    """Lines of log files landing in `watch_folder` (names with colons included).
    Their numbers are worked out in each micro-batch, which has whole files."""
    return with_file_metadata(log_file_reader(spark, name_glob, recursive, stream=True).text(watch_folder))


def start_flows(spark: SparkSession, lines: DataFrame, flows: DataFrame, sink: str, checkpoint: str,
                n_shards: int = 8, available_now: bool = False) -> list[StreamingQuery]:
    """Send each new line to every flow whose pattern matches its path.

    `lines` comes from `stream_lines` or `stream_logs`, `flows` is the table of
    flow settings. Output goes to `<sink>/every_ms=<n>/destination=<name>/`; read
    it with `read_delivered`. Stop and start again with the same `checkpoint`.
    """
    # Each flow is served at the largest power of two of milliseconds within its patience.
    patience = F.greatest(F.coalesce("max_buffer_age_ms", F.lit(PATIENCE_MS)), F.lit(1))
    timed = flows.withColumn("every_ms", F.pow(F.lit(2), F.floor(F.log2(patience))).cast("bigint"))

    def start(every_ms: int) -> StreamingQuery:
        def deliver(batch: DataFrame, batch_id: int) -> None:
            numbered = batch if "line_number" in batch.columns else number_lines(batch)
            sent = route(numbered, timed.where(F.col("every_ms") == every_ms), n_shards).withColumn("batch_id", F.lit(batch_id))
            (sent.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("destination", "batch_id").parquet(f"{sink}/every_ms={every_ms}"))

        writer = lines.writeStream.option("checkpointLocation", f"{checkpoint}/every-{every_ms}").foreachBatch(deliver)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{every_ms} milliseconds")
        return writer.start()

    return [start(row.every_ms) for row in timed.select("every_ms").distinct().collect()]


def read_delivered(spark: SparkSession, sink: str) -> DataFrame:
    """Everything that flows were sent: `flow_id, destination, path, line_number,
    payload, shard`."""
    schema = ("flow_id int, path string, line_number bigint, payload string, shard int, "
              "every_ms bigint, destination string, batch_id bigint")
    return spark.read.schema(schema).parquet(sink).select(
        "flow_id", "destination", "path", "line_number", "payload", "shard")
