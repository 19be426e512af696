"""Continuous pumps over the shipped record stream.

Every pump is a checkpointed Structured Streaming query writing to a
file sink, which commits each micro-batch atomically through its metadata
log: a restart resumes from the checkpoint and never duplicates output.
Sources are folders of record files; each file is read whole, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators import decode
from tapewatch.operators.alerts import ALERT_LIMIT, alerts_from_rolling
from tapewatch.functions.times import to_minute
from tapewatch.operators.delivery import RECORD_COLUMNS, RECORD_KEY
from tapewatch.sources import records as rec
from tapewatch.streaming.rolling import rocksdb_state, rolling_gross_stream, watermark_time

ORDER_STREAM_SCHEMA = ("Symbol string, Quantity int, Notional decimal(18,2), "
                       "fixlog_session string, fixlog_message string, event_time timestamp_ntz")
DEFAULT_TRIGGER = "1 second"
DEFAULT_LATENESS = "30 minutes"


def read_record_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Records arriving as Parquet files in `folder`, with the declared schema."""
    reader = spark.readStream.schema(rec.RECORD_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_order_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of end-of-input markers dropped into `folder`."""
    return spark.readStream.schema(ORDER_STREAM_SCHEMA).parquet(folder)


def _start(df: DataFrame, sink: str, checkpoint: str, trigger: str | None,
           available_now: bool, mode: str = "append", fmt: str = "parquet",
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).format(fmt).option("checkpointLocation", checkpoint)
    writer = writer.option("path", sink)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def decoded_stream(records: DataFrame) -> DataFrame:
    """Stateless decode of a record stream: one row per JSON-object record."""
    return decode.decode_records(records)


def quarantine_stream(records: DataFrame) -> DataFrame:
    """Records of a stream whose data is not a JSON object."""
    bound = rec.bind_envelopes(records)
    return bound.where(~F.col("is_object")).select(
        "shard_id", "sequence_number", "arrival_ts", F.lit("not_json").alias("reason"), "data")


def start_decode(spark: SparkSession, records_folder: str, decoded_sink: str,
                 quarantine_sink: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                 available_now: bool = False, name_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Decode pump: decoded rows to one sink, non-JSON records to another.

    Two queries with their own checkpoints read the same source, so each
    sink is exactly-once on its own.
    """
    records = read_record_stream(spark, records_folder, name_glob, max_files_per_trigger)
    return [
        _start(decoded_stream(records), decoded_sink, f"{checkpoint}/decoded", trigger,
               available_now),
        _start(quarantine_stream(records), quarantine_sink, f"{checkpoint}/quarantine",
               trigger, available_now),
    ]


def order_stream(decoded: DataFrame) -> DataFrame:
    """New orders of a decoded stream with their parsed event time."""
    return decode.new_orders(decoded).select(
        "Symbol", "Quantity", "Notional", "fixlog_session", "fixlog_message", "event_time")


def rolling_from_decoded(spark: SparkSession, decoded: DataFrame, marker_folder: str,
                         lateness: str = DEFAULT_LATENESS, **options) -> DataFrame:
    """Rolling totals of a decoded stream, flushable with a marker."""
    orders = order_stream(decoded).unionByName(read_order_markers(spark, marker_folder))
    return rolling_gross_stream(orders, lateness=lateness, **options)


def start_rolling(spark: SparkSession, records_folder: str, sink: str, marker_folder: str,
                  checkpoint: str, lateness: str = DEFAULT_LATENESS,
                  trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                  name_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rolling-totals pump from records to a sink of completed frames."""
    decoded = decoded_stream(read_record_stream(spark, records_folder, name_glob, max_files_per_trigger))
    rolled = rolling_from_decoded(spark, decoded, marker_folder, lateness)
    with rocksdb_state(spark):
        return _start(rolled, sink, checkpoint, trigger, available_now)


def alert_stream(rolled: DataFrame, limit=ALERT_LIMIT) -> DataFrame:
    """Alert rows from a rolling-totals stream."""
    return alerts_from_rolling(rolled, "event_time", limit)


def start_alerts(spark: SparkSession, records_folder: str, sink: str, marker_folder: str,
                 checkpoint: str, lateness: str = DEFAULT_LATENESS,
                 trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                 name_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert pump from records straight to the alert sink."""
    decoded = decoded_stream(read_record_stream(spark, records_folder, name_glob, max_files_per_trigger))
    alerts = alert_stream(rolling_from_decoded(spark, decoded, marker_folder, lateness, carried=()))
    with rocksdb_state(spark):
        return _start(alerts, sink, checkpoint, trigger, available_now)


def start_alert_chain(spark: SparkSession, records_folder: str, decoded_sink: str,
                      alert_sink: str, marker_folder: str, checkpoint: str,
                      lateness: str = DEFAULT_LATENESS, trigger: str = DEFAULT_TRIGGER,
                      available_now: bool = False,
                      name_glob: str | None = None) -> list[StreamingQuery]:
    """Both pumps: records to the decoded sink, and that sink, read as a
    stream through its commit log, onward to the alert sink. Each has its
    own checkpoint below `checkpoint`, so either can be restarted alone."""
    decode_q = start_decoded_sink(spark, records_folder, decoded_sink, checkpoint, trigger,
                                  available_now, name_glob)
    alert_q = start_alerts_from_decoded(spark, decoded_sink, alert_sink, marker_folder,
                                        checkpoint, lateness, trigger, available_now)
    return [decode_q, alert_q]


def start_decoded_sink(spark: SparkSession, records_folder: str, decoded_sink: str,
                       checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                       available_now: bool = False,
                       name_glob: str | None = None) -> StreamingQuery:
    """First pump of the chain: records to the decoded sink (a file sink
    whose commit log the second pump reads)."""
    return _start(decoded_stream(read_record_stream(spark, records_folder, name_glob)),
                  decoded_sink, f"{checkpoint}/decode", trigger, available_now)


def start_alerts_from_decoded(spark: SparkSession, decoded_sink: str, alert_sink: str,
                              marker_folder: str, checkpoint: str,
                              lateness: str = DEFAULT_LATENESS, trigger: str = DEFAULT_TRIGGER,
                              available_now: bool = False) -> StreamingQuery:
    """Second pump of the chain: the decoded sink as a stream to alerts."""
    decoded = spark.readStream.schema(decode.DECODED_SCHEMA).parquet(decoded_sink)
    alerts = alert_stream(rolling_from_decoded(spark, decoded, marker_folder, lateness, carried=()))
    with rocksdb_state(spark):
        return _start(alerts, alert_sink, f"{checkpoint}/alerts", trigger, available_now)


def start_dedupe(spark: SparkSession, records_folder: str, sink: str, checkpoint: str,
                 horizon: str = "10 minutes", trigger: str = DEFAULT_TRIGGER,
                 available_now: bool = False, name_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each stream record on once: copies share their key and arrival
    time, so keys are remembered for `horizon` of arrival time."""
    records = read_record_stream(spark, records_folder, name_glob, max_files_per_trigger)
    deduped = (records.withColumn("_arrival", F.col("arrival_ts").cast("timestamp"))
               .withWatermark("_arrival", horizon)
               .dropDuplicatesWithinWatermark(list(RECORD_KEY))
               .select(*RECORD_COLUMNS))
    return _start(deduped, sink, checkpoint, trigger, available_now)


def minute_buckets_stream(decoded: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per symbol and minute of event time: orders, quantity and gross, buy
    and sell notional, emitted once the watermark closes the minute."""
    orders = decode.new_orders(decoded).where(F.col("event_time").isNotNull())
    orders = orders.withColumns({"_wm_time": watermark_time("event_time"), "minute_start": to_minute("event_time")})
    orders = orders.withWatermark("_wm_time", lateness)
    grouped = orders.groupBy("Symbol", F.window("_wm_time", "1 minute").alias("_w"), "minute_start").agg(
        F.count("*").alias("orders"),
        F.sum("Quantity").cast("long").alias("quantity"),
        F.sum("Notional").alias("gross_notional"),
        F.sum(F.when(F.col("Side") == "Buy", F.col("Notional"))).alias("buy_notional"),
        F.sum(F.when(F.col("Side") == "Sell", F.col("Notional"))).alias("sell_notional"))
    return grouped.drop("_w")


def start_minute_buckets(spark: SparkSession, records_folder: str, sink: str,
                         marker_folder: str, checkpoint: str,
                         lateness: str = DEFAULT_LATENESS, trigger: str = DEFAULT_TRIGGER,
                         available_now: bool = False,
                         name_glob: str | None = None) -> StreamingQuery:
    """Closed one-minute buckets appended to a sink."""
    decoded = decoded_stream(read_record_stream(spark, records_folder, name_glob))
    marker = read_order_markers(spark, marker_folder).select(
        F.col("Symbol"), F.lit("NewOrderSingle").alias("MessageType"), "Quantity", "Notional",
        F.lit(None).cast("string").alias("Side"),
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("fixlog_timestamp"))
    orders = decoded.select("Symbol", "MessageType", "Quantity", "Notional", "Side",
                            "fixlog_timestamp").unionByName(marker)
    # The marker's own minute never closes (the watermark stays the
    # lateness behind it), so it is never emitted; filtering it here would
    # be pushed below the aggregation and stop it moving the watermark.
    return _start(minute_buckets_stream(orders), sink, checkpoint, trigger, available_now)
