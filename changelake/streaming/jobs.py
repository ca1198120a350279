"""Streaming jobs over topics and change logs.

Jobs that read a topic take it from a dump below ``source_root``, or from a
broker with ``fmt="kafka"`` and ``options`` that name servers and topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelake.operators import frames
from changelake.operators.envelopes import envelope_fields
from changelake.operators.state import fold_summaries, state_summary, summary_to_table
from changelake.sources.tables import stream_table
from changelake.sources.topics import read_topics
from changelake.streaming.common import (
    FILES_PER_BATCH,
    batch_folder,
    find_batch,
    newest_batch,
    read_batches,
    with_trigger,
    write_batch,
)
from changelake.streaming.seen import write_each_once


def start_dedup(spark: SparkSession, source_root: str, out_root: str, table: str = "cdc_messages",
                available_now: bool = True, interval: str = "1 second",
                max_files_per_trigger: int | None = FILES_PER_BATCH,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Stream a topic dump and append each message identity once to ``out_root/data``."""
    messages = read_topics(spark, source_root, table, None, stream=True, fmt=fmt, options=options,
                           max_files_per_trigger=max_files_per_trigger)
    writer = write_each_once(messages, lambda new, batch_id: write_batch(new, f"{out_root}/data", batch_id), f"{out_root}/_seen") \
        .option("checkpointLocation", f"{out_root}/_checkpoint")
    return with_trigger(writer, available_now, interval).start()


def window_partials(batch: DataFrame, event_time: Column, duration: str, groups: Sequence[str],
                    sums: dict[str, Column]) -> DataFrame:
    """Counts (and flag sums) per tumbling event-time window of one micro-batch."""
    w = F.window(event_time, duration)
    return batch.groupBy(w.alias("w"), *groups).agg(
        F.count(F.lit(1)).alias("messages"), *[F.sum(c).alias(n) for n, c in sums.items()]
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *groups,
             "messages", *sums.keys())


def merge_window_partials(spark: SparkSession, root: str, groups: Sequence[str],
                          sums: Sequence[str], empty_schema) -> DataFrame:
    """Final windowed counts: partial counts of all committed batches added up.

    A row arriving hours late simply adds to its (possibly finished) window.
    """
    parts = read_batches(spark, root, empty_schema)
    return parts.groupBy("window_start", "window_end", *groups).agg(
        F.sum("messages").cast("long").alias("messages"),
        *[F.sum(s).cast("long").alias(s) for s in sums])


def start_change_counts(spark: SparkSession, source_root: str, out_root: str, table: str = "cdc_messages",
                        duration: str = "1 hour", available_now: bool = True, interval: str = "1 second",
                        max_files_per_trigger: int | None = FILES_PER_BATCH,
                        fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Hourly counts of decoded change messages per source table and operation.

    Messages are decoded before the dedup, so its shuffle carries a few
    envelope fields per message instead of the raw JSON.
    """
    messages = read_topics(spark, source_root, table, None, stream=True, fmt=fmt, options=options,
                           max_files_per_trigger=max_files_per_trigger)
    decoded = envelope_fields(messages)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = window_partials(batch, F.timestamp_millis("source_ts_ms"), duration,
                                  ["source_table", "op"], {})
        write_batch(partial, f"{out_root}/partials", batch_id)

    writer = write_each_once(decoded, per_batch, f"{out_root}/_seen").option("checkpointLocation", f"{out_root}/_checkpoint")
    return with_trigger(writer, available_now, interval).start()


def start_avro_daily_counts(spark: SparkSession, source_root: str, out_root: str,
                            versions: Sequence[frames.Registered], table: str = "avro_messages",
                            available_now: bool = True, interval: str = "1 second",
                            max_files_per_trigger: int | None = FILES_PER_BATCH,
                            fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Daily counts of legacy messages: all, null values, and decodable by their own schema.

    Each message is checked before the dedup, so its shuffle carries two
    flags per message instead of the raw frame.
    """
    messages = read_topics(spark, source_root, table, None, stream=True, fmt=fmt, options=options,
                           max_files_per_trigger=max_files_per_trigger)
    flags = frames.frame_flags(messages, versions)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = window_partials(batch, F.col("timestamp"), "1 day", [],
                                  {"null_values": F.col("value_is_null").cast("int"),
                                   "decodable": F.col("decodable").cast("int")})
        write_batch(partial, f"{out_root}/partials", batch_id)

    writer = write_each_once(flags, per_batch, f"{out_root}/_seen").option("checkpointLocation", f"{out_root}/_checkpoint")
    return with_trigger(writer, available_now, interval).start()


UPDATES, MERGED = "updates", "merged"
MERGE_EVERY = 8


def merged_span(batch_id: int) -> int:
    """How many batches, this one being the last, are merged after it: a power of ``MERGE_EVERY``."""
    span = 1
    while (batch_id + 1) % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return span


def summary_folders(spark: SparkSession, out_root: str, last: int, span: int | None = None) -> list[str]:
    """The fewest folders that hold the summaries of all batches up to ``last``.

    With ``span``, only of that many batches, leaving out the folder they are to be merged into.
    """
    folders, at = [], last
    while at > (last - span if span else -1):
        merged = merged_span(at) > 1 and not (span and at == last) and find_batch(spark, f"{out_root}/{MERGED}", at)
        folders.append(merged or batch_folder(spark, f"{out_root}/{UPDATES}", at))
        at -= merged_span(at) if merged else 1
    return folders


def read_summaries(spark: SparkSession, out_root: str) -> DataFrame:
    """Emitted state summaries, some rows for each key."""
    return spark.read.parquet(*summary_folders(spark, out_root, newest_batch(spark, f"{out_root}/{UPDATES}")))


def start_state_upkeep(spark: SparkSession, source_root: str, out_root: str, table: str, key: str,
                       columns: Sequence[str], available_now: bool = True, interval: str = "1 second",
                       max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Keep a table's current state up to date from its change log read as a stream.

    The per-key state summary (newest event and delete positions, each
    cell's newest written value with its position) is a streaming
    aggregation, so Spark's state store keeps it incrementally and
    checkpoints it; a late event can neither revive a key deleted later nor
    overwrite a newer cell.  Each micro-batch emits only the keys it touched
    (update mode) into ``updates/batch-<id>``; a replayed batch adds nothing.

    Every eighth batch is merged with the seven before it, every eighth of the
    merged ones with seven of these, and so on.  Readers therefore open only some
    folders for each such level, and each summary is rewritten once for a level.
    """
    stream = stream_table(spark, source_root, table, max_files_per_trigger)
    summary = state_summary(stream, key, columns)

    def per_batch(touched: DataFrame, batch_id: int) -> None:
        write_batch(touched, f"{out_root}/{UPDATES}", batch_id)
        if (span := merged_span(batch_id)) > 1:
            parts = touched.sparkSession.read.parquet(*summary_folders(spark, out_root, batch_id, span))
            write_batch(fold_summaries(parts, key, columns), f"{out_root}/{MERGED}", batch_id)

    writer = (summary.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", f"{out_root}/_checkpoint"))
    return with_trigger(writer, available_now, interval).start()


def read_state_table(spark: SparkSession, out_root: str, key: str, columns: Sequence[str]) -> DataFrame:
    """The maintained table: emitted summaries merged per key (a ``max``, so
    older emissions of a key are superseded), live keys only."""
    return summary_to_table(fold_summaries(read_summaries(spark, out_root), key, columns), key, columns)


def start_avro_ingest(spark: SparkSession, source_root: str, out_root: str, newest: frames.Registered,
                      table: str = "avro_messages", available_now: bool = True, interval: str = "1 second",
                      max_files_per_trigger: int | None = FILES_PER_BATCH,
                      fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """The legacy-topic job: decode every record with the newest schema (fetched
    once at start), expand its fields and append them to a Parquet table."""
    messages = read_topics(spark, source_root, table, None, stream=True, fmt=fmt, options=options,
                           max_files_per_trigger=max_files_per_trigger)

    def per_batch(new: DataFrame, batch_id: int) -> None:
        records = new.where(F.col("value").isNotNull()).select("value")
        decoded = frames.decode_records(records, frames.strip_frame(F.col("value")), F.lit(newest.schema_id), [newest])
        write_batch(decoded.select(*frames.record_columns([newest])), f"{out_root}/data", batch_id)

    writer = write_each_once(messages, per_batch, f"{out_root}/_seen").option("checkpointLocation", f"{out_root}/_checkpoint")
    return with_trigger(writer, available_now, interval).start()
