"""Event-time streaming jobs over flow records that arrive in ``received_at`` order.

The watermark finalizes windows and evicts their state. It is advanced by flow records and, when
the feed is idle, by *heartbeats*: rows with a null ``flow_id`` that contain only timestamps.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallymesh.functions import times
from tallymesh.functions.numbers import integer_divide
from tallymesh.operators.pairs.activity import timed_pairs
from tallymesh.operators.pairs.counts import (
    PAIR_KEYS,
    is_valid_pair,
    pair_to_numbers,
    pair_to_text,
)
from tallymesh.sources.filesystem import FileSystem
from tallymesh.sources.store import Store, Table
from tallymesh.sources.tables import SCHEMAS
from tallymesh.streaming.base import StoreJob, StreamJob

MAX_DELAY_SECONDS = 2 * 60 * 60
END_OF_FEED = datetime(9999, 1, 1)

PAIR_REPLIES = Table(
    "pair_replies",
    "src_ip STRING, dst_ip STRING, n BIGINT, n_answered BIGINT",
    hashed_by="src_ip, dst_ip",
    combine="""SELECT src_ip, dst_ip, sum(n) AS n, sum(n_answered) AS n_answered
               FROM {rows} GROUP BY ALL""",
)

_FEED_ENDED_MESSAGE = (
    "The feed has ended and all windows are closed. Further flows need new folders."
)


class FeedEndedError(RuntimeError):
    """Raised when flows are written after the feed has ended and would be dropped as late data."""


class FlowJob(StreamJob):
    """Base class for flow record jobs. Files that arrive after the feed ends raise an error."""

    schema = SCHEMAS["flows"]
    needs_order = True

    def source(self, reader: DataStreamReader) -> DataFrame:
        stream = super().source(reader)
        if (ended_at := self._ended_at()) is None:
            return stream
        is_before_end = F.unix_millis("_metadata.file_modification_time") <= ended_at
        return stream.filter(
            F.when(is_before_end, True).otherwise(F.raise_error(_FEED_ENDED_MESSAGE))
        )

    def write_files(self, df: DataFrame, path: str, *partition_by: str) -> None:
        if self._ended_at() is not None:
            raise FeedEndedError(_FEED_ENDED_MESSAGE)
        super().write_files(df, path, *partition_by)

    def heartbeat(self, received_until: datetime) -> None:
        timestamp = F.lit(received_until.isoformat()).cast("timestamp_ntz")
        row_df = self.spark.range(1, numPartitions=1)
        heartbeat_df = row_df.select(
            timestamp.alias("started_at"), timestamp.alias("received_at")
        )
        self.write_files(heartbeat_df, self.landing)

    def end_feed(self) -> None:
        if self._ended_at() is None:
            self.heartbeat(END_OF_FEED)
            FileSystem(self.spark, self.landing).create_text(
                self._end_marker(), _FEED_ENDED_MESSAGE
            )

    def _end_marker(self) -> str:
        return f"{self.landing}/_ended"

    def _ended_at(self) -> int | None:
        return FileSystem(self.spark, self.landing).modified_at(self._end_marker())


class PairWindows(FlowJob):
    """Count on-time flows per IP pair in ten-minute tumbling windows, each emitted once when final.

    A flow is on time if it is received 0 to 2 hours after it starts. Other flows are written to
    the job's ``not_on_time`` subdirectory.
    """

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        windows = (
            _with_watermark(
                stream.filter(_is_on_time()), "started_at", MAX_DELAY_SECONDS
            )
            .dropDuplicates(["flow_id", "event_time"])
            .groupBy(F.window("event_time", "10 minutes"), *PAIR_KEYS)
            .agg(F.count("flow_id").alias("n"), F.sum("n_bytes").alias("total_bytes"))
            .filter(F.col("n") > 0)
            .select(_window_start(), *PAIR_KEYS, "n", "total_bytes")
        )
        outputs = {
            "windows": windows,
            "not_on_time": timed_pairs(stream).filter(~_is_on_time()),
        }
        return {
            name: _build_parquet_writer(df, f"{self.folder}/{name}")
            for name, df in outputs.items()
        }

    def result(self) -> DataFrame:
        schema = "window_start TIMESTAMP_NTZ, src_ip STRING, dst_ip STRING, n BIGINT, total_bytes BIGINT"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/windows")


@dataclass
class FanOutAlerts(FlowJob):
    """Alert on sources with at least ``min_targets`` distinct destinations in a sliding window.

    Emits one alert per source and ten-minute window. State is keyed by source and destination, so
    a network scan from one source is distributed across all tasks.
    """

    min_targets: int = 20

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        alerts = (
            _with_watermark(
                stream.filter(_is_not_self_flow()), "received_at", delay_seconds=0
            )
            .select(F.window("event_time", "10 minutes", "5 minutes"), *PAIR_KEYS)
            .dropDuplicates(["window", *PAIR_KEYS])
            .groupBy("window", "src_ip")
            .agg(F.count("dst_ip").alias("n_targets"))
            .filter(F.col("n_targets") >= self.min_targets)
            .select(_window_start(), "src_ip", "n_targets")
        )
        return {"alerts": _build_parquet_writer(alerts, f"{self.folder}/alerts")}

    def result(self) -> DataFrame:
        schema = "window_start TIMESTAMP_NTZ, src_ip STRING, n_targets BIGINT"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/alerts")


@dataclass
class PairReplies(FlowJob, StoreJob):
    """Count on-time flows per IP pair, and those with a reverse flow within ``reply_seconds``.

    A stream-stream join would match every request with every reply for a hot key. Instead, flows
    are buffered in state until their window closes, and one sort then finds each flow's next reply.
    """

    reply_seconds: int = 5

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Extend each window past its minute to include replies to the minute's last flows.
        window = F.window(
            "event_time", f"{60 + self.reply_seconds} seconds", "1 minute"
        )
        eligible_flows = stream.filter(_is_on_time() & _is_not_self_flow())
        return super().sinks(
            _with_watermark(eligible_flows, "started_at", MAX_DELAY_SECONDS)
            .groupBy(window, "flow_id", *PAIR_KEYS, "started_at")
            .count()
        )

    def absorb(self, batch: DataFrame, batch_id: int, store: Store) -> None:
        start = F.unix_micros("window.start")
        minute = integer_divide(start, times.MINUTE)
        offset_micros = times.to_micros("started_at") - start
        conversation_keys = ("minute", F.least(*PAIR_KEYS), F.greatest(*PAIR_KEYS))
        flow_counts = (
            pair_to_numbers(batch.dropna(subset="flow_id"))
            .groupBy(minute.alias("minute"), *PAIR_KEYS, offset_micros.alias("at"))
            .agg(F.count("*").alias("n"))
            # Repartition first, or the window's shuffle would also carry its four derived columns.
            .repartition(*conversation_keys)
        )
        offset = F.col("at")
        is_forward = F.col("src_ip") < F.col("dst_ip")
        lookahead = Window.partitionBy(*conversation_keys).orderBy(offset.desc())
        next_forward, next_reverse = (
            F.min(F.when(cond, offset)).over(lookahead)
            for cond in (is_forward, ~is_forward)
        )
        reply_delay = F.when(is_forward, next_reverse).otherwise(next_forward) - offset
        n_answered = F.when(
            reply_delay <= self.reply_seconds * times.SECOND, F.col("n")
        ).otherwise(0)
        minute_counts = flow_counts.withColumn("n_answered", n_answered).filter(
            offset < times.MINUTE
        )
        store.append(
            PAIR_REPLIES,
            pair_to_text(PAIR_REPLIES.combined(minute_counts)),
            is_combined=True,
        )

    def result(self) -> DataFrame:
        return self.store().read(PAIR_REPLIES)


def _is_on_time() -> Column:
    delay = times.to_micros("received_at") - times.to_micros("started_at")
    return delay.between(0, MAX_DELAY_SECONDS * times.SECOND)


def _is_not_self_flow() -> Column:
    return F.expr("(src_ip = dst_ip) IS NOT TRUE")


def _with_watermark(stream: DataFrame, time_col: str, delay_seconds: int) -> DataFrame:
    """Keep valid flows and heartbeats, and add a watermarked ``event_time`` from ``time_col``."""
    return (
        stream.filter(is_valid_pair() | F.col("flow_id").isNull()).withColumn(
            "event_time", F.timestamp_micros(times.to_micros(time_col))
        )
        # Add one second because Spark drops rows whose event time equals the watermark.
        .withWatermark("event_time", f"{delay_seconds + 1} seconds")
    )


def _window_start() -> Column:
    return times.from_micros(F.unix_micros("window.start")).alias("window_start")


def _build_parquet_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    return stream.writeStream.format("parquet").option("path", path)
