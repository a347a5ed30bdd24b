"""Trip stream monitoring: hourly health metrics and heavy-hitter zone pairs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.columns import bigint, sum_or_zero
from streakline.operators.frames import cache_scope, ensure_min_parallelism
from streakline.operators.messages import decode_trips, parse_trip_messages
from streakline.operators.trips import pair_columns
from streakline.schema import DEFAULT_DELAY, DROPOFF, EVENT_COLUMNS, PAIR_KEYS, to_ddl
from streakline.sources.topics import Topic
from streakline.storage.tables import BatchId, VersionedTable
from streakline.streaming.job import StreamJob
from streakline.streaming.ordered import MicroBatch, OrderedJob, JobState

_VOLUME_COLUMNS = ("message_count", "payload_bytes")
_OUTCOME_COLUMNS = (
    "malformed_count",
    "no_dropoff_count",
    "late_count",
    "accepted_count",
)
_METRICS_SCHEMA = to_ddl(
    dict.fromkeys(["hour_ms", *_VOLUME_COLUMNS, *_OUTCOME_COLUMNS], "bigint")
)
_SECONDS_PER_HOUR = 3600

_COUNTER_SCHEMA = "pu_location int, do_location int, trips bigint"


class MetricsJob(OrderedJob):
    """Maintains a table of hourly message metrics, bucketed by append time."""

    def __init__(self, topic: Topic, state_dir: str, delay: timedelta = DEFAULT_DELAY):
        super().__init__(topic, state_dir, _METRICS_SCHEMA, delay)

    def decode(self, messages: DataFrame) -> DataFrame:
        return parse_trip_messages(messages, [DROPOFF]).select(
            "msg_offset",
            clock.epoch_ms(DROPOFF).alias("last_ms"),
            clock.period_start(clock.epoch_ms("appended_at"), clock.HOUR_MS).alias(
                "hour_ms"
            ),
            F.octet_length("payload").alias("bytes"),
            "is_malformed",
        )

    def advance(self, state: JobState, batch: MicroBatch) -> JobState:
        batch_metrics = batch.arrivals.groupBy("hour_ms").agg(
            F.count("*").alias("message_count"),
            sum_or_zero("bytes").alias("payload_bytes"),
            F.count_if("is_malformed").alias("malformed_count"),
            F.count_if(F.isnull("last_ms") & ~F.col("is_malformed")).alias(
                "no_dropoff_count"
            ),
            F.count_if("is_late").alias("late_count"),
            F.count_if(F.isnotnull("last_ms") & ~F.col("is_late")).alias(
                "accepted_count"
            ),
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in (*_VOLUME_COLUMNS, *_OUTCOME_COLUMNS)
        )
        return JobState(
            batch_metrics.unionByName(state.rows).groupBy("hour_ms").agg(*sum_exprs),
            batch.progress,
        )

    def read(self) -> DataFrame:
        """Return the current metrics. Safe to call while the job is running."""
        return self.load().rows.select(
            clock.from_epoch_ms("hour_ms").alias("hour_start"),
            *_VOLUME_COLUMNS,
            (F.col("message_count") / _SECONDS_PER_HOUR).alias("messages_per_second"),
            *_OUTCOME_COLUMNS,
        )


class HotPairsJob(StreamJob):
    """Tracks the most frequent zone pairs using a fixed number of counters.

    Each batch is counted exactly and merged into a Misra-Gries summary (Agarwal et al., "Mergeable
    summaries", 2012). Counts are never overestimated, and are underestimated by at most the total
    trip count divided by ``counters``, regardless of input order or batch boundaries.
    """

    def __init__(self, topic: Topic, state_dir: str, counters: int = 2000):
        super().__init__(topic.spark, state_dir)
        self.topic = topic
        self.counters = counters
        self.summary = VersionedTable(
            self.spark, f"{state_dir}/summary", _COUNTER_SCHEMA
        )

    def stream(self) -> DataFrame:
        return self.topic.stream().select("payload")

    def process(self, df: DataFrame, batch: BatchId) -> None:
        version = self.summary.latest()
        if version.holds(batch):
            return
        trips = decode_trips(ensure_min_parallelism(df), EVENT_COLUMNS).where(
            F.isnotnull(DROPOFF)
        )
        increments = trips.select(
            *pair_columns(), F.lit(1).alias("trips"), F.lit(1).alias("new_trips")
        )
        merged = (
            increments.unionByName(
                self.summary.read(version=version), allowMissingColumns=True
            )
            .groupBy(*PAIR_KEYS)
            .agg(F.sum("trips").alias("trips"), F.sum("new_trips").alias("new_trips"))
        )
        with cache_scope() as cache:
            (new_trip_count,) = cache(merged).select(sum_or_zero("new_trips")).first()
            metadata = {"trips": version.metadata.get("trips", 0) + new_trip_count}
            self.summary.replace(self._reduce(merged), batch, metadata=metadata)

    def read(self, share: float = 0.005) -> DataFrame:
        """Return all pairs with at least ``share`` of the trips; may include some just below it."""
        version = self.summary.latest()
        total = version.metadata.get("trips", 0)
        is_candidate = F.col("trips") >= total * (share - 1 / self.counters)
        candidates = self.summary.read(version=version).where(is_candidate)
        return candidates.select(
            *PAIR_KEYS,
            F.col("trips").alias("estimated_trips"),
            bigint(total).alias("total_trips"),
        )

    def _reduce(self, counts: DataFrame) -> DataFrame:
        """Subtract the (``counters`` + 1)-th largest count from all counts and keep positive ones."""
        cutoff_row = counts.orderBy(F.desc("trips")).offset(self.counters).first()
        decrement = cutoff_row.trips if cutoff_row else 0
        decremented = counts.select(
            *PAIR_KEYS, (F.col("trips") - decrement).alias("trips")
        )
        return decremented.where(F.col("trips") > 0)
