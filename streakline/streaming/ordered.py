"""Jobs that consume the trip topic in offset order, with a per-message watermark.

Spark's stateful operators process one key at a time and advance the watermark only between
micro-batches, so they cannot tell which trips of *other* zone pairs preceded a message. These jobs
instead compute per-message watermarks across the whole micro-batch, and persist their small state
in a table between batches.
"""

import json
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from streakline.functions import clock
from streakline.operators.frames import Cache, cache_scope, ensure_min_parallelism
from streakline.operators.lateness import (
    OffsetRange,
    delay_millis,
    later,
    compute_offset_ranges,
    with_watermark,
)
from streakline.sources.topics import Topic
from streakline.storage.folders import Folder
from streakline.storage.scratch import Materializer, scratch_scope
from streakline.storage.tables import BatchId, VersionedTable
from streakline.streaming.job import StreamJob

_BATCHES_PER_BACKLOG = 1_000_000


@dataclass(frozen=True)
class JobProgress:
    """A job's last processed offset, watermark, and trip and streak counts."""

    last_offset: int | None = None
    latest_ms: int | None = None
    watermark_ms: int | None = None
    trips: int = 0
    open_trips: int = 0
    closed_trips: int = 0
    closed_streaks: int = 0

    @property
    def dropped_trips(self) -> int:
        """The number of trips that a streak job did not assign to any streak."""
        return self.trips - self.open_trips - self.closed_trips


class JobState(NamedTuple):
    """The state a job persists between micro-batches."""

    rows: DataFrame
    progress: JobProgress


class MicroBatch(NamedTuple):
    """Decoded ``arrivals`` with their watermarks, and the job's ``progress`` after reading them.

    DataFrames passed to ``cache`` or ``keep`` are retained until the next state has been saved.
    """

    id: BatchId
    arrivals: DataFrame
    progress: JobProgress
    cache: Cache
    keep: Materializer


class OffsetBatchJob(StreamJob):
    """A job that consumes a topic in bounded batches of consecutive offsets."""

    def __init__(self, topic: Topic, state_dir: str):
        super().__init__(topic.spark, state_dir)
        self.topic = topic
        self._cuts = Folder(self.spark, f"{state_dir}/cuts")

    @abstractmethod
    def process_in_order(self, df: DataFrame, batch: BatchId) -> None:
        """Process the next batch of messages. After a failure, identical batches are replayed."""

    def stream(self) -> DataFrame:
        return self.topic.backlogs()

    def process(self, df: DataFrame, batch: BatchId) -> None:
        batches = self.topic.in_offset_order(
            df, partial(self._settle_cuts, f"{batch}.json")
        )
        for number, messages in enumerate(
            batches, start=batch.number * _BATCHES_PER_BACKLOG
        ):
            self.process_in_order(messages, BatchId(batch.writer, number))

    def _settle_cuts(self, file_name: str, boundaries: list[int]) -> list[int]:
        """Persist a backlog's batch boundaries once and reuse them, even if the cluster changes."""
        if not self._cuts.exists(file_name):
            self._cuts.write_text(file_name, json.dumps(boundaries))
            self._cuts.discard_own(keep={file_name})
        return json.loads(self._cuts.read_text(file_name))


class OrderedJob(OffsetBatchJob):
    """A job whose results do not depend on micro-batch boundaries.

    Each batch is decoded, every message is assigned the watermark in effect when it arrived, and
    ``advance`` computes the next state. The state is saved last, so after an earlier failure the
    batch is reprocessed from the same state, and sinks skip what they have already written.

    ``settings`` are the durations that the state depends on; they must not change across restarts.
    """

    def __init__(
        self,
        topic: Topic,
        state_dir: str,
        state_schema: str,
        delay: timedelta,
        **settings: timedelta,
    ):
        super().__init__(topic, state_dir)
        self.delay = delay
        self.state_table = VersionedTable(
            self.spark, f"{state_dir}/state", state_schema
        )
        self._settings = {
            name: clock.to_millis(duration) for name, duration in settings.items()
        }
        self._settings["delay"] = delay_millis(delay)
        saved = self.state_table.latest().metadata.get("settings", self._settings)
        if saved != self._settings:
            raise ValueError(
                f"the state in {state_dir} was built with {saved} (milliseconds)"
            )

    @abstractmethod
    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode messages into rows with at least ``msg_offset`` and ``last_ms`` (the drop-off)."""

    @abstractmethod
    def advance(self, state: JobState, batch: MicroBatch) -> JobState:
        """Write the batch's results and return the next state."""

    def process_in_order(self, df: DataFrame, batch: BatchId) -> None:
        if self.state_table.latest().holds(batch):
            return
        state = self.load()
        with scratch_scope(self.spark) as materialize, cache_scope() as cache:
            decoded = cache(self.decode(ensure_min_parallelism(df, "msg_offset")))
            if ranges := compute_offset_ranges(decoded):
                arrivals = with_watermark(
                    decoded, ranges, self.delay, state.progress.latest_ms
                )
                progress = self._progress_after(state.progress, ranges)
                micro_batch = MicroBatch(batch, arrivals, progress, cache, materialize)
                self.save(self.advance(state, micro_batch), batch)

    def load(self) -> JobState:
        """Load the state as of the last completed micro-batch. Safe to call while the job runs."""
        version = self.state_table.latest()
        progress = JobProgress(**version.metadata.get("progress", {}))
        return JobState(self.state_table.read(version=version), progress)

    def save(self, state: JobState, batch: BatchId) -> None:
        """Persist the state rows and progress, rebalancing to avoid small files."""
        metadata = {"settings": self._settings, "progress": asdict(state.progress)}
        # Exclude doubles: their sums may vary, and partitioning must be deterministic on retry.
        hash_cols = [name for name, dtype in state.rows.dtypes if dtype != "double"]
        self.state_table.replace(
            state.rows.hint("rebalance", *hash_cols), batch, metadata=metadata
        )

    def _progress_after(
        self, previous: JobProgress, ranges: Sequence[OffsetRange]
    ) -> JobProgress:
        first_offset = ranges[0].first_offset
        if previous.last_offset is not None and first_offset <= previous.last_offset:
            raise ValueError(
                f"{self.topic} delivered offset {first_offset} after offset {previous.last_offset}"
            )
        latest_ms = reduce(later, (r.latest_ms for r in ranges), previous.latest_ms)
        return replace(
            previous,
            last_offset=ranges[-1].last_offset,
            latest_ms=latest_ms,
            watermark_ms=(
                None if latest_ms is None else latest_ms - delay_millis(self.delay)
            ),
            trips=previous.trips + sum(r.trips for r in ranges),
        )
