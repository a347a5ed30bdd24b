"""Rebuild all streaks by replaying the topic from the beginning."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from streakline.operators.frames import cache_scope, ensure_min_parallelism
from streakline.operators.messages import decode_trips
from streakline.operators.streaks import (
    SPAN_SCHEMA,
    spans_to_streaks,
    count_trips,
    gap_millis,
    merge_spans,
    to_trip_spans,
)
from streakline.schema import DEFAULT_GAP
from streakline.sources.topics import Topic
from streakline.storage.folders import Folder
from streakline.storage.tables import AppendTable, BatchId
from streakline.streaming.job import StreamJob
from streakline.streaming.sinks import Sink

log = logging.getLogger(__name__)

_FINISHED_MARKER = "finished"


class ReplayJob(StreamJob):
    """Reads the entire topic, including all late trips, and then emits every streak.

    Without a watermark any streak may still change, so each batch only appends its partial streaks,
    which are merged once at the end. Message order does not matter, and the topic may have multiple
    partitions. A failed replay can be resumed; a finished one cannot, since its streaks have
    already been emitted.
    """

    def __init__(
        self, topic: Topic, sink: Sink, state_dir: str, gap: timedelta = DEFAULT_GAP
    ):
        super().__init__(topic.spark, state_dir)
        self.topic = topic
        self.sink = sink
        self.gap = gap
        self._folder = Folder(self.spark, state_dir)
        table_name = f"pieces-{gap_millis(gap)}ms"
        if set(self._folder.names("pieces-*")) - {table_name}:
            raise ValueError(
                f"the replay in {state_dir} was begun with another gap than {gap}"
            )
        self.pieces = AppendTable(
            self.spark, self._folder.child(table_name), SPAN_SCHEMA
        )

    def stream(self) -> DataFrame:
        return self.topic.stream().select("payload")

    def process(self, df: DataFrame, batch: BatchId) -> None:
        spans = merge_spans(
            to_trip_spans(decode_trips(ensure_min_parallelism(df))), self.gap
        )
        self.pieces.append(spans.drop("streak_no"), batch)

    def run(self, every: timedelta | None = None) -> None:
        """Replay the topic, verify that every trip is in a streak, and write the streaks."""
        if every is not None:
            raise ValueError("a replay stops by itself at the end of the topic")
        if self._folder.exists(_FINISHED_MARKER):
            raise ValueError(
                f"the replay in {self.state_dir} has finished; use a new state folder"
            )
        super().run()

        with cache_scope() as cache:
            streaks = cache(merge_spans(self.pieces.read(), self.gap))
            trips_in = count_trips(self.pieces.read())
            trips_out = count_trips(streaks)
            if trips_in != trips_out:
                raise RuntimeError(
                    f"read {trips_in} trips from {self.topic}, but streaks hold {trips_out}"
                )
            if trips_out:
                batch = BatchId(f"{self.pieces.batches()[0]}-replayed")
                self.sink.append(spans_to_streaks(streaks, self.gap), batch)
        summary = f"replayed {trips_in} trips from {self.topic}; none was dropped"
        self._folder.write_text(_FINISHED_MARKER, summary)
        log.info(summary)
