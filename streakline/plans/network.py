"""Graph analyses of the zone network: streak clustering and zone PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.graphs import (
    connected_components,
    page_rank,
    replace_with_component,
)
from streakline.operators.streaks import (
    NO_TOTALS,
    aggregate_spans,
    gap_millis,
    number_streaks,
    lasts_longer_than,
    slot_column,
)
from streakline.schema import PAIR_KEYS
from streakline.storage.scratch import materialize

_STREAK_KEYS = (*PAIR_KEYS, "session_start", "session_end")


def find_streak_clusters(
    streaks: DataFrame, duration_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Assign a cluster to each streak that has non-null zones and exceeds ``duration_threshold``.

    Streaks are linked transitively when they share a zone and overlap in time. To avoid a
    self-join, each zone's overlapping streaks are merged into a *zone interval*. Each streak is an
    edge between the intervals of its two zones, and a cluster is a connected component.
    """
    long_streaks = materialize(
        streaks.where(lasts_longer_than(duration_threshold))
        .select(*_STREAK_KEYS)
        .dropna()
    )
    edges = materialize(_with_zone_intervals(long_streaks, duration_threshold))
    members = replace_with_component(
        edges, "a", connected_components(edges)
    ).withColumnRenamed("a", "cluster")
    clusters = members.groupBy("cluster").agg(
        F.min(F.struct("session_start", *PAIR_KEYS)).alias("opener"),
        F.max("session_end").alias("cluster_end"),
        F.count("*").alias("cluster_size"),
    )
    # Materialize so that Spark can split a skewed join if the streaks form one giant cluster.
    return members.join(materialize(clusters), "cluster").select(
        *_STREAK_KEYS,
        F.col("opener.session_start").alias("cluster_start"),
        F.col("opener.pu_location").alias("cluster_pu"),
        F.col("opener.do_location").alias("cluster_do"),
        "cluster_end",
        "cluster_size",
    )


def _with_zone_intervals(streaks: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``a`` and ``b``, the IDs of the merged intervals of each streak's two zones.

    Intervals are sessionized like streaks: each streak becomes a span that ends one ``gap`` before
    its last open millisecond. Streaks that are adjacent but do not overlap are not merged.
    """
    spans = streaks.select(
        "*",
        clock.epoch_ms("session_start").alias("first_ms"),
        (clock.epoch_ms("session_end") - 1 - gap_millis(gap)).alias("last_ms"),
    )
    zone_spans = spans.select(
        "*", slot_column(gap), F.explode(F.array(*PAIR_KEYS)).alias("zone")
    )
    slots = aggregate_spans(zone_spans, ["zone", "slot"], NO_TOTALS)
    interval_id = F.shiftleft(F.col("zone").cast("bigint"), 32) + F.col("streak_no")
    intervals = number_streaks(slots, gap, ["zone"]).select(
        "slot", "zone", interval_id.alias("id")
    )
    return (
        zone_spans.join(intervals, ["slot", "zone"])
        .groupBy(*_STREAK_KEYS)
        .agg(F.min("id").alias("a"), F.max("id").alias("b"))
    )


def score_zones(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank and trip counts out and in, ignoring trips with a null zone."""
    endpoints = trips.select("pulocationid", "dolocationid").toDF("source", "target")
    edges = (
        endpoints.dropna().groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, damping).select(
        F.col("node").alias("location_id"),
        F.col("score").alias("flow_score"),
        F.col("weight_out").alias("trips_out"),
        F.col("weight_in").alias("trips_in"),
    )
