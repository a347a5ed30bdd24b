"""Alternative sessionizations: over deduplicated trips, by pickup zone and by district pair."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.streaks import (
    SPAN_COLUMNS,
    TRIP_TOTALS,
    spans_to_streaks,
    merge_spans,
    merge_spans_with_distinct_count,
    slot_column,
    streak_bounds,
    to_trip_spans,
)
from streakline.operators.trips import join_zone_lookup
from streakline.schema import DEFAULT_GAP, PAIR_KEYS, PICKUP


def streaks_of_distinct_trips(
    trips: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Build streaks from deduplicated trips, counting dropped duplicates in ``repeats_removed``.

    Rows are duplicates if they match on all seven trip columns at millisecond precision.
    """
    spans = to_trip_spans(trips, clock.epoch_ms(PICKUP).alias("pickup_ms"))
    duplicate_count = (F.count("*") - 1).alias("repeats_removed")
    deduplicated_spans = spans.groupBy(*SPAN_COLUMNS, "pickup_ms").agg(duplicate_count)
    if gap <= DEFAULT_GAP:
        # Deduplication spreads a short slot's few trips across partitions, so map-side aggregation
        # would mostly widen the rows. Shuffle them unaggregated, then recompute derived columns.
        deduplicated_spans = deduplicated_spans.repartition(
            *PAIR_KEYS, slot_column(gap)
        ).withColumns(
            {
                "last_ms": F.col("first_ms"),
                "tip_count": F.isnotnull("total_tips").cast("bigint"),
            }
        )
    merged_spans = merge_spans(
        deduplicated_spans, gap, totals={**TRIP_TOTALS, "repeats_removed": F.sum}
    )
    return spans_to_streaks(merged_spans, gap, "repeats_removed")


def streaks_per_pickup_zone(
    trips: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Build streaks per pickup zone on pickup time, counting distinct non-null destinations."""
    merged_spans = merge_spans_with_distinct_count(
        to_trip_spans(trips, time=PICKUP),
        gap,
        keys=["pu_location"],
        members=["do_location"],
        counted=F.isnotnull("do_location"),
    )
    return merged_spans.select(
        "pu_location",
        *streak_bounds(gap),
        "trip_count",
        F.col("member_count").alias("destination_count"),
        F.col("passengers").alias("total_passengers"),
    )


def streaks_between_districts(
    trips: DataFrame, zones: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Build streaks per district pair, counting the distinct zone pairs in each streak.

    Zones that are missing from the lookup or have no district are grouped under a null district.
    """
    spans = join_zone_lookup(
        to_trip_spans(trips), zones, "pu_location", pu_district="district"
    )
    spans = join_zone_lookup(spans, zones, "do_location", do_district="district")
    district_keys = ["pu_district", "do_district"]
    return merge_spans_with_distinct_count(
        spans, gap, keys=district_keys, members=PAIR_KEYS
    ).select(
        *district_keys,
        *streak_bounds(gap),
        "trip_count",
        F.col("member_count").alias("zone_pair_count"),
    )
