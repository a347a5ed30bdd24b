"""Validate archived trips and split them into clean and quarantine partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.functions.values import finite
from streakline.operators.trips import dropoff_date, join_zone_lookup
from streakline.schema import DROPOFF, PICKUP
from streakline.sources.tables import TABLE_SCHEMAS
from streakline.storage.tables import BatchId, VersionedTable

VALID = "valid"


def with_validation_verdict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each trip fails, or 'valid'."""
    joined_df = join_zone_lookup(trips, zones, "pulocationid", pu_listed=F.lit(True))
    joined_df = join_zone_lookup(
        joined_df, zones, "dolocationid", do_listed=F.lit(True)
    )
    min_value = F.least(
        "passenger_count", finite("trip_distance"), finite("tip_amount")
    )
    verdict = (
        F.when(F.isnull(DROPOFF), "no_dropoff")
        .when(F.isnull(PICKUP), "no_pickup")
        .when(F.isnull("pu_listed") | F.isnull("do_listed"), "unknown_zone")
        .when(clock.epoch_ms(DROPOFF) < clock.epoch_ms(PICKUP), "ends_before_start")
        .when(min_value < 0, "negative_value")
        .otherwise(VALID)
    )
    return joined_df.select(*trips.columns, verdict.alias("verdict"))


def open_validated_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the validated trips table, partitioned into ``clean`` and ``quarantine`` by verdict."""
    partition = F.when(F.col("verdict") == VALID, "clean").otherwise("quarantine")
    return VersionedTable(
        spark, path, f"{TABLE_SCHEMAS['trips']}, verdict string", partition
    )


def validate(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Validate trips in one pass, overwrite ``path``, and return counts by day and verdict."""
    table = open_validated_table(trips.sparkSession, path)
    table.replace(with_validation_verdict(trips, zones), BatchId.unique())
    return (
        table.read()
        .groupBy(dropoff_date(), "verdict")
        .agg(F.count("*").alias("trip_rows"))
    )
