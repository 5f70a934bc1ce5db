"""List sampled stations with decimal-degree coordinates and cluster nearby stations into sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.functions.geo import to_cartesian, chord_length, latitude, longitude
from limnoqc.operators.components import connected_components
from limnoqc.operators.joins import null_safe_join
from limnoqc.operators.proximity import find_edges_within_distance
from limnoqc.period import ASSESSMENT_CYCLE, Period
from limnoqc.sources.tables import read_table, read_tables
from limnoqc.workspace import materialize

SITE_RADIUS_METRES = 100.0


def get_sampled_stations(
    locations: DataFrame, field_results: DataFrame, period: Period
) -> DataFrame:
    """Return the `locations` with a field result in the period, with decimal-degree coordinates."""
    return get_referenced_stations(
        locations, field_results.filter(period.holds("sample_num"))
    )


def get_referenced_stations(locations: DataFrame, df: DataFrame) -> DataFrame:
    """Return the `locations` whose `loc_id` appears in `df`, with decimal-degree coordinates."""
    return null_safe_join(
        locations, df.select("loc_id").distinct(), ["loc_id"], "left_semi"
    ).select(
        "loc_id",
        "loc_desc",
        latitude().alias("latitude_dd"),
        longitude().alias("longitude_dd"),
    )


def group_into_sites(
    locations: DataFrame, radius_metres: float = SITE_RADIUS_METRES
) -> DataFrame:
    """Assign each station with valid coordinates a site ID (the minimum `loc_id`) and site size.

    Stations at most `radius_metres` apart are neighbours, and a site is a connected component of
    the neighbour graph. A station listed at several positions is matched on all of them.
    """
    lat, lon = latitude(), longitude()
    is_valid = F.isnotnull("loc_id") & lat.between(-90, 90) & lon.between(-180, 180)
    points = locations.filter(is_valid).select(
        F.col("loc_id").alias("id"), *to_cartesian(lat, lon)
    )
    components = connected_components(
        find_edges_within_distance(points, chord_length(radius_metres))
    )
    stations = points.select(F.col("id").alias("node")).distinct()
    stations = materialize(
        null_safe_join(stations, components, ["node"], "left").select(
            F.col("node").alias("loc_id"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    sites = stations.groupBy("component").agg(
        F.min("loc_id").alias("site_id"), F.count("*").alias("site_size")
    )
    return null_safe_join(stations, sites, ["component"], "inner").drop("component")


def locations_sampled(
    spark: SparkSession, data_dir: str, period: Period = ASSESSMENT_CYCLE
) -> DataFrame:
    """Return the stations sampled in the period, with coordinates in decimal degrees."""
    tables = read_tables(spark, data_dir, ["locations", "field_results"])
    return get_sampled_stations(tables["locations"], tables["field_results"], period)


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster renumbered or slightly moved stations into sites that share a QC history."""
    return group_into_sites(read_table(spark, data_dir, "locations"))
