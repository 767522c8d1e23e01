"""Geospatial analyses: region imputation, nearby competing offers, and hiring zone clustering."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, struct

from offerhouse.functions.geo import is_valid_point
from offerhouse.models.staging import OFFER_ID, get_current_offers, join_location
from offerhouse.operators.components import connected_components
from offerhouse.operators.proximity import find_nearest_site, find_recent_neighbours
from offerhouse.operators.reuse import checkpoint, materialize
from offerhouse.operators.sequences import with_sequence_columns


def _offers_with_coordinates(source: DataFrame, *fields: str) -> DataFrame:
    offers = get_current_offers(source, "latitude", "longitude", *fields)
    return offers.filter(is_valid_point("latitude", "longitude"))


def region_from_coordinates(
    source: DataFrame, postal: DataFrame, radius_km: float = 30.0
) -> DataFrame:
    """Match offers without a known postal code to the nearest postal code centre.

    The lookup has no coordinates, so centres are estimated from offers with a known code.
    """
    offers = materialize(
        join_location(_offers_with_coordinates(source, "workplace_postal_code"), postal)
    )
    centres = postal_code_centres(offers.filter("region_name IS NOT NULL"))
    return find_nearest_site(
        offers.filter("region_name IS NULL"), OFFER_ID, centres, radius_km
    )


def postal_code_centres(located_offers: DataFrame) -> DataFrame:
    """Return each postal code's lower median latitude and longitude, which are robust to outliers."""
    histogram = materialize(
        located_offers.selectExpr(
            "workplace_postal_code AS postal_code",
            "region_name",
            "stack(2, 'latitude', latitude, 'longitude', longitude) AS (axis, degrees)",
        )
        .groupBy("postal_code", "region_name", "axis", "degrees")
        .count()
    )
    medians = (
        expr(f"min(degrees) FILTER (WHERE axis = '{axis}') AS {axis}")
        for axis in ("latitude", "longitude")
    )
    return (
        with_sequence_columns(
            histogram, ["postal_code", "axis"], ["degrees"], weight="count"
        )
        .filter("2 * position >= group_size")
        .groupBy("postal_code", "region_name")
        .agg(*medians)
    )


def nearby_competing_offers(
    source: DataFrame, radius_km: float = 10.0, window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count each offer's competitors: nearby offers for its occupation in the preceding window."""
    offers = _offers_with_coordinates(source, "rome_code", "created_at").dropna()
    neighbours = find_recent_neighbours(
        offers, OFFER_ID, "rome_code", "created_at", radius_km, window
    )
    return neighbours.withColumnRenamed("n_neighbours", "n_competitors")


def hiring_zones(
    source: DataFrame,
    cells_per_degree: int = 20,
    min_offers: int = 2,
    max_dense_cells: int = 10_000,
) -> DataFrame:
    """Cluster dense grid cells that share an edge or corner into hiring zones.

    A dense cell has at least ``min_offers`` offers and at least ``1 / max_dense_cells`` of the total,
    which caps the number of dense cells. A zone is identified by its smallest ``(cell_y, cell_x)``.
    """
    cells = checkpoint(
        _offers_with_coordinates(source)
        .selectExpr(
            f"floor(latitude * {cells_per_degree}) AS cell_y",
            f"floor(longitude * {cells_per_degree}) AS cell_x",
        )
        .groupBy("cell_y", "cell_x")
        .agg(count("*").alias("n_offers"))
    )
    n_offers = col("n_offers")
    total_offers = cells.agg(F.sum("n_offers")).scalar()
    dense_cells = cells.filter(
        (n_offers >= min_offers) & (n_offers * max_dense_cells >= total_offers)
    )

    # Merge horizontally adjacent cells into strips first, so connected components only links strips.
    row_window = Window.partitionBy("cell_y").orderBy("cell_x")
    strip_start = F.min("cell_x").over(Window.partitionBy("cell_y", "strip_no"))
    strip_id = struct(col("cell_y").alias("y"), strip_start.alias("x"))
    numbered_cells = dense_cells.withColumn(
        "strip_no", col("cell_x") - row_number().over(row_window)
    )
    strips = checkpoint(numbered_cells.withColumn("strip", strip_id))
    next_row_neighbours = strips.selectExpr(
        "cell_y + 1 AS cell_y",
        "explode(sequence(cell_x - 1, cell_x + 1)) AS cell_x",
        "strip AS b",
    )
    edges = strips.join(next_row_neighbours, ["cell_y", "cell_x"]).selectExpr(
        "strip AS a", "b"
    )
    zone_window = Window.partitionBy("component")
    return connected_components(strips, "strip", edges).select(
        "cell_y",
        "cell_x",
        "n_offers",
        col("component.y").alias("zone_y"),
        col("component.x").alias("zone_x"),
        count("*").over(zone_window).alias("zone_cells"),
        F.sum("n_offers").over(zone_window).alias("zone_offers"),
    )
