"""Read GeoJSON polygons into DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    format_string,
    from_json,
    get_json_object,
    greatest,
    lit,
    posexplode,
    raise_error,
    size,
    when,
)

_POLYGON_SCHEMA = "array<array<array<double>>>"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a FeatureCollection as one row per feature, with a zero-based ``feature_no`` and its ``geojson`` text."""
    collection = spark.read.schema("features array<string>").json(
        path, multiLine=True, mode="FAILFAST"
    )
    features = coalesce(
        "features", raise_error(lit(f"{path} is not a GeoJSON FeatureCollection"))
    )
    return collection.select(
        posexplode(features).alias("feature_no", "geojson")
    ).withColumn("feature_no", col("feature_no").cast("long"))


def feature_name(geojson: Column) -> Column:
    """Extract a feature's ``properties.name``."""
    return from_json(geojson, "properties struct<name: string>")["properties"]["name"]


def extract_feature_edges(features: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive vertices in each ring, numbered from 0 in document order.

    Ring 0 is a polygon's exterior and later rings are its holes. ``x`` is longitude and ``y`` is latitude. Any
    geometry other than Polygon or MultiPolygon raises an error.
    """
    n_edges = greatest(size("ring") - 1, lit(0))
    edges = arrays_zip(
        F.slice("ring", 1, n_edges).alias("start"),
        F.slice("ring", 2, n_edges).alias("end"),
    )
    start = col("step.start")
    end = col("step.end")
    return (
        features.select(
            "*",
            posexplode(_parse_polygons(col("geojson"))).alias("polygon_no", "rings"),
        )
        .select("*", posexplode("rings").alias("ring_no", "ring"))
        .select("*", posexplode(edges).alias("edge_no", "step"))
        .withColumns({"x1": start[0], "y1": start[1], "x2": end[0], "y2": end[1]})
        .drop("geojson", "rings", "ring", "step")
    )


def _parse_polygons(geojson: Column) -> Column:
    def parse_coordinates(schema: str) -> Column:
        feature = from_json(
            geojson, f"geometry struct<coordinates: {schema}>", {"mode": "FAILFAST"}
        )
        return feature["geometry"]["coordinates"]

    geometry_type = get_json_object(geojson, "$.geometry.type")
    return (
        when(
            geometry_type == "MultiPolygon",
            parse_coordinates(f"array<{_POLYGON_SCHEMA}>"),
        )
        .when(geometry_type == "Polygon", array(parse_coordinates(_POLYGON_SCHEMA)))
        .otherwise(
            raise_error(
                format_string(
                    "expected a Polygon or MultiPolygon but found %s", geometry_type
                )
            )
        )
    )
