"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneload import plain_sql
from zoneload.config import FEEDS

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


TABLE_SCHEMAS = {
    **{
        f"{feed.name}_feed": {
            "row_id": pa.int64(),
            "source_file": pa.string(),
            "received_at": _UTC_TIMESTAMP,
        }
        | _string_fields(
            "txn_date", "state", "district", "pincode", *feed.count_columns.values()
        )
        for feed in FEEDS
    },
    "feed_files": {
        "upload_id": pa.int64(),
        **_string_fields("feed", "file_name"),
        "uploaded_at": _UTC_TIMESTAMP,
    }
    | {"content": pa.binary()},
    "postal_directory": {"line_no": pa.int64()}
    | _string_fields("pincode", "district", "statename", "latitude", "longitude"),
    "directory_files": {
        "issue_id": pa.int64(),
        **_string_fields("file_name"),
        "issued_at": _UTC_TIMESTAMP,
        "content": pa.binary(),
    },
    "boundary_features": {"feature_no": pa.int64(), "geojson": pa.string()},
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_rows(data_dir: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, pa.schema(TABLE_SCHEMAS[table])),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_rows(data_dir, table, rows.get(table, ()))
    return str(data_dir)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def evaluate_column_function(
    spark: SparkSession, function, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), f"place int, cell {data_type}").repartition(
        2
    )
    return [
        result for _, result in sorted(df.select("place", function(df.cell)).collect())
    ]


def make_geojson_feature(
    name: str | None, *polygons: Sequence[Sequence[tuple[float, float]]]
) -> str:
    """Serialize polygons as a GeoJSON feature. Each polygon is a list of rings, which are closed automatically."""
    closed_polygons = [[[*ring, ring[0]] for ring in polygon] for polygon in polygons]
    geometry_type, coordinates = (
        ("Polygon", closed_polygons[0])
        if len(closed_polygons) == 1
        else ("MultiPolygon", closed_polygons)
    )
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {"type": "Feature", "properties": {"name": name}, "geometry": geometry}
    )


def make_bbox_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north)]


def distance_km(a: Sequence[float], b: Sequence[float]) -> float:
    """The great-circle distance between two (latitude, longitude) positions."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(plain_sql.build_query(query_name)).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*table.to_pydict().values()))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = sorted(collect_rows(actual), key=sort_key), sorted(
        collect_rows(expected), key=sort_key
    )
    mismatches = [
        row_pair
        for row_pair in zip(actual, expected)
        if not all(
            values_match(*value_pair) for value_pair in zip(*row_pair, strict=True)
        )
    ]
    assert (len(actual), mismatches[:2]) == (len(expected), [])


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    actual = result_df.toArrow()
    expected = run_reference_sql(data_dir, query_name)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def list_part_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def read_csv_rows(directory: Path | str) -> list[dict[str, str]]:
    """Read the records from a directory of CSV part files, in file name order."""
    rows = []
    for part_file in list_part_files(directory):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
