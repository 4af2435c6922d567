"""Tests for the files that batch jobs write to their output directory."""

from __future__ import annotations

import struct
import zlib
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_reference_sql, read_csv_rows, make_df
from zoneload.config import Period
from zoneload.plans.feeds.records import clean_feed_rows, rejected_records
from zoneload.plans.history.snapshots import score_backfill
from zoneload.plans.maps.heat import heat_raster_tiles, render_raster_tiles
from zoneload.plans.maps.markers import map_tiles
from zoneload.plans.reports.rankings import state_priority_lists
from zoneload.plans.reports.summaries import top_districts
from zoneload.sources.tables import read_feed_rows


def test_cleaned_rows_preserve_counts_and_are_partitioned_by_feed(
    spark, awkward_dir, out_dir
):
    clean_feed_rows(spark, awkward_dir, out_dir)
    stored = spark.read.parquet(f"{out_dir}/cleaned_rows/feed=biometric").select(
        "row_id", "child", "adult"
    )
    assert_same_rows(
        stored,
        read_feed_rows(spark, awkward_dir)
        .filter("feed = 'biometric'")
        .select(stored.columns),
    )


def test_quarantine_preserves_all_raw_values(spark, awkward_dir, out_dir):
    rejected = rejected_records(spark, awkward_dir, out_dir)
    feed_rows = read_feed_rows(spark, awkward_dir)
    stored = spark.read.parquet(f"{out_dir}/quarantine")
    assert_same_rows(
        stored.select(feed_rows.columns),
        feed_rows.join(rejected, ["feed", "row_id"], "left_semi"),
    )


def test_chart_table_is_single_file_sorted_by_rank(
    spark, sample_dir, out_dir, many_tasks
):
    top_districts(spark, sample_dir, out_dir)
    assert len(list(Path(out_dir, "top_districts").glob("part-*"))) == 1
    assert [
        int(row["position"]) for row in read_csv_rows(f"{out_dir}/top_districts")
    ] == list(range(1, 16))


def test_priority_lists_are_partitioned_by_state_for_any_state_name(
    spark, awkward_dir, out_dir, many_tasks
):
    state_counts = dict(
        state_priority_lists(spark, awkward_dir, out_dir)
        .groupBy("state")
        .count()
        .collect()
    )
    partition_dirs = Path(out_dir, "state_priority_lists").glob("list=*")
    priority_lists = [
        [(row["state"], int(row["state_position"])) for row in read_csv_rows(path)]
        for path in partition_dirs
    ]
    assert sorted(priority_lists) == sorted(
        [(state, n + 1) for n in range(count)] for state, count in state_counts.items()
    )


def test_backfill_overwrites_only_requested_month(
    spark, small_dir, awkward_dir, out_dir
):
    march = date(2025, 3, 1)
    score_backfill(spark, small_dir, out_dir)
    score_backfill(spark, awkward_dir, out_dir, Period(march, date(2025, 3, 31)))
    expected = [
        row
        for row in run_reference_sql(small_dir, "score_backfill").to_pylist()
        if row["as_of"] != march
    ]
    expected += [
        row
        for row in run_reference_sql(awkward_dir, "score_backfill").to_pylist()
        if row["as_of"] == march
    ]
    stored = spark.read.parquet(f"{out_dir}/score_snapshots").select(*expected[0])
    assert_same_rows(stored, [row.values() for row in expected])


def test_backfill_clears_snapshot_when_month_has_no_records(
    spark, small_dir, empty_dir, out_dir
):
    march = Period(date(2025, 3, 1), date(2025, 3, 31))
    assert not score_backfill(spark, small_dir, out_dir, march).isEmpty()
    assert score_backfill(spark, empty_dir, out_dir, march).isEmpty()


def test_tiles_are_partitioned_by_zoom(spark, awkward_dir, out_dir):
    tiles = map_tiles(spark, awkward_dir, out_dir)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/map_tiles/zoom=7"),
        tiles.filter("zoom = 7").drop("zoom"),
    )


def decode_png(png: bytes) -> np.ndarray:
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, png[8:]
    while remaining:
        end = 8 + int.from_bytes(remaining[:4])
        assert zlib.crc32(remaining[4:end]) == int.from_bytes(remaining[end : end + 4])
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    assert struct.unpack(">IIBBBBB", chunks[b"IHDR"]) == (256, 256, 8, 6, 0, 0, 0)
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        256, -1
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(256, 256, 4)


def test_raster_tiles_stitch_into_seamless_world_image(spark):
    """Zoom 1 has four tiles. A high-scoring point on their shared corner contributes heat to all of them."""
    rows = [(0.0, 0.0, 2.0)] * 3 + [
        (0.0, 14.1, -1.0),
        (0.0, -90.0, -0.5),
        (89.0, 0.0, 50.0),
    ]
    tiles = render_raster_tiles(
        make_df(spark, rows, "latitude double, longitude double, z_score double"),
        range(1, 2),
    ).collect()
    images = {(tile.tile_y, tile.tile_x): decode_png(tile.png) for tile in tiles}
    mosaic = np.vstack([np.hstack([images[y, x] for x in (0, 1)]) for y in (0, 1)])

    def build_kernel(centre_x: int) -> np.ndarray:
        y_weights, x_weights = (
            np.cos(np.clip((np.arange(512) - centre) / 35, -1, 1) * np.pi / 2) ** 2
            for centre in (256, centre_x)
        )
        return np.outer(y_weights, x_weights)

    heat = (6 * build_kernel(256) - build_kernel(276) - 0.5 * build_kernel(128)) / 5
    opacity = np.maximum(
        heat.clip(0, 1),
        0.2
        * (3 * build_kernel(256) + build_kernel(276) + build_kernel(128)).clip(0, 1),
    )
    assert np.abs(mosaic[..., 3] - 255 * opacity).max() <= 0.51
    assert (mosaic[256, 256].tolist(), mosaic[256, 128].tolist()) == (
        [255, 0, 0, 255],
        [0, 0, 255, 51],
    )
    assert sum(tile.points for tile in tiles) == 5


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_every_non_empty_tile_is_rendered(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    non_empty_tiles = heat_raster_tiles(spark, data_dir, out_dir).filter(
        col("points") > 0
    )
    columns = ["zoom", "tile_x", "tile_y", "points"]
    expected = [
        row.values()
        for row in run_reference_sql(data_dir, "map_tiles").select(columns).to_pylist()
    ]
    assert_same_rows(non_empty_tiles.select(columns), expected)
    assert all(
        decode_png(tile.png)[..., 3].max() >= 51 for tile in non_empty_tiles.collect()
    )
