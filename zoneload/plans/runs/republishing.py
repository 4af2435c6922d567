"""Publishing the map and the reports again after a directory update, from exports alone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from zoneload.operators.polygons import PolygonIndex
from zoneload.operators.proximity import POSITION_COLUMNS
from zoneload.operators.reuse import materialize
from zoneload.plans.directory.master import (
    MASTER_COLUMNS,
    build_geo_master,
    load_master,
)
from zoneload.plans.incremental.master_updates import geo_master_upsert
from zoneload.plans.maps.markers import map_points, publish_map_layers, read_boundary
from zoneload.plans.reports.priority import (
    with_criticality,
    join_master,
    priority_list,
    require_matches,
    with_membership_flag,
)
from zoneload.plans.reports.summaries import publish_reports
from zoneload.plans.scoring.scores import score_pincodes
from zoneload.session import resolve_output_folder, run_concurrently
from zoneload.sources.csv_tables import write_csv
from zoneload.sources.exports import read_scores


def republish(
    scores: DataFrame,
    old_master: DataFrame,
    new_master: DataFrame,
    boundary: PolygonIndex,
    out_dir: str,
) -> DataFrame:
    """Publish under the new master, and list the scored pincodes that it adds, moves, renames or displaces."""
    matched = require_matches(scores, new_master)
    before = materialize(join_master(scores, old_master))
    listed, markers = run_concurrently(
        scores.sparkSession,
        partial(publish_reports, matched, out_dir),
        partial(publish_map_layers, scores, new_master, boundary, out_dir),
    )
    flags = {
        "was_on_map": map_points(scores, old_master, boundary),
        "on_map": markers,
        "was_in_priority_list": priority_list(with_criticality(before)),
        "in_priority_list": listed,
    }
    old_places = before.select(
        "pincode", struct("district", "state", *POSITION_COLUMNS).alias("old")
    )
    compared = matched.join(old_places, "pincode", "left")
    for name, members in flags.items():
        compared = with_membership_flag(compared, members, name)

    def differs(*columns: str) -> Column:
        return struct(*columns) != struct(*(f"old.{name}" for name in columns))

    change = (
        when(col("old").isNull(), "added")
        .when(differs(*POSITION_COLUMNS), "moved")
        .when(differs("district", "state"), "renamed")
        .when(col("in_priority_list") != col("was_in_priority_list"), "displaced")
    )
    changed = compared.withColumn("change", change).dropna(subset="change")
    return changed.select("pincode", "change", "district", "state", "z_score", *flags)


def republish_from_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scores_json: str | None = None,
    old_master_csv: str | None = None,
    master_csv: str | None = None,
    geojson: str | None = None,
) -> DataFrame:
    """Republish the map and reports under an updated geo master without rescoring, and list what that changed.

    An export that is not named is first made from the data folder.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    exports = f"{out_dir}/exports"

    def stored_scores() -> DataFrame:
        if scores_json is None:
            score_pincodes(spark, data_dir, exports)
        return materialize(read_scores(spark, scores_json or f"{exports}/scores"))

    def old_master() -> DataFrame:
        if old_master_csv is None:
            build_geo_master(spark, data_dir, exports)
        return materialize(
            load_master(spark, old_master_csv or f"{exports}/geo_master")
        )

    def new_master() -> DataFrame:
        if master_csv is None:
            updated = geo_master_upsert(spark, data_dir, exports).select(
                *MASTER_COLUMNS
            )
            write_csv(updated, f"{exports}/updated_geo_master")
        return materialize(
            load_master(spark, master_csv or f"{exports}/updated_geo_master")
        )

    boundary = partial(read_boundary, spark, data_dir, geojson)
    return republish(
        *run_concurrently(spark, stored_scores, old_master, new_master, boundary),
        out_dir,
    )
