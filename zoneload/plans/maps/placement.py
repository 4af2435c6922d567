"""Site selection for new service centres using greedy maximum coverage.

The result is equivalent to repeatedly selecting the best site and removing the demand it covers. A naive
implementation needs one full pass per site. However, marginal gains never increase, and a selection affects only
candidates within twice the radius. A candidate that outranks all others within that distance will therefore be
selected with its current gain, regardless of earlier selections elsewhere, so one pass can select many sites.
For the same reason, only the first pass scores all candidates. Later passes rescore those near the new sites.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from zoneload.config import HIGH
from zoneload.operators.grid import Grid
from zoneload.operators.proximity import (
    POSITION_COLUMNS,
    CARTESIAN_AXES,
    with_cartesian_coordinates,
    is_within_radius,
    sum_within_radius,
)
from zoneload.operators.ranking import first_per_group
from zoneload.operators.reuse import materialize
from zoneload.plans.maps.markers import read_map_points

# Candidates beyond this limit are deferred to a later pass, not dropped.
_MAX_CANDIDATES_PER_PASS = 500
# Tolerance added to the search radius, so rounding errors do not exclude points at its edge.
_MARGIN_KM = 1e-6


def choose_sites(
    points: DataFrame, max_sites: int = 15, radius_km: float = 20.0
) -> DataFrame:
    """Greedily select up to ``max_sites`` map points, each covering the most remaining load in the High tier or above.

    Gains are compared to four decimal places, and ties are broken by lowest pincode.
    """
    points = materialize(
        points.select("pincode", *POSITION_COLUMNS, "EMA_i", "z_score")
    )
    demand = points.filter(col("z_score") >= HIGH.lowest_z)
    candidates = points.groupBy(*POSITION_COLUMNS).agg(
        F.min("pincode").alias("pincode")
    )
    # Covering a negative load increases nearby gains, in which case sites must be selected one at a time.
    gains_non_increasing = demand.filter(col("EMA_i") < 0).isEmpty()

    selected_sites: list[Row] = []
    candidate_gains = materialize(
        _compute_candidate_gains(candidates, demand, radius_km)
    )
    while new_sites := _select_non_overlapping_sites(candidate_gains, radius_km)[
        : max_sites if gains_non_increasing else 1
    ]:
        selected_sites += new_sites
        is_eligible = lit(True)
        if gains_non_increasing:
            selected_sites.sort(key=lambda site: (-site.rounded_gain, site.pincode))
            if len(selected_sites) >= max_sites:
                is_eligible = _ranks_before(selected_sites[max_sites - 1])
            candidates = candidate_gains.filter(is_eligible).select(
                *POSITION_COLUMNS, "pincode"
            )
        elif len(selected_sites) == max_sites:
            break
        is_affected, is_nearby_demand = (
            _is_near(new_sites, factor * (radius_km + _MARGIN_KM)) for factor in (2, 3)
        )
        uncovered_demand = demand.filter(
            is_nearby_demand & ~_is_near(selected_sites, radius_km)
        )
        updated_gains = _compute_candidate_gains(
            candidates.filter(is_affected), uncovered_demand, radius_km
        )
        candidate_gains = materialize(
            candidate_gains.filter(~is_affected)
            .unionByName(updated_gains)
            .filter(is_eligible)
        )
    return _sites_to_dataframe(points.sparkSession, selected_sites[:max_sites])


def _compute_candidate_gains(
    candidates: DataFrame, demand: DataFrame, radius_km: float
) -> DataFrame:
    """Compute each candidate's marginal gain, keeping only candidates whose gain is positive."""
    coverage = sum_within_radius(
        candidates, demand, radius_km, covered_pincodes=lit(1), gain=col("EMA_i")
    )
    return candidates.join(
        coverage.filter(col("gain") > 0), POSITION_COLUMNS
    ).withColumn("rounded_gain", F.round("gain", 4))


def _is_near(sites: Sequence[Row], distance_km: float) -> Column:
    return is_within_radius(
        [(site.latitude, site.longitude) for site in sites], distance_km
    )


def _ranks_before(site: Row) -> Column:
    gain = col("rounded_gain")
    return (gain > site.rounded_gain) | (gain == site.rounded_gain) & (
        col("pincode") < site.pincode
    )


def _select_non_overlapping_sites(
    candidate_gains: DataFrame, radius_km: float
) -> list[Row]:
    """Return, in rank order, the top candidates whose coverage does not overlap that of any higher-ranked candidate.

    Only the best candidate per grid cell is considered, so a single hot spot cannot fill the list. The minimum
    separation between sites is increased by the cell diagonal to compensate.
    """
    grid = Grid(CARTESIAN_AXES, radius_km / 4)
    min_separation_km = 2 * radius_km + grid.side * math.sqrt(3)
    sort_order = [desc("rounded_gain"), "pincode"]
    best_per_cell = first_per_group(
        with_cartesian_coordinates(candidate_gains).withColumn(
            "cell", grid.cell(CARTESIAN_AXES)
        ),
        ["cell"],
        sort_order,
    )
    top_candidates = best_per_cell.orderBy(*sort_order).take(_MAX_CANDIDATES_PER_PASS)
    positions = [
        [candidate[axis] for axis in CARTESIAN_AXES] for candidate in top_candidates
    ]
    return [
        candidate
        for rank, candidate in enumerate(top_candidates)
        if all(
            math.dist(positions[rank], higher_ranked) > min_separation_km
            for higher_ranked in positions[:rank]
        )
    ]


def _sites_to_dataframe(spark: SparkSession, sites: Sequence[Row]) -> DataFrame:
    site_structs = [
        struct(*map(lit, (site_no, site.pincode, site.covered_pincodes, site.gain)))
        for site_no, site in enumerate(sites, start=1)
    ]
    schema = "array<struct<site_no: int, pincode: string, covered_pincodes: bigint, gain: double>>"
    return spark.range(1, numPartitions=1).select(
        inline(array(*site_structs).cast(schema))
    )


def centre_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose up to 15 pincodes for new service centres, greedily maximising coverage of high-load demand."""
    return choose_sites(read_map_points(spark, data_dir))
