"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

from zoneload.plans.directory import issues, master, provenance
from zoneload.plans.feeds import corrections, quality, records, volumes
from zoneload.plans.history import activity, snapshots
from zoneload.plans.incremental import (
    deliveries,
    master_updates,
    monthly_totals,
    reuploads,
    tier_periods,
)
from zoneload.plans.maps import boundary, heat, markers, neighbours, placement, repairs
from zoneload.plans.models import anomalies, escalation, forecast, scaler, segments
from zoneload.plans.reports import priority, rankings, summaries
from zoneload.plans.runs import republishing, stages
from zoneload.plans.scoring import outliers, scores, sensitivity
from zoneload.plans.uploads import audit, cleaning, layouts, recovery
from zoneload.streaming import alerts, districts, intake, loads

JOBS = {
    job.__name__: job
    for job in (
        quality.delivery_quality,
        quality.name_variants,
        quality.district_alias_candidates,
        quality.state_conflicts,
        records.clean_feed_rows,
        records.record_scores,
        records.rejected_records,
        corrections.apply_name_fixes,
        corrections.recover_rejected_pincodes,
        volumes.age_mix,
        volumes.approx_active_pincodes,
        volumes.approx_score_quantiles,
        volumes.approx_busiest_pincodes,
        audit.feed_file_audit,
        audit.header_drift,
        audit.copied_uploads,
        cleaning.clean_feed_files,
        cleaning.score_feed_files,
        layouts.infer_feed_layouts,
        layouts.load_inferred_uploads,
        recovery.salvage_feed_files,
        recovery.detect_pincode_columns,
        recovery.ingest_unmapped_files,
        issues.read_directory_files,
        master.build_geo_master,
        provenance.directory_row_audit,
        provenance.location_consensus,
        outliers.robust_scores,
        outliers.clipped_scores,
        scores.score_pincodes,
        scores.monthly_load,
        sensitivity.duplicate_impact,
        sensitivity.load_drivers,
        sensitivity.weight_scenarios,
        sensitivity.tier_confidence,
        priority.priority_report,
        rankings.criticality_ranking,
        rankings.state_priority_lists,
        rankings.priority_list_changes,
        summaries.severity_distribution,
        summaries.top_states,
        summaries.top_districts,
        summaries.run_metrics,
        summaries.area_rollup,
        summaries.demand_concentration,
        activity.daily_spikes,
        activity.load_trend,
        activity.reporting_gaps,
        activity.late_data_restatement,
        snapshots.score_backfill,
        snapshots.tier_transitions,
        boundary.boundary_edges,
        boundary.offices_within_boundary,
        boundary.zone_rollup,
        boundary.border_distance,
        heat.heat_grid,
        heat.heat_surface,
        heat.heat_raster_tiles,
        markers.map_markers,
        markers.pincode_coverage,
        markers.map_tiles,
        markers.locate_unmatched_pincodes,
        neighbours.nearest_relief,
        neighbours.neighbourhood_stress,
        neighbours.hotspot_clusters,
        placement.centre_placement,
        repairs.repaired_positions,
        anomalies.multivariate_anomalies,
        escalation.escalation_risk,
        forecast.load_forecast,
        scaler.frozen_scaler,
        segments.demand_segments,
        deliveries.append_deliveries,
        master_updates.geo_master_upsert,
        monthly_totals.monthly_totals_merge,
        reuploads.reupload_upsert,
        tier_periods.tier_history,
        stages.full_run,
        republishing.republish_from_exports,
        alerts.stream_surge_alerts,
        districts.stream_district_windows,
        intake.stream_clean_feeds,
        intake.stream_dedup_records,
        loads.stream_monthly_load,
        loads.stream_priority_list,
    )
}
