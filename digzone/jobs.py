"""Registry of the jobs available to the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from digzone.models import (
    business_line,
    call_forecast,
    defect_risk,
    material,
    segments,
    survival,
)
from digzone.plans import (
    audits,
    call_locations,
    calls,
    condition,
    coordination,
    history,
    inventory,
    measures,
    network,
    pairs,
    proximity,
    renewal,
    repair,
    reports,
    schedules,
    spellings,
    staging,
    web_map,
)
from digzone.plans.refresh import full, incremental, partial, resumable
from digzone.streaming import calls as call_streams
from digzone.streaming import inspections as inspection_streams
from digzone.streaming import project_lists as list_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        full.refresh_project_buffers,
        full.refresh_change_log,
        full.unpooled_buffer_summary,
        resumable.resumable_refresh,
        resumable.refresh_resume_after_stop,
        incremental.incremental_inspection_refresh,
        partial.sync_project_information,
        partial.sani_inspection_summary,
        partial.storm_inspection_summary,
        partial.sani_line_count,
        partial.sani_structure_count,
        partial.storm_line_count,
        partial.storm_structure_count,
        partial.capital_project_count,
        partial.work_request_counts,
        partial.priority_line_counts,
        partial.sani_primary_attributes,
        partial.storm_primary_attributes,
        partial.pump_station_force_main_flags,
        partial.detail_report_urls,
        staging.stage_spatial_layers,
        staging.stage_capital_boundaries,
        repair.repair_pipe_connectivity,
        call_locations.repair_request_locations,
        spellings.standardize_hand_typed_codes,
        web_map.publish_web_map_layers,
        pairs.buffer_structure_pairs,
        pairs.buffer_line_pairs,
        pairs.buffer_boundary_pairs,
        pairs.sani_storm_crossings,
        pairs.approx_buffer_pipe_counts,
        inventory.pipe_length_by_attributes,
        inventory.primary_attributes_by_pipe,
        inventory.network_length_rollup,
        inventory.project_distinct_assets,
        reports.line_detail_report,
        reports.structure_detail_report,
        condition.project_inspection_coverage,
        condition.pipe_condition_changes,
        condition.pipe_condition_by_stretch,
        condition.request_condition_as_of,
        history.lookback_backfill,
        schedules.project_schedule_history,
        calls.request_counts_by_business_line,
        calls.repeat_call_episodes,
        calls.capital_project_call_effect,
        calls.request_hotspot_grid,
        calls.request_density_clusters,
        calls.approx_distinct_call_addresses,
        calls.approx_closing_time_quantiles,
        coordination.priority_lines_outside_projects,
        coordination.project_need_ranking,
        coordination.project_schedule_conflicts,
        coordination.overlapping_buffer_groups,
        renewal.propose_renewal_projects,
        measures.capital_overlap_area,
        measures.pipe_length_inside_buffers,
        measures.project_footprint_area,
        measures.buffer_runoff_by_inlet,
        measures.build_buffers_from_boundaries,
        proximity.pipes_near_buffers,
        proximity.nearest_pipe_per_request,
        proximity.nearest_pump_stations,
        proximity.match_conduits_to_pipes,
        audits.srid_mismatch_losses,
        audits.project_key_audit,
        audits.polygon_validity_report,
        audits.pipe_end_topology_check,
        audits.duplicate_assets,
        audits.misplaced_inspections,
        network.pipe_network_components,
        network.downstream_distance_to_plant,
        network.project_upstream_pipes,
        network.pump_station_catchments,
        network.pipe_flow_order,
        network.pipe_closure_impact,
        network.pipe_constrictions,
        call_streams.stream_request_ingest,
        call_streams.stream_work_request_counts,
        call_streams.stream_call_surges,
        call_streams.stream_call_followup_inspections,
        inspection_streams.stream_pipe_latest_condition,
        list_streams.stream_project_list_upsert,
        business_line.classify_request_business_line,
        defect_risk.predict_severe_pipe_defects,
        material.impute_pipe_material,
        call_forecast.forecast_project_calls,
        segments.segment_projects,
        survival.pipe_survival_by_material,
    )
}
