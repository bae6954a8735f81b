"""Registry of all jobs that run on a dataset directory, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.plans.codes.editions import (
    code_edition_changes,
    enrich_by_edition_in_force,
    validate_code_editions,
)
from blotter.plans.codes.lists import (
    code_change_impact,
    enrich_incidents,
    load_offense_codes,
    unknown_offense_codes,
)
from blotter.plans.codes.reclassification import reclassification_audit
from blotter.plans.estimates.sampling import district_audit_sample
from blotter.plans.estimates.sketches import (
    approx_frequent_block_offenses,
    approx_reporting_delay_quantiles,
    approx_window_distinct_blocks,
)
from blotter.plans.models.arrest_rates import adjusted_beat_arrest_rates
from blotter.plans.models.beat_clusters import cluster_beats_by_hour
from blotter.plans.models.classifiers import infer_index_offenses, predict_arrest
from blotter.plans.models.forecasts import (
    forecast_district_daily_counts,
    forecast_hot_blocks,
)
from blotter.plans.places.concentration import block_concentration, type_location_lift
from blotter.plans.places.density import incident_density_map
from blotter.plans.places.repeats import repeat_domestic_incidents
from blotter.plans.places.streets import (
    incident_series,
    narcotics_near_schools,
    near_repeat_counts,
)
from blotter.plans.quality.archive import (
    fill_missing_districts,
    incident_column_profile,
    incident_rule_violations,
)
from blotter.plans.quality.export import export_file_audit, reconcile_export_and_stream
from blotter.plans.quality.times import hour_rounding_profile
from blotter.plans.quality.topic import message_offset_gaps, message_schema_drift
from blotter.plans.records.archive import merge_daily_totals, upsert_export_into_archive
from blotter.plans.records.duplicates import link_duplicate_reports
from blotter.plans.records.loading import load_incident_lines, rejected_incident_lines
from blotter.plans.records.publishing import (
    export_incident_csv,
    publish_incident_messages,
)
from blotter.plans.records.recovery import (
    recover_broken_lines,
    repair_rejected_messages,
)
from blotter.plans.records.revisions import incident_version_history, time_to_arrest
from blotter.plans.reports.areas import area_rate_rollup, top_blocks_per_district
from blotter.plans.reports.hour_and_school import batch_hour_and_school_report
from blotter.plans.reports.hours import (
    hour_of_week_profile,
    peak_hours_by_beat,
    sql_hour_ranking,
)
from blotter.plans.reports.public_counts import release_public_counts
from blotter.plans.reports.schools import (
    school_incident_extract,
    school_rates_by_district,
)
from blotter.plans.reports.window_rates import (
    backfill_district_report,
    block_window_rates,
    district_window_rates,
    restated_district_report,
)
from blotter.plans.timeliness.delays import district_report_settling, lateness_tradeoff
from blotter.plans.timeliness.nowcast import nowcast_district_daily_counts
from blotter.plans.trends.blocks import block_trends
from blotter.plans.trends.districts import district_day_spikes, district_week_over_week
from blotter.plans.trends.offense_types import type_year_over_year
from blotter.streaming.activity import stream_block_bursts, stream_feed_silences
from blotter.streaming.code_refresh import stream_code_refresh
from blotter.streaming.decoding import (
    stream_decode_messages,
    stream_late_message_audit,
    stream_rejected_messages,
)
from blotter.streaming.deduplication import stream_deduplicated_counts
from blotter.streaming.district_report import (
    stream_closed_windows,
    stream_district_report,
    stream_publish_report,
)
from blotter.streaming.export_counts import stream_export_folder_counts
from blotter.streaming.panes import stream_report_panes
from blotter.streaming.revisions import (
    stream_corrected_daily_rates,
    stream_upsert_incidents,
)
from blotter.streaming.surges import stream_surge_alerts

# A job takes a SparkSession, a dataset directory and optional parameters, and returns a DataFrame.
Job = Callable[..., DataFrame]

JOB_REGISTRY: dict[str, Job] = {
    job.__name__: job
    for job in (
        area_rate_rollup,
        top_blocks_per_district,
        batch_hour_and_school_report,
        sql_hour_ranking,
        hour_of_week_profile,
        peak_hours_by_beat,
        school_incident_extract,
        school_rates_by_district,
        district_window_rates,
        block_window_rates,
        backfill_district_report,
        restated_district_report,
        release_public_counts,
        upsert_export_into_archive,
        merge_daily_totals,
        link_duplicate_reports,
        load_incident_lines,
        rejected_incident_lines,
        export_incident_csv,
        publish_incident_messages,
        recover_broken_lines,
        repair_rejected_messages,
        incident_version_history,
        time_to_arrest,
        validate_code_editions,
        code_edition_changes,
        enrich_by_edition_in_force,
        load_offense_codes,
        enrich_incidents,
        code_change_impact,
        unknown_offense_codes,
        reclassification_audit,
        incident_rule_violations,
        incident_column_profile,
        fill_missing_districts,
        export_file_audit,
        reconcile_export_and_stream,
        hour_rounding_profile,
        message_schema_drift,
        message_offset_gaps,
        lateness_tradeoff,
        district_report_settling,
        nowcast_district_daily_counts,
        block_trends,
        district_week_over_week,
        district_day_spikes,
        type_year_over_year,
        block_concentration,
        type_location_lift,
        repeat_domestic_incidents,
        near_repeat_counts,
        narcotics_near_schools,
        incident_series,
        incident_density_map,
        district_audit_sample,
        approx_window_distinct_blocks,
        approx_reporting_delay_quantiles,
        approx_frequent_block_offenses,
        adjusted_beat_arrest_rates,
        cluster_beats_by_hour,
        predict_arrest,
        infer_index_offenses,
        forecast_district_daily_counts,
        forecast_hot_blocks,
        stream_block_bursts,
        stream_feed_silences,
        stream_code_refresh,
        stream_decode_messages,
        stream_rejected_messages,
        stream_late_message_audit,
        stream_deduplicated_counts,
        stream_district_report,
        stream_publish_report,
        stream_closed_windows,
        stream_export_folder_counts,
        stream_report_panes,
        stream_upsert_incidents,
        stream_corrected_daily_rates,
        stream_surge_alerts,
    )
}
