"""Registry of the jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from greentally.plans.agencies import analysis as agency_analysis
from greentally.plans.agencies import yearly
from greentally.plans.air import audit as air_audit
from greentally.plans.air import comparison, latest
from greentally.plans.buildings import (
    campuses,
    energy_use,
    export,
    grades,
    maps,
    score_model,
)
from greentally.plans.chargers import coverage, network, placement
from greentally.plans.citywide import (
    areas,
    dashboard,
    profile,
    raw_tables,
    refresh,
    releases,
)
from greentally.plans.emissions import analysis as emissions_analysis
from greentally.plans.emissions import results
from greentally.plans.portal import audit as portal_audit
from greentally.plans.portal import pull, query, records
from greentally.plans.solar import capacity, feed, outlook
from greentally.plans.vehicles import electric_model, fuel, register, sketches
from greentally.plans.waste import (
    diversion,
    forecast,
    organics,
    restatements,
    screening,
)
from greentally.streaming import totals, upserts
from greentally.views import (
    agencies,
    air,
    buildings,
    chargers,
    emissions,
    portal,
    solar,
    vehicles,
    waste,
)

Job = Callable[..., DataFrame]


def _get_module_functions(*modules: ModuleType) -> tuple[Job, ...]:
    return tuple(
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    )


JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "citywide": (
        refresh.refresh_all_indicators,
        dashboard.dashboard_files,
        releases.indicator_release_backfill,
        profile.raw_table_profile,
        raw_tables.raw_table_checks,
        raw_tables.last_complete_periods,
        areas.district_scorecard,
        areas.zip_electrification,
    ),
    "portal": (
        pull.pull_all_tables,
        pull.pull_table,
        pull.pull_air_tables,
        query.query_table,
        records.portal_typed_records,
        records.portal_raw_records,
        records.air_json_tables,
        portal_audit.portal_schema_drift,
        portal_audit.extract_size_warnings,
        portal_audit.portal_refetch_list,
    ),
    "waste": (
        diversion.waste_diversion_rate,
        organics.organics_participation,
        diversion.home_borough_diversion_rate,
        diversion.waste_stream_shares,
        diversion.district_diversion_rolling,
        diversion.district_diversion_change,
        restatements.diversion_restatements,
        screening.tonnage_quarantine,
        screening.tonnage_reporting_gaps,
        screening.tonnage_outliers,
        forecast.refuse_forecast,
    ),
    "buildings": (
        grades.building_score_points,
        grades.building_grade_shares,
        grades.building_grade_trend,
        grades.building_grade_transitions,
        grades.building_score_conflicts,
        grades.building_filing_turnover,
        energy_use.building_retrofit_targets,
        energy_use.approx_building_eui_quantiles,
        maps.buildings_within_box,
        maps.building_geojson_tiles,
        maps.building_map_sample,
        export.building_csv_export,
        campuses.building_campus_roots,
        campuses.campus_energy_use,
        score_model.building_score_estimates,
    ),
    "emissions": (
        results.emissions_publish,
        results.emissions_by_sector,
        results.building_emissions_by_fuel,
        results.building_emissions_change,
        results.transport_emissions_change,
        emissions_analysis.emissions_tidy_table,
        emissions_analysis.emissions_drilldown,
        emissions_analysis.emissions_trend_projection,
        emissions_analysis.emissions_total_gaps,
    ),
    "agencies": (
        yearly.lane_miles,
        yearly.parking_spaces,
        yearly.fleet_size,
        yearly.yearly_indicator,
        agency_analysis.indicator_yearly_change,
        agency_analysis.indicator_ytd_reconciliation,
    ),
    "vehicles": (
        fuel.vehicle_fuel_shares,
        fuel.vehicle_fuel_conflicts,
        fuel.vehicle_code_undercount,
        fuel.ev_stock_by_year,
        fuel.newest_ev_registrations,
        register.vehicle_register_merge,
        sketches.approx_vehicle_counts,
        electric_model.vehicle_electric_estimates,
    ),
    "solar": (
        capacity.solar_goal_progress,
        capacity.solar_by_year,
        capacity.solar_goal_run_rate,
        capacity.solar_cumulative_by_county,
        outlook.solar_goal_outlook,
        feed.portal_solar_landing,
        feed.portal_solar_refresh,
        feed.solar_projects_upsert,
        feed.solar_revision_history,
    ),
    "air": (
        latest.air_quality_latest,
        latest.air_csv_republish,
        latest.air_latest_all_measures,
        comparison.air_pollutants_wide,
        comparison.air_change_by_district,
        air_audit.air_failure_samples,
        air_audit.air_measure_coverage,
    ),
    "chargers": (
        network.charger_points,
        network.charger_network_summary,
        network.charger_site_clusters,
        placement.charger_district_placement,
        coverage.building_nearest_charger,
        coverage.charger_siting_centers,
    ),
    "streams": (
        upserts.stream_portal_landing,
        upserts.stream_building_best_score,
        upserts.stream_indicator_ytd,
        totals.stream_diversion_rate,
        totals.stream_air_latest,
        totals.stream_vehicle_fuel_counts,
        totals.stream_solar_by_month,
    ),
    "views": _get_module_functions(
        agencies, air, buildings, chargers, emissions, portal, solar, vehicles, waste
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
