"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cumulus import jobs
from cumulus.plans import analytics, api, audits, chain, corrections, dimensions, geography, gold, lineage, revisions, silver, training
from cumulus.streaming import streams
from tests.oracle import assert_same_rows, duck_rows

CASES = {
    "raw_typed_observations": (jobs.raw_typed_observations, silver.RAW_TYPED_OBSERVATIONS_SQL),
    "silver_load": (jobs.silver_load, silver.SILVER_LOAD_SQL),
    "silver_load_instant_key": (jobs.silver_load_instant_key, silver.SILVER_LOAD_INSTANT_KEY_SQL),
    "silver_incremental_load": (jobs.silver_incremental_load, silver.SILVER_INCREMENTAL_LOAD_SQL),
    "silver_incremental_watermark": (jobs.silver_incremental_watermark, silver.SILVER_INCREMENTAL_LOAD_SQL),
    "silver_load_quarantine": (jobs.silver_load_quarantine, silver.SILVER_LOAD_SQL),
    "silver_stream_load": (jobs.silver_stream_load, silver.SILVER_LOAD_SQL),
    "daily_temperature_stats": (jobs.daily_temperature_stats, gold.DAILY_TEMPERATURE_STATS_SQL),
    "gold_history_load": (jobs.gold_history_load, gold.GOLD_HISTORY_LOAD_SQL),
    "history_stream_append": (jobs.history_stream_append, gold.GOLD_HISTORY_LOAD_SQL),
    "gold_daily_load": (jobs.gold_daily_load, gold.GOLD_DAILY_LOAD_SQL),
    "daily_stats_stream": (jobs.daily_stats_stream, gold.DAILY_TEMPERATURE_STATS_SQL),
    "gold_latest_snapshot": (jobs.gold_latest_snapshot, gold.GOLD_LATEST_SNAPSHOT_SQL),
    "gold_daily_incremental_frozen": (jobs.gold_daily_incremental_frozen, gold.GOLD_DAILY_INCREMENTAL_FROZEN_SQL),
    "gold_daily_refresh": (jobs.gold_daily_refresh, gold.GOLD_DAILY_REFRESH_SQL),
    "daily_constraint_check": (jobs.daily_constraint_check, gold.DAILY_CONSTRAINT_CHECK_SQL),
    "raw_to_gold_run": (jobs.raw_to_gold_run, chain.RAW_TO_GOLD_RUN_SQL),
    "load_metrics": (jobs.load_metrics, chain.LOAD_METRICS_SQL),
    "latest_as_of": (jobs.latest_as_of, chain.LATEST_AS_OF_SQL),
    "freshness_alerts": (jobs.freshness_alerts, chain.FRESHNESS_ALERTS_SQL),
    "observation_copies": (jobs.observation_copies, audits.OBSERVATION_COPIES_SQL),
    "raw_ingestion_lag": (jobs.raw_ingestion_lag, audits.RAW_INGESTION_LAG_SQL),
    "late_arrivals": (jobs.late_arrivals, audits.LATE_ARRIVALS_SQL),
    "raw_constraint_check": (jobs.raw_constraint_check, audits.RAW_CONSTRAINT_CHECK_SQL),
    "field_type_changes": (jobs.field_type_changes, audits.FIELD_TYPE_CHANGES_SQL),
    "humidity_range_violations": (jobs.humidity_range_violations, audits.HUMIDITY_RANGE_VIOLATIONS_SQL),
    "instant_key_collisions": (jobs.instant_key_collisions, audits.INSTANT_KEY_COLLISIONS_SQL),
    "duplicate_payload_fetches": (jobs.duplicate_payload_fetches, audits.DUPLICATE_PAYLOAD_FETCHES_SQL),
    "late_corrections_ignored": (jobs.late_corrections_ignored, audits.LATE_CORRECTIONS_IGNORED_SQL),
    "silver_rebuild_vs_incremental_diff": (jobs.silver_rebuild_vs_incremental_diff, audits.SILVER_REBUILD_VS_INCREMENTAL_DIFF_SQL),
    "daily_frozen_vs_refresh_diff": (jobs.daily_frozen_vs_refresh_diff, audits.DAILY_FROZEN_VS_REFRESH_DIFF_SQL),
    "daily_history_reconciliation": (jobs.daily_history_reconciliation, audits.DAILY_HISTORY_RECONCILIATION_SQL),
    "monthly_temperature_stats": (jobs.monthly_temperature_stats, analytics.MONTHLY_TEMPERATURE_STATS_SQL),
    "country_daily_stats": (jobs.country_daily_stats, analytics.COUNTRY_DAILY_STATS_SQL),
    "hourly_temperature_series": (jobs.hourly_temperature_series, analytics.HOURLY_TEMPERATURE_SERIES_SQL),
    "interpolated_hourly_temperature": (jobs.interpolated_hourly_temperature, analytics.INTERPOLATED_HOURLY_TEMPERATURE_SQL),
    "rolling_24h_temperature": (jobs.rolling_24h_temperature, analytics.ROLLING_24H_TEMPERATURE_SQL),
    "observation_gaps": (jobs.observation_gaps, analytics.OBSERVATION_GAPS_SQL),
    "weather_condition_frequency": (jobs.weather_condition_frequency, analytics.WEATHER_CONDITION_FREQUENCY_SQL),
    "hottest_cities_daily_top10": (jobs.hottest_cities_daily_top10, analytics.HOTTEST_CITIES_DAILY_TOP10_SQL),
    "temperature_anomalies": (jobs.temperature_anomalies, analytics.TEMPERATURE_ANOMALIES_SQL),
    "heat_wave_runs": (jobs.heat_wave_runs, analytics.HEAT_WAVE_RUNS_SQL),
    "diurnal_profile": (jobs.diurnal_profile, analytics.DIURNAL_PROFILE_SQL),
    "local_day_stats": (jobs.local_day_stats, analytics.LOCAL_DAY_STATS_SQL),
    "wind_daily_stats": (jobs.wind_daily_stats, analytics.WIND_DAILY_STATS_SQL),
    "temperature_histogram": (jobs.temperature_histogram, analytics.TEMPERATURE_HISTOGRAM_SQL),
    "temperature_history_range": (jobs.temperature_history_range, analytics.TEMPERATURE_HISTORY_RANGE_SQL),
    "weather_transitions": (jobs.weather_transitions, analytics.WEATHER_TRANSITIONS_SQL),
    "data_completeness_by_day": (jobs.data_completeness_by_day, analytics.DATA_COMPLETENESS_BY_DAY_SQL),
    "extended_observation_fields": (jobs.extended_observation_fields, dimensions.EXTENDED_OBSERVATION_FIELDS_SQL),
    "city_name_history": (jobs.city_name_history, dimensions.CITY_NAME_HISTORY_SQL),
    "city_dimension": (jobs.city_dimension, dimensions.CITY_DIMENSION_SQL),
    "city_dimension_incremental": (jobs.city_dimension_incremental, dimensions.CITY_DIMENSION_SQL),
    "fetch_failures": (jobs.fetch_failures, api.FETCH_FAILURES_SQL),
    "api_error_breakdown": (jobs.api_error_breakdown, api.API_ERROR_BREAKDOWN_SQL),
    "fetch_success_rate": (jobs.fetch_success_rate, api.FETCH_SUCCESS_RATE_SQL),
    "coordinate_mismatch": (jobs.coordinate_mismatch, api.COORDINATE_MISMATCH_SQL),
    "locations_validation": (jobs.locations_validation, api.LOCATIONS_VALIDATION_SQL),
    "locations_never_answered": (jobs.locations_never_answered, api.LOCATIONS_NEVER_ANSWERED_SQL),
    "daily_stats_revisions": (jobs.daily_stats_revisions, revisions.DAILY_STATS_REVISIONS_SQL),
    "late_corrections_run": (jobs.late_corrections_run, corrections.LATE_CORRECTIONS_RUN_SQL),
    "raw_row_fates": (jobs.raw_row_fates, lineage.RAW_ROW_FATES_SQL),
    "daily_rainfall": (jobs.daily_rainfall, analytics.DAILY_RAINFALL_SQL),
    "station_neighbour_bias": (jobs.station_neighbour_bias, geography.STATION_NEIGHBOUR_BIAS_SQL),
    "temperature_map_daily": (jobs.temperature_map_daily, geography.TEMPERATURE_MAP_DAILY_SQL),
    "location_current_weather": (jobs.location_current_weather, api.LOCATION_CURRENT_WEATHER_SQL),
    "forecast_training_table": (jobs.forecast_training_table, training.FORECAST_TRAINING_TABLE_SQL),
    "api_health_stream": (jobs.api_health_stream, streams.API_HEALTH_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    cols, expected = duck_rows(sql, sf01)
    got = job(spark, sf01)
    assert got.columns == cols, (got.columns, cols)
    assert_same_rows(got, cols, expected)
