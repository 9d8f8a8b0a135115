"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds one Parquet file per table (``weather_raw.parquet``,
``api_responses.parquet``, ``locations.parquet``, ``fetch_envelopes.parquet``).
Jobs that store tables write them to a fresh folder under the cluster's
checkpoint folder (``spark.checkpoint.dir``) and return what they stored, read
back.  Other jobs return a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.times import wall_time
from cumulus.plans import analytics, api, audits, backtest, chain, corrections, dimensions, fields, geography, gold, lineage, models, profile, revisions, silver, training, workflow
from cumulus.plans.loads import append_new
from cumulus.schemas import DAILY, HISTORY, INSTANT_KEY, LATEST, RAW, SILVER, silver_spec
from cumulus.sources import envelopes, http, recorded
from cumulus.session import configure, fresh_folder, size_shuffles
from cumulus.sources.tables import Warehouse, spread, stage
from cumulus.streaming import streams

# Defaults of the jobs' parameters.
SILVER_CUTOFF = datetime(2025, 4, 15)
LATEST_AS_OF = datetime(2025, 6, 10)
AS_OF_AUDIT = datetime(2025, 4, 15)
FRESHNESS_THRESHOLD_MINUTES = 1440
HISTORY_CITIES = (3300001,)
HISTORY_FROM = date(2025, 4, 1)
HISTORY_TO = date(2025, 4, 7)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    size_shuffles(df)
    return spread(df)


def weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_raw").select("ingestion_id", "ingestion_ts", "payload")


def warehouse(spark: SparkSession, label: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, fresh_folder(spark, label))


# --- silver -----------------------------------------------------------------


def raw_typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw payload with an observation time, typed; all copies kept."""
    return silver.typed_observations(weather_raw(spark, data_dir)).select(*silver.SILVER_COLUMNS)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw into an empty silver table (new keys only) and return the table."""
    wh = warehouse(spark, "silver_load")
    silver.load_silver(wh, weather_raw(spark, data_dir))
    return wh.read(SILVER)


def silver_load_instant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver keyed by the observation instant alone, loaded into an empty table."""
    wh = warehouse(spark, "silver_instant_key")
    silver.load_silver(wh, weather_raw(spark, data_dir), key=INSTANT_KEY)
    return wh.read(silver_spec(INSTANT_KEY))


def silver_incremental_load(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """Two silver loads into one table: raw before ``cutoff``, then all raw."""
    wh = warehouse(spark, "silver_incremental")
    raw = weather_raw(spark, data_dir)
    silver.load_silver(wh, silver.raw_before(raw, cutoff))
    silver.load_silver(wh, raw)
    return wh.read(SILVER)


# --- gold ---------------------------------------------------------------------


def daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean, minimum, maximum and count per city, computed without storing."""
    return gold.daily_stats(silver.silver_rows(weather_raw(spark, data_dir)))


def daily_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known state of each city's daily statistics, from the first fetch to the last correction."""
    return revisions.daily_stats_revisions(weather_raw(spark, data_dir))


def late_corrections_run(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """All tables loaded from raw before ``cutoff``, then updated with the later rows; returns what the update changed."""
    wh = warehouse(spark, "late_corrections")
    raw = weather_raw(spark, data_dir)
    chain.run_chain(wh, silver.raw_before(raw, cutoff), as_of)
    changes, _ = corrections.apply_corrections(wh, raw.where(F.col("ingestion_ts") >= wall_time(cutoff)), as_of)
    return changes


def payload_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the stored observations' payloads as a row, new fields included."""
    return fields.payload_field_values(weather_raw(spark, data_dir))


def _stored_silver(spark: SparkSession, data_dir: str, label: str) -> tuple[Warehouse, DataFrame]:
    wh = warehouse(spark, label)
    silver.load_silver(wh, weather_raw(spark, data_dir))
    return wh, wh.read(SILVER)


def gold_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, then the temperature history loaded into an empty table."""
    wh, stored = _stored_silver(spark, data_dir, "gold_history")
    gold.load_history(wh, stored)
    return wh.read(HISTORY)


def gold_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, then daily statistics loaded into an empty table."""
    wh, stored = _stored_silver(spark, data_dir, "gold_daily")
    gold.load_daily(wh, stored)
    return wh.read(DAILY)


def gold_latest_snapshot(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """Silver, then the latest-weather snapshot at ``as_of``."""
    wh, stored = _stored_silver(spark, data_dir, "gold_latest")
    gold.load_latest(wh, stored, as_of)
    return wh.read(LATEST)


def gold_daily_incremental_frozen(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """Daily statistics after two append-mode runs around ``cutoff``; rows freeze when first written."""
    wh = warehouse(spark, "daily_frozen")
    chain.two_run_daily(wh, weather_raw(spark, data_dir), cutoff, refresh=False)
    return wh.read(DAILY)


def gold_daily_refresh(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """Daily statistics after two runs, the second recomputing every date it touched."""
    wh = warehouse(spark, "daily_refresh")
    chain.two_run_daily(wh, weather_raw(spark, data_dir), cutoff, refresh=True)
    return wh.read(DAILY)


def daily_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-city keys of the daily candidates that would repeat or lack a city."""
    return gold.daily_key_problems(gold.daily_stats(silver.silver_rows(weather_raw(spark, data_dir))))


def raw_to_gold_run(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """The whole chain once into empty tables; rows after and rows added per table."""
    wh = warehouse(spark, "chain")
    outcomes = chain.run_chain(wh, weather_raw(spark, data_dir), as_of)
    return chain.chain_report(spark, wh, outcomes)


def named_table_profile(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """Rows, nulls and distinct values of every column of the five tables, read by name in a session that loaded nothing."""
    configure(spark)
    root = fresh_folder(spark, "weather")
    wh = Warehouse(spark, root, database=root.rsplit("/", 1)[1].replace("-", "_"))
    append_new(wh, RAW, weather_raw(spark, data_dir))
    chain.run_chain(wh, wh.read(RAW), as_of)
    reader = configure(spark.newSession())
    reader.sql(f"USE {wh.database}")
    found = profile.column_profile({spec.name: reader.table(spec.name) for spec in (RAW, SILVER, HISTORY, DAILY, LATEST)})
    return stage(found, "profile")


def load_metrics(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """Rows read, dropped per filter and written by each load of one chain run."""
    wh = warehouse(spark, "chain_metrics")
    outcomes = chain.run_chain(wh, weather_raw(spark, data_dir), as_of)
    return chain.load_metrics(spark, outcomes)


def latest_as_of(spark: SparkSession, data_dir: str, t: datetime = AS_OF_AUDIT) -> DataFrame:
    """Each city's latest reading as it was known at ``t``."""
    return chain.latest_as_of(weather_raw(spark, data_dir), t)


def freshness_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF, threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES
) -> DataFrame:
    """Cities whose newest observation is older than the threshold in the latest snapshot."""
    latest = gold.latest_rows(silver.silver_rows(weather_raw(spark, data_dir)), as_of)
    return chain.freshness_alerts(latest, threshold_minutes)


def silver_incremental_watermark(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """Two incremental silver runs that each read only raw rows after the stored high-water mark."""
    wh = warehouse(spark, "silver_watermark")
    raw = weather_raw(spark, data_dir)
    chain.load_silver_since_mark(wh, raw, before=cutoff)
    chain.load_silver_since_mark(wh, raw)
    return wh.read(SILVER)


def silver_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver load that quarantines rows with untypable values and loads the rest."""
    wh = warehouse(spark, "silver_quarantine")
    chain.load_silver_with_quarantine(wh, weather_raw(spark, data_dir))
    return wh.read(SILVER)


# --- raw audits -----------------------------------------------------------------


def _typed(spark, data_dir):
    return silver.typed_observations(weather_raw(spark, data_dir))


def _silver(spark, data_dir):
    return silver.silver_rows(weather_raw(spark, data_dir))


def observation_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations fetched more than once, whether copies disagree, and the kept copy."""
    return audits.observation_copies(_typed(spark, data_dir))


def raw_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between observation and fetch, per observation date."""
    return audits.raw_ingestion_lag(_typed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations first fetched more than an hour after they were made."""
    return audits.late_arrivals(_typed(spark, data_dir))


def raw_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking each storage rule."""
    return audits.raw_constraint_check(weather_raw(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON paths and value types of raw payloads per ingestion date."""
    return audits.schema_drift_report(weather_raw(spark, data_dir))


def field_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields whose JSON type differs from what silver expects."""
    return audits.field_type_changes(weather_raw(spark, data_dir))


def humidity_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver observations with humidity outside 0 to 100 percent."""
    return audits.humidity_range_violations(_silver(spark, data_dir))


def instant_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants at which several cities reported."""
    return audits.instant_key_collisions(_typed(spark, data_dir))


def duplicate_payload_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, answers fetched more than once unchanged."""
    return audits.duplicate_payload_fetches(weather_raw(spark, data_dir))


def late_corrections_ignored(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """Stored observations whose newer copy arrived after their first load."""
    return audits.late_corrections_ignored(_typed(spark, data_dir), cutoff)


def silver_rebuild_vs_incremental_diff(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """Keys whose kept copy differs between a rebuild and the incremental loads."""
    return audits.silver_rebuild_vs_incremental_diff(_typed(spark, data_dir), cutoff)


def daily_frozen_vs_refresh_diff(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """Day-city rows where append-mode and refresh-mode daily tables differ."""
    return audits.daily_frozen_vs_refresh_diff(_typed(spark, data_dir), cutoff)


def daily_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-city pairs where daily counts and history rows disagree."""
    return audits.daily_history_reconciliation(_silver(spark, data_dir))


def raw_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each raw row: dropped, superseded or stored, and used by history and latest."""
    return lineage.raw_row_fates(weather_raw(spark, data_dir))


# --- analytics --------------------------------------------------------------------


def monthly_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: counts, days, mean, minimum and maximum."""
    return analytics.monthly_temperature_stats(_silver(spark, data_dir))


def country_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: cities, observations, mean, minimum and maximum."""
    return analytics.country_daily_stats(_silver(spark, data_dir))


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean temperature per city."""
    return analytics.hourly_temperature_series(_silver(spark, data_dir))


def interpolated_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of each city's span, interpolated linearly between observations."""
    return analytics.interpolated_hourly_temperature(_silver(spark, data_dir))


def rolling_24h_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation with its city's trailing 24-hour statistics."""
    return analytics.rolling_24h_temperature(_silver(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than three hours without an observation, per city."""
    return analytics.observation_gaps(_silver(spark, data_dir))


def weather_condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather conditions per city and month, with shares."""
    return analytics.weather_condition_frequency(_silver(spark, data_dir))


def hottest_cities_daily_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten hottest cities by daily maximum."""
    return analytics.hottest_cities_daily_top10(gold.daily_stats(_silver(spark, data_dir)))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations more than three standard deviations from their city's mean."""
    return analytics.temperature_anomalies(_silver(spark, data_dir))


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive days at or above 30 degrees."""
    return analytics.heat_wave_runs(gold.daily_stats(_silver(spark, data_dir)))


def _kept_extended(spark, data_dir):
    return dimensions.kept_with_extended(weather_raw(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per city by local hour of day."""
    return analytics.diurnal_profile(_kept_extended(spark, data_dir))


def local_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per city by local calendar date."""
    return analytics.local_day_stats(_kept_extended(spark, data_dir))


def wind_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: wind speed mean and maximum, strongest gust, calm rows."""
    return analytics.wind_daily_stats(_kept_extended(spark, data_dir))


def daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain per city and day, with the hours that observations cover."""
    return analytics.daily_rainfall(_kept_extended(spark, data_dir))


def station_neighbour_bias(spark: SparkSession, data_dir: str, radius_km: float = geography.NEIGHBOUR_KM) -> DataFrame:
    """Cities that read warmer or colder than the cities around them in the same hours."""
    return geography.station_neighbour_bias(_silver(spark, data_dir), radius_km)


def temperature_map_daily(spark: SparkSession, data_dir: str, radius_km: float = geography.MAP_KM) -> DataFrame:
    """Daily temperatures on a one-degree grid, from the cities near each cell."""
    return geography.temperature_map_daily(_silver(spark, data_dir), radius_km)


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures per country in one-degree buckets."""
    return analytics.temperature_histogram(_silver(spark, data_dir))


def temperature_history_range(
    spark: SparkSession,
    data_dir: str,
    city_ids=HISTORY_CITIES,
    from_date: date = HISTORY_FROM,
    to_date: date = HISTORY_TO,
) -> DataFrame:
    """History of chosen cities between two dates."""
    return analytics.history_range_from_silver(_silver(spark, data_dir), city_ids, from_date, to_date)


def weather_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of weather condition between consecutive observations per city."""
    return analytics.weather_transitions(_silver(spark, data_dir))


def data_completeness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours covered per city and day."""
    return analytics.data_completeness_by_day(_silver(spark, data_dir))


def distinct_cities_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cities per day."""
    return analytics.distinct_cities_per_day_approx(_silver(spark, data_dir))


def temperature_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per country and month."""
    return analytics.temperature_percentiles_approx(_silver(spark, data_dir))


def extended_observation_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed extended payload fields of each kept observation."""
    return dimensions.extended_observation_fields(weather_raw(spark, data_dir))


def city_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and country versions per city, merged into a stored table."""
    wh = warehouse(spark, "city_versions")
    dimensions.merge_city_versions(wh, _silver(spark, data_dir))
    return wh.read(dimensions.CITY_VERSIONS)


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per city, upserted into a stored city table."""
    wh = warehouse(spark, "city_dimension")
    dimensions.upsert_city_dimension(wh, _silver(spark, data_dir))
    return wh.read(dimensions.CITY_DIMENSION)


def city_dimension_incremental(spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF) -> DataFrame:
    """The city table upserted run by run from the days that each of two silver loads adds to."""
    wh = warehouse(spark, "city_dimension_runs")
    raw = weather_raw(spark, data_dir)
    for batch in (silver.raw_before(raw, cutoff), raw):
        dates = silver.load_silver(wh, batch).dates_written
        dimensions.upsert_city_dimension(wh, wh.read(SILVER, dates=dates))
    return wh.read(dimensions.CITY_DIMENSION)


# --- API and locations -------------------------------------------------------------


def _responses(spark, data_dir):
    return read_input(spark, data_dir, "api_responses")


def _locations(spark, data_dir):
    return read_input(spark, data_dir, "locations")


def ingest_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable recorded answers appended to an empty raw table; returns the ingested rows."""
    wh = warehouse(spark, "api_ingest")
    recorded.ingest(wh, _responses(spark, data_dir))
    return wh.read(recorded.INGEST_LOG)


def raw_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after ingesting every usable recorded answer into an empty one."""
    wh = warehouse(spark, "raw_current_weather")
    recorded.ingest(wh, _responses(spark, data_dir))
    return wh.read(RAW)


def _replayed_poll(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Poll all active locations, answered from recordings, which need neither a key nor a wait."""
    recordings = read_input(spark, data_dir, "api_recordings")
    return http.poll(wh, _locations(spark, data_dir), "recorded", key_source=lambda: "none needed", recordings=recordings, retry_seconds=0)


def live_weather_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active location polled once, answers appended to an empty raw table; one row per location."""
    return _replayed_poll(spark, data_dir, warehouse(spark, "fetch"))


def fetch_to_gold_run(spark: SparkSession, data_dir: str, as_of: datetime = LATEST_AS_OF) -> DataFrame:
    """The latest snapshot after one run from poll to gold on top of tables that hold all earlier observations."""
    wh = warehouse(spark, "workflow")
    workflow.run(wh, lambda: append_new(wh, RAW, weather_raw(spark, data_dir)), as_of)
    workflow.run(wh, lambda: _replayed_poll(spark, data_dir, wh), as_of)
    return wh.read(LATEST)


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that produced no raw row, with reason and retry outcome."""
    return recorded.fetch_failures(_responses(spark, data_dir))


def api_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes per hour."""
    return api.api_error_breakdown(_responses(spark, data_dir))


def fetch_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of usable answers per location and day."""
    return api.fetch_success_rate(_responses(spark, data_dir))


def coordinate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose answers report a place far from the requested point."""
    return api.coordinate_mismatch(_responses(spark, data_dir), _locations(spark, data_dir))


def locations_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable coordinates and places registered twice."""
    return api.locations_validation(_locations(spark, data_dir))


def location_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest weather at every active location, from its own answers."""
    return api.location_current_weather(_responses(spark, data_dir), _locations(spark, data_dir))


def locations_never_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active locations that never produced a usable answer."""
    return api.locations_never_answered(_locations(spark, data_dir), _responses(spark, data_dir))


def api_latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per day."""
    return api.api_latency_percentiles_approx(_responses(spark, data_dir))


# --- envelopes -------------------------------------------------------------------------


def _envelopes(spark, data_dir):
    return read_input(spark, data_dir, "fetch_envelopes")


def store_fetch_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid envelope batches appended to an empty raw table; returns the stored rows."""
    wh = warehouse(spark, "envelopes")
    return envelopes.store_batches(wh, _envelopes(spark, data_dir))


def envelope_backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting envelopes stored in raw and loaded into a silver table that has rows; returns the silver rows added."""
    wh = warehouse(spark, "backfill")
    append_new(wh, RAW, weather_raw(spark, data_dir))
    chain.load_silver_with_quarantine(wh, wh.read(RAW))
    stored = envelopes.store_batches(wh, _envelopes(spark, data_dir))
    return chain.load_silver_with_quarantine(wh, stored.select(*RAW.columns), keep_new=True).added


def envelope_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage-rule violations per envelope batch and rule."""
    return envelopes.envelope_violations(_envelopes(spark, data_dir))


def envelope_payload_cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope payload fields that cannot be typed into silver."""
    return envelopes.payload_cast_violations(_envelopes(spark, data_dir))


# --- models ------------------------------------------------------------------------------


def forecast_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temperature with the earlier readings of its city that were known an hour and a day before."""
    return training.forecast_training_table(weather_raw(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error per week of temperature forecasts by models trained on earlier weeks only."""
    return backtest.forecast_backtest(weather_raw(spark, data_dir))


def temperature_forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour temperature forecast per city, with its hold-out error."""
    return models.temperature_forecast_next_hour(_silver(spark, data_dir))


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities grouped into climate types by k-means."""
    return models.city_climate_clusters(_silver(spark, data_dir))


# --- streams -----------------------------------------------------------------------------


def _stream_checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_checkpoints/{name}"


def _silver_then_stream(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = warehouse(spark, label)
    silver.load_silver(wh, weather_raw(spark, data_dir))
    return wh


def silver_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw read as a stream into silver, new keys only per micro-batch."""
    wh = warehouse(spark, "silver_stream")
    stream = streams.file_stream(spark, f"{data_dir.rstrip('/')}/weather_raw.parquet", RAW.schema)
    streams.silver_stream(wh, stream, _stream_checkpoint(wh, "silver"))
    return wh.read(SILVER)


def history_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """History fed from silver read as a stream."""
    wh = _silver_then_stream(spark, data_dir, "history_stream")
    streams.history_stream(wh, streams.silver_table_stream(wh), _stream_checkpoint(wh, "history"))
    return wh.read(HISTORY)


def latest_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's newest reading, upserted from silver read as a stream."""
    wh = _silver_then_stream(spark, data_dir, "latest_stream")
    streams.latest_stream(wh, streams.silver_table_stream(wh), _stream_checkpoint(wh, "latest"))
    return wh.read(streams.LATEST_STREAM).drop("ingestion_ts")


def daily_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics updated in place from silver read as a stream."""
    wh = _silver_then_stream(spark, data_dir, "daily_stream")
    streams.daily_stream(wh, streams.silver_table_stream(wh), _stream_checkpoint(wh, "daily"))
    return wh.read(streams.DAILY_STREAM)


def api_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded API answers ingested as a stream; returns the ingested rows."""
    wh = warehouse(spark, "api_stream")
    stream = streams.file_stream(spark, f"{data_dir.rstrip('/')}/api_responses.parquet", streams.API_RESPONSES_SCHEMA)
    streams.api_ingest_stream(wh, stream, _stream_checkpoint(wh, "api_ingest"))
    return wh.read(recorded.INGEST_LOG)


def api_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """API health per 15-minute window from answers read as a stream."""
    wh = warehouse(spark, "api_health")
    stream = streams.file_stream(spark, f"{data_dir.rstrip('/')}/api_responses.parquet", streams.API_RESPONSES_SCHEMA)
    streams.api_health_stream(wh, stream, _stream_checkpoint(wh, "api_health"))
    return wh.read(streams.API_HEALTH)
