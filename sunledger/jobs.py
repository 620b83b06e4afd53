"""Named jobs over a folder of station tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` (see
:mod:`sunledger.sources.tables`) and returns a DataFrame. Jobs that publish something (a CSV
export, a catalog table, staged files) write it and return the rows as read back, so the
returned DataFrame is what a consumer of the output would see. Optional arguments name output
locations; by default they go under the session's warehouse directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger import sinks
from sunledger.operators import (
    audit,
    blending,
    climate,
    dashboard,
    geo,
    history,
    members,
    records,
    regions,
    report,
    sampling,
    series,
    typing,
    validity,
)
from sunledger.plans import (
    dashboards,
    edition_changes,
    editions,
    merge,
    profiles,
    quality,
    staging,
)
from sunledger.operators.relational import dealt_by, table_profile as _table_profile
from sunledger.plans.storage import checkpoint_dir, ensure_spark_checkpoint_dir, files_dir
from sunledger.streaming import ingest as streams
from sunledger.sources import tables as T

REPORT_TABLE = "report"


# ---------------------------------------------------------------- shared building blocks

def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations: reading lines floored at 1900 on their date text, then typed."""
    return typing.type_observations(T.read_readings(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(STAID, CN)`` pairs of catalog lines passing the span floor, repeats kept."""
    return typing.type_catalog(T.read_sources(spark, data_dir))


def deployed_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed report, computed lazily (no table written)."""
    return report.report_totals(observations(spark, data_dir), catalog(spark, data_dir))


def current(spark: SparkSession, data_dir: str, cluster_by_station_day: bool = False
            ) -> DataFrame:
    """Current version of every reading, the latest release winning."""
    parsed = typing.parse_readings(T.read_readings(spark, data_dir), keep=("released",))
    return report.current_readings(parsed, cluster_by_station_day)


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(Station_id, DATE, Sun_hours)`` from current valid readings since 1900, in hours."""
    return report.station_day_totals(current(spark, data_dir, cluster_by_station_day=True))


def corrected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected report, computed lazily."""
    return report.corrected_report(station_days(spark, data_dir), catalog(spark, data_dir))


# ---------------------------------------------------------------- typing and staging jobs

def type_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Floor, type and export reading lines as CSV with a header; returns the rows read back."""
    path = out_dir or files_dir(spark, "observations_csv")
    typed = observations(spark, data_dir)
    sinks.csv_sink(typed, path)
    return spark.read.csv(path, header=True, schema=typed.schema)


def type_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Floor catalog lines, keep ``(STAID, CN)`` and export them as CSV with a header."""
    path = out_dir or files_dir(spark, "catalog_csv")
    pairs = catalog(spark, data_dir)
    sinks.csv_sink(pairs, path)
    return spark.read.csv(path, header=True, schema=pairs.schema)


def catalog_full_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typing.catalog_full_typed(T.read_sources(spark, data_dir))


def numeric_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return typing.numeric_text_cleanup(T.read_readings(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_profile({name: T.read_table(spark, data_dir, name)
                           for name in (T.READINGS, T.SOURCES, T.MEMBERS)})


# ---------------------------------------------------------------- the reports

def deployed_report(spark: SparkSession, data_dir: str, table: str = REPORT_TABLE
                    ) -> DataFrame:
    """Build the deployed report and replace the catalog table ``table`` with it."""
    sinks.table_sink(deployed_report_rows(spark, data_dir), table)
    return spark.table(table)


def report_deduplicated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_totals(observations(spark, data_dir), catalog(spark, data_dir),
                                dedupe_catalog=True)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = typing.parse_readings(T.read_readings(spark, data_dir))
    return report.daily_totals(obs)


def station_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return typing.catalog_pairs(T.read_sources(spark, data_dir))


def draft_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.draft_report(daily_metrics(spark, data_dir),
                               station_countries(spark, data_dir))


def corrected_report(spark: SparkSession, data_dir: str, table: str = "corrected_report"
                     ) -> DataFrame:
    """Build the corrected report and replace the catalog table ``table`` with it."""
    sinks.table_sink(corrected_rows(spark, data_dir), table)
    return spark.table(table)


def country_by_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected report with each station's country on that very day."""
    return validity.country_by_validity(station_days(spark, data_dir), T.read_sources(spark, data_dir))


def report_warehouse_load(spark: SparkSession, data_dir: str, connector: str | None = None,
                          options: dict[str, str] | None = None, table: str = REPORT_TABLE,
                          temporary_location: str | None = None) -> DataFrame:
    """Load the deployed report into an external warehouse, replacing ``table`` there.

    Without a ``connector`` a Parquet folder named after the table stands in for the warehouse.
    """
    target = table if connector else files_dir(spark, "warehouse", table)
    return sinks.warehouse_sink(deployed_report_rows(spark, data_dir), target,
                                connector or "parquet", options, temporary_location)


def report_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day totals that each release added, changed or removed."""
    parsed = typing.parse_readings(T.read_readings(spark, data_dir), keep=("released",))
    return history.report_changes(dealt_by(parsed, "STAID", "DATE"))


# ---------------------------------------------------------------- dashboard tables

def avg_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.avg_by_country(deployed_report_rows(spark, data_dir))


def count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.count_by_country(deployed_report_rows(spark, data_dir))


def avg_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.avg_drilldown(deployed_report_rows(spark, data_dir))


def season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.season_pivot(deployed_report_rows(spark, data_dir))


def yearly_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.yearly_by_country(deployed_report_rows(spark, data_dir))


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.season_labels(deployed_report_rows(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.report_preview(deployed_report_rows(spark, data_dir))


def meteorological_season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.season_pivot(corrected_rows(spark, data_dir), scheme="meteorological",
                                  value="Sun_hours", day_is_timestamp=False)


# ---------------------------------------------------------------- climate summaries

def country_annual_sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_annual_sunshine(corrected_rows(spark, data_dir))


def country_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_rank_by_year(country_annual_sunshine(spark, data_dir))


def annual_trend_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.annual_trend_per_station(station_days(spark, data_dir))


def country_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_monthly_normals(corrected_rows(spark, data_dir))


def country_sunshine_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_sunshine_percentiles(corrected_rows(spark, data_dir))


def approx_country_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.approx_country_percentiles(corrected_rows(spark, data_dir))


def country_year_season_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_year_season_cube(corrected_rows(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.year_over_year_change(corrected_rows(spark, data_dir))


def station_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.station_monthly_climatology(station_days(spark, data_dir))


def station_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.station_monthly_totals(station_days(spark, data_dir))


def normal_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.normal_period_change(station_days(spark, data_dir))


def europe_daily_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.europe_daily_mean_series(station_days(spark, data_dir))


def station_rank_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.station_rank_within_country(corrected_rows(spark, data_dir))


def sunniest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.sunniest_days(corrected_rows(spark, data_dir), k=10)


# ---------------------------------------------------------------- records and sources

def station_record_gaps_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid days and longest gap of every station and year."""
    return records.record_gaps_by_year(station_days(spark, data_dir))


def source_overlap_days(spark: SparkSession, data_dir: str, summary_dir: str | None = None
                        ) -> DataFrame:
    """Readings on which two sources of a station disagree; also saves a summary per source."""
    found = records.source_overlaps(current(spark, data_dir, cluster_by_station_day=True))
    path = files_dir(spark, "source_overlaps", uuid.uuid4().hex)
    sinks.parquet_sink(found, path)
    overlaps = spark.read.parquet(path)
    sinks.parquet_sink(records.source_disagreement(overlaps),
                       summary_dir or _store(spark, "source_disagreement", data_dir))
    return overlaps


def member_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hashes of all archive members, to spot members that were published again."""
    return records.member_checksums(T.read_members(spark, data_dir),
                                    T.read_table(spark, data_dir, T.EDITIONS))


def source_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every source's catalog line over the editions of its archive."""
    return history.source_versions(T.read_table(spark, data_dir, T.EDITIONS))


def member_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every station member's lines from archive to report."""
    # Written in parts that many tasks can read, and typed once for both sides of the comparison.
    folder = files_dir(spark, "member_loads", uuid.uuid4().hex)
    sinks.parquet_sink(staging.spread_members(T.read_members(spark, data_dir)), f"{folder}/members")
    members_ = spark.read.parquet(f"{folder}/members")
    sinks.parquet_sink(staging.typed_member_lines(members_), f"{folder}/lines")
    return staging.member_loads(members_, spark.read.parquet(f"{folder}/lines"))


# ---------------------------------------------------------------- station series

def blended_station_series(spark: SparkSession, data_dir: str, max_km: float = 100.0,
                           table: str = "blended_station_series") -> DataFrame:
    """A continuous series per station, saved as the catalog table ``table``."""
    series_ = blending.blended_series(current(spark, data_dir), nearest_station(spark, data_dir),
                                      max_km)
    sinks.table_sink(series_, table)
    return spark.table(table)


def gridded_monthly_sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sunshine on a one-degree grid."""
    return blending.monthly_grid(station_days(spark, data_dir),
                                 geo.station_positions(station_coordinates(spark, data_dir)))


def gap_fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.gap_fill_linear(station_days(spark, data_dir))


def longest_sunless_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.longest_sunless_run(station_days(spark, data_dir))


def longest_missing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.longest_missing_gap(station_days(spark, data_dir))


def rolling_30_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_mean(station_days(spark, data_dir), days=30)


def daily_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_anomaly_flags(station_days(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.station_coverage(current(spark, data_dir, cluster_by_station_day=True))


def multi_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.multi_source_days(current(spark, data_dir, cluster_by_station_day=True))


# ---------------------------------------------------------------- audits

def late_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_release_audit(T.read_readings(spark, data_dir))


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = typing.parse_readings(T.read_readings(spark, data_dir), keep=("released",))
    return audit.revision_log(parsed)


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.repeated_line_audit(T.read_readings(spark, data_dir))


def heavy_hitter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.heavy_hitters(T.read_readings(spark, data_dir), share=0.01)


def quality_mix_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.quality_mix(observations(spark, data_dir), catalog(spark, data_dir))


def approx_distinct_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_distinct_station_days(observations(spark, data_dir),
                                              catalog(spark, data_dir))


def stations_missing_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.stations_missing_from_catalog(observations(spark, data_dir),
                                               catalog(spark, data_dir))


def catalog_stations_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.catalog_stations_without_readings(T.read_sources(spark, data_dir),
                                                   T.read_readings(spark, data_dir))


def readings_outside_source_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.readings_outside_source_span(current(spark, data_dir),
                                              audit.source_spans(T.read_sources(spark, data_dir)))


def participant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = report.current_valid(current(spark, data_dir))
    return audit.participant_summary(T.read_sources(spark, data_dir), valid)


def station_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.station_country_conflicts(T.read_sources(spark, data_dir))


def stratified_reading_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of corrected report rows, at the same rate per country."""
    return sampling.bernoulli_sample(corrected_rows(spark, data_dir), fraction, seed,
                                     ["Station_id", "Country_code", "DATE"])


# ---------------------------------------------------------------- quarantines

def reading_validation_quarantine(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    return quality.run_reading_checks(spark, T.read_readings(spark, data_dir),
                                      out_dir or files_dir(spark, "reading_checks"))


def catalog_validation_quarantine(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    return quality.run_catalog_checks(spark, T.read_sources(spark, data_dir),
                                      out_dir or files_dir(spark, "catalog_checks"))


# ---------------------------------------------------------------- positions

def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.station_coordinates(T.read_sources(spark, data_dir))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.station_dimension(T.read_sources(spark, data_dir))


def latitude_band_sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.latitude_band_sunshine(station_coordinates(spark, data_dir),
                                      station_days(spark, data_dir))


def elevation_band_sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.elevation_band_sunshine(T.read_sources(spark, data_dir),
                                       station_days(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.nearest_station(geo.station_positions(station_coordinates(spark, data_dir)))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.colocated_station_groups(station_coordinates(spark, data_dir))


def sunshine_gap_fill_model(spark: SparkSession, data_dir: str,
                            radius_km: float = 300.0) -> DataFrame:
    """Estimates for days without a valid total, from neighbours and a per-month ratio."""
    positions = geo.station_positions(station_coordinates(spark, data_dir))
    return regions.gap_fill_model(station_days(spark, data_dir), positions, radius_km)


def suspect_reading_classifier(spark: SparkSession, data_dir: str,
                               radius_km: float = 300.0) -> DataFrame:
    """Score how likely each current reading is suspect, learned from the quality codes."""
    ensure_spark_checkpoint_dir(spark)
    # Readings, totals and neighbours all come from these rows, so they are computed once.
    cur = current(spark, data_dir, cluster_by_station_day=True).checkpoint()
    totals = report.station_day_totals(cur)
    positions = geo.station_positions(station_coordinates(spark, data_dir))
    features = regions.suspect_features(cur, totals, positions, radius_km)
    return regions.suspect_reading_scores(features)


def relative_sunshine_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sunshine per station as a share of the astronomical day length."""
    positions = geo.station_positions(station_coordinates(spark, data_dir))
    return climate.relative_sunshine_monthly(station_days(spark, data_dir), positions)


def station_climate_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Climate regions: k-means clusters of the stations' twelve-month sunshine profiles."""
    return regions.climate_clusters(station_days(spark, data_dir), k=k)


def homogeneity_breakpoints(spark: SparkSession, data_dir: str,
                            radius_km: float = 600.0) -> DataFrame:
    """Per station, the month its series shifts most against the stations around it."""
    positions = geo.station_positions(station_coordinates(spark, data_dir))
    return regions.homogeneity_breakpoints(station_days(spark, data_dir), positions, radius_km)


# ---------------------------------------------------------------- archive members

def member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_listing(T.read_members(spark, data_dir))


def member_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_line_split(T.read_members(spark, data_dir))


def short_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.short_member_report(T.read_members(spark, data_dir))


def stage_station_members(spark: SparkSession, data_dir: str, staging_dir: str | None = None
                          ) -> DataFrame:
    """Stage station members as text files under ``raw/``; returns the staged lines."""
    mem = T.read_members(spark, data_dir)
    out = staging_dir or files_dir(spark, "staging")
    staged = members.stage_station_members(mem)
    sinks.member_text_sink(staging.with_file(staged), f"{out}/raw")
    sinks.parquet_sink(members.skipped_station_members(mem), f"{out}/skipped")
    return staged.select("archive", "staged_name", "line_no", "line")


def stage_catalog_member(spark: SparkSession, data_dir: str, staging_dir: str | None = None
                         ) -> DataFrame:
    """Stage each archive's catalog member as a text file under ``sources/``."""
    out = staging_dir or files_dir(spark, "staging")
    staged = members.stage_catalog_member(T.read_members(spark, data_dir))
    sinks.member_text_sink(staging.with_file(staged), f"{out}/sources")
    return staged.select("archive", "staged_name", "line_no", "line")


def archive_to_report(spark: SparkSession, data_dir: str, staging_dir: str | None = None,
                      table: str = REPORT_TABLE) -> DataFrame:
    """The whole deployed flow from the archive members in ``data_dir`` to the report table."""
    return staging.archive_to_report(spark, T.read_members(spark, data_dir),
                                     staging_dir or files_dir(spark, "archive_staging"), table)


def _store(spark: SparkSession, name: str, data_dir: str) -> str:
    """A store folder for ``name`` fed from ``data_dir``, so stores of different inputs differ."""
    return files_dir(spark, name, _path_key(data_dir))


def _path_key(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:20]


def current_readings_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None
                           ) -> DataFrame:
    """Upsert the lines of all releases that are new or have changed into the observation store.

    A rerun finds nothing new and returns the same table.
    """
    root = store_dir or _store(spark, "current_observations", data_dir)
    lines = T.read_readings(spark, data_dir)
    return merge.merge_releases(spark, lines, root).select(
        "STAID", "SOUID", "DATE", "SS", "Q_SS", "released")


def report_incremental_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None
                               ) -> DataFrame:
    """Keep the report over current readings up to date, recomputing changed station-days."""
    root = store_dir or _store(spark, "report_refresh", data_dir)
    lines = T.read_readings(spark, data_dir)
    pairs = catalog(spark, data_dir)
    return merge.refresh_report(spark, lines, pairs, root).select(*report.REPORT_COLUMNS)


def archive_edition_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None
                            ) -> DataFrame:
    """Keep the report current as archives are published again, restaging only changed members."""
    return editions.load_editions(spark, T.read_table(spark, data_dir, T.EDITIONS),
                                  store_dir or _store(spark, "editions", data_dir))


def edition_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each country's sunshine moved with every edition of an archive."""
    return edition_changes.edition_change_causes(T.read_table(spark, data_dir, T.EDITIONS))


def dashboard_release_history(spark: SparkSession, data_dir: str, store_dir: str | None = None
                              ) -> DataFrame:
    """The dashboard's country figures at every release, kept current from each release's changes."""
    return dashboards.follow_releases(
        spark, T.read_readings(spark, data_dir), catalog(spark, data_dir),
        store_dir or _store(spark, "dashboard_history", data_dir))


def readings_profile_by_release(spark: SparkSession, data_dir: str, store_dir: str | None = None
                                ) -> DataFrame:
    """Profile the fields of the readings table at every release, reading only new releases' lines."""
    return profiles.profile_releases(spark, T.read_readings(spark, data_dir),
                                     store_dir or _store(spark, "readings_profile", data_dir))


def report_partitioned_export(spark: SparkSession, data_dir: str, path: str | None = None,
                              table: str = "corrected_report_export",
                              files_per_partition: int = 4) -> DataFrame:
    """Publish the corrected report as Parquet partitioned by country and year.

    Rows are clustered by country, year and a hash of the station into at most
    ``files_per_partition`` files per folder, so a big country-year is written by several
    tasks and a small one by few. Replaces the previous export, registers it as ``table`` and
    returns the table's rows.
    """
    target = path or files_dir(spark, "corrected_report_export")
    rows = corrected_rows(spark, data_dir).withColumn("year", F.year("DATE").cast("int"))
    bucket = F.pmod(F.xxhash64("Station_id"), F.lit(files_per_partition))
    clustered = rows.repartition("Country_code", "year", bucket)
    sinks.table_sink(clustered, table, partition_by=["Country_code", "year"], path=target)
    return spark.table(table).select("Station_id", "Country_code", "DATE", "Sun_hours", "year")


def _stream_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Output folder and checkpoint folder of a streaming job fed from ``data_dir``.

    The checkpoint folder is named after the output folder too, so progress recorded for one
    output is never taken as progress of another.
    """
    store = _store(spark, name, data_dir)
    return store, checkpoint_dir(spark, "sunledger", name, _path_key(store))


def readings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type reading files as they arrive in ``data_dir`` and append them to a Parquet store."""
    store, ckpt = _stream_dirs(spark, "observations_stream", data_dir)
    schema = T.read_readings(spark, data_dir).schema
    return streams.readings_stream_ingest(spark, data_dir, store, ckpt, schema)


def streaming_station_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running valid sunshine sums per station and day over arriving reading files."""
    store, ckpt = _stream_dirs(spark, "station_day_sums_stream", data_dir)
    schema = T.read_readings(spark, data_dir).schema
    return streams.station_day_totals_stream(spark, data_dir, store, ckpt, schema)


def streaming_country_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country means per day of the deployed report, maintained as reading files arrive."""
    store, ckpt = _stream_dirs(spark, "country_daily_sums_stream", data_dir)
    schema = T.read_readings(spark, data_dir).schema
    return streams.country_daily_avg_stream(spark, data_dir, T.read_sources(spark, data_dir),
                                            store, ckpt, schema)


def windowed_stream_with_watermark(spark: SparkSession, data_dir: str,
                                   delay_days: int = 30) -> DataFrame:
    """Weekly valid sunshine per station from arriving reading files, late lines dropped."""
    store, ckpt = _stream_dirs(spark, "weekly_station_sums", data_dir)
    schema = T.read_readings(spark, data_dir).schema
    return streams.weekly_station_sunshine_stream(spark, data_dir, store, ckpt, schema,
                                                  delay_days)


def member_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage arriving archive members and append their typed readings with their origin."""
    store, ckpt = _stream_dirs(spark, "member_stream", data_dir)
    schema = T.read_members(spark, data_dir).schema
    return streams.member_stream_ingest(spark, data_dir, store, ckpt, schema)


def star_schema_build(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """The draft flow from archive members to four Parquet outputs; returns the draft report."""
    return staging.star_schema_build(spark, T.read_members(spark, data_dir),
                                     out_dir or files_dir(spark, "star_schema"))
