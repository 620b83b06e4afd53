"""Physical plans: pruned scans, pushed filters, size-checked broadcasts, no Python in reports."""

from sunledger import jobs
from sunledger.operators import (
    blending,
    dashboard,
    records,
    relational,
    validation,
)
from sunledger.operators.typing import parse_readings
from sunledger.sources import tables as T


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns_and_broadcasts_catalog(spark, small):
    p = plan(jobs.avg_by_country(spark, small))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "ReadSchema: struct<staid:string,date:string,ss:string,q_ss:string>" in p
    assert "ArrowEvalPython" not in p and "PythonUDF" not in p and "MapInArrow" not in p


def test_season_pivot_is_one_aggregation(spark, small):
    rep = jobs.deployed_report_rows(spark, small)
    base = plan(rep).count("Exchange hashpartitioning")
    pivot = plan(dashboard.season_pivot(rep)).count("Exchange hashpartitioning")
    assert pivot == base + 1


def test_corrected_report_shares_one_shuffle_for_merge_and_sum(spark, small):
    p = plan(jobs.station_days(spark, small))
    assert p.count("Exchange hashpartitioning") == 1


def daily_joins(df) -> list[str]:
    """Joins with the day among their keys."""
    return [line for line in plan(df).splitlines() if "Join [" in line and "DATE#" in line.split("]")[0]]


def test_gap_model_never_collects_station_days_on_the_driver(spark, small):
    joins = daily_joins(jobs.sunshine_gap_fill_model(spark, small))
    assert joins and not [line for line in joins if "Broadcast" in line]


def test_blended_series_never_collects_station_days_on_the_driver(spark, small):
    nearest = spark.createDataFrame([(1, 2, 5.0)], "Station_id long, nearest_id long, distance_km double")
    blended = blending.blended_series(jobs.current(spark, small), nearest)
    joins = daily_joins(blended)
    assert joins and not [line for line in joins if "Broadcast" in line]
    assert "Inner, BuildLeft" not in plan(blended)       # the left side has a row per station and day


def test_tasks_grow_in_number_with_the_rows(spark):
    assert relational.dealt_by(spark.range(1000), "id", rows_per_task=10).rdd.getNumPartitions() == 100


def test_partitions_grow_before_a_shuffle_has_to_sort(spark):
    for most_rows, tasks in ((1000, 200), (20, 500)):
        dealt = relational.dealt_by(spark.range(10_000), "id", rows_per_task=10, most_rows=most_rows)
        assert dealt.rdd.getNumPartitions() == tasks


def test_current_readings_and_changes_are_dealt_by_row_count(spark, small):
    for rows in (jobs.current(spark, small, cluster_by_station_day=True), jobs.report_change_feed(spark, small)):
        assert "REPARTITION_BY_NUM" in plan(rows) and plan(rows).count("Exchange hashpartitioning") == 1


def test_revisions_share_one_shuffle(spark, small):
    assert plan(jobs.revision_log(spark, small)).count("Exchange hashpartitioning") == 1


def test_repeated_lines_are_counted_after_they_are_dealt(spark, small):
    assert "REPARTITION_BY_NUM" in plan(jobs.repeated_line_audit(spark, small))


def test_checks_parse_a_value_once(spark, small):
    assert plan(validation.validate_readings(T.read_readings(spark, small))).count("[eE]") == 1


def test_overlaps_are_returned_from_files(spark, small, tmp_path):
    files = jobs.source_overlap_days(spark, small, str(tmp_path / "summary")).inputFiles()
    assert files and not [name for name in files if T.READINGS in name]


def test_record_gaps_join_nothing(spark):
    days = spark.createDataFrame([], "Station_id long, DATE date")
    assert "Join" not in plan(records.record_gaps_by_year(days))
