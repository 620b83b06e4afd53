"""Per-station daily series: gaps, runs, rolling means, anomalies, coverage.

All of these work on station-day totals ``(Station_id, DATE, Sun_hours)`` or on current
readings, ordered by day within a station. A station holds at most one row per calendar day,
so a window partitioned by station is bounded by the length of the calendar, not by how many
lines or sources the station has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import sql_text
from sunledger.operators.report import FIRST_DAY

def _station_days_in_order():
    return Window.partitionBy("Station_id").orderBy("DATE")


def gap_fill_linear(totals: DataFrame, max_gap: int = 10) -> DataFrame:
    """Daily series per station with gaps of at most ``max_gap`` days filled linearly.

    Each total is kept (``filled`` false). Between two consecutive totals ``d0, v0`` and
    ``d1, v1`` that are at most ``max_gap + 1`` days apart, every missing day ``d`` gets
    ``v0 + (v1 - v0) (d - d0) / (d1 - d0)`` (``filled`` true). Longer gaps stay empty.
    """
    nxt = totals.select("Station_id", "DATE", "Sun_hours",
                        F.lead("DATE").over(_station_days_in_order()).alias("d1"),
                        F.lead("Sun_hours").over(_station_days_in_order()).alias("v1"))
    kept = nxt.select("Station_id", "DATE", "Sun_hours", F.lit(False).alias("filled"))
    span = F.datediff("d1", "DATE")
    gaps = nxt.filter((span > 1) & (span <= max_gap + 1))
    filled = (gaps.select("Station_id", "DATE", "Sun_hours", "v1", span.alias("span"),
                          F.explode(F.sequence(F.lit(1), span - 1)).alias("i"))
              .select("Station_id", F.date_add("DATE", F.col("i")).alias("DATE"),
                      (F.col("Sun_hours") + (F.col("v1") - F.col("Sun_hours")) * F.col("i")
                       / F.col("span")).alias("Sun_hours"),
                      F.lit(True).alias("filled")))
    return kept.unionByName(filled)


def longest_sunless_run(totals: DataFrame) -> DataFrame:
    """Per station, its longest run of consecutive days with a total of exactly zero.

    Zero days are numbered in day order; consecutive days share ``day number - row number``,
    which labels each run without a self-join.
    """
    zero = totals.filter(F.col("Sun_hours") == 0)
    runs = (zero.select("Station_id", "DATE",
                        (F.unix_date("DATE") - F.row_number().over(_station_days_in_order())).alias("run"))
            .groupBy("Station_id", "run")
            .agg(F.min("DATE").alias("run_start"), F.count(F.lit(1)).alias("run_days")))
    best = F.min(F.struct((-F.col("run_days")).alias("neg"), F.col("run_start")))
    return (runs.groupBy("Station_id")
            .agg(best.alias("b"), F.sum("run_days").alias("zero_days"))
            .select("Station_id", F.col("b.run_start").alias("run_start"),
                    (-F.col("b.neg")).alias("run_days"), "zero_days"))


def longest_missing_gap(totals: DataFrame) -> DataFrame:
    """Per station with two totals or more: its longest stretch of days without a total.

    ``gap_start`` is the first missing day of the longest gap (earliest on ties, null when
    there is none), ``gap_days`` its length (0 when none), ``n_gaps`` the number of gaps.
    """
    steps = totals.select("Station_id", "DATE", F.lead("DATE").over(_station_days_in_order()).alias("d1"))
    missing = F.datediff("d1", "DATE") - 1
    gap = F.when(missing > 0, F.struct((-missing).alias("neg"),
                                       F.date_add("DATE", 1).alias("start")))
    agg = steps.groupBy("Station_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(gap).alias("g"),
        F.count(F.when(missing > 0, 1)).alias("n_gaps"))
    return (agg.filter(F.col("n") >= 2)
            .select("Station_id", F.col("g.start").alias("gap_start"),
                    F.coalesce(-F.col("g.neg"), F.lit(0)).cast("bigint").alias("gap_days"),
                    "n_gaps"))


def rolling_mean(totals: DataFrame, days: int = 30) -> DataFrame:
    """Trailing mean over the ``days`` calendar days ending at each total (gaps not filled)."""
    w = (Window.partitionBy("Station_id").orderBy(F.unix_date("DATE"))
         .rangeBetween(-(days - 1), 0))
    return totals.select("Station_id", "DATE", "Sun_hours",
                         F.count(F.lit(1)).over(w).alias(f"n_{days}d"),
                         F.avg("Sun_hours").over(w).alias(f"mean_{days}d"))


def daily_anomaly_flags(totals: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Flag totals more than ``threshold`` sample deviations from their station-month mean.

    The mean and deviation are over all years of the station's totals in that calendar month.
    """
    w = Window.partitionBy("Station_id", F.month("DATE"))
    mean, std = F.avg("Sun_hours").over(w), F.stddev_samp("Sun_hours").over(w)
    rows = totals.select("Station_id", "DATE", "Sun_hours", mean.alias("month_mean"),
                         std.alias("month_std"))
    z = F.when(F.col("month_std") != 0,
               (F.col("Sun_hours") - F.col("month_mean")) / F.col("month_std"))
    return (rows.withColumn("z", z)
            .withColumn("flagged", F.coalesce(F.abs("z") > threshold, F.lit(False))))


def station_coverage(current: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """Per station: span of its record and how many days are valid, suspect or missing.

    Reduced to one row per station-day first, then per station; both steps combine map-side.
    """
    rows = current.filter(F.col("DATE") >= F.lit(first_day).cast("date"))
    valid = (F.col("Q_SS") == 0) & F.col("SS").isNotNull()
    days = rows.groupBy("STAID", "DATE").agg(
        F.max(valid.cast("int")).alias("v"), F.max((F.col("Q_SS") == 1).cast("int")).alias("s"))
    agg = days.groupBy(F.col("STAID").alias("Station_id")).agg(
        F.min("DATE").alias("first_day"), F.max("DATE").alias("last_day"),
        F.sum(F.coalesce("v", F.lit(0))).cast("bigint").alias("valid_days"),
        F.count(F.when((F.coalesce("v", F.lit(0)) == 0) & (F.col("s") == 1), 1))
        .alias("suspect_days"))
    span = F.datediff("last_day", "first_day") + 1
    return agg.select("Station_id", "first_day", "last_day", "valid_days", "suspect_days",
                      (span - F.col("valid_days")).cast("bigint").alias("missing_days"),
                      (F.col("valid_days") / span).alias("completeness"))


def multi_source_days(current: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """Station-days with current valid readings from two sources or more.

    ``current`` has one reading per station, source and day, so readings are sources.
    """
    valid = current.filter((F.col("DATE") >= F.lit(first_day).cast("date"))
                           & (F.col("Q_SS") == 0) & F.col("SS").isNotNull())
    return (valid.groupBy(F.col("STAID").alias("Station_id"), "DATE")
            .agg(F.count("SOUID").alias("n_sources"), F.min("SS").alias("min_ss"),
                 F.max("SS").alias("max_ss"))
            .filter(F.col("n_sources") >= 2))


# Expected results as DuckDB SQL over the raw tables, for tests.
_T = f"WITH t AS ({sql_text.STATION_DAY_TOTALS}) "
_CUR = f"WITH cur AS ({sql_text.CURRENT_READINGS}) "

ROLLING_30_DAY_MEAN_SQL = _T + (
    "SELECT Station_id, DATE, Sun_hours, count(*) OVER w AS n_30d, avg(Sun_hours) OVER w "
    "AS mean_30d FROM t WINDOW w AS (PARTITION BY Station_id ORDER BY DATE "
    "RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)")

DAILY_ANOMALY_FLAGS_SQL = _T + (
    ", s AS (SELECT *, avg(Sun_hours) OVER w AS month_mean, stddev_samp(Sun_hours) OVER w "
    "AS month_std FROM t WINDOW w AS (PARTITION BY Station_id, month(DATE))) "
    "SELECT Station_id, DATE, Sun_hours, month_mean, month_std, CASE WHEN month_std <> 0 "
    "THEN (Sun_hours - month_mean) / month_std END AS z, coalesce(abs(CASE WHEN month_std <> 0 "
    "THEN (Sun_hours - month_mean) / month_std END) > 3, false) AS flagged FROM s")

LONGEST_MISSING_GAP_SQL = _T + (
    ", g AS (SELECT Station_id, DATE, lead(DATE) OVER (PARTITION BY Station_id ORDER BY DATE) "
    "AS d1 FROM t), h AS (SELECT Station_id, DATE, date_diff('day', DATE, d1) - 1 AS m FROM g) "
    "SELECT Station_id, arg_min(DATE + 1, (-m, DATE)) FILTER (WHERE m > 0) AS gap_start, "
    "CAST(coalesce(max(m) FILTER (WHERE m > 0), 0) AS BIGINT) AS gap_days, "
    "count(*) FILTER (WHERE m > 0) AS n_gaps FROM h GROUP BY 1 HAVING count(*) >= 2")

LONGEST_SUNLESS_RUN_SQL = _T + (
    ", z AS (SELECT Station_id, DATE, date_diff('day', DATE '1970-01-01', DATE) - row_number() "
    "OVER (PARTITION BY Station_id ORDER BY DATE) AS run FROM t WHERE Sun_hours = 0), "
    "r AS (SELECT Station_id, min(DATE) AS run_start, count(*) AS run_days FROM z "
    "GROUP BY Station_id, run) SELECT Station_id, arg_min(run_start, (-run_days, run_start)) "
    "AS run_start, max(run_days) AS run_days, sum(run_days)::BIGINT AS zero_days FROM r "
    "GROUP BY 1")

GAP_FILL_LINEAR_SQL = _T + (
    ", n AS (SELECT *, lead(DATE) OVER w AS d1, lead(Sun_hours) OVER w AS v1 FROM t "
    "WINDOW w AS (PARTITION BY Station_id ORDER BY DATE)) "
    "SELECT Station_id, DATE, Sun_hours, false AS filled FROM t UNION ALL "
    "SELECT Station_id, CAST(DATE + CAST(i AS INTEGER) AS DATE), Sun_hours + (v1 - Sun_hours) * i / "
    "date_diff('day', DATE, d1), true FROM n, range(1, date_diff('day', DATE, d1)) r(i) "
    "WHERE date_diff('day', DATE, d1) BETWEEN 2 AND 11")

STATION_COVERAGE_SQL = _CUR + (
    ", d AS (SELECT STAID, DATE, max(CASE WHEN Q_SS = 0 AND SS IS NOT NULL THEN 1 ELSE 0 END) "
    "AS v, max(CASE WHEN Q_SS = 1 THEN 1 ELSE 0 END) AS s FROM cur "
    "WHERE DATE >= DATE '1900-01-01' GROUP BY 1, 2) SELECT STAID AS Station_id, "
    "min(DATE) AS first_day, max(DATE) AS last_day, CAST(sum(v) AS BIGINT) AS valid_days, "
    "count(*) FILTER (WHERE v = 0 AND s = 1) AS suspect_days, "
    "CAST(date_diff('day', min(DATE), max(DATE)) + 1 - sum(v) AS BIGINT) AS missing_days, "
    "sum(v) / (date_diff('day', min(DATE), max(DATE)) + 1) AS completeness FROM d GROUP BY 1")

MULTI_SOURCE_DAYS_SQL = _CUR + (
    "SELECT STAID AS Station_id, DATE, count(DISTINCT SOUID) AS n_sources, min(SS) AS min_ss, "
    "max(SS) AS max_ss FROM cur WHERE DATE >= DATE '1900-01-01' AND Q_SS = 0 AND SS IS NOT NULL "
    "GROUP BY 1, 2 HAVING count(DISTINCT SOUID) >= 2")
