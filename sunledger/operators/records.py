"""How complete records are, where sources disagree, and which archive members are the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_gaps_by_year(days: DataFrame, min_days: int = 335) -> DataFrame:
    """Valid days and the longest gap of every station and year of its record.

    ``days`` has ``Station_id`` and ``DATE``; repeats count once. Years without any day between a
    station's first and last year are listed too. Gaps end at the turn of the year; of equally long
    ones the earliest is named.
    """
    days = days.select("Station_id", "DATE", F.year("DATE").alias("year")).distinct()
    new_year, old_year = F.make_date("year", F.lit(1), F.lit(1)), F.make_date(
        "year", F.lit(12), F.lit(31))
    before = F.lag("DATE").over(Window.partitionBy("Station_id", "year").orderBy("DATE"))

    def gap(start, end):
        """Length first, so that the greatest is the longest, then the earliest."""
        return F.struct(F.date_diff(end, start).alias("days"),
                        (-F.unix_date(start)).alias("place"), start.alias("start"))

    per_year = (days.withColumn("gap", gap(F.coalesce(F.date_add(before, 1), new_year), F.col("DATE")))
                .groupBy("Station_id", "year")
                .agg(F.count("*").alias("valid_days"), F.max("gap").alias("gap"),
                     F.max("DATE").alias("last"))
                .withColumn("gap", F.greatest("gap", gap(F.date_add("last", 1),
                                                         F.date_add(old_year, 1)))))
    # Each year stands for itself and the years without any day that follow it.
    following = F.lead("year").over(Window.partitionBy("Station_id").orderBy("year"))
    years = F.sequence("year", F.coalesce(following - 1, "year"))
    own = F.col("year") == F.col("first")
    out = (per_year.withColumn("years", years).withColumnRenamed("year", "first")
           .withColumn("year", F.explode("years"))
           .withColumn("gap", F.when(own, F.col("gap")).otherwise(gap(new_year, F.date_add(old_year, 1)))))
    valid = F.when(own, F.col("valid_days")).otherwise(0).cast("long")
    return out.select("Station_id", "year", valid.alias("valid_days"),
                      F.col("gap.days").cast("long").alias("longest_gap_days"),
                      F.when(F.col("gap.days") > 0, F.col("gap.start")).alias("gap_start"),
                      (valid >= min_days).alias("complete"))


def source_overlaps(current: DataFrame, min_difference: float = 10) -> DataFrame:
    """Valid readings of station-days on which two sources differ by more than ``min_difference``.

    ``current`` has one reading per station, source and day. Each row also tells how many sources
    read that day and the mean of the others.
    """
    day = Window.partitionBy("STAID", "DATE")
    others = (F.sum("SS").over(day) - F.col("SS")) / (F.count("*").over(day) - 1)
    return (current.filter((F.col("Q_SS") == 0) & F.col("SS").isNotNull() & F.col("STAID").isNotNull()
                           & (F.col("DATE") >= F.lit("1900-01-01").cast("date")))
            .select("*", F.count("*").over(day).alias("n_sources"),
                    (F.max("SS").over(day) - F.min("SS").over(day)).alias("spread"),
                    F.when(F.count("*").over(day) > 1, others).alias("others_mean"))
            .filter(F.col("spread") > min_difference)
            .select(F.col("STAID").alias("Station_id"), "DATE", F.col("SOUID").alias("Source_id"),
                    F.col("SS").cast("double").alias("ss"), "n_sources", "others_mean"))


def source_disagreement(overlaps: DataFrame) -> DataFrame:
    """Per source of :func:`source_overlaps`: its days there and mean distance from the others."""
    return overlaps.groupBy("Station_id", "Source_id").agg(
        F.count("*").alias("n_days"),
        F.avg(F.abs(F.col("ss") - F.col("others_mean"))).alias("mean_difference"))


def member_checksums(members: DataFrame, editions: DataFrame) -> DataFrame:
    """A content hash of every archive member, and in how many archives the same bytes lie.

    Each edition of an archive counts as an archive of its own; plain members have no ``published``.
    """
    columns = ["archive", "published", "member", "content"]
    rows = (members.withColumn("published", F.lit(None).cast("timestamp")).select(*columns)
            .unionByName(editions.select(*columns))
            .select("archive", "published", "member", F.octet_length("content").cast("long")
                    .alias("n_bytes"), F.sha2("content", 256).alias("sha256")))
    held = (rows.select("sha256", "archive", "published").distinct()
            .groupBy("sha256").agg(F.count("*").alias("n_archives")))
    return rows.join(held, "sha256").select(
        "archive", "published", "member", "n_bytes", "sha256", "n_archives",
        (F.col("n_archives") >= 2).alias("republished"))
