"""Structured Streaming jobs over reading files and archive members as they arrive.

Sources are folders of Parquet files; ``name`` selects the files of one table in that folder.
Every query keeps its progress in a checkpoint folder, so a restart resumes where it stopped.
Results are made exactly-once in one of two ways:

* the Parquet file sink, whose commit log lists the files of each finished micro-batch;
* ``foreachBatch`` writes into a folder named after the batch id, replaced when a batch is
  replayed, so a replay after a failure rewrites the same files instead of adding to them.

Running sums are kept as :class:`~sunledger.streaming.totals.StreamTotals`: each batch writes its own
sums, which are added up when read, and batches are merged from time to time. So these streams carry no
state from batch to batch, and days that can't change any more cost them nothing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import members as M
from sunledger.operators import typing
from sunledger.operators.report import pair_counts
from sunledger.streaming.totals import StreamTotals


def read_stream(spark: SparkSession, folder: str, name: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``folder``.

    The table may be a file, a folder of part files, or several of either whose names begin with
    the table's.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(posixpath.join(folder, f"{name}*.parquet"))


def run_to_end(query) -> None:
    """Wait for an available-now query and raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_totals(rows: DataFrame, sums: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
               key: list[str]) -> DataFrame:
    """Keep the ``sums`` of a stream's rows per ``key`` at ``path``; returns those over all batches."""
    totals = StreamTotals(rows.sparkSession, path, sums(rows).schema, key, add=True)
    run_to_end(rows.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, batch_id: totals.write(sums(batch), batch_id))
               .trigger(availableNow=True).start())
    totals.merge_batches()
    return totals.read()


# ---------------------------------------------------------------- reading lines

def readings_stream_ingest(spark: SparkSession, folder: str, store: str, checkpoint: str,
                           schema, name: str = "sun_readings") -> DataFrame:
    """Type arriving reading lines (1900 floor) and append them to the Parquet store."""
    typed = typing.type_observations(read_stream(spark, folder, name, schema))
    query = (typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(store))
    run_to_end(query)
    return spark.read.parquet(store)


def station_day_totals_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                              schema, name: str = "sun_readings") -> DataFrame:
    """Running sums of valid sunshine per station and day, kept at ``store``.

    No watermark: a line for any day, however old, still updates its total.
    """
    lines = read_stream(spark, folder, name, schema)
    valid = typing.parse_readings(lines).filter(F.col("Q_SS") == 0)

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("STAID").alias("Station_id"), "DATE").agg(F.sum("SS").alias("Sun_hrs"))

    return run_totals(valid, sums, store, checkpoint, ["Station_id", "DATE"]).withColumn(
        "Data_quality", F.lit(0).cast("bigint"))


def country_daily_avg_stream(spark: SparkSession, folder: str, sources: DataFrame, store: str,
                             checkpoint: str, schema, name: str = "sun_readings") -> DataFrame:
    """Country means per day over the deployed report, kept current as reading files arrive.

    The store keeps sums per station and day, over valid readings that pass the 1900
    floor. Countries are joined when the table is read: a station with ``k`` identical catalog pairs
    counts ``k`` times its sum, as in the report.
    """
    obs = typing.type_observations(read_stream(spark, folder, name, schema))

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy("STAID", "DATE").agg(F.sum("SS").alias("total"))

    rows = run_totals(obs.filter(F.col("Q_SS") == 0), sums, store, checkpoint, ["STAID", "DATE"]).join(
        pair_counts(typing.type_catalog(sources)), "STAID", "left")
    return (rows.groupBy(F.col("CN").alias("Country_code"), F.col("DATE").alias("day"))
            .agg(F.avg(F.col("total") * F.coalesce("k", F.lit(1))).alias("avg_sun"),
                 F.count(F.lit(1)).alias("station_days")))


def weekly_station_sunshine_stream(spark: SparkSession, folder: str, store: str,
                                   checkpoint: str, schema, delay_days: int = 30,
                                   name: str = "sun_readings") -> DataFrame:
    """Weekly valid sunshine per station, without lines that came too late.

    A line is late when its release is more than ``delay_days`` after the end of its week. That
    depends on the line alone, so the result is the same however the lines are batched, and weeks of
    any age count, also before 1970. Sunshine is in tenths of an hour, as read.
    """
    lines = typing.parse_readings(read_stream(spark, folder, name, schema), keep=("released",))
    week = F.window(F.col("DATE").cast("timestamp"), "7 days")
    in_time = (lines.filter((F.col("Q_SS") == 0) & F.col("STAID").isNotNull())
               .select(F.col("STAID").alias("Station_id"), "SS", "released",
                       F.to_date(week["start"]).alias("week_start"),
                       F.to_date(week["end"]).alias("week_end"))
               .filter(F.col("released") <= F.date_add("week_end", delay_days).cast("timestamp")))
    key = ["Station_id", "week_start", "week_end"]

    def weekly(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(F.sum("SS").alias("sun_tenths"),
                                      F.count(F.lit(1)).alias("n_lines"))

    return run_totals(in_time, weekly, store, checkpoint, key)


# ---------------------------------------------------------------- archive members

def member_stream_ingest(spark: SparkSession, folder: str, store: str, checkpoint: str,
                         schema, name: str = "sun_members") -> DataFrame:
    """Stage arriving station members and append their typed readings with their origin.

    Each micro-batch writes the typed lines of its members to ``store/rows`` and the station
    members it skipped as too short to ``store/skipped``, both in folders named after the batch.
    """
    members = read_stream(spark, folder, name, schema)
    staged = M.stage_station_members(members)
    rows = (staged.filter(~F.coalesce(M.is_header_line(F.col("line")), F.lit(False)))
            .select("archive", "member", "line_no",
                    *M.split_fields(F.col("line"), ("staid", "souid", "date", "ss", "q_ss")))
            .select("archive", "member", "line_no", *typing.typed_reading_columns()))
    skipped_path = posixpath.join(store, "skipped")
    rows_path = posixpath.join(store, "rows")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            posixpath.join(rows_path, f"batch={batch_id}"))

    skipped = M.skipped_station_members(members)
    q1 = (rows.writeStream.option("checkpointLocation", posixpath.join(checkpoint, "rows"))
          .foreachBatch(write).trigger(availableNow=True).start())
    q2 = (skipped.writeStream.format("parquet")
          .option("checkpointLocation", posixpath.join(checkpoint, "skipped"))
          .trigger(availableNow=True).start(skipped_path))
    run_to_end(q1)
    run_to_end(q2)
    return spark.read.parquet(rows_path).drop("batch")
