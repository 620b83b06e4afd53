"""Writers. Every write replaces its whole target, as a rerun of a stage must.

:func:`named_file_sink` is the exception: it adds files to a folder that should be new.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def csv_sink(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite a CSV folder, with a header line in each part file."""
    df.write.mode("overwrite").option("header", header).csv(path)


def parquet_sink(df: DataFrame, path: str, partition_by=None) -> None:
    """Overwrite a Parquet folder, optionally partitioned by columns."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_sink(df: DataFrame, table: str, format: str = "parquet", partition_by=None,
               path: str | None = None, **options) -> None:
    """Replace a named catalog table.

    The rows go to a new folder under ``sunledger_tables`` in the warehouse directory, and the table
    is pointed there once they are complete. A write that fails leaves the table as it was, queries
    that are reading it finish on the old rows, and ``df`` may be computed from the table itself. Old
    folders stay until somebody removes them.

    With ``path``, or ``partition_by``, readers expect the files in one place: there they are replaced.
    """
    spark = df.sparkSession
    if path is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = posixpath.join(warehouse, "sunledger_tables", table.replace(".", "/"))
        if not partition_by:
            path = posixpath.join(path, uuid.uuid4().hex)
            df.write.format(format).options(**options).save(path)
            return _point_table(df, table, format, path)
    w = df.write.format(format).options(**options).mode("overwrite").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.saveAsTable(table)


def _point_table(df: DataFrame, table: str, format: str, path: str) -> None:
    """Let a table read the rows of ``df``, written at ``path``; it is created anew if columns differ."""
    spark = df.sparkSession
    quoted = ".".join(f"`{part}`" for part in table.split("."))
    if spark.catalog.tableExists(table):
        provider = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted}").where("col_name = 'Provider'").first()
        if spark.table(table).dtypes == df.dtypes and provider.data_type.lower() == format.lower():
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION {{path}}", path=path)
            return
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} has other columns, and dropping it would delete its files")
        spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(table, path=path, source=format, schema=df.schema)


def warehouse_sink(df: DataFrame, target: str, connector: str, options: dict[str, str] | None = None,
                   temporary_location: str | None = None) -> DataFrame:
    """Replace a table outside the session's catalog through a connector; returns it as read back.

    ``target`` is what the connector takes as the place to save to, such as a table name or a path;
    ``options`` go to it unchanged. With a ``temporary_location`` the rows are computed into files
    there first, so that a job that fails earlier leaves the table alone and a connector that reads
    its input twice doesn't compute it twice.
    """
    if temporary_location:
        parquet_sink(df, temporary_location)
        df = df.sparkSession.read.parquet(temporary_location)
    df.write.format(connector).options(**(options or {})).mode("overwrite").save(target)
    return df.sparkSession.read.format(connector).options(**(options or {})).load(target)


def member_text_sink(lines: DataFrame, path: str, keys=("archive", "file"),
                     order_col: str = "line_no", text_col: str = "line") -> None:
    """Write one text file per staged member, its lines in order.

    Rows are hash-partitioned by the member ``keys`` and sorted by line number inside each
    task, and the writer splits the output by those keys, so each member becomes exactly one
    file, ``<path>/archive=<a>/file=<f>/part-*``, with its lines in order. A member is bounded
    by one station's days, so no task holds more than whole members. The target is replaced.
    """
    (lines.repartition(*keys)
     .sortWithinPartitions(*keys, order_col)
     .select(*keys, text_col)
     .write.mode("overwrite").partitionBy(*keys).text(path))


def read_member_text(spark, path: str) -> DataFrame:
    """Read back what :func:`member_text_sink` wrote: the key columns and ``line``."""
    return (spark.read.option("basePath", path).text(path)
            .withColumnRenamed("value", "line"))


def _file_writer(path: str):
    def run(batches):
        import posixpath
        from urllib.parse import urlparse

        import pyarrow as pa
        import pyarrow.fs as pafs

        place = urlparse(path)
        if place.scheme in ("", "file"):
            fs, root = pafs.LocalFileSystem(), place.path
        else:
            fs, root = pafs.FileSystem.from_uri(path)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                target = posixpath.join(root, name.as_py())
                fs.create_dir(posixpath.dirname(target), recursive=True)
                with fs.open_output_stream(target) as out:
                    out.write(content.as_py())
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["name"])

    return run


def named_file_sink(files: DataFrame, path: str) -> int:
    """Write one file per row, named exactly as its ``name`` says; returns how many.

    ``name`` may hold folders; ``content`` is text or bytes. The executors write the files, so no
    content passes through the driver. A task that runs again writes the same files anew. Until all are
    written, readers should not look at ``path``: use a new folder and make it known afterwards.
    """
    rows = files.select("name", F.col("content").cast("binary").alias("content"))
    return rows.mapInArrow(_file_writer(path), "name string").count()
