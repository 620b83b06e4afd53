"""Keeping the report current when whole archives are published again.

An edition holds all members of an archive as they then stood. Loading one compares the members' bytes
with those of the archive's edition before, stages only new and changed members, takes back what changed
and withdrawn ones gave, and recomputes the report where that makes a difference. The tables form one
:class:`~sunledger.plans.buckets.BucketStore`, so an edition is loaded whole or not at all:

* ``members``: a checksum of each current member, and the buckets that its readings fall into;
* ``totals``: valid readings summed per member, station and day;
* ``catalog``: the catalog pairs of each member;
* ``report``: the report over all current members;
* ``changes`` and ``editions``: what each edition did to its members, one by one and as counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import members as M
from sunledger.operators.report import pair_counts, report_totals
from sunledger.plans.buckets import (
    STATION_GROUPS,
    BucketStore,
    distinct_buckets,
    station_bucket,
    station_group,
)
from sunledger.plans.merge import REPORT_SCHEMA, changed_stations, report_bucket
from sunledger.plans.staging import observations_from_lines, pairs_from_lines

MEMBER = ["archive", "member"]
MEMBERS_SCHEMA = "archive string, member string, checksum string, buckets array<int>"
TOTALS_SCHEMA = "archive string, member string, STAID long, DATE date, SS double"
CATALOG_SCHEMA = "archive string, member string, STAID long, CN string"
CHANGES_SCHEMA = "archive string, member string, checksum string, change string"
EDITIONS_SCHEMA = ("archive string, published timestamp, n_new long, n_changed long,"
                   " n_unchanged long, n_withdrawn long")
ARCHIVE_GROUPS = 64


def load_editions(spark: SparkSession, editions: DataFrame, root: str) -> DataFrame:
    """Load every edition that the store at ``root`` does not know, oldest first; returns the report.

    ``editions`` has ``archive``, ``published``, ``member`` and ``content``. Editions of several
    archives that were published at the same time are loaded together. One that arrives after a later
    edition of its archive changes nothing any more; it is recorded without counts.
    """
    store = BucketStore.open(spark, root)
    new = editions.select("archive", "published").distinct().join(
        store.read("editions", EDITIONS_SCHEMA), ["archive", "published"], "left_anti")
    times = new.select(F.unix_micros("published").alias("t")).distinct().orderBy("t").collect()
    for row in times:      # one per publication
        published = F.timestamp_micros(F.lit(row.t))
        store = _load(store, editions.where(F.col("published") == published),
                      new.where(F.col("published") == published)).commit()
    return store.read("report", REPORT_SCHEMA)


def edition_log(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, unchanged and withdrawn members of every edition loaded."""
    return BucketStore.open(spark, root).read("editions", EDITIONS_SCHEMA)


def _load(store: BucketStore, rows: DataFrame, new: DataFrame) -> BucketStore:
    """The store with the editions in ``new``, all of one time; ``rows`` are their members."""
    number = F.lit(store.version + 1)
    later = store.read("editions", EDITIONS_SCHEMA).select("archive", F.col("published").alias("last"))
    current = new.join(later, "archive", "left").groupBy("archive", "published").agg(
        F.coalesce(F.max("last") < F.col("published"), F.lit(True)).alias("current"))
    archives = current.where("current").select("archive")
    rows = rows.join(archives, "archive", "left_semi")

    groups = distinct_buckets(archives, _archive_group())
    known = store.read("members", MEMBERS_SCHEMA, groups)
    store = store.replace("changes", _compare(known.join(archives, "archive", "left_semi"), rows),
                          number, [])
    changes = store.read("changes", CHANGES_SCHEMA, [store.version + 1])
    counts = changes.groupBy("archive").agg(*(
        F.count_if(F.col("change") == c).alias(f"n_{c}")
        for c in ("new", "changed", "unchanged", "withdrawn")))
    store = store.replace("editions", current.join(counts, "archive", "left").drop("current"),
                          number, [])

    moved = changes.where("change <> 'unchanged'")
    staged = rows.join(moved.where("change <> 'withdrawn'"), MEMBER, "left_semi")
    store, touched = _replace_totals(store, known, moved, staged)
    fresh = store.read("fresh", TOTALS_SCHEMA).groupBy(*MEMBER).agg(
        F.collect_set(station_bucket()).alias("buckets"))
    members = known.join(moved, MEMBER, "left_anti").unionByName(
        moved.where("change <> 'withdrawn'").join(fresh, MEMBER, "left")
        .select(*MEMBER, "checksum", "buckets"))
    store = store.replace("members", members, _archive_group(), groups).drop("fresh")

    pairs = store.read("catalog", CATALOG_SCHEMA)
    store = store.replace(
        "catalog", store.read("catalog", CATALOG_SCHEMA, groups).join(moved, MEMBER, "left_anti")
        .unionByName(pairs_from_lines(M.stage_catalog_member(staged), keep=tuple(MEMBER))),
        _archive_group(), groups)
    now = store.read("catalog", CATALOG_SCHEMA)
    stations = distinct_buckets(changed_stations(pair_counts(pairs), pair_counts(now)),
                                station_group())
    touched |= {b for b in store.buckets("totals") if b % STATION_GROUPS in stations}
    valid = store.read("totals", TOTALS_SCHEMA, touched).withColumn("Q_SS", F.lit(0))
    return store.replace("report", report_totals(valid, now), report_bucket(), touched)


def _archive_group() -> Column:
    return F.pmod(F.xxhash64("archive"), F.lit(ARCHIVE_GROUPS)).cast("int")


def _compare(known: DataFrame, rows: DataFrame) -> DataFrame:
    """What became of every member, going by its bytes alone."""
    listed = rows.select(*MEMBER, F.sha2("content", 256).alias("checksum"))
    before = F.col("before")
    return known.select(*MEMBER, F.col("checksum").alias("before")).join(
        listed, MEMBER, "full").select(
        *MEMBER, "checksum",
        F.when(before.isNull(), "new").when(F.col("checksum").isNull(), "withdrawn")
        .when(F.col("checksum") == before, "unchanged").otherwise("changed").alias("change"))


def _replace_totals(store: BucketStore, known: DataFrame, moved: DataFrame, staged: DataFrame
                    ) -> tuple[BucketStore, set[int]]:
    """Put the totals of staged members in place of what ``moved`` ones gave; also the buckets."""
    fresh = (observations_from_lines(M.stage_station_members(staged), keep=tuple(MEMBER))
             .where("Q_SS = 0").groupBy(*MEMBER, "STAID", "DATE").agg(F.sum("SS").alias("SS")))
    store = store.replace("fresh", fresh)
    fresh = store.read("fresh", TOTALS_SCHEMA)
    left = known.join(moved, MEMBER, "left_semi").select(F.explode("buckets").alias("bucket"))
    touched = set(distinct_buckets(left, F.col("bucket"))) | set(
        distinct_buckets(fresh, station_bucket()))
    kept = store.read("totals", TOTALS_SCHEMA, touched).join(moved, MEMBER, "left_anti")
    return store.replace("totals", kept.unionByName(fresh), station_bucket(), touched), touched
