"""A lasting table of final sessions, kept current by merging deliveries of the export.

Layout of a store's folder::

    data/merge=<n>/session_date=<day>/   the sessions of a day, as merge n left them
    commits/merge=<n>/                   one small file: the days that merge n wrote, with their rows

A day's current sessions are those of the last committed merge that wrote it. A merge writes the days that
it changes to a folder of its own and then commits them with one file. Readers thus see all of a merge or nothing
of it. One that stopped halfway has no commit; the next writes over what it left. Only one
merge may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.storage import new_output_dir
from shoplens.operators.versions import SESSION_KEY
from shoplens.sources import schemas

KEY = list(SESSION_KEY)
COMMITS = "session_date date, rows long, merge long"
FILE_SESSIONS = 1 << 17


def _commits(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(COMMITS).parquet(f"{store}/commits")


def _current(spark: SparkSession, store: str) -> list:
    """Each day that has sessions, with the merge that wrote them and their number in ``last``."""
    return _commits(spark, store).groupBy("session_date").agg(F.max(F.struct("merge", "rows")).alias("last")).where("last.rows > 0").collect()


def _sessions_of(spark: SparkSession, store: str, current: list) -> DataFrame:
    folders = [f"{store}/data/merge={row.last.merge}/session_date={row.session_date}" for row in current]  # one for each day
    if not folders:
        return spark.createDataFrame([], schemas.SESSIONS)
    rows = spark.read.schema(schemas.SESSIONS).option("basePath", f"{store}/data").parquet(*folders)
    return rows.select(schemas.SESSIONS.names)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored sessions, one row each, with the columns of the export."""
    return _sessions_of(spark, store, _current(spark, store))


def merge_delivery(spark: SparkSession, delivery: DataFrame, store: str) -> list:
    """Brings the newer versions among the rows of ``delivery`` into ``store``; returns the days that changed.

    A session is stored once, in its latest version, under that version's day. Older versions, and copies of
    what is stored, change nothing, so deliveries may come in any order and more than once. The store's keys are read to
    find out which sessions are new and which leave their old day; whole rows are only read of changed days.
    """
    spark.createDataFrame([], COMMITS).write.mode("append").partitionBy("merge").parquet(f"{store}/commits")  # begins a new store
    current = _current(spark, store)
    stored = _sessions_of(spark, store, current)
    known = stored.select(*KEY, F.col("exported_at").alias("known_at"), F.col("session_date").alias("old_day"))
    offered = delivery.groupBy(KEY).agg(F.max("exported_at").alias("exported_at"), F.max_by("session_date", "exported_at").alias("new_day"))
    newer = offered.join(known, KEY, "left").where(F.col("known_at").isNull() | (F.col("exported_at") > F.col("known_at")))
    leaves = F.when(F.col("old_day") != F.col("new_day"), F.struct(F.col("old_day").alias("session_date"), F.lit(False).alias("comes")))
    moves = F.array_compact(F.array(F.struct(F.col("new_day").alias("session_date"), F.lit(True).alias("comes")), leaves))
    moves = newer.select(*KEY, F.explode(moves).alias("move")).select("move.session_date", *KEY, "move.comes")
    accepted = new_output_dir(spark, "accepted-sessions")
    moves.write.parquet(accepted)
    moves = spark.read.schema(moves.schema).parquet(accepted)
    sizes = {row.session_date: row["count"] for row in moves.groupBy("session_date").count().collect()}
    if not sizes:
        return []

    merge = (_commits(spark, store).agg(F.max("merge")).first()[0] or 0) + 1
    for row in current:
        if row.session_date in sizes:
            sizes[row.session_date] += row.last.rows
    changed_days(stored, delivery, moves, sizes).write.mode("overwrite").partitionBy("session_date").parquet(f"{store}/data/merge={merge}")
    _commit(spark, store, merge, sorted(sizes))
    return sorted(sizes)


def changed_days(stored: DataFrame, delivery: DataFrame, moves: DataFrame, sizes: dict) -> DataFrame:
    """The sessions of the days in ``sizes`` after a merge.

    ``moves`` says which sessions come to a day in a newer version, and which leave it. Whole sessions are large, so they
    are shuffled once only: straight to the files of their day, where they meet the moves. ``sizes`` holds about how many
    sessions a day has; large days are spread over several files.
    """
    days = stored.sparkSession.createDataFrame([(day, 1 + n // FILE_SESSIONS) for day, n in sizes.items()], "session_date date, _files long")
    columns = schemas.SESSIONS.names
    rows = stored.select(*columns, F.lit(True).alias("_stored")).union(delivery.select(*columns, F.lit(False)))
    rows = rows.unionByName(moves.withColumnRenamed("comes", "_comes"), allowMissingColumns=True).join(F.broadcast(days), "session_date")
    rows = rows.withColumn("_file", F.pmod(F.xxhash64(*KEY), F.col("_files"))).repartition("session_date", "_file")
    # a session's move to or from the day comes first, then its newest version
    versions = Window.partitionBy("session_date", "_file", *KEY).orderBy(F.col("_comes").desc_nulls_last(), F.col("exported_at").desc())
    rows = rows.withColumn("_place", F.row_number().over(versions)).withColumn("_move", F.first("_comes").over(versions))
    return rows.where(F.when(F.col("_move").isNull(), F.col("_stored")).otherwise(F.col("_move") & (F.col("_place") == 2))).select(columns)


def _commit(spark: SparkSession, store: str, merge: int, days: list) -> None:
    """Makes what ``merge`` wrote current for ``days``; those without rows are empty from now on."""
    written = spark.read.schema("session_date date").parquet(f"{store}/data/merge={merge}").groupBy("session_date").agg(F.count("*").alias("rows"))
    commit = spark.createDataFrame([(day,) for day in days], "session_date date").join(written, "session_date", "left").fillna(0, "rows")
    commit.coalesce(1).write.mode("overwrite").parquet(f"{store}/commits/merge={merge}")


def daily_contents(sessions: DataFrame) -> DataFrame:
    """Per ``session_date`` of a store: sessions, transactions and the latest export."""
    return sessions.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("totals.transactions").alias("transactions"),
        F.max("exported_at").alias("last_exported_at"),
    )
