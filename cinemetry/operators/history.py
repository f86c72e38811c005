"""What was known at a moment: totals so far, the latest value, and sittings.

One film, user or person may hold a large share of all rows, so rows of a key
are handled month by month. What earlier months left behind is one row per key
and month, of which a key has no more than the calendar has months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.session import default_parallelism

#: Ratings that one task sorts or groups at a time, however many there are in all.
ROWS_PER_TASK = 500_000

_ALL_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _month(time: str) -> Column:
    return F.date_trunc("month", F.col(time)).alias("_month")


def with_totals_before(rows: DataFrame, key: str, value: str, time: str, names: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Add how many non-null values of ``key`` came strictly earlier, and their mean (null if none did).

    ``names`` are those of the two new columns. Keys and times must not be null.
    Where ``rows`` are costly to make, ``source`` may name a table with the same keys, values and times.
    """
    months = (rows if source is None else source).select("*", _month(time))
    rows = rows.select("*", _month(time))
    months = months.groupBy(key, "_month").agg(F.count(value).alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(*_ALL_BEFORE)
    months = months.select(key, "_month", F.sum("_n").over(earlier).alias("_n_months"), F.sum("_sum").over(earlier).alias("_sum_months"))
    inside = Window.partitionBy(key, "_month").orderBy(F.unix_micros(time)).rangeBetween(*_ALL_BEFORE)
    rows = rows.withColumns({"_n": F.count(value).over(inside), "_sum": F.sum(value).over(inside)}).join(months, [key, "_month"])
    n = F.coalesce("_n_months", F.lit(0)) + F.col("_n")
    total = F.coalesce("_sum_months", F.lit(0)) + F.coalesce("_sum", F.lit(0))
    made = rows.withColumns({names[0]: n, names[1]: F.when(n > 0, total / n)})
    return made.drop("_month", "_n", "_sum", "_n_months", "_sum_months")


def latest_before(asked: DataFrame, facts: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Give each row of ``asked`` the latest ``value`` of its keys that ``facts`` has up to its time.

    Of several at one time the highest counts; without any it is null. Rows of ``asked`` need all keys.
    """
    asked_row = F.struct(*[c for c in asked.columns if c not in (*keys, time)])
    known = facts.select(*keys, time, F.struct(time, value).alias("_fact"))
    both = asked.select(*keys, time, asked_row.alias("_asked")).unionByName(known, allowMissingColumns=True).select("*", _month(time))
    months = both.groupBy(*keys, "_month").agg(F.max("_fact").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(*_ALL_BEFORE)
    months = months.select(*keys, "_month", F.max("_last").over(earlier).alias("_before"))
    # Rows of one moment see each other, so a fact of that very moment counts.
    inside = Window.partitionBy(*keys, "_month").orderBy(F.unix_micros(time)).rangeBetween(*_UP_TO_HERE)
    both = both.withColumn("_latest", F.max("_fact").over(inside)).where("_asked is not null").join(months, [*keys, "_month"])
    return both.select(*keys, time, "_asked.*", F.coalesce("_latest", "_before")[value].alias(value))


def sittings(ratings: DataFrame, minutes: int = 30) -> DataFrame:
    """Each user's ratings in groups whose neighbours are at most ``minutes`` apart."""
    gap = minutes * 60 * 1_000_000
    at = F.unix_micros("rated_at").alias("_at")
    parts = max(default_parallelism(ratings.sparkSession), -(-ratings.count() // ROWS_PER_TASK))
    rows = ratings.select("user_id", "movie_id", "rating", at, _month("rated_at")).repartition(parts, "user_id", "_month")
    inside = Window.partitionBy("user_id", "_month").orderBy("_at")
    begins = F.coalesce(F.col("_at") - F.lag("_at").over(inside) > gap, F.lit(True))
    rows = rows.withColumn("_begins", F.when(begins, F.col("_at")))
    rows = rows.withColumn("_start", F.max("_begins").over(inside.rowsBetween(*_UP_TO_HERE)))

    # A month's first sitting may have begun in the month before, or earlier still.
    months = rows.groupBy("user_id", "_month").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_start").alias("_open"))
    by_month = Window.partitionBy("user_id").orderBy("_month")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_month) <= gap, F.lit(False))
    months = months.withColumn("_goes_on", goes_on)
    own = F.when(~F.col("_goes_on") | (F.col("_open") > F.col("_first")), F.col("_open"))
    months = months.withColumn("_open", F.max(own).over(by_month.rowsBetween(*_UP_TO_HERE)))
    months = months.select("user_id", "_month", "_first", F.when(F.col("_goes_on"), F.lag("_open").over(by_month)).alias("_carried"))

    start = F.when(F.col("_start") == F.col("_first"), F.coalesce("_carried", "_start")).otherwise(F.col("_start"))
    rows = rows.join(months, ["user_id", "_month"]).select("user_id", start.alias("_start"), "movie_id", "rating", "_at")
    # Few sittings have a film twice, so rows are dealt out before they are grouped, not grouped twice.
    films = rows.repartition(parts, "user_id", "_start", "movie_id").groupBy("user_id", "_start", "movie_id")
    films = films.agg(F.max("_at").alias("_end"), F.count("*").alias("_n"), F.count("rating").alias("_n_ratings"), F.sum("rating").alias("_sum"))
    found = films.repartition(parts, "user_id", "_start").groupBy("user_id", "_start")
    found = found.agg(F.max("_end").alias("_end"), F.sum("_n").alias("n_rows"), F.count("*").alias("n_films"), (F.sum("_sum") / F.sum("_n_ratings")).alias("mean_rating"))
    times = [F.timestamp_micros("_start").alias("started_at"), F.timestamp_micros("_end").alias("ended_at")]
    return found.select("user_id", *times, "n_rows", "n_films", "mean_rating")
