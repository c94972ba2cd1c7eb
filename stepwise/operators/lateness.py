"""Event-time lateness of feed rows.

For each row the watermark is the largest event time ``ts`` among rows that
arrived strictly earlier (smaller ``ingest_ts``), minus an allowed delay; a
row is late when its ``ts`` is before its watermark.

The prefix maximum is computed without a global sort: the feed is reduced to the
largest event time of each arrival time, and running maxima are taken within
minutes, over the minutes of a day and over days.  Rows then look up the watermark
of their arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.hashing import utc_date

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def day_maxima(feed: DataFrame) -> DataFrame:
    """The largest event time ``ev`` (microseconds) of the rows that arrived on
    each ``day``."""
    return feed.groupBy(utc_date(F.col("ingest_ts")).alias("day")).agg(F.max(F.unix_micros("ts")).alias("ev"))


def _before(order: str, *within: str) -> Column:
    """The largest ``ev`` of rows that come strictly earlier."""
    return F.max("ev").over(Window.partitionBy(*within).orderBy(order)
                            .rowsBetween(Window.unboundedPreceding, -1))


def late_rows(feed: DataFrame, delay_us: int = HOUR_US, days: DataFrame | None = None) -> DataFrame:
    """Rows of ``feed`` (``sample_id, ingest_ts, series_id, ts``) that are late,
    one per distinct ``(sample_id, ingest_ts)``, with ``behind_us``.

    ``days`` holds the :func:`day_maxima` of a longer feed of which ``feed`` has
    whole days; by default ``feed`` is all there is."""
    arrivals = (feed.groupBy("ingest_ts").agg(F.max(F.unix_micros("ts")).alias("ev"))
                .withColumn("day", utc_date(F.col("ingest_ts")))
                .withColumn("minute", F.floor(F.unix_micros("ingest_ts") / F.lit(MINUTE_US))))
    minutes = arrivals.groupBy("day", "minute").agg(F.max("ev").alias("ev"))
    days = day_maxima(feed) if days is None else days
    marks = (arrivals.withColumn("in_minute", _before("ingest_ts", "minute"))
             .join(minutes.select("minute", _before("minute", "day").alias("in_day")), "minute")
             .join(days.select("day", _before("day").alias("in_feed")), "day")
             .select("ingest_ts", (F.greatest("in_minute", "in_day", "in_feed") - F.lit(int(delay_us))).alias("mark")))
    behind = F.col("mark") - F.unix_micros("ts")
    return (feed.join(marks, "ingest_ts").where(behind > 0)
            .select("sample_id", "ingest_ts", "series_id", "ts", behind.alias("behind_us"))
            .dropDuplicates(["sample_id", "ingest_ts"]))


# Reference SQL (DuckDB) for late feed rows, over a view ``samples``.

LATE_FEED_ROWS_SQL = """
WITH w AS (
  SELECT sample_id, ingest_ts, series_id, ts,
         max(epoch_us(ts)) OVER (ORDER BY epoch_us(ingest_ts)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000000 AS wm
  FROM samples)
SELECT DISTINCT sample_id, ingest_ts, series_id, ts, wm - epoch_us(ts) AS behind_us
FROM w WHERE epoch_us(ts) < wm
"""
