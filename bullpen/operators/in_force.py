"""As-of join: attaches to each row the record of its key that was in force on its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(time: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    micros = F.unix_micros(time)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))


def join_in_force(rows: DataFrame, records: DataFrame, key: str, day: str, since: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` of the record of equal ``key`` that came last by the end of ``day``.

    ``since`` is the time a record came.  Of records that came at the same time the first
    by ``columns`` counts (NULL last).  ``columns`` are NULL where ``key`` or ``day`` is NULL
    or no record had come yet; every row stays exactly once.

    Of each key and day only the last record can be in force, so a key's history is one row
    with a short array.  The join is thus a plain equality join that never multiplies rows,
    and adaptive execution splits a key that owns a large share of them.
    """
    order = [part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(f"of_{c}"))]
    last = F.min(F.struct((-F.unix_micros(since)).alias("age"), *order)).alias("last")
    by_day = records.where(F.col(key).isNotNull()).groupBy(key, utc_day(F.col(since)).alias("_day")).agg(last)
    # The key is wrapped so that the join shuffles the histories once more.  They are small, and adaptive
    # execution splits a large key only between two freshly shuffled sides.
    history = (by_day.groupBy(F.struct(F.col(key).alias("_key")).alias("_of"))
               .agg(F.sort_array(F.collect_list(F.struct("_day", "last"))).alias("_history")).select("_of._key", "_history"))
    known = F.filter("_history", lambda version: version["_day"] <= F.col(day))
    joined = rows.join(history, F.col(key) == F.col("_key"), "left").withColumn("_record", F.try_element_at(known, F.lit(-1))["last"])
    return joined.select(*rows.columns, *[F.col(f"_record.of_{c}").alias(c) for c in columns])
