"""Monthly delay of destination airports and airlines.

Every valid flight gives two delay entries in one pass over the data: one for
its destination airport (record type 1, code ``dest_airport_id``, name
``dest``) and one for its airline (record type 2, code ``airline_id``, name
``unique_carrier``). An entry's value is the normalized delay: 4.0 for a
cancelled flight, otherwise arrival delay minutes divided by scheduled elapsed
minutes.

Monthly totals (entry count and delay sum per type, code, year and month) are
mergeable, so they are computed with map-side partial aggregation: the shuffle
carries at most one row per key and map task, even when one airline holds a
third of all flights. Everything after the totals (ranking, series, summaries)
works on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AIRPORT = 1
AIRLINE = 2
CANCELLED_PENALTY = 4.0
KEY = ["record_type", "code", "year", "month"]


def normalized_delay(penalty: float = CANCELLED_PENALTY):
    """4.0 (``penalty``) if cancelled, else delay minutes / scheduled minutes."""
    return (F.when(F.col("cancelled") == 1, F.lit(penalty))
            .otherwise(F.try_divide(F.col("arr_delay_minutes"), F.col("crs_elapsed"))))


def delay_entries(valid: DataFrame, penalty: float = CANCELLED_PENALTY,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Two entries per valid flight: (record_type, code, name, year, month, cancelled, value).

    ``keep`` names further columns of the flights to carry along.
    """
    value = normalized_delay(penalty)
    both = F.array(
        F.struct(F.lit(AIRPORT).alias("record_type"), F.col("dest_airport_id").alias("code"),
                 F.col("dest").alias("name")),
        F.struct(F.lit(AIRLINE).alias("record_type"), F.col("airline_id").alias("code"),
                 F.col("unique_carrier").alias("name")),
    )
    return (valid.select("year", "month", "cancelled", value.alias("value"), *keep,
                         F.inline(both))
            .select("record_type", "code", "name", "year", "month", "cancelled", "value", *keep))


def monthly_totals(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entry count, delay sum and one of the names per (record_type, code, year, month) and ``keep``.

    The name is first a grouping key, so the heavy aggregation over all
    entries is a hash aggregate on fixed-width buffers; the few names a code
    has in a month are then collapsed with ``min`` on the small result.
    """
    by_name = (entries.groupBy(*KEY, *keep, "name")
               .agg(F.count(F.lit(1)).alias("flights"), F.sum("value").alias("delay_sum")))
    return (by_name.groupBy(*KEY, *keep)
            .agg(F.sum("flights").alias("flights"), F.sum("delay_sum").alias("delay_sum"),
                 F.min("name").alias("name")))


def with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_delay", F.col("delay_sum") / F.col("flights"))


def entity_activity(totals: DataFrame) -> DataFrame:
    """Valid flights per (record_type, code) over the whole period."""
    return totals.groupBy("record_type", "code").agg(F.sum("flights").alias("flights"))


def busiest(activity: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` codes per record type by flights, ties to the smaller code.

    The window runs over the activity table (one row per entity), and Spark
    plans it with a per-partition group limit before the exchange.
    """
    order = Window.partitionBy("record_type").orderBy(F.desc("flights"), F.asc("code"))
    return (activity.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k))


def keep_busiest(totals: DataFrame, top: DataFrame) -> DataFrame:
    """Monthly rows of the ranked codes, with their rank.

    ``top`` holds at most ``k`` rows per record type, a size fixed by ``k``,
    so it is broadcast and the series never shuffles.
    """
    ranks = F.broadcast(top.select("record_type", "code", "rank"))
    return totals.join(ranks, ["record_type", "code"], "inner")


def report_rows(totals: DataFrame, k: int = 5) -> DataFrame:
    """The monthly series of the ``k`` busiest airports and airlines.

    ``totals`` is read twice, so callers pass a stored table.
    """
    top = busiest(entity_activity(totals), k)
    series = with_mean(keep_busiest(totals, top))
    return series.select("record_type", "code", "rank", "year", "month", "name",
                         "flights", "mean_delay")


def with_entity_names(top: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Ranked codes with short and full names (null when the id is unknown).

    The dimension tables are joined without a hint; Spark measures them and
    broadcasts them when they are small, which airport and carrier lists are.
    """
    names = (airports.select(F.lit(AIRPORT).alias("record_type"), F.col("airport_id").alias("code"),
                             F.col("code").alias("short_name"), "full_name")
             .unionByName(carriers.select(F.lit(AIRLINE).alias("record_type"),
                                          F.col("airline_id").alias("code"),
                                          F.col("code").alias("short_name"), "full_name")))
    return top.join(names, ["record_type", "code"], "left")
