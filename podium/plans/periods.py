"""How many different athletes took part in any span of games years, from stored summaries.

Yearly counts don't add up, since athletes return.  Each games year is stored as a
HyperLogLog sketch of its athletes, a few kilobytes whatever their number.  Sketches
can be merged, and merging a year twice changes nothing.  So spans of 1, 2, 4, ... years
are merged once, and every period is the union of two of them that may overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

#: 2**14 registers give a relative error of about 0.8 %.
_SIZE = 14


def yearly_athletes(stg: DataFrame) -> DataFrame:
    """One summary of the athletes per games year; results are read for this only."""
    return stg.where(F.col("year").isNotNull()).groupBy("year").agg(F.hll_sketch_agg("athlete_id", _SIZE).alias("athletes"))


def athletes_by_period(summaries: DataFrame) -> DataFrame:
    """The approximate number of athletes for every span between two of the summarised years."""
    years = [r["year"] for r in summaries.select("year").orderBy("year").collect()]  # one row per games year
    if not years:
        year = F.col("year")
        return summaries.select(year.alias("from_year"), year.alias("to_year"), F.lit(0.0).alias("approx_athletes"))
    place = F.array_position(F.array(*map(F.lit, years)), F.col("year")) - 1
    spans = summaries.select(F.lit(0).alias("level"), place.alias("first"), "athletes")
    level, merged = spans, spans
    for k in range(1, len(years).bit_length()):
        half = 1 << (k - 1)
        later = level.select((F.col("first") - half).alias("first"), F.col("athletes").alias("more"))
        level = materialize(
            level.join(later, "first").select(F.lit(k).alias("level"), "first", F.hll_union("athletes", "more").alias("athletes")),
            "merged-years",
        )
        merged = merged.unionByName(level)
    periods = []
    for i, start_year in enumerate(years):
        for j, end_year in enumerate(years[i:], i):
            k = (j - i + 1).bit_length() - 1
            periods.append((start_year, end_year, k, i, j + 1 - (1 << k)))
    columns = "from_year long, to_year long, level int, first long, second long"
    wanted = summaries.sparkSession.createDataFrame(periods, columns)
    start = merged.withColumnRenamed("athletes", "start")
    end = merged.select("level", F.col("first").alias("second"), F.col("athletes").alias("end"))
    count = F.hll_sketch_estimate(F.hll_union("start", "end")).cast("double")
    return wanted.join(start, ["level", "first"]).join(end, ["level", "second"]).select(
        "from_year", "to_year", count.alias("approx_athletes")
    )
