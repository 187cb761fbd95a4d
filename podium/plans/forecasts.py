"""Medal forecasts per country, and how the same method would have done at past games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weight of a games relative to the one after it, and years until the next games.
FADE, YEARS_APART = 0.9, 4


def medal_forecast(history: DataFrame) -> DataFrame:
    """Expected medals of every country at each games after its first, and at the next one.

    ``history`` is the medal history per country.  The forecast is the average of the
    country's medals at all games of the season since it was first listed, where each
    games counts nine tenths of the one after it.  A games where a country isn't listed
    counts as none.  ``medals`` is null for the games still to come.
    """
    total = F.col("gold") + F.col("silver") + F.col("bronze")
    won = history.select("games_type", "year", "country_code", total.alias("medals"))
    held = won.select("games_type", "year").distinct()
    coming = held.groupBy("games_type").agg((F.max("year") + YEARS_APART).alias("year")).withColumn("held", F.lit(False))
    # One row per games: a window over them is small.
    games = held.withColumn("held", F.lit(True)).unionByName(coming)
    games = games.withColumn("number", F.row_number().over(Window.partitionBy("games_type").orderBy("year")))
    countries = won.groupBy("games_type", "country_code").agg(F.min("year").alias("first"))
    results = (
        countries.join(games, "games_type")
        .where("year >= first")
        .join(won, ["games_type", "year", "country_code"], "left")
        .withColumn("medals", F.when(F.col("held"), F.coalesce("medals", F.lit(0))))
    )
    earlier = (
        Window.partitionBy("games_type", "country_code").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = F.pow(F.lit(1 / FADE), "number")
    forecast = F.sum(weight * F.col("medals")).over(earlier) / F.sum(weight).over(earlier)
    return (
        results.withColumn("forecast", forecast)
        .where("year > first")
        .select("games_type", "year", "country_code", F.col("medals").cast("long").alias("medals"), "forecast")
    )
