"""Names that are probably misspellings, and results without an athlete id traced to their athlete.

Two names at most two edits apart become equal when up to two characters are removed
from each.  So every name is listed under all spellings with up to two characters
left out, and names that share one are compared.  That finds every such pair with one
equality join: unlike names never meet, whatever part of the table a country holds, and
a popular first name brings nobody together.

The work is a few hundred short keys per distinct name of a country; rows are counted
before, so repeated rows and loads cost nothing more.  Names are numbered, and only numbers
travel with the keys; the text comes back for the pairs found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.staging import clean_rows
from podium.plans.histories import athlete_id_crosswalk, comparable_name
from podium.session import materialize

MOST_EDITS = 2


def _shortened() -> Column:
    """Digests of ``country_code`` with ``name`` and with all its spellings with one or two characters left out."""
    without_one = "transform(sequence(1, length(name)), i -> concat(left(name, i - 1), substr(name, i + 1)))"
    without_two = """flatten(transform(sequence(1, length(name) - 1), i -> transform(sequence(i + 1, length(name)),
        j -> concat(left(name, i - 1), substr(name, i + 1, j - i - 1), substr(name, j + 1)))))"""
    spellings = F.concat(
        F.array("name"), F.expr(without_one), F.when(F.length("name") > 1, F.expr(without_two)).otherwise(F.array())
    )
    return F.array_distinct(F.transform(spellings, lambda s: F.xxhash64("country_code", s)))


def misspelt_names(stg: DataFrame) -> DataFrame:
    """Names with a more frequent one of the same country within two edits, and the likeliest of those.

    ``likely_name`` is the nearest more frequent name, ties to the one with most rows,
    then to the first by code point.
    """
    names = (
        stg.where(F.col("nationality").isNotNull())
        .groupBy(F.col("nationality").alias("country_code"), comparable_name("athlete_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("name_rows"))
        .where("name <> ''")
    )
    names = materialize(names.withColumn("number", F.monotonically_increasing_id()), "names")
    # Both sides of the join below read this one shuffle.
    keyed = names.select("number", "name_rows", F.explode(_shortened()).alias("key")).repartition("key")
    more_frequent = keyed.withColumnsRenamed({"number": "likely_number", "name_rows": "likely_rows"})
    likely = names.select(
        "country_code",
        F.col("number").alias("likely_number"),
        F.col("name").alias("likely_name"),
        F.col("name_rows").alias("likely_rows"),
    )
    # The planner only knows the size of the names, not of all their spellings, which are too many to broadcast.
    pairs = (
        keyed.join(more_frequent.hint("merge"), "key")
        .where("likely_rows > name_rows")
        .select("number", "likely_number")
        .distinct()
        .join(names, "number")
        .join(likely, ["likely_number", "country_code"])
    )
    distance = F.levenshtein("name", "likely_name", MOST_EDITS).cast("long")
    best = F.min(F.struct("distance", (-F.col("likely_rows")).alias("rarity"), "likely_name"))
    return (
        pairs.withColumn("distance", distance)
        .where("distance > 0")
        .groupBy("country_code", "name", "name_rows")
        .agg(best.alias("best"))
        .select(
            "country_code",
            "name",
            "best.likely_name",
            "best.distance",
            "name_rows",
            (-F.col("best.rarity")).alias("likely_rows"),
        )
    )


def recover_missing_ids(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """The cleaned results without an athlete id, each with that of the athlete of the same name and birth date.

    The id is the one that stands for the person; it stays null if nobody matches.
    """
    name = comparable_name("athlete_name")
    lost = clean_rows(raw.where(F.col("athlete_id").isNull()))
    known = (
        stg.where(F.col("date_of_birth").isNotNull())
        .select("athlete_id", "date_of_birth", name.alias("_name"))
        .where("_name <> ''")
        .distinct()
        .join(athlete_id_crosswalk(stg), "athlete_id")
        .groupBy("date_of_birth", "_name")
        .agg(F.min("person_id").alias("_person"))
    )
    traceable = F.coalesce(F.col("date_of_birth").isNotNull() & (name != ""), F.lit(False))
    traced = (
        lost.where(traceable)
        .withColumn("_name", name)
        .join(known, ["date_of_birth", "_name"], "left")
        .withColumn("athlete_id", F.col("_person"))
        .select(lost.columns)
    )
    return traced.unionByName(lost.where(~traceable))
