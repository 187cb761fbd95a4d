"""Places within each contest and ratings from who beat whom.

A contest is one event of one games year with results in one unit.  Neither question
needs pairs of athletes: places follow from one sorted numbering of all results, and
what an athlete receives in a contest is a running sum over the places behind.  A
contest that holds most of the table is split like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.numbering import number_rows
from podium.session import materialize

CONTEST = ["year", "sport", "event", "result_unit"]
#: The part of a rating that is passed on, and the error allowed relative to each rating before it is scaled.
PASSED_ON, TOLERANCE = 0.85, 0.0004
#: Places summed by one task.
_BLOCK = 100_000


def _placed(stg: DataFrame) -> DataFrame:
    """Every athlete's best result per contest with ``place``, ``athletes``, ``beaten`` and a number per contest."""
    value = F.col("result_value")
    merit = F.when(F.col("result_unit") == "seconds", 0.0 - value).otherwise(value + 0.0)
    best = (
        stg.dropna(subset=CONTEST)
        .where(F.abs(value) < float("inf"))
        .groupBy(*CONTEST, "athlete_id")
        .agg(F.max(merit).alias("merit"))
    )
    numbered = number_rows(best, [*CONTEST, F.desc("merit")], "number")
    ties = numbered.groupBy(*CONTEST, "merit").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("equal"))
    contests = ties.groupBy(*CONTEST).agg(F.min("first").alias("contest"), F.sum("equal").alias("athletes"))
    place = F.col("first") - F.col("contest") + 1
    places = ties.join(contests, CONTEST).select(
        *CONTEST,
        "merit",
        "contest",
        "athletes",
        place.alias("place"),
        (F.col("athletes") - place + 1 - F.col("equal")).alias("beaten"),
    )
    return numbered.drop("number").join(places, [*CONTEST, "merit"])


def event_placings(stg: DataFrame) -> DataFrame:
    """The place of every athlete in each contest by best result, and the share of rivals beaten.

    Less is better for seconds, more for every other unit.  Equal results share a
    place.  An athlete alone in a contest has no share.
    """
    merit = F.col("merit")
    return _placed(stg).select(
        *CONTEST,
        "athlete_id",
        F.when(F.col("result_unit") == "seconds", 0.0 - merit).otherwise(merit).alias("result_value"),
        "place",
        "athletes",
        F.when(F.col("athletes") > 1, F.col("beaten") / (F.col("athletes") - 1)).alias("beaten_share"),
    )


def _received(entries: DataFrame, shares: DataFrame) -> DataFrame:
    """What every athlete receives when each gives ``share`` to all who placed better, contest by contest."""
    given = entries.join(shares, "athlete", "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
    # Only a contest of several blocks has something behind the block.
    blocks = given.where("split").groupBy("contest", "block").agg(F.sum("share").alias("all"))
    worse = Window.partitionBy("contest").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    behind = blocks.select("contest", "block", F.sum("all").over(worse).alias("behind"))
    near = Window.partitionBy("contest", "block").orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        given.withColumn("near", F.coalesce(F.sum("share").over(near), F.lit(0.0)))
        .join(behind, ["contest", "block"], "left")
        .groupBy("athlete")
        .agg(F.sum(F.col("near") + F.coalesce("behind", F.lit(0.0))).alias("received"))
    )


def _combined(weights: Iterable[float], columns: Iterable[Column]) -> Column:
    return sum((float(w) * c for w, c in zip(weights, columns)), F.lit(0.0))


def athlete_ratings(stg: DataFrame) -> DataFrame:
    """Ratings in which a win counts as much as the beaten athlete's own rating makes it.

    Everyone passes on 85 % of their rating, one equal share for each time somebody beat
    them; those never beaten pass it on to all.  What reaches all is the same for
    everyone, so ratings are first worked out for a base of one each and then scaled
    to average one.

    Ratings are combined from a few directions (the method known as GMRES): the base, and
    what is new in each direction once it has been passed on.  Each pass over the
    placings adds one, and the best combination needs far fewer of them than passing on the base
    again and again.  If no athlete misses the rule by more than a part of the base, no rating
    is wrong by more than that part of itself.
    """
    placed = materialize(_placed(stg).select("athlete_id", "contest", "place", "athletes"), "contest-places")
    athletes = materialize(
        placed.groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("contests"), F.sum(F.col("place") - 1).alias("defeats"))
        .withColumn("athlete", F.monotonically_increasing_id()),
        "contest-athletes",
    )
    entries = materialize(
        placed.join(athletes.select("athlete_id", "athlete"), "athlete_id").select(
            "athlete", "contest", "place", F.floor(F.col("place") / _BLOCK).alias("block"), (F.col("athletes") >= _BLOCK).alias("split")
        ),
        "contest-entries",
    )
    ratings, directions = athletes.withColumn("d0", F.lit(1.0)), [F.col("d0")]
    sizes, passed_on, off = [1.0], np.zeros((1, 0)), 1.0
    while off > TOLERANCE:
        last = f"d{len(directions) - 1}"
        shares = ratings.where("defeats > 0").select("athlete", (PASSED_ON * F.col(last) / F.col("defeats")).alias("share"))
        passed = F.coalesce("received", F.lit(0.0)).alias("passed")
        ratings = materialize(
            ratings.join(_received(entries, shares), "athlete", "left").select(*ratings.columns, passed), "ratings"
        )
        *alike, size = ratings.agg(*[F.avg(F.col("passed") * d) for d in (*directions, F.col("passed"))]).first()
        if size is None:
            break
        # What was passed on is a part of each known direction and a new one at right angles to them.
        parts = np.array(alike) / sizes
        new = F.col("passed") - _combined(parts, directions)
        ratings = ratings.withColumn(f"d{len(directions)}", new).drop("passed")
        sizes.append(max(size - parts @ (parts * sizes), 0.0) or 1e-300)
        passed_on = np.column_stack([np.vstack([passed_on, np.zeros(len(directions) - 1)]), [*parts, 1.0]])
        kept = np.eye(*passed_on.shape) - passed_on
        base, scale = np.eye(len(sizes))[0], np.sqrt(sizes)
        weights = np.linalg.lstsq(kept * scale[:, None], base * scale, rcond=None)[0]
        directions.append(F.col(f"d{len(directions)}"))
        off = ratings.agg(F.max(F.abs(_combined(base - kept @ weights, directions)))).first()[0]
        rated = _combined(weights, directions)
    if size is None:
        return athletes.select("athlete_id", "contests", F.lit(1.0).alias("rating"))
    mean = ratings.agg(F.avg(rated).alias("mean"))
    return ratings.crossJoin(F.broadcast(mean)).select("athlete_id", "contests", (rated / F.col("mean")).alias("rating"))
