"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight schedule: its weight at evenly spaced moments of
training, linear in between.  The area under the schedule is the source's share
of the mix, limited to a number of passes over its text; what a limited source
cannot supply is shared out again by weight.  Documents are laid end to end in a
fixed pseudo-random order, and the point a document reaches in its source's
demand, put through the inverse of the cumulative schedule, is its position in
training.

Everything is column expressions, aggregations and windows.  Prefix sums run in
two levels, first over hash buckets and then inside one bucket, so a source that
holds a large share of all documents is spread over many tasks.

Defined results for unusual rows: a null text has size 0 and nothing of it is
taken; documents without a source form a source of their own; repeated rows each
take their own place; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.words import count_words, let
from podium.operators.numbering import number_rows
from podium.session import materialize

#: Passes over a source's text at most.
MAX_PASSES = 3
#: Hash buckets in which a source's documents are summed.
BUCKETS = 4096


def schedule_area(weights: Column) -> Column:
    """Area under a schedule over training time 0 to 1 (trapezoids)."""
    inner = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
    ends = (F.element_at(weights, 1) + F.element_at(weights, -1)) / 2
    return F.when(F.size(weights) > 1, (inner - ends) / (F.size(weights) - 1)).otherwise(F.element_at(weights, 1))


def targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``, shares of the total size by weight.

    A target stops at ``max_passes`` times the source's size.  The level at which
    the others stand, in words per unit of weight, rises until what is shared out
    equals the total; each round is one small aggregation.
    """
    size, weight = F.col("source_size"), F.col("weight")
    limit = size * max_passes
    total = sources.agg(F.sum(size)).first()[0] or 0
    level, limited = 0.0, -1
    while True:
        full = limit <= weight * F.lit(level)
        n, held, free = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))
        ).first()
        if n == limited or not free:
            break
        level, limited = (total - (held or 0)) / free, n
    return sources.withColumn("target", F.least(limit.cast("double"), weight * F.lit(float(level))))


def _invert(share: Column, weights: Column) -> Column:
    """The moment by which ``share`` (0 to 1) of the area under the schedule is reached."""
    steps = F.size(weights) - 1

    def find(sums: Column) -> Column:
        goal = share * F.element_at(sums, -1)
        step = F.least(F.size(F.filter(sums, lambda s: s <= goal)), steps)
        w0, w1 = F.element_at(weights, step), F.element_at(weights, step + 1)
        rest = goal - F.element_at(sums, step)
        root = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * rest, F.lit(0.0)))
        within = F.when(w0 + root > 0, 2 * rest / (w0 + root)).otherwise(F.lit(0.0))
        return (step - 1 + F.least(within, F.lit(1.0))) / steps

    areas = F.aggregate(
        F.slice(weights, 2, steps),
        F.struct(F.array(F.lit(0.0)).alias("sums"), F.element_at(weights, 1).alias("last")),
        lambda acc, w: F.struct(
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + (acc["last"] + w) / 2)).alias("sums"),
            w.alias("last"),
        ),
        lambda acc: acc["sums"],
    )
    return F.when(F.size(weights) > 1, let(areas, find)).otherwise(share)


def mix(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Assigns words and training positions to documents.

    ``sized`` has doc_id, source and size; ``sources`` one row per source with
    source_size, target and ``weights`` (its schedule).  Adds source_size, target,
    ``taken`` (words the mix takes, repeats counted) and ``positions`` (one per copy
    of the document, ascending; empty if nothing is taken).  Sources meet their
    target to the word: at most one document of a source is taken in part.
    """
    order = F.xxhash64("doc_id", "size")
    placed = sized.select("doc_id", "source", "size", order.alias("_order")).withColumn(
        "_bucket", F.shiftright("_order", 64 - BUCKETS.bit_length() + 1)
    )
    sums = placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_in_bucket"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sums.withColumn("_before", F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)))
        .join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            F.col("source").alias("_source"), F.col("_bucket").alias("_b"), "_before", "source_size", "target", "weights"
        )
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summed = placed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b"))
    )
    start = F.col("_before") + F.col("_inside")
    size, whole = F.col("size"), F.floor(F.col("target"))
    passes = F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(F.lit(0))
    last = F.greatest(F.lit(0), F.least(size, whole - passes * F.col("source_size") - start))
    copies = (passes + F.when(last > 0, 1).otherwise(0)).cast("int")

    def reached(copy: Column) -> Column:
        return F.least((copy * F.col("source_size") + start) / F.col("target"), F.lit(1.0))

    positions = F.when(
        (copies > 0) & (size > 0),
        F.transform(F.sequence(F.lit(0), copies - 1), lambda k: _invert(reached(k), F.col("weights"))),
    ).otherwise(F.array().cast("array<double>"))
    return summed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (passes * size + last).cast("long").alias("taken"),
        positions.alias("positions"),
    )


def curriculum_order(mixed: DataFrame) -> DataFrame:
    """Documents range-sorted by the position of their first copy, those not taken last."""
    return mixed.withColumn("position", F.get("positions", F.lit(0))).orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )


def source_sizes(sized: DataFrame) -> DataFrame:
    """Total size per source; written once, since every later step starts from it."""
    return materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")


def weighted_sources(sized: DataFrame) -> DataFrame:
    """Sources with weights 1, 2, 3 in turn and schedules that change over training.

    Light sources fade out, heavy ones come in late, and the others stay level.
    """
    named = number_rows(source_sizes(sized), [F.col("source").asc_nulls_last()], "place")
    weight = ((F.col("place") - 1) % 3 + 1).cast("double")
    change = weight - 2  # -1, 0 or 1
    schedule = F.array(*[weight * (1 + change * at) for at in (-0.5, 0.0, 0.5)])
    sources = named.select("source", "source_size", schedule.alias("weights"))
    return materialize(sources.withColumn("weight", schedule_area(F.col("weights"))), "weighted-sources")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix of all documents by their size in words, under the weights of ``weighted_sources``."""
    sized = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    return mix(sized, targets(weighted_sources(sized)))


def training_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents in training order, each repeated as often as the mix takes it.

    A document taken in part appears whole if at least half of it is taken.  Rows that
    share an id take the same places.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    places = (
        mix_documents(docs)
        .where("taken > 0")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max(F.slice("positions", F.lit(1), copies)).alias("positions"))
        .select("id", F.explode("positions").alias("position"))
    )
    rows = docs.select(F.struct("*").alias("row"))
    placed = rows.join(places, F.col("row.doc_id").eqNullSafe(F.col("id"))).orderBy("position", "id")
    return placed.select("row.*")
