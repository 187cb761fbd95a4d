"""Runs each operator over a folder of source tables: ``<folder>/<table>.parquet``.

Every function takes a session and the folder, applies its operator to the whole
table and returns one row per input row or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    capture_index,
    class_model,
    curriculum,
    host_quality,
    neighbour_graph,
    packing,
    phrase_mining,
    quality_rules_model,
    repeated_text,
    secret_scan,
    set_join,
    simhash,
)
from podium.llm.words import let
from podium.session import materialize, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, given its own and its host's failures."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    checked = materialize(host_quality.flatten_checks(host_quality.measure(docs).drop("text")), "document-checks")
    return host_quality.judge(checked, host_quality.host_verdicts(checked))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets found in every document."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    strong = F.filter("found", lambda f: f["kind"].isin(*secret_scan.STRONG))
    return found.select(
        "doc_id",
        *map(count, secret_scan.STRONG),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix takes of every document, in the order of training."""
    docs = read_table(spark, folder, "documents")
    return curriculum.curriculum_order(curriculum.mix_documents(docs))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    pieces = packing.cut_documents(read_table(spark, folder, "documents"))
    return packing.pack(materialize(pieces, "pieces"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from rules learnt on the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules_model.train(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        quality_rules_model.held_out(F.col("doc_id")).alias("held_out"),
        let(quality_rules_model.text_statistics(F.col("text")), model.score).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, then finds and reads each one back through the capture index."""
    archive = scratch_path(spark, "archive")
    captures = capture_index.write_archives(read_table(spark, folder, "pages"), archive)
    index = capture_index.open_index(archive, capture_index.write_index(captures, archive))
    records = capture_index.read_records(capture_index.locate(captures, index), archive, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbour_graph.nearest(vectors.where("vec_id % 50 = 0"), neighbour_graph.build_index(vectors))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    left = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a class model that never saw a fifth of them."""
    docs = read_table(spark, folder, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    texts = docs.select(
        "doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    return class_model.ClassModel(texts.where(~F.col("held_out"))).score(texts)


def phrases_by_attraction(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose parts occur together far more often than chance."""
    return phrase_mining.collocations(read_table(spark, folder, "documents"))


def shared_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by shared three-word runs, and which one to keep."""
    groups = set_join.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
