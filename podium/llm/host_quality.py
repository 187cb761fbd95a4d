"""Rule-based quality filter with host-level verdicts.

Every document is measured against simple rules (length, repeated phrases,
symbols, repeated lines, shouting).  Failures are counted per host, each host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to
the hosts themselves, and hosts whose shrunk rate is too high are rejected as a
whole.  A small host with one bad page is therefore not condemned by it.

All steps are column expressions and aggregations.  Only one row per host is
shuffled for the rates; the verdicts are joined back to the documents, and Spark
broadcasts them when the written host table is small.

Defined results for unusual rows: a null text counts as empty and fails the
length rule; documents without a host form a host of their own; repeated rows are
judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.words import SPACE_RUN, WORD, let, split_words
from podium.session import materialize

SYMBOLS = "[#*$%&|<>]"

#: Words a document must have, and the largest share of its words in repeated phrases.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Most symbols and exclamation marks per word, and largest share of repeated lines.
MAX_SYMBOLS_PER_WORD = 0.3
MAX_SHOUTS_PER_WORD = 0.5
MAX_DUPLICATE_LINES = 0.5
#: Hosts with a higher shrunk failure rate are rejected.
MAX_HOST_RATE = 0.5


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            first,
            lambda acc, i: F.struct(
                (acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n"), (i + 3).alias("end")
            ),
            lambda acc: acc["n"],
        )

    def repeated(windows: Column) -> Column:
        """Start positions of the windows equal to a neighbour in sorted order."""

        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(windows, k)["h"] == x["h"], F.lit(False))

        kept = F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.array_sort(F.transform(kept, lambda x: x["i"]))

    def over_hashes(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            covered(let(windows, repeated))
        )

    def over_words(w: Column) -> Column:
        hashes = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        )
        return let(hashes, over_hashes)

    return let(words, over_words)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``checks`` holding the counts the rules need."""
    body = F.coalesce(F.col(text), F.lit(""))

    def line_counts(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("dup"),
        )

    def word_counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeat"))

    lines = let(F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)), line_counts)
    words = let(split_words(body), word_counts)
    return docs.withColumn(
        "checks",
        F.struct(
            words.alias("words"),
            lines.alias("lines"),
            F.length(F.regexp_replace(body, SPACE_RUN, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(body, F.lit("!")).cast("long").alias("n_shouts"),
        ),
    )


def flatten_checks(measured: DataFrame) -> DataFrame:
    """The counts as plain columns, with ``base_failed`` and ``rule_failed`` (any rule)."""
    c = F.col("checks")
    flat = measured.withColumns(
        {
            "n_words": c["words"]["n"],
            "word_chars": c["word_chars"],
            "n_symbols": c["n_symbols"],
            "n_lines": c["lines"]["n"],
            "n_dup_lines": c["lines"]["dup"],
            "n_repeat_words": c["words"]["repeat"],
            "n_shouts": c["n_shouts"],
        }
    ).drop("checks")
    n = F.col("n_words")
    base = (n < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * n)
    other = (
        (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * n)
        | (F.col("n_shouts") > MAX_SHOUTS_PER_WORD * n)
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    )
    return flat.withColumns({"base_failed": base, "rule_failed": base | other})


def host_verdicts(checked: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether it is rejected.

    The prior is a beta distribution with the mean and variance of the hosts' own
    rates (method of moments, weighted by documents).  If the hosts vary no more
    than chance would make them, the prior is as strong as all documents together.
    """
    hosts = materialize(
        checked.groupBy(F.col(host).alias("host")).agg(
            F.count(F.lit(1)).alias("host_docs"),
            F.sum(F.col("rule_failed").cast("long")).alias("host_failures"),
        ),
        "hosts",
    )
    n, k = F.col("host_docs"), F.col("host_failures")
    total = hosts.agg(F.sum(n), F.sum(k), F.count(F.lit(1)), F.sum(n * n)).first()
    docs, failed, n_hosts, squares = (float(x or 0) for x in total)
    mean = failed / docs if docs else 0.0
    spread = hosts.agg(F.sum(n * F.pow(k / n - mean, 2))).first()[0] or 0.0
    noise = mean * (1 - mean)
    freedom = docs - squares / docs if docs else 0.0
    between = max(0.0, (spread - (n_hosts - 1) * noise) / freedom) if freedom > 0 else 0.0
    strength = min(docs, noise / between - 1) if between > 0 else docs
    strength = max(strength, 1.0)
    rate = (k + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.withColumn("host_rate", rate).withColumn("host_rejected", F.col("host_rate") > max_rate)


def judge(checked: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """``checked`` with its host's rate and ``kept``: no rule failed and the host not rejected."""
    verdicts = hosts.select(
        F.col("host").alias("_host"), "host_rate", "host_rejected"
    )
    joined = checked.join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("rule_failed") & ~F.coalesce(F.col("host_rejected"), F.lit(False)))


def filter_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass their own rules and whose host is not rejected, columns unchanged.

    Texts are measured twice, once for the hosts and once for the filter, which
    costs less than moving or writing them between the two.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(host).alias("source"))
    checked = flatten_checks(measure(rows))
    return judge(checked, host_verdicts(checked)).where("kept").select("row.*")
