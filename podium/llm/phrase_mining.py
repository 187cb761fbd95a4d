"""Phrases whose words occur together more often than chance, with exact counts.

Counting every run of up to five words would shuffle several times the text, though
hardly any run is frequent.  Toivonen's sampling avoids that:

1. A sample of the documents proposes the runs that look frequent, with a lowered
   threshold.
2. One pass over all documents counts the proposed runs and their negative border: a
   run is counted where the runs without its first and without its last word were both
   proposed.  All single words are counted.  Border runs, nearly all of them rare, are
   counted by a 64-bit hash instead of their words, since they are most of what is shuffled.
3. A border run that turns out frequent was overlooked, and longer runs may have been too.
   A further pass then counts, word by word, these runs and what they open up, of any
   length, which closes the search: each part of a frequent run is frequent and so is
   found before it.  Runs that share a hash are told apart here.

Every run that occurs often enough is thus counted over all documents, whatever the
sample held.

Scale: proposed runs are kept as a bitmap of fixed size, never as a growing list.  Two
runs that share a bit only cause some needless counting.  Tasks sum their counts before
the shuffle, so a very common word or phrase costs no more than another.

Defined results for unusual rows: null, empty and blank texts have no words; a null
language is ``und``; repeated rows count each time; a very long text is cut into parts
that share their ends, so no run is lost or counted twice; an empty table has no
phrases.  Other columns of the input are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.session import materialize

MAX_WORDS = 5
#: Documents sampled, and the share of the expected count a run needs to be proposed.
_SAMPLE, _LOWERED = 1 / 8, 0.8
#: Bits of the bitmap of proposed runs: 2**27 bits are 16 MB.
_BITS = 27
#: Tokens counted at once.
_TOKENS = 300_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(
    ascii_uppercase.encode() + b"\t" + _ENDS, ascii_lowercase.encode() + b" " + b"\n" * len(_ENDS)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbering(dict):
    """Numbers tokens as they come; 0 is the empty token and 1 the end of a piece."""

    def __init__(self):
        super().__init__({b"": 0, b"\n": 1})

    def __missing__(self, token: bytes) -> int:
        self[token] = number = len(self)
        return number


class _Tokens:
    """The words of some texts of one language, and the runs that start at each of them."""

    def __init__(self, texts: list[bytes], lang: str):
        numbers = _Numbering()
        joined = b" \n ".join(t.translate(_FOLD).replace(b"\n", b" \n ") for t in texts)
        tokens = joined.split(b" ")
        at = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        self.at = at[at > 0]
        self.words = pa.array(list(numbers), pa.binary()).cast(pa.string())
        seed = xxhash.xxh32_intdigest(lang.encode())
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers))

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: which positions start a run inside a piece, and the runs' hashes."""
        word = self.hashes[self.at]
        inside, hashed = self.at > 1, word
        for size in range(1, MAX_WORDS + 1):
            if size > 1:
                inside = inside[:-1] & (self.at[size - 1 :] > 1)
                hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint64(29))) * _MIX + word[size - 1 :]
            yield size, inside, hashed


def _bit(hashed: np.ndarray) -> np.ndarray:
    return ((hashed * _MIX) >> np.uint64(64 - _BITS)).astype(np.int64)


def _has(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of bounded length, cut at the ends of its pieces."""
    start = 0
    while len(text) - start > 8 * _TOKENS:
        ends = [text.rfind(bytes([e]), start, start + 8 * _TOKENS) for e in _ENDS]
        cut = max(ends) + 1
        if cut <= start:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Tokens]]:
    """The words of each language in a task, some millions at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for part in _parts(text.as_py()):
                held.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] > 6 * _TOKENS:
                    yield lang, _Tokens(held.pop(lang), lang)
                    del sizes[lang]
    for lang, texts in held.items():
        yield lang, _Tokens(texts, lang)


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.where(F.length("text") > 0).select(lang.alias("lang"), F.col("text").cast("binary").alias("text"))


def _bitmap(bits: DataFrame) -> np.ndarray:
    """The bitmap with the given ``bit`` numbers set; its size doesn't depend on their number."""
    value = F.expr("bit_or(shiftleft(1L, bit % 64))")
    words = bits.groupBy(F.shiftright("bit", 6).cast("int").alias("at")).agg(value.alias("value")).toArrow()
    bitmap = np.zeros(1 << (_BITS - 6), np.int64)
    bitmap[words["at"].to_numpy()] = words["value"].to_numpy()
    return bitmap.view(np.uint8)


def _send(spark: SparkSession, bitmap: np.ndarray) -> Broadcast:
    """Broadcasts a bitmap packed, since every copy of it is written to disk."""
    return spark.sparkContext.broadcast(zlib.compress(bitmap.tobytes(), 1))


def _unpack(sent: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sent.value), np.uint8)


def _propose(texts: DataFrame, min_count: int) -> np.ndarray:
    """The bitmap of the runs that seem frequent in a sample, found size by size."""
    sample = materialize(texts.sample(_SAMPLE, seed=1), "sample")
    bitmap = np.zeros(1 << (_BITS - 3), np.uint8)
    for counted_size in range(1, MAX_WORDS):
        sent = _send(texts.sparkSession, bitmap)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _unpack(sent)
            for _, tokens in _chunks(batches):
                for size, inside, hashed in tokens.runs():
                    counted = inside if size == 1 else inside & shorter[:-1] & shorter[1:]
                    bits = _bit(hashed)
                    if size == counted_size:
                        break
                    shorter = counted & _has(known, bits)
                found, n = np.unique(bits[counted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n)], names=["bit", "n"])

        counts = sample.mapInArrow(count, "bit int, n long").groupBy("bit").agg(F.sum("n").alias("n"))
        bitmap = bitmap | _bitmap(counts.where(F.col("n") >= min_count * _SAMPLE * _LOWERED))
    return bitmap


def _count(texts: DataFrame, proposed: np.ndarray, before: np.ndarray | None, min_count: int) -> DataFrame:
    """(run, hashed, n) of the frequent ones among the proposed runs and their border.

    A run is its language, a line end and its words; the run without words counts all words
    of its language.  Border runs have a hash instead.  With ``before``, the runs proposed in
    the first pass, only others are counted, and what they open up, all as words.
    """
    sent = [_send(texts.sparkSession, bitmap) for bitmap in (proposed, before) if bitmap is not None]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["run", "hashed", "n"]
        maps = [_unpack(s) for s in sent]
        for lang, tokens in _chunks(batches):
            known = [None] * len(maps)
            codes = None
            for size, inside, hashed in tokens.runs():
                bits = _bit(hashed)
                counted = [inside if k is None else inside & k[:-1] & k[1:] for k in known]
                known = [c & _has(m, bits) for c, m in zip(counted, maps)]
                if before is not None:
                    known[0] |= counted[0] & ~counted[1]  # what an overlooked run opens up may open up more
                at = np.flatnonzero(counted[0])
                if not len(at):
                    break
                # Exact numbers of the runs: that of the run without its last word, then the last word.
                last = tokens.at[at + size - 1]
                keys = last if codes is None else codes[at] << 32 | last
                _, first, code, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                codes = np.zeros(len(tokens.at), np.int64)
                codes[at] = code
                starts = at[first]
                spelt = known[0][starts]
                if before is None:
                    border = (hashed[starts[~spelt]] * _MIX).view(np.int64)
                    columns = [pa.nulls(len(border), pa.string()), pa.array(border), pa.array(n[~spelt])]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    if size == 1:
                        columns = [pa.array([f"{lang}\n"]), pa.nulls(1, pa.int64()), pa.array([len(at)])]
                        yield pa.RecordBatch.from_arrays(columns, names=names)
                else:
                    spelt &= ~known[1][starts]
                starts, n = starts[spelt], n[spelt]
                words = [tokens.words.take(pa.array(tokens.at[starts + i])) for i in range(size)]
                phrases = words[0] if size == 1 else pc.binary_join_element_wise(*words, " ")
                runs = pc.binary_join_element_wise(lang, phrases, "\n")
                yield pa.RecordBatch.from_arrays([runs, pa.nulls(len(n), pa.int64()), pa.array(n)], names=names)

    counts = texts.mapInArrow(count, "run string, hashed long, n long")
    sums = counts.groupBy("run", "hashed").agg(F.sum("n").alias("n"))
    return materialize(sums.where((F.col("n") >= min_count) | F.col("run").endswith("\n")), "frequent-runs")


def frequent_runs(docs: DataFrame, min_count: int = 100) -> DataFrame:
    """(lang, size, phrase, n): every run of one to five words that occurs ``min_count`` times or more.

    The phrase of size 0 holds the number of all words of the language.
    """
    texts = _texts(docs)
    proposed = _propose(texts, min_count)
    found = _count(texts, proposed, None, min_count)
    border = found.where("run is null").select(F.shiftrightunsigned("hashed", 64 - _BITS).cast("int").alias("bit"))
    overlooked = _bitmap(border)
    if overlooked.any():
        found = found.union(_count(texts, proposed | overlooked, proposed, min_count))
    phrase = F.substring_index("run", "\n", -1)
    lang = F.left("run", F.length("run") - F.length(phrase) - 1)
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).cast("long")
    return found.where("run is not null").select(lang.alias("lang"), size.alias("size"), phrase.alias("phrase"), "n")


def _part(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two to five words whose parts attract each other most, ``top`` per language.

    A phrase is cut in two wherever possible; ``score`` is a thousand times the number of
    its occurrences over that expected if the parts were independent, for the cut where
    this is smallest.  Phrases that only occur inside a longer one are left out.
    """
    runs = frequent_runs(docs, min_count)
    phrases = runs.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)).alias("cut")).select(
        "lang",
        "phrase",
        "size",
        F.col("n").alias("a"),
        "cut",
        _part("words", F.lit(1), F.col("cut")).alias("left"),
        _part("words", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"),
    )
    counts = runs.where("size > 0")
    totals = runs.where("size = 0").select("lang", F.col("n").alias("total"))
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    a, total, l, r = (F.col(c).cast("decimal(38,0)") for c in ("a", "total", "l", "r"))
    observed, expected = a * total * 1000, l * r
    score = ((observed - observed % expected) / expected).cast("long")
    weakest = scored.groupBy("lang", "phrase", "size", "a", "total").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    )
    # A longer phrase that occurs as often does so through one that is longer by a word.
    inner = F.array(_part("words", F.lit(1), F.col("size") - 1), _part("words", F.lit(2), F.col("size") - 1))
    inside = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    longer = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(longer, ["lang", "phrase"], "left")
        .where(F.coalesce(F.col("longer") < F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
