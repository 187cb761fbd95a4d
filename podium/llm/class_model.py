"""Language-model scores from a class-based bigram model.

Words are put into classes by exchange clustering: a word moves to the class in
which the classes' bigrams best predict the text, until no move helps.  A text's
probability is the product of the probabilities of each class given the one
before and of each word given its class, both smoothed.

All words of all training texts are counted.  The exchange starts with the commonest
ones, and with the rarer ones in groups by their last two bytes, so its bigram table has
a fixed size, however large the corpus is.  Then the classes on either side of each rarer
word are counted, and each goes to the class that these counts fit best.  Only words that
no training text has keep the class of their group.

Counts and classes of the commonest words, at most ``COMMON_WORDS``, are sent to every
task; the rarer words of the texts are joined to theirs.  None of those has a large share
of the tokens, so the join has no hot keys.

Defined results for unusual rows: a null, empty or blank text consists of one end
token; repeated rows count and are scored one by one; documents without an id
belong to the training texts; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

#: Words whose counts are sent to all tasks, at most.
COMMON_WORDS = 200_000
#: Words that the exchange moves one by one, groups of rarer words, and classes.
CLUSTERED_WORDS = 1024
ENDINGS = 127
CLASSES = 48
#: Added to every count.
SMOOTHING = 0.5
#: Rounds of exchanges at most.
ROUNDS = 10
_WORDS_AT_ONCE = 300_000
_TEXTS_AT_ONCE = 2_500


def ending_group(word: bytes) -> int:
    """The group of a rarer word, by its last two bytes."""
    return CLUSTERED_WORDS + zlib.crc32(word[-2:]) % ENDINGS


#: The end of a text is an item of its own, after the words and the groups.
END = CLUSTERED_WORDS + ENDINGS
ITEMS = END + 1


class _Items(dict):
    """Word to item; rarer words are worked out when asked for."""

    def __missing__(self, word: bytes) -> int:
        return ending_group(word)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over a binary column ``text``, summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def result() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or b"").lower().split())
                if len(counts) > _WORDS_AT_ONCE:
                    yield result()
        yield result()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(vocabulary: DataFrame, most: int = COMMON_WORDS) -> list[tuple[bytes, int]]:
    """The words above the lowest power of two that at most ``most`` words reach, commonest first."""
    sizes = vocabulary.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()  # at most 63 rows
    total, lowest = 0, 63
    for power, words in sorted(((r[0], r[1]) for r in sizes), reverse=True):
        total += words
        if total > most:
            break
        lowest = power
    found = vocabulary.where(F.col("n") >= F.lit(2**lowest if lowest < 63 else 2**62)).toPandas()
    return sorted(zip(map(bytes, found["word"]), found["n"].tolist()), key=lambda w: (-w[1], w[0]))


def count_bigrams(texts: DataFrame, items: dict[bytes, int]) -> np.ndarray:
    """How often each item follows each other one; a text begins and finishes with the end item."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, counts = _Items(shared.value), np.zeros(ITEMS * ITEMS, np.int64)
        for batch in batches:
            tokens = [END]
            for text in batch.column(0):
                tokens += map(item.__getitem__, (text.as_py() or b"").lower().split())
                tokens.append(END)
            codes = np.array(tokens, np.int64)
            counts += np.bincount(codes[:-1] * ITEMS + codes[1:], minlength=ITEMS * ITEMS)
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], names=["pair", "n"])

    found = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    summed = found.toPandas()  # at most ITEMS squared rows
    table = np.zeros(ITEMS * ITEMS, np.int64)
    table[summed["pair"].to_numpy(np.int64)] = summed["n"]
    return table.reshape(ITEMS, ITEMS)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each item; the end item, the last one, keeps a class of its own."""
    items = len(bigrams)
    counts = bigrams.astype(np.float64)
    weight = counts.sum(axis=0)
    group = np.empty(items, np.int64)
    group[np.argsort(-weight, kind="stable")] = np.arange(items) % (classes - 1)
    group[-1] = classes - 1
    member = np.eye(classes)[group]
    table = member.T @ counts @ member
    for _ in range(rounds):
        moved = 0
        for item in np.argsort(-weight[:-1], kind="stable"):
            own, itself = group[item], counts[item, item]
            member[item] = 0
            after, before = counts[item] @ member, counts[:, item] @ member
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= itself
            # What each class would gain by taking the item in: cells, then row and column sums.
            cells = (_entropy(table + after) - _entropy(table)).sum(axis=1)
            cells += (_entropy(table.T + before) - _entropy(table.T)).sum(axis=1)
            inner = table.diagonal()
            cells += _entropy(inner + after + before + itself) + _entropy(inner)
            cells -= _entropy(inner + after) + _entropy(inner + before)
            # The other classes' bigrams with the item count wherever it goes.
            rows, columns = table.sum(axis=1) + before, table.sum(axis=0) + after
            sums = _entropy(rows + after.sum() + itself) - _entropy(rows)
            sums += _entropy(columns + before.sum() + itself) - _entropy(columns)
            gain = (cells - sums)[:-1]
            best = int(np.argmax(gain))
            if own < classes - 1 and gain[best] <= gain[own] + 1e-9:
                best = int(own)
            moved += best != own
            group[item] = best
            member[item, best] = 1
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
        if not moved:
            break
    return group


def learn_classes(
    texts: DataFrame, items: dict[bytes, int], group: np.ndarray, pairs: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """(word, n, class) of all words that the exchange did not move one by one, and their classes' neighbours.

    ``group`` has the class of each item and ``pairs`` the bigrams of the classes.  The
    neighbours are counted per class of the word: the classes after it, first those of
    words moved one by one, then those of other words' groups, and likewise before it.
    Last come the classes that the words' own groups had.
    """
    shared = texts.sparkSession.sparkContext.broadcast(items)
    side, sides = 2 * CLASSES, 4 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = _Items(shared.value)
        columns = (batch.column(0) for batch in batches)
        for some in (column[at : at + _TEXTS_AT_ONCE] for column in columns for at in range(0, len(column), _TEXTS_AT_ONCE)):
            number: dict = {None: 0}
            tokens = [0]
            for text in some:
                tokens += [number.setdefault(word, len(number)) for word in (text.as_py() or b"").lower().split()]
                tokens.append(0)
            own = np.array([END, *(item[word] for word in number if word is not None)])
            codes = np.array(tokens, np.int64)
            in_groups = (own[codes] >= CLUSTERED_WORDS) & (codes > 0)
            classes = group[own[codes]] + CLASSES * in_groups
            inner = np.flatnonzero(in_groups)
            # The class after a word, then the one before it.
            seen = np.concatenate([codes[inner] * sides + classes[inner + 1], codes[inner] * sides + side + classes[inner - 1]])
            seen, n = np.unique(seen, return_counts=True)
            first = np.flatnonzero(np.diff(seen // sides, prepend=-1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(seen)), pa.int32()), pa.array(n * sides + seen % sides))
            words = pa.array(list(number), pa.binary()).take(pa.array(seen[first] // sides))
            yield pa.RecordBatch.from_arrays([words, lists], names=["word", "around"])

    rows, columns = pairs.sum(axis=1), pairs.sum(axis=0)
    after = np.log((pairs + SMOOTHING) / (rows[:, None] + SMOOTHING * CLASSES)).T
    before = np.log((pairs + SMOOTHING) / (columns + SMOOTHING * CLASSES))
    fit = np.concatenate([after, after, before, before])[:, :-1]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, totals = ["word", "n", "class", "beside"], np.zeros((CLASSES, sides + CLASSES), np.int64)

        def fitted(words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
            n = counts[:, :side].sum(axis=1).astype(np.int64)
            best = np.argmax(counts @ fit, axis=1).astype(np.int32)
            np.add.at(totals[:, :sides], best, counts.astype(np.int64))
            groups = np.array([ending_group(word) for word in words.to_pylist()], np.int64)
            np.add.at(totals, (best, sides + group[groups]), n)
            return pa.RecordBatch.from_arrays([words, pa.array(n), pa.array(best), pa.nulls(len(n), pa.int32())], names=names)

        last, held = None, None  # the rows of a word may go on in the next batch
        for batch in batches:
            words, around = batch.column(0), batch.column(1)
            if not len(words):
                continue
            first = np.append(True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
            packed = around.flatten().to_numpy()
            row = np.repeat(np.cumsum(first) - 1, np.diff(around.offsets.to_numpy()))
            counts = np.bincount(row * sides + packed % sides, packed // sides, first.sum() * sides).reshape(-1, sides)
            if last is not None and last.equals(words[0]):
                counts[0] += held
            elif last is not None:
                yield fitted(pa.array([last.as_py()], pa.binary()), held[None])
            distinct = words.filter(pa.array(first))
            yield fitted(distinct[:-1], counts[:-1])
            last, held = distinct[-1], counts[-1]
        if last is not None:
            yield fitted(pa.array([last.as_py()], pa.binary()), held[None])
        # The task's sums per class come as rows without a word.
        own, beside = np.nonzero(totals)
        columns = [pa.array(x.astype(np.int32)) for x in (own, beside)]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(own), pa.binary()), pa.array(totals[own, beside]), *columns], names=names)

    found = texts.select("text").mapInArrow(count, "word binary, around array<long>")
    by_word = found.repartition("word").sortWithinPartitions("word")
    chosen = materialize(by_word.mapInArrow(choose, "word binary, n long, class int, beside int"), "word-classes")
    summed = chosen.where("word is null").groupBy("class", "beside").agg(F.sum("n").alias("n")).toPandas()
    neighbours = np.zeros((CLASSES, sides + CLASSES))
    neighbours[summed["class"], summed["beside"]] = summed["n"]
    return chosen.where("word is not null").select("word", "n", "class"), neighbours


def class_bigrams(bigrams: np.ndarray, group: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, with every word in the class learnt for it.

    Exact wherever one of two words was moved one by one.  Of two others the second one's
    group is known, and its class is spread as the words of that group are.
    """
    single = np.eye(CLASSES)[group]
    single[CLUSTERED_WORDS:END] = 0
    followed, before_group, preceded, _, from_group = np.split(neighbours, 5, axis=1)
    spread = from_group.T / np.maximum(from_group.sum(axis=0), 1)[:, None]
    return single.T @ bigrams @ single + followed + preceded.T + before_group @ spread


#: Added in a path to the class of a word that is still to be looked up.
_OPEN = 128


class ClassModel:
    """Class bigrams and word emissions, learnt from ``texts`` (binary column ``text``)."""

    def __init__(self, texts: DataFrame):
        self.vocabulary = materialize(count_words(texts), "vocabulary")
        documents = texts.count()
        words, tokens = self.vocabulary.agg(F.count(F.lit(1)), F.sum("n")).first()
        self.tokens = (tokens or 0) + documents
        self.distinct = words + (documents > 0)
        self.ends = documents
        self.common = common_words(self.vocabulary)
        clustered = {word: i for i, (word, _) in enumerate(self.common[:CLUSTERED_WORDS])}
        items = {word: clustered.get(word, ending_group(word)) for word, _ in self.common}
        bigrams = count_bigrams(texts, items)
        self.group = exchange(bigrams)
        member = np.eye(CLASSES)[self.group]
        self.learnt, neighbours = learn_classes(texts, items, self.group, member.T @ bigrams @ member)
        pairs = class_bigrams(bigrams, self.group, neighbours)
        self.classes = {word: int(self.group[i]) for word, i in clustered.items()}
        # What each class emits: its words' counts, smoothed, and one more word for those never seen.
        size = np.full(CLASSES, SMOOTHING)
        size[CLASSES - 1] += self.ends + SMOOTHING
        for word, n in self.common[:CLUSTERED_WORDS]:
            size[self.classes[word]] += n + SMOOTHING
        for found, n in self.learnt.groupBy("class").agg(F.sum(F.col("n") + SMOOTHING)).collect():  # at most CLASSES rows
            size[found] += n
        self.class_size = np.log10(size)
        if len(self.common) > len(clustered):
            others = self.learnt.where(F.col("n") >= self.common[-1][1]).toPandas()  # at most COMMON_WORDS rows
            self.classes |= zip(map(bytes, others["word"]), others["class"].tolist())
        self.transition = np.log10((pairs + SMOOTHING) / (pairs.sum(axis=1, keepdims=True) + SMOOTHING * CLASSES))

    def _looked_up(self, scan: DataFrame) -> DataFrame:
        """Adds what is known of each text's rarer words: _known, _weight, their places and classes."""
        rarer = scan.select("row", F.posexplode("rarer").alias("place", "word"))
        counts = rarer.join(self.learnt, "word").groupBy("row").agg(
            F.count(F.lit(1)).alias("_known"),
            F.sum(F.log10(F.col("n") + SMOOTHING)).alias("_weight"),
            F.collect_list(F.struct("place", "class")).alias("_found"),
        )
        return scan.join(counts, "row", "left").withColumns({"places": F.col("_found.place"), "found": F.col("_found.class")})

    def score(self, texts: DataFrame) -> DataFrame:
        """Adds n_tokens, n_known, train_tokens, base_score (word frequencies alone) and score."""
        kept = [f for f in texts.schema if f.name != "text"]
        transition, class_size = self.transition, self.class_size

        @F.pandas_udf("double")
        def along(paths: pd.Series, places: pd.Series, found: pd.Series) -> pd.Series:
            whole = (_completed(*columns) for columns in zip(paths, places, found))
            return pd.Series([transition[p[:-1], p[1:]].sum() - class_size[p[1:]].sum() for p in whole], dtype=float)

        known, n_rarer = F.coalesce("_known", F.lit(0)), F.size("rarer")
        weight = F.col("weight") + F.coalesce("_weight", F.lit(0.0)) + (n_rarer - known) * float(np.log10(SMOOTHING))
        all_words = float(np.log10(self.tokens + SMOOTHING * (self.distinct + 1)))
        return self._looked_up(self._scan(texts, kept)).select(
            *[f.name for f in kept],
            "n_tokens",
            (F.col("n_known") + known).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (weight - F.col("n_tokens") * all_words).alias("base_score"),
            (weight + along("path", "places", "found")).alias("score"),
        )

    def _scan(self, texts: DataFrame, kept: list) -> DataFrame:
        """What each text's common words give, the ``path`` of its classes and its ``rarer`` words."""
        logs = {word: float(np.log10(n + SMOOTHING)) for word, n in self.common}
        shared = texts.sparkSession.sparkContext.broadcast((self.classes, logs))
        endings = self.group + _OPEN
        end_weight, end_known = float(np.log10(self.ends + SMOOTHING)), int(self.ends > 0)
        names = [f.name for f in kept]

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            (classes, logs), source = shared.value, uuid.uuid4().hex
            done = 0
            for batch in batches:
                rows = []
                for text in batch["text"]:
                    words = (text or b"").lower().split()
                    path = [classes[w] if w in classes else endings[ending_group(w)] for w in words]
                    weights = [*map(logs.get, words)]
                    rarer = [word for word, w in zip(words, weights) if w is None]
                    common = len(words) - len(rarer)
                    total = sum(w for w in weights if w is not None) + end_weight
                    rows.append((f"{source}-{done}", len(words) + 1, common + end_known, total, bytes(path), rarer))
                    done += 1
                found = pd.DataFrame(rows, columns=["row", "n_tokens", "n_known", "weight", "path", "rarer"])
                yield pd.concat([batch[names].reset_index(drop=True), found], axis=1)

        own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
        schema = f"{own}row string, n_tokens long, n_known long, weight double, path binary, rarer array<binary>"
        return materialize(texts.mapInPandas(scan, schema), "scanned-texts")


def _completed(path: bytes, places: np.ndarray | None, classes: np.ndarray | None) -> np.ndarray:
    """The classes of a whole text with its ends, given those found for its rarer words."""
    codes = np.frombuffer(path, np.uint8).astype(np.int64)
    still_open = np.flatnonzero(codes >= _OPEN)
    codes[still_open] -= _OPEN
    if places is not None:
        codes[still_open[np.asarray(places, np.int64)]] = classes
    return np.concatenate([[CLASSES - 1], codes, [CLASSES - 1]])


def perplexity(score: Column, tokens: Column) -> Column:
    """The perplexity per token that a log10 probability amounts to."""
    return F.pow(F.lit(10.0), -score / tokens)
