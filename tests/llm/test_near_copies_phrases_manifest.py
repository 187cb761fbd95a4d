"""Similarity join, phrase mining and dataset manifest against direct computations.

All texts below are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from podium.llm import class_model, dataset_manifest, phrase_mining, set_join

DOCS = "doc_id long, text string, lang string, key string, x long"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(rng, words, vocabulary=300):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(prose(rng, rng.randint(1, 200))) for _ in range(80)]
    base = prose(rng, 150)
    for _ in range(120):  # near copies of one text, some closer than others
        copy = list(base)
        for _ in range(rng.randint(1, 12)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    texts += [texts[0]] * 30 + [texts[1].upper(), None, None, "", " \n\t", "one", "One", "one two", "É a b c", "é a b c"]
    texts += [" ".join(prose(rng, 40_000, 50_000)), "a b, a b. " * 300, "never ending " * 200]
    return [(i, t, rng.choice(["en", "de", None, "und"]), "k", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


@pytest.mark.parametrize("small", [2, 20])
def test_similarity_join(docs, rows, monkeypatch, small):
    monkeypatch.setattr(set_join, "_SMALL", small)
    sets = {r[0]: shingles(r[1]) for r in rows}
    low = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), low[i]) for i, s in sets.items()}


def test_similarity_join_without_ids_or_rows(spark, docs):
    assert set_join.near_duplicates(docs.limit(0)).isEmpty()
    nobody = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (7, "a b c d")], "doc_id long, text string")
    assert sorted(map(str, (r["component_id"] for r in set_join.near_duplicates(nobody).collect()))) == ["7", "None", "None"]


def phrases(rows, least, top):
    runs, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            runs[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in runs.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i, j in combinations(range(len(p) + 1), 2) if j - i < len(p) and a == f[p[i:j]]}
        scored = []
        for p in found.keys() - inside:
            score, cut = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("least, top", [(3, 2000), (40, 5)])
def test_phrases(docs, rows, monkeypatch, least, top):
    monkeypatch.setattr(phrase_mining, "_TOKENS", 500)  # texts longer than that are taken in parts
    got = sorted(tuple(r) for r in phrase_mining.collocations(docs, least, top).collect())
    assert got == sorted(phrases(rows, least, top)) and len(got) > 10


def test_phrases_of_nothing(docs):
    assert phrase_mining.collocations(docs.limit(0)).isEmpty()


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of the digests, and per leaf the digests beside its path."""
    proofs, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 8)
        for start in runs:
            run = leaves[start : start + 8]
            for at, members in enumerate(groups[start : start + 8]):
                for i in members:
                    proofs[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
        groups = [sum(groups[i : i + 8], []) for i in runs]
        leaves = [digest("".join(leaves[i : i + 8])) for i in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest(docs, rows, levels):
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    leaves = docs.withColumn("leaf", dataset_manifest.row_digest([F.col(c) for c in ("doc_id", "text", "lang")]))
    proved = dataset_manifest.prove(leaves.drop("text"), "lang", "doc_id", block_levels=levels)
    root = dataset_manifest.folded_root(F.col("leaf"), F.col("before"), F.col("after"))
    got = {r["doc_id"]: r for r in proved.withColumn("folded", root).collect()}
    groups = [[r for r in rows if r[2] == lang] for lang in (None, "de", "en", "und")]
    subtrees = [tree([leaf(r) for r in group]) for group in groups]
    top, above = tree([subroot for subroot, _ in subtrees])
    assert len(got) == len(rows)
    for group, (subroot, proofs), upper in zip(groups, subtrees, above):
        for row, proof in zip(group, proofs):
            r = got[row[0]]
            assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf(row), subroot, top, top)
            assert list(zip(r["before"], r["after"])) == proof + upper and (r["key"], r["x"]) == row[3:]


def test_manifest_of_nothing_and_of_odd_ids(spark, docs):
    assert dataset_manifest.prove(docs.select("lang", "doc_id", F.lit("0").alias("leaf")).limit(0), "lang", "doc_id").isEmpty()
    large = 2**60 + 1
    odd = spark.createDataFrame([(None, large, "a"), (None, None, "b"), (None, large, "c")], "g string, i long, leaf string")
    got = dataset_manifest.prove(odd, "g", "i").collect()
    assert sorted((str(r["i"]), r["leaf"]) for r in got) == [(str(large), "a"), (str(large), "c"), ("None", "b")]
    assert {r["root"] for r in got} == {digest("bac")}


def test_class_probabilities_sum_to_one(docs):
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    model = class_model.ClassModel(texts)
    emitted = Counter({model.group[-1]: model.ends + class_model.SMOOTHING})
    for word, n in ((bytes(r["word"]), r["n"]) for r in model.vocabulary.collect()):
        emitted[model.classes[word]] += n + class_model.SMOOTHING
    for kind, n in emitted.items():
        assert abs(10 ** model.class_size[kind] - n - class_model.SMOOTHING) < 1e-6 * n
    assert abs((10**model.transition).sum(axis=1) - 1).max() < 1e-9


def test_plans_of_near_copies_do_not_grow(spark, monkeypatch):
    """Texts made up for the test: copies of one text with a word changed in each."""
    unlinked, plans = set_join._unlinked, []

    def watched(pairs, groups, tried, most):
        plans.append(tried._jdf.queryExecution().analyzed().toString())
        return unlinked(pairs, groups, tried, most)

    monkeypatch.setattr(set_join, "_unlinked", watched)
    words = [f"w{i}" for i in range(200)]
    texts = [(d, " ".join([*words[: d * 9], "changed", *words[d * 9 + 1 :]])) for d in range(12)]
    found = set_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert len(plans) > 1 and not any("Union" in plan for plan in plans)
