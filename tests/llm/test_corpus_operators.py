"""Corpus operators against direct computations on small rows, odd ones included.

All texts, pages and credentials below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from podium.llm import (
    capture_index,
    class_model,
    curriculum,
    host_quality,
    neighbour_graph,
    packing,
    quality_rules_model,
    repeated_text,
    secret_scan,
    simhash,
)
from podium.llm.words import count_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", *("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400))]
    return " ".join(rng.choices(vocabulary, k=words))


@pytest.fixture(scope="module")
def rows():
    shared = prose(99, 120)
    texts = [prose(i, 60 + 7 * i) for i in range(20)]
    texts += [texts[3], texts[3], texts[4] + " end", f"{prose(50, 80)} {shared} {prose(51, 90)}", f"{shared}\n{prose(52, 70)}"]
    texts += [None, "", " \n\t ", "one", "x " * 400, "Äé " + texts[5].upper(), prose(60, 30000), "a&&& b### " * 60]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(docs, rows, no_docs):
    checked = host_quality.flatten_checks(host_quality.measure(docs))
    got = by_id(host_quality.judge(checked, host_quality.host_verdicts(checked)))
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        r = got[doc_id]
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["base_failed"] and r["kept"])
    assert got[0]["kept"]
    assert host_quality.filter_documents(no_docs).count() == 0


def test_a_bad_host_is_rejected_and_a_small_one_is_not(spark):
    good, bad = prose(1, 100), "too short"
    rows = [("bad", bad)] * 90 + [("bad", good)] * 10 + [("good", good)] * 300 + [("small", bad), ("small", good)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r["source"]: r["count"] for r in host_quality.filter_documents(docs).groupBy("source").count().collect()}
    assert kept == {"good": 300, "small": 1}


def test_mix_meets_targets(docs, rows, no_docs):
    got = curriculum.mix_documents(docs).collect()
    assert len(got) == len(rows)
    assert sum(r["size"] for r in got) == sum(len(WORD.findall(r[1] or "")) for r in rows)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] and r["positions"] == sorted(r["positions"]) for r in own)
    assert sorted(map(str, got)) == sorted(map(str, curriculum.mix_documents(docs.repartition(5)).collect()))
    assert curriculum.training_documents(no_docs).count() == 0


def test_positions_follow_the_schedule(spark):
    sized = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(1).cast("long").alias("size"))
    source = spark.createDataFrame([("a", 2000, 2000.0, [0.0, 1.0])], "source string, source_size long, target double, weights array<double>")
    places = np.array([r[0] for r in curriculum.mix(sized, source).select(F.explode("positions")).collect()])
    # A weight rising from zero puts a quarter of the demand into the first half.
    assert abs((places < 0.5).mean() - 0.25) < 0.01


def test_secrets(spark):
    cases = {
        "": [],
        None: [],
        'say password = "abc123" now': [("assign", 4, 22)],
        "secret = token: abcdefgh": [],
        "AKIA" + "A1" * 8 + " " + "0f" * 12: [("access", 0, 20), ("hex", 21, 45)],
        "visit https://example.com for more": [],
        "user=anna Zk3" + "xY7" * 9 + " https://db.example.com/x": [("account", 0, 9), ("random", 10, 40), ("endpoint", 41, 65)],
        "Zk3" + "xY7" * 9: [],
        "user=anna" + " word" * 200 + " Zk3" + "xY7" * 9: [],
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r[0]: [tuple(f) for f in r[1]] for r in df.select("text", secret_scan.secret_spans(F.col("text"))).collect()}
    assert got == cases
    masked = df.select(secret_scan.redact(F.col("text")).alias("t")).where("t like 'say%'").first()[0]
    assert masked == 'say [secret]" now'


def test_parts_of_a_credential_do_not_overlap():
    # Made-up credentials; each string below would be two parts at once.
    assert secret_scan.find_secrets("login: JohnSmithFromLondon2024") == []
    key = "AKIA" + "Q7" * 8
    assert secret_scan.find_secrets(f"{key} https://db.example.com") == [("access", 0, 20)]
    assert secret_scan.find_secrets(f"token={key} https://db.example.com") == [("assign", 0, 26), ("access", 6, 26)]


def test_secrets_against_direct_search():
    # Made-up credentials between ordinary words.
    rng = random.Random(5)
    parts = ["user=anna", "login: Zk3xY7Zk3xY7Zk3xY7Zk3xY7", "Ab1" * 8, "token=abcdef", "AKIA" + "Z9" * 8, "0a" * 13]
    parts += ["https://db.example.com/x", "https://u.example.com?" + "Qw3" * 9, "plain words here " * 12]
    patterns = {"account": secret_scan._ACCOUNT, "random": secret_scan._RANDOM, "endpoint": secret_scan._ENDPOINT}
    for _ in range(400):
        text = " ".join(rng.choices(parts, k=rng.randint(1, 7)))
        got = secret_scan.find_secrets(text)
        strong = [f for f in got if f[0] in secret_scan.STRONG]
        near = lambda f, g, gap: f[1] <= g[2] + gap and g[1] <= f[2] + gap
        apart = []
        for kind in ("access", "assign", "hex", *patterns):
            weak = kind in patterns
            found = [(kind, *m.span()) for m in patterns[kind].finditer(text)] if weak else [f for f in strong if f[0] == kind]
            others = apart + strong * weak
            apart += [f for f in found if not any(near(f, g, -1) for g in others)]
        identifiers = [f for f in apart if f[0] in ("access", "account")]
        secrets = [f for f in apart if f[0] in ("assign", "hex", "random")]
        needed = {"account": [secrets], "random": [identifiers], "endpoint": [identifiers, secrets]}
        expected = {f for f in apart if f[0] in needed and all(any(near(f, g, 300) for g in n) for n in needed[f[0]])}
        assert set(got) - set(strong) == expected


def test_fingerprints_and_groups(docs, rows, no_docs):
    got = by_id(simhash.near_duplicates(docs))
    prints = {i: simhash.fingerprint_of((t or "").encode(), 4) for i, t, *_ in rows}
    assert {i: r["fingerprint"] for i, r in got.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert simhash.drop_near_duplicates(docs).count() == len(set(group.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_large_groups_of_close_fingerprints_keep_their_links():
    rng = np.random.default_rng(1)
    prints = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (9000, 3), dtype=np.uint64), axis=1))
    far = np.uint64(0xFFFF_FFFF_0000_0000)
    prints = np.append(prints, far)
    links = list(simhash._group_links(np.zeros(len(prints), np.int64), prints, list(range(64)), 4))
    nodes, roots = simhash._forest(*(np.concatenate(x) for x in zip(*links)))
    linked = dict(zip(nodes.tolist(), roots.tolist()))
    assert len({linked[p] for p in prints[:-1].tolist()}) == 1
    assert linked.get(int(far), int(far)) == int(far)


def test_packing(docs, rows, no_docs):
    pieces = docs.sparkSession.createDataFrame(packing.cut_documents(docs, with_ids=True).collect(), "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
    packed = packing.pack(pieces)
    encoder, got = packing.load_encoder(packing.default_ranks_file()), packed.collect()
    for doc_id, text, *_ in rows:
        ids = [*encoder.encode_ordinary(text or ""), packing.END_TOKEN]
        own = sorted((r for r in got if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [i for r in own for i in r["ids"]] == ids
        assert all(r["length"] == 1024 for r in own[1:])
        assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in own)
    sequences = {r["sequence_id"]: r["ids"] for r in packing.assemble(packed).collect()}
    assert max(map(len, sequences.values())) <= 1024
    assert all(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"] for r in got)
    assert packing.pack(packing.cut_documents(no_docs)).count() == 0


@pytest.mark.parametrize("stored", [True, False])
def test_packing_keeps_the_training_order(spark, no_docs, tmp_path, stored):
    big = 2**60 + 1
    rows = [(i % 90 if i % 7 else None, prose(i, 3000 if i % 50 == 3 else i % 40)) for i in range(300)] + [(big, None), (big, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    if stored:  # several files, the later ones larger, so that a scan reads them first
        path = str(tmp_path / "docs")
        ordered = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "n long, doc_id long, text string")
        ordered.repartitionByRange(4, "n").sortWithinPartitions("n").drop("n").write.parquet(path)
        docs = spark.read.parquet(path)
    packed = packing.pack_in_order(docs, stretch_tokens=5000).collect()
    encoder = packing.load_encoder(packing.default_ranks_file())
    texts = {}
    for r in sorted(packed, key=lambda r: (r["place"], r["piece"])):
        place, ids = texts.setdefault(r["place"], (r["doc_id"], []))
        assert r["start"] == len(ids)
        ids += r["ids"]
    assert [(i, encoder.decode(ids[:-1])) for i, ids in texts.values()] == [(i, t or "") for i, t in rows]
    stretches = {}
    for r in packed:
        stretches.setdefault(r["stretch"], []).append(r["place"])
    spans = [(min(p), max(p)) for _, p in sorted(stretches.items())]
    assert len(spans) > 5 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    sequences = {}
    for r in packed:
        sequences.setdefault((r["stretch"], r["sequence_id"]), []).append((r["offset"], len(r["ids"])))
    for parts in sequences.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert packing.pack_in_order(no_docs).count() == 0


def test_tokens_are_those_of_the_vocabulary_file():
    tokenizer = Tokenizer.from_file(packing.default_ranks_file().replace(".tiktoken", ".json"))
    encoder = packing.load_encoder(packing.default_ranks_file())
    odd = ["", "a <|endoftext|><|endoftext|> b", "<|endoftext", f"a{' ' * 150_000}<|endoftext|>\n", " " * 5000 + "x", "\n" * 5000, "ab" * 5000, "\x00\x85c\u200b d\ufeff", "e\u0301 \u00bd\u00b2 \u0663", "IT'S don't"]
    odd += [f"a{' ' * 150_000}{end}" for end in ("", "b", "\n", "\x1cc", "\u3000d  ")]
    for text in [*odd, *(prose(i, 300) for i in range(5))]:
        assert packing.token_ids(encoder, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_plans_are_complete_and_tight():
    rng = random.Random(3)
    for size in (7, 20, 64):
        counts = Counter(rng.choices(range(1, size + 1), k=300))
        runs, sequences = packing.plan_sequences(counts, size)
        filled, placed = Counter(), Counter()
        for i, (length, first, sequence, each, _) in enumerate(runs.tolist()):
            last = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
            placed[length] += last - first
            for n in range(last - first):
                filled[sequence + n // each] += length
        assert placed == counts and max(filled.values()) <= size and len(filled) == sequences
        assert sequences <= -(-sum(k * n for k, n in counts.items()) // size) * 1.1 + 1


def test_text_quality(spark):
    texts = [prose(i, 80) for i in range(150)] + [prose(i, 80).replace(" ", "### ") for i in range(50)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200)] + [(5000, None)], "doc_id long, quality int")
    model = quality_rules_model.train(docs, labels)
    assert model.describe()
    scored = docs.select("doc_id", model.score(quality_rules_model.text_statistics(F.col("text"))).alias("score"))
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    unseen = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((got[i] >= 0.3) == (i < 150) for i in unseen)
    assert all(0 <= s <= 1 for s in got.values())
    assert quality_rules_model.train(docs, labels.where("quality = 1")).rules == ()


def test_archives_are_read_back(spark):
    body = "<p>" + "same page " * 20
    pages = [(3, "http://b.example.com/x?q=1", body), (1, "https://A.example.com:81/", body), (2, None, None), (4, "http://[bad", "é"), (5, "http://b.example.com/x?q=1", "short"), (6, "", "short"), (None, "http://c.example.com", body), (7, "http://b.example.com/y z", "p" * 5000)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = capture_index.write_archives(table, folder)
    index = capture_index.open_index(folder, capture_index.write_index(captures, folder))
    records = capture_index.read_records(capture_index.locate(captures, index), folder).collect()
    got = {r["page_id"]: r for r in records}
    assert len(records) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert got[page_id]["payload_bytes"] == len(payload)
        if got[page_id]["record_type"] == "response":
            assert bytes(got[page_id]["payload"]) == payload
    assert {i for i, r in got.items() if r["refers_to"] == 1} == {3}
    assert [c[1] for c in index.captures_of("http://b.example.com/x?q=1")] == [3, 5]
    assert index.captures_of("http://nowhere.example.com/") == []
    assert capture_index.url_key("http://www.Example.com/a") == "com,example,www)/a"


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:900] = vectors[100]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8)]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<float>")
    index = neighbour_graph.build_index(table)
    found = neighbour_graph.nearest(table.where("vec_id % 50 = 0"), index).toPandas()
    exact, hits = vectors.astype(np.float64), 0
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    for query, own in found.groupby("query_id"):
        likeness = exact @ exact[query]
        likeness[query] = -2
        best = np.lexsort((np.arange(3000), -likeness.round(12)))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], likeness[own.sort_values("rank")["vec_id"]])
    assert hits >= 0.95 * len(found) and len(found) == 300


def test_class_model(spark, docs, rows):
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    model = class_model.ClassModel(texts.where("doc_id % 3 > 0"))
    got = by_id(model.score(texts))
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    counts = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert got[i]["score"] < 0


@pytest.mark.parametrize("most", [class_model.COMMON_WORDS, 1000])
def test_rarer_words_have_classes_by_their_neighbours(spark, monkeypatch, most):
    find = class_model.common_words
    monkeypatch.setattr(class_model, "common_words", lambda vocabulary: find(vocabulary, most))
    rng = random.Random(6)
    # Words of two kinds take turns; all end alike, and the last 1,000 of each kind are rare.
    word = lambda kind, rare: f"{kind}{rng.randrange(450, 1450) if rare else rng.randrange(450)}zz"
    texts = [" ".join(word("ab"[i % 2], rng.random() < 0.2) for i in range(100)) for _ in range(1000)]
    table = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
    a, b = ([f"{kind}{i}zz" for i in range(1000, 1020)] for kind in "ab")
    turns, blocks = " ".join(w for pair in zip(a, b) for w in pair), " ".join([*a, *b])
    asked = spark.createDataFrame([(0, turns.encode()), (1, blocks.encode())], "doc_id long, text binary")
    got = by_id(class_model.ClassModel(table).score(asked))
    assert got[0]["score"] > got[1]["score"] + 5


def test_no_single_exchange_improves_the_classes():
    table, classes = np.random.default_rng(4).poisson(3, (25, 25)) ** 2, 5

    def fit(group):
        member = np.eye(classes)[group]
        cells = member.T @ table @ member
        h = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return h(cells) - h(cells.sum(axis=0)) - h(cells.sum(axis=1))

    group = class_model.exchange(table, classes, rounds=100)
    assert group[-1] == classes - 1 and (group[:-1] < classes - 1).all()
    for item in range(24):
        for other in range(classes - 1):
            assert fit([*group[:item], other, *group[item + 1 :]]) <= fit(group) + 1e-6


def test_repeated_text(docs, rows, no_docs):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    windows = Counter(t[s : s + 400] for t in texts.values() for s in range(len(t) - 399))
    got = by_id(repeated_text.remove_repeats(docs))
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - 399):
            if windows[text[s : s + 400]] > 1:
                gone[s : s + 400] = True
        assert bytes(got[i]["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(text), gone.sum())
    assert sum(r["n_removed"] for r in got.values()) > 2000
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_a_long_run_of_one_letter_is_a_repeat(spark):
    texts = spark.createDataFrame([(1, f"{'b' * 50}{'a' * 500_000}c"), (2, "a" * 400), (3, "a" * 399)], "doc_id long, text string")
    got = by_id(repeated_text.remove_repeats(texts))
    assert [(bytes(got[i]["kept"]), got[i]["n_spans"]) for i in (1, 2, 3)] == [(b"b" * 50 + b"c", 1), (b"", 1), (b"a" * 399, 0)]


def test_repeats_are_found_across_shards(docs, monkeypatch):
    whole = by_id(repeated_text.remove_repeats(docs))
    monkeypatch.setattr(repeated_text, "GROUP_LIMIT", 1)
    assert by_id(repeated_text.remove_repeats(docs)) == whole


def test_suffix_array():
    rng = np.random.default_rng(2)
    text = rng.integers(97, 99, 600).astype(np.uint8)
    raw = text.tobytes()
    order = repeated_text.suffix_array(text, 600)
    assert order.tolist() == sorted(range(600), key=lambda i: raw[i:])
    shared = repeated_text.common_prefixes(text, order, np.array([0, 200, 450]))
    for a, b, n in zip(order[:-1], order[1:], shared[1:]):
        assert raw[a : a + n] == raw[b : b + n] and raw[a + n : a + n + 1] != raw[b + n : b + n + 1]


def test_near_copies_do_not_make_other_text_a_repeat():
    rng = np.random.default_rng(8)
    letters = lambda n: rng.integers(97, 99, n).astype(np.uint8)
    original, pieces = letters(1000), []
    for _ in range(60):
        copy = original.copy()
        copy[rng.integers(0, 1000, 2)] = 99
        pieces += [copy.tobytes(), letters(600).tobytes()]
    windows = [len(p) - 399 for p in pieces]
    counts = Counter(p[s : s + 400] for p, n in zip(pieces, windows) for s in range(n))
    for piece, again in zip(pieces, repeated_text.repeated_windows(pieces, windows)):
        assert again.tolist() == [counts[piece[s : s + 400]] > 1 for s in range(len(again))]


def test_pipeline_stages(spark, docs):
    # Extra columns with names that the operators use themselves must come through.
    current = docs.withColumns({"checks": F.lit(1), "kept": F.lit("k"), "_id": F.lit(2), "size": F.lit(3)})
    columns = current.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, current = current, stage(spark, current, "")
        assert current.columns == columns
    assert 0 < current.count()
    assert corpus_pipeline.STAGES[-1][1](spark, before, "").agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024
    assert count_words(F.lit("a b")) is not None


def test_a_shard_takes_little_memory():
    pieces = [np.random.default_rng(i).integers(97, 123, 540, dtype=np.uint8).tobytes() for i in range(400)]
    tracemalloc.start()
    repeated_text.repeated_windows(pieces, [141] * len(pieces))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * sum(map(len, pieces))
