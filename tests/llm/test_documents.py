"""Document operators against brute force, on texts made up for the tests."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm import fingerprints, ngram_join, packing, quality, repeats, sharding

SCHEMA = "doc_id long, text string, key long, count string"  # the last two clash with names used inside


def made_up(n=60, seed=5):
    """Texts with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrs") + rng.choice("tuvwxyz")
    passage = [word() for _ in range(45)]
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(1, 160))]
        if i % 5 == 1:
            words = rows[rng.randrange(len(rows))].split(" ")
        if i % 10 == 6 and len(words) > 30:
            words[rng.randrange(len(words))] = "changed"
        if i % 7 == 3:
            at = rng.randrange(len(words) + 1)
            words = words[:at] + passage + words[at:]
        rows.append(" ".join(words))
    # A group of near copies too large for one posting list, then odd rows.
    base = [word() for _ in range(120)]
    for i in range(70):
        rows.append(" ".join(base[:i] + [f"own{i}"] + base[i + 1 :]))
    return [*rows, None, "", " \t\n", "one", "one", "　x y", "Word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(made_up())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, words, percent):
    sets = {}
    for i, t in texts(docs).items():
        w = t.encode().lower().split()
        sets[i] = {tuple(w[a : a + words]) for a in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = ngram_join.link_documents(docs, words=words, percent=percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 70


def test_a_common_passage_makes_no_candidate_pair(spark):
    """Invented words: six texts of their own share 20 words, two others are near copies."""
    passage = " ".join(f"common{i}" for i in range(20))
    rows = [(d, " ".join(f"w{d}x{i}" for i in range(300)) + " " + passage) for d in range(6)]
    copy = [f"copy{i}" for i in range(300)]
    rows += [(6, " ".join(copy)), (7, " ".join([*copy[:150], "other", *copy[151:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    features = ngram_join._features(docs, 4, 85, ngram_join._rarity(ngram_join._members(docs, 4)))
    assert ngram_join._pairs(features, 85).count() == 1
    found = ngram_join.link_documents(docs, words=4, percent=85).collect()
    assert sorted(r["component_id"] for r in found) == [0, 1, 2, 3, 4, 5, 6, 6]


def test_a_long_list_holds_only_similar_documents_together(spark):
    """Invented words: 40 texts in one posting list, of which three are near copies."""
    copy = [f"copy{i}" for i in range(200)]
    texts = [" ".join(f"w{d}x{i}" for i in range(200)) for d in range(37)]
    texts += [" ".join([*copy[:at], "other", *copy[at + 1 :]]) for at in (50, 100, 150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    features = ngram_join._features(docs, 5, 80, ngram_join._rarity(ngram_join._members(docs, 5)))
    lists = features.selectExpr("7L as token", "key")
    assert ngram_join._long_list_pairs(lists, features.select("key", "n", "ranges"), 80).count() == 2


def test_one_document_of_each_group_stays(docs):
    kept = ngram_join.drop_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r["doc_id"]: r["component_id"] for r in ngram_join.link_documents(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_one_of_repeated_rows_stays(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, b), (3, c), (None, c), (4, None), (4, None), (None, a + " x")]
    kept = ngram_join.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (1, b), (3, c), (4, None), (4, None)])


def test_repeated_windows_match_a_count_of_all(docs):
    length, count, words = 35, Counter(), {i: t.encode().split() for i, t in texts(docs).items()}
    windows = {i: [b" ".join(w[a : a + length]) for a in range(len(w) - length + 1)] for i, w in words.items()}
    for w in windows.values():
        count.update(w)
    want = {}
    for i, w in words.items():
        gone = {a + k for a, x in enumerate(windows[i]) if count[x] > 1 for k in range(length)}
        want[i] = (b" ".join(x for a, x in enumerate(w) if a not in gone).decode(), len(w), len(gone))
    joined = repeats.remove_repeats(docs, words=length, join_words=True).collect()
    assert {r[0]: tuple(r[1:]) for r in joined} == want
    spaced = repeats.remove_repeats(docs, words=length, keep=("doc_id", "key")).collect()
    assert {r["doc_id"]: r["text"].encode().split() for r in spaced} == {i: w[0].encode().split() for i, w in want.items()}


def test_packing_places_every_piece_once(spark, docs):
    rows = packing.pack_documents(docs, length=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert {r["doc_id"] for r in rows} == set(texts(docs))
    sizes, plain = [r["length"] for r in rows], []
    packing.best_fit(sorted(range(len(sizes)), key=lambda i: -sizes[i]), sizes, plain, 64)
    assert len(sequences) <= len(plain)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_pieces_are_those_of_whole_texts(spark, docs, tokenizer):
    odd = ["It's a Test, ÉCOLE.", "don't stop... I'LL", "Ünï İstanbul ΣΑΣ ß", "a1b2 3.14, x_y", "日本 é   z", "ªº µ", None, "", " \n", "w." * 300]
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)] + [(10_000, odd[0])], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    expected = []
    for doc_id, text in rows.collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc_id, i, at, len(ids[at : at + 50]), zlib.crc32(ids[at : at + 50].tobytes())) for i, at in enumerate(range(0, len(ids), 50))]
    got = packing.pack_documents(rows, length=50).select("doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_sequence_is_overfull_in_any_lot(spark, monkeypatch):
    """Texts longer than half a sequence need one each, in every lot; all are copies of one row."""
    monkeypatch.setattr(packing, "LOT", 64)
    rows = packing.pack_documents(spark.range(400).select(F.lit(1).alias("doc_id"), F.lit("a " * 39).alias("text")), length=64)
    filled = rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert len(filled) == 400 and {r["n"] for r in filled} == {40}


def test_crossover_beats_best_fit():
    won = 0
    for seed in range(40):
        rng = random.Random(seed)
        sizes, plain = [rng.randint(20, 100) for _ in range(60)], []
        packing.best_fit(sorted(range(len(sizes)), key=lambda i: -sizes[i]), sizes, plain, 150)
        bins = packing.evolve(sizes, 150, [plain], 0, 300)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
        assert max(sum(sizes[i] for i in b) for b in bins) <= 150
        won += len(bins) < len(plain)
    assert won > 3


def test_shards_keep_within_their_capacity(spark):
    """Texts of many close sizes; only a group that is larger itself may pass the capacity."""
    rows = [(i, "x" * (3000 + 7 * i)) for i in range(300)] + [(1000 + i, "copy" * 2000) for i in range(9)]
    shards = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=32_776)
    filled = {r["shard"]: (r["bytes"], r["texts"]) for r in shards.groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count_distinct("text_crc32").alias("texts")).collect()}
    assert [t for n, t in filled.values() if n > 32_776] == [1]


def test_shards_are_even_and_keep_copies_together(docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    of = {r["doc_id"]: r["shard"] for r in rows}
    by_text = {}
    for i, t in texts(docs).items():
        by_text.setdefault(t, set()).add(of[i])
    assert all(len(s) == 1 for s in by_text.values())
    for s in set(of.values()):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    fixed = sharding.shard_documents(docs, capacity=20_000).collect()
    sizes = Counter()
    for r in fixed:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) <= 20_000 and len(sizes) == -(-sum(sizes.values()) // 20_000)


def test_fingerprints_follow_the_next_document(docs):
    order = sorted(texts(docs).items(), reverse=True)
    want = {}
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        cut = len(t) // 3
        want[i] = hashlib.sha256((t[: len(t) - cut] + after[:cut]).encode()).hexdigest()
    rows = fingerprints.fingerprint_edits(docs).collect()
    assert {r["doc_id"]: r["edited_sha256"] for r in rows} == want
    a, b = "x1 " * 30 + "".join(map(chr, range(200, 279))), "y2 " * 50 + "".join(map(chr, range(200, 279)))
    assert set(fingerprints.winnow(a)[0]) & set(fingerprints.winnow(b)[0])  # 79 shared characters


def test_short_texts_are_like_their_edited_copies(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("abcdefghij klmnop", k=rng.randrange(20, 150)))) for i in range(300)]
    found = fingerprints.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(0 < r["near_edited"] < 1 for r in found)  # two thirds are equal
    assert sum(r["near_edited"] for r in found) > 0.4 * len(found)
    assert sum(r["near_next"] for r in found) < 0.01 * len(found)


def test_quality_model_tells_held_out_documents_apart(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(80))
    bad = lambda: " ".join(rng.choice(["###", "buy", "now", "$$$"]) for _ in range(80))
    rows = [(i, bad() if i % 5 == 0 else good()) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.select_quality(docs, quality.fit(docs, labels)).collect()}
    assert all(kept[i] == (i % 5 > 0) for i in range(200, 400))
    unlabelled = quality.fit(docs, labels.where("false"))
    assert all(r["kept"] for r in quality.select_quality(docs, unlabelled).collect())


def test_documents_are_drawn_in_proportion_to_their_importance(spark):
    weights = np.zeros(quality.BUCKETS)
    (likely,) = quality._features(pa.array(["likely"]))
    weights[likely] = math.log(3) / quality.LENGTH  # three times as important
    docs = spark.createDataFrame([(i, text) for i in range(10_000) for text in ("likely", "other")], "doc_id long, text string")
    draws = quality.weigh(docs, quality.Model(weights, 0.0), ("doc_id", "text")).toPandas().pivot(index="doc_id", columns="text", values="draw")
    # Of two documents, the one with weight a comes before that with weight b with chance a / (a + b).
    assert abs((draws["likely"] > draws["other"]).mean() - 0.75) < 0.02

    model = quality.Model(weights, math.log(2))  # half of the documents reach it
    drawn = [{tuple(r) for r in quality.select_quality(docs, model, keep=("doc_id", "text"), seed=s).where("kept").select("doc_id", "text").collect()} for s in (1, 2)]
    assert len(drawn[0]) == len(drawn[1]) == 10_000 and drawn[0] != drawn[1]
    for kept in drawn:
        share = sum(text == "likely" for _, text in kept) / len(kept)
        assert abs(share - _share_of_likely(10_000)) < 0.02


def _share_of_likely(n: int) -> float:
    """The same draw without Spark: one at a time without replacement, in proportion to weights 3 and 1."""
    rng, left, taken = random.Random(5), [n, n], 0
    for _ in range(n):
        first = rng.random() * (3 * left[0] + left[1]) < 3 * left[0]
        left[0 if first else 1] -= 1
        taken += first
    return taken / n


def test_empty_tables_give_no_rows(empty):
    labels = empty.selectExpr("doc_id", "1 as quality")
    for df in (
        ngram_join.link_documents(empty), repeats.remove_repeats(empty), packing.pack_documents(empty),
        sharding.shard_documents(empty, shards=3), fingerprints.fingerprint_edits(empty),
        quality.select_quality(empty, quality.fit(empty, labels)),
    ):
        assert df.count() == 0
