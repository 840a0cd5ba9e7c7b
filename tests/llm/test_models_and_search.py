"""Language-model scores, ranked search and vector clusters, each against a
plain version on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm import katz, lexical_search, vector_clusters

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \n", "One", "one", "É é, a-b_c 1", "the " * 3000]


def made_up_texts(n, seed=0, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(words)]
    return [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(words)], k=rng.randint(1, 30))) for _ in range(n)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---- language model -----------------------------------------------------------------


class PlainKatz:
    """The same model from dictionaries, with every weight summed in full."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = [Counter() for _ in range(order)]
        for t in texts:
            s = ["<s>", *WORD.findall(lower(t)), "</s>"]
            for j in range(order):
                self.counts[j].update(tuple(s[i - j : i + 1]) for i in range(j, len(s)))
        self.words = {g: n for g, n in self.counts[0].items() if g != ("<s>",)}
        self.total = sum(self.words.values())
        self.discounts = []
        for j, c in enumerate(self.counts):
            seen = Counter((self.words if j == 0 else c).values())
            tally = [0, *(seen[r] for r in range(1, 7)), sum(n for r, n in seen.items() if r > 6), self.total]
            self.discounts.append(katz.Discount(tally))
        self.unseen = 1 - sum(self.left(0, n) for n in self.words.values()) / self.total if self.total else 1

    def left(self, j, n):
        return float(self.discounts[j](np.array([n]))[0])

    def chance(self, gram):
        j = len(gram) - 1
        if j == 0:
            return self.left(0, self.words[gram]) / self.total if gram in self.words else self.unseen
        before = self.counts[j - 1][gram[:-1]]
        if not before:
            return self.chance(gram[1:])
        if gram in self.counts[j]:
            return self.left(j, self.counts[j][gram]) / before
        after = [g for g in self.counts[j] if g[:-1] == gram[:-1]]
        rest = 1 - sum(self.left(j, self.counts[j][g]) for g in after) / before
        return rest / (1 - sum(self.chance(g[1:]) for g in after)) * self.chance(gram[1:])

    def score(self, text):
        s = ["<s>", *WORD.findall(lower(text)), "</s>"]
        return sum(math.log10(self.chance(tuple(s[max(0, i - self.order + 1) : i + 1]))) for i in range(1, len(s)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "BUCKET_GRAMS", 300)
    texts = [*made_up_texts(120), *ODD_TEXTS[:6], *["a b a b"] * 4]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train string").repartition(5)
    got = sorted(katz.score_texts(docs, F.col("doc_id") % 4 != 0, order=order).collect())
    learnt = [t for i, t, _ in rows if i % 4]
    plain = PlainKatz(learnt, order)
    assert [r["doc_id"] for r in got] == sorted(r[0] for r in rows)
    for r in got:
        words = [*WORD.findall(lower(texts[r["doc_id"]])), "</s>"]
        assert r["score"] == pytest.approx(plain.score(texts[r["doc_id"]]), abs=1e-9)
        counts = [plain.words.get((w,), 0) for w in words]
        base = sum(math.log10((c + 0.5) / (plain.total + 0.5 * (len(plain.words) + 1))) for c in counts)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(c > 0 for c in counts), plain.total)


def test_chances_after_any_history_add_up_to_one():
    plain = PlainKatz(made_up_texts(60, seed=3, words=15), 3)
    words = [*plain.words, ("never learnt",)]
    for history in [("<s>",), ("</s>",), *list(plain.counts[1])[:20], *list(plain.words)[:5]]:
        assert sum(plain.chance((*history, *w)[-3:]) for w in words) == pytest.approx(1)


def test_longer_histories_help_on_texts_not_learnt(spark):
    rng, after = random.Random(5), defaultdict(lambda: random.Random(len(after)).sample(range(40), 4))
    rows = []
    for i in range(400):
        w = [rng.randrange(40)]
        while len(w) < 40:
            w.append(rng.choice(after[w[-1]]))
        rows.append((i, " ".join(f"w{x}" for x in w)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = F.col("doc_id") % 5 == 1
    sums = katz.score_texts(docs, ~held).where(held).agg(F.sum("base_score"), F.sum("score")).first()
    assert sums[1] > 0.6 * sums[0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [tuple(r)[1:] for r in sorted(katz.score_texts(docs, F.lit(None).cast("boolean")).collect())] == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]
    assert katz.score_texts(docs.limit(0), F.lit(True)).count() == 0


# ---- ranked search ------------------------------------------------------------------


def plain_ranking(docs, items, k):
    terms = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    n = sum(1 for _, c in terms if c)
    length = sum(sum(c.values()) for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    out = []
    for item, t in items:
        found = []
        for doc, c in terms:
            m = 10 + 90 * sum(c.values()) * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in set(TERM.findall(lower(t))) if w in c
            )
            if score > 0:
                found.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1000, 10])
def test_ranking_equals_scoring_every_pair(spark, block):
    docs = list(enumerate([*made_up_texts(700), *ODD_TEXTS, *["a copy of a text"] * 40, "x\x7fy \x00Z"]))
    docs.append(docs[5])
    items = [(i, t) for i, t in enumerate([*made_up_texts(30, seed=1), None, "", "!", "copy", "nowhere", "x z"])] + [(3, "copy"), (None, "copy")]
    d = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, score int").repartition(3)
    got = lexical_search.best_documents(d, spark.createDataFrame(items, "item_id long, text string"), k=7, block=block)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 7)


def test_bounds_leave_out_pairs():
    """Rare terms in few documents: most pairs are never compared."""
    n, items = 4096, [np.array([0, 1 + i]) for i in range(32)]
    search = lexical_search.Search(items, np.array([1.0] + [50.0] * 32), 5)
    doc = np.repeat(np.arange(n), 2)
    term = np.stack([np.zeros(n, int), 1 + np.arange(n) % 32], axis=1).ravel()
    search.add(np.arange(n), doc, term, np.full(2 * n, 10))
    search.compared = 0
    search.add(np.arange(n) - n, doc, term, np.full(2 * n, 10))  # smaller ids win ties
    assert 0 < search.compared < n * 32 / 10
    item, found, _ = search.found()
    assert sorted(found[item == 3]) == [3 + 32 * i - n for i in range(5)]


def test_search_without_documents_or_items(spark):
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    docs = some.withColumnRenamed("item_id", "doc_id")
    assert lexical_search.best_documents(docs.limit(0), some).count() == 0
    assert lexical_search.best_documents(docs, some.limit(0)).count() == 0


# ---- vector clusters ----------------------------------------------------------------


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        near = [nearest(v) for _, v in kept]
        for c in set(near):
            own = [v for (_, v), n in zip(kept, near) if n == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, nearest(v), v) for i, v in kept]
    distance = [apart(v, centroids[c]) for _, c, v in found]
    own = Counter()
    for (_, c, _), d in zip(found, distance):
        own[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, own[c], sum(distance), digest[c]) for (i, c, _), d in zip(found, distance))


@pytest.mark.parametrize("n", [400, 3, 0])
def test_clusters_equal_comparing_every_distance(spark, n):
    rng = np.random.default_rng(2)
    good = [(i, (rng.normal(size=8) + 3 * (i % 5)).tolist()) for i in range(n)]
    good += [(1000 + i, good[0][1]) for i in range(30) if n]  # copies tie
    good += [(5000, [1e4] * 8), good[1]] if n else []
    odd = [(2000, None), (2001, []), (2002, [1.0] * 7), (2003, [None] + [1.0] * 7), (2004, [math.nan] + [1.0] * 7), (2005, [math.inf] + [1.0] * 7)]
    df = spark.createDataFrame([(*r, 9) for r in good + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = vector_clusters.cluster_vectors(df, clusters=6, dimensions=8)
    assert sorted(map(tuple, got.collect())) == plain_clusters(good, 6, 3)


def test_cells_decide_most_vectors():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(2000, 64)) * 8).astype(np.int64)
    cells = vector_clusters.Cells(vectors.mean(0), vectors.std(0), vectors.min(0), vectors.max(0), 6)
    centroids = vectors[:16]
    found, compared = vector_clusters.nearest(cells.encode(vectors), vectors, centroids, cells.tables(centroids))
    assert (found == ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert len(compared) < len(vectors) / 4
