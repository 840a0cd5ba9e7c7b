"""Pages, tokens and vectors, on rows made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm import html_text, merge_dropout, permutation_index, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="with-sidebar">
<header><h2>Site name</h2></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>
{open}<h1>A &amp; B</h1><p>First   paragraph of the <b>story</b> goes on
for a while, with more than a few words.<p>Second&nbsp;one is as long as the first one, or nearly so.<br></p>
<div id="comments"><p>A reader says something long about the story here.</p></div>{close}
<aside>Read also</aside><form>Name <input></form><div class="ad">Buy now</div><footer>&copy; Site</footer></body></html>"""
TEXT = (
    "A & B\nFirst paragraph of the story goes on for a while, with more than a few words.\n"
    "Second one is as long as the first one, or nearly so."
)


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div class='story'>", "</div>")])
def test_main_text_leaves_out_clutter(tags):
    assert html_text.main_text(PAGE.format(open=tags[0], close=tags[1])) == TEXT


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<div class=ad>x<article><p>y</article>", "y"),
    ("<p>a<script>b", "a"), ("<![foo[x]]><p>a</p>", "a"), ("<nav>only a menu</nav>", ""),
])
def test_odd_pages(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html,text", [
    ('<article><header class="entry-header"><h1>Title</h1></header><p>Story</p></article>', "Title\nStory"),
    ('<article><div class="header"><h1>Title</h1></div><p>Story</p></article>', "Title\nStory"),
    ('<main class="has-sidebar"><p>Story</p></main>', "Story"),
    ('<article class="post comments-open"><p>Story</p></article>', "Story"),
    ('<article class="widget"><p>Story</p></article>', "Story"),
    ('<main><div class="widget"><article><p>Story</p></article></div></main>', "Story"),
    ('<div class="content-sidebar"><p>Story</p></div>', "Story"),
    ('<article><p>Story</p><div class="related-posts"><article><p>Other</p></article></div></article>', "Story"),
    ('<article><p>Story</p></article><ol id="comments"><li><article class="comment-body"><p>Reply</p></article></ol>', "Story"),
    ('<div class="site-header">Site</div><div class="cookieNotice">Cookies</div><p>Story</p><div id="ad-slot-1">Buy</div>', "Story"),
])
def test_class_names_discard_clutter_only(html, text):
    assert html_text.main_text(html) == text


def test_text_inside_an_article_stays():
    formula = '<math><mi>x</mi><annotation encoding="application/x-tex">\\mathit{x}</annotation></math>'
    page = f"<article><p>Let {formula} be a <label>number</label>.</p><form><label>Name</label><input></form></article>"
    assert html_text.main_text(page) == "Let x be a number."


def test_ratios_choose_the_region_where_no_name_does():
    story = "".join(f"<p>Sentence {i} of the story, which has a good many words and next to no markup.</p>" for i in range(5))
    links = "".join(f"<p><a href='/{i}'><b>Topic {i}</b></a></p>" for i in range(8))
    page = f"<body><div class='x1'>{links}</div><div class='x2'>{story}</div><div class='x3'>{links}</div></body>"
    text = html_text.main_text(page)
    assert text.count("Sentence") == 5 and "Topic" not in text


def test_archives_read_back_whole(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, f"http://site.example/{i}", rng.choice(["same", "", None, f"<p>page {i} é</p>" * 50])) for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, os.path.join(scratch_dir, "warc"), file_bytes=20_000)).collect()
    payload = {i: (h or "").encode() for i, _, h in rows}
    assert len(found) == 80
    for r in found:
        own = payload[r["page_id"]]
        first = max(i for i, p in payload.items() if p == own)
        assert r["payload_bytes"] == len(own) and r["payload_digest"] == warc.payload_digest(own)
        assert (r["refers_to"], r["payload"]) == ((None, own) if first == r["page_id"] else (first, None))
    assert warc.read_archives(warc.write_archives(pages.limit(0), os.path.join(scratch_dir, "none"))).count() == 0


def test_merge_dropout_decodes_to_the_text():
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    whole, dropping = merge_dropout.MergeDropout(model, 0), merge_dropout.MergeDropout(model, 0.3)
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = lambda b: np.frombuffer(b, "<i4").tolist()
    for text in ["The segmentation of this sentence varies.", "  two  blanks\n\n\ttabs ", "日本語 ß 🙂", "x" * 5000]:
        assert ids(whole.encode(text)) == own.encode(text)
        variants = {dropping.encode(text, k) for k in range(6)}
        assert {dropping.decode(ids(v)) for v in variants} == {text} and (len(variants) > 1 or len(text) < 10)
        assert dropping.encode(text, 1) == merge_dropout.MergeDropout(model, 0.3).encode(text, 1)
    assert dropping.decode(ids(dropping.encode("▁ \x00"))) == "▁ \x00"
    units = [" segmentation", " aaaaaaaaaaa", "ß🙂x", "a", "▁x", "\n", " internationalisation's"] * 20
    rng = random.Random(4)
    skips = [tuple(t for t in range(3 * len(u)) if rng.random() < 0.3) for u in units]  # many at a time or one by one, they merge alike
    assert dropping.segment_short(units, skips) == [*map(dropping.segment, units, skips)]


def test_every_occurrence_of_a_word_is_drawn_anew():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        encoder = merge_dropout.MergeDropout(f.read(), 0.1)
    word, n, rng = " segmentation", 20_000, random.Random(6)
    drawn = Counter(encoder.segment(word, {t for t in range(40) if rng.random() < 0.1})[0] for _ in range(n))
    ids = np.frombuffer(encoder.encode((word * n)[1:], 7), "<i4")
    starts = [i for i, p in enumerate(ids.tolist()) if encoder.text[p].startswith(b" ")]
    found = Counter(part.tobytes() for part in np.split(ids, starts[1:]))
    assert found.total() == n and len(found) > 20
    assert all(abs(found[k] - drawn[k]) < 0.02 * n for k in found | drawn)  # as if each merge were drawn by itself
    assert len({encoder.encode(word[1:], k) for k in range(2000)}) > 20
    assert len({encoder.encode("x" * 60, k) for k in range(50)}) > 20  # a long unit


def test_encoding_a_table(spark, monkeypatch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(merge_dropout, "_BLOCK", 50)
    with open(model, "rb") as f:
        encoder = merge_dropout.MergeDropout(f.read(), 0.1)
    texts = ["", "some words " * 9, "x" * 200, "other words", "", "▁ " + "long" * 30]
    assert [*encoder.encode_all(texts, [1, 2, 1, 2, 1, 2])] == [encoder.encode(t, k) for t, k in zip(texts, [1, 2] * 3)]
    assert [*encoder.encode_all([], [])] == []

    rows = [(i, t, "a") for i, t in enumerate([None, *texts, *texts])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, variant string")
    out = {r["doc_id"]: r for r in merge_dropout.encode_documents(docs, model).collect()}
    assert len(out) == len(rows) and all(r["lossless"] and r["n_ids"] == len(r["ids"]) for r in out.values())
    assert out[0]["ids"] == out[1]["ids"] and out[0]["n_ids"] == 1
    assert merge_dropout.encode_documents(docs.limit(0), model).count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype("float32")
    vectors[300:700] = vectors[0]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0] * 3), (5250, [1.0] * 17), (5200, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in permutation_index.search(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    v = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = v @ v[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5]
        hits += len({i for _, i, _ in found[q]} & set(best.tolist()))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 5 * 30
    assert permutation_index.search(table.limit(0), F.col("vec_id") > 0).count() == 0
