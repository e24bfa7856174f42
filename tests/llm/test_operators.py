"""Training-text operators on small rows, odd ones included, against plain computations."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbora.llm.decontamination import decontaminate, find_contained
from arbora.llm.html_text import extract_text, main_text
from arbora.llm.mixing import mix_sources, poisson_ends
from arbora.llm.sharding import communication_matrix, shuffle_into_shards
from arbora.llm.site_quality import fit_evidence, site_scores
from arbora.llm.token_counts import count_tokens
from arbora.llm.toxicity import fit_toxicity, with_toxicity
from arbora.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, source string"


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "It's 42, isn't it?", "Straße ΟΔΟΣ İx éé 漢字 🙂", "a <|endoftext|> b<|STARTOFTEXT|>", "x" * 5000, "foo'. bar,, baz.", "tab\tnbsp thin end", "word " * 4000]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(3, texts[3]), (None, "id")], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    expected = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert sorted(map(str, map(tuple, count_tokens(docs, path).collect()))) == sorted(map(str, expected))


def test_random_strings_count_as_the_tokenizer_counts(spark):
    """Made-up strings of letters, marks and punctuation that tokenizers treat in different ways."""
    from tokenizers import Tokenizer

    rng = np.random.default_rng(6)
    parts = [*"aZéİıßŁžſǅ“”’'.,,..-_;:!?()<>|09\u0307\u00a0漢🙂", " ", " ", " ", "\n", "the", "BELEDİYESİ,", "kent", "İ.", "É,", "ΑΣ,"]
    texts = ["BELEDİYESİ, “kent”", *("".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(4000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    expected = {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {(r.doc_id, texts[r.doc_id]): r.n_tokens for r in found} == {(k, texts[k]): n for k, n in expected.items()}


def test_page_text():
    page = """<title>t</title><nav><ul><li>menu</ul></nav><article><h1>A &amp; B</h1><script>var t="</p>";</script>
        <p><b>one<br>two<p>three <i>four</i> &lt;p&gt;<div class="comments">reader</div></article><footer>end"""
    assert main_text(page) == "A & B\n\none two\n\nthree four <p>"
    assert main_text(None) == main_text("<nav>x") == ""


def test_attribute_values_are_not_attributes():
    page = """<div style="overflow: hidden" data-x='a class="ad"'>one <a title="The hidden valley" href=x>two</a></div><p hidden>three<p class = ad>four"""
    assert main_text(page) == "one two"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="content has-sidebar"><article>one</article></div><div class="site-footer">x', "one"),
        ('<div class="content-sidebar-wrap"><p>one two three</p></div><div class="nav-links">x</div>', "one two three"),
        ('<article><h2 id="social-impact">one</h2><section id="related-work">two</section><div class="share">x', "one\n\ntwo"),
        ('<main><section id="related-work">one</section><ul role="menu"><li>x', "one"),
        ('<form class="widget"><div class="sidebar"><article>one</article></div><aside><article>x</article></aside></form>', "one"),
        ('<div>one two three</div><aside><article>teaser</article></aside><div id="comments">a long comment by a reader</div>', "one two three"),
    ],
)
def test_only_parts_around_the_article_go(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ['section id="comments"', 'ol class="comment-list"', 'div class="newsletter-signup"', 'div class="ad-slot"', "form"])
@pytest.mark.parametrize("around", ["article", "main"])
def test_inserted_parts_of_an_article_go(part, around):
    page = f"<{around}><p>one two three four</p><{part}><p>x</p></{part.split()[0]}><section id='comments-on-law'><h2 id='comments'>five</h2></section></{around}>"
    assert main_text(page) == "one two three four\n\nfive"


def test_page_inside_a_form():
    page = "<form id='aspnetForm'><div class='menu'>x</div><h1>one</h1><p>two three</p><form>search</form><div id='footer'>x</div></form>"
    assert main_text(page).startswith("one\n\ntwo three")


@pytest.mark.parametrize("wrapper", ["<font>", "<div>", "<b><i>", "<div class='ad-free'>"])
def test_deep_pages_lose_no_structure(wrapper):
    deep = wrapper * 1000
    page = f"<p>start{deep}<nav>menu <b>x</b></nav><p>one two</p><div class='menu'><div>x</div></div><ul><li>three<li>four</ul><footer><div>end</div></footer>"
    assert main_text(page) == "start\n\none two\n\nthree\n\nfour"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<main><h1>one</h1><p>two</p><article>three four five</article></main><div>x", "one\n\ntwo\n\nthree four five"),
        ("<div>one two three</div><article>card</article>", "one two three\n\ncard"),
        ("<main>one</main><p>x</p><main>two</main>", "one\n\ntwo"),
        ("<main></main><p>one</p>", "one"),
        ("<h1>one</h1><div>x</div><article>two three</article>", "one\n\ntwo three"),
    ],
)
def test_text_outside_article_elements_stays(page, text):
    assert main_text(page) == text


def test_site_templates_go_and_articles_stay(spark):
    pages = [(k, f"https://a.example/{k}", f"<div>Our site</div><div><p>text {k}</p></div>") for k in range(8)] + [(8, None, None), (9, "https://b.example/", "<div>Our site</div>")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"text {k}" for k in range(8)} | {8: "", 9: "Our site"}


def test_copies_of_an_article_are_no_template(spark):
    page = "<div>Our site</div><nav>{0}</nav><article><div class='entry-content'><p>text {1}</p></div></article>"
    pages = [(k, f"https://a.example/{k}", page.format(k, max(k, 20))) for k in range(30)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"text {max(k, 20)}" for k in range(30)}


def test_shards_are_even_and_complete(spark):
    rows = spark.range(0, 1003, 1, 7).selectExpr("if(id % 3 = 0, null, id % 5) as shard_", "id", "'x' as slot")
    found = shuffle_into_shards(rows, 10, block_rows=20).toPandas()
    assert sorted(found.id) == list(range(1003))
    assert sorted(found.groupby("shard").size()) == [100] * 7 + [101] * 3
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert shuffle_into_shards(rows.where("false"), 10).count() == 0
    sent = communication_matrix([5, 0, 90], 4, 1)
    assert sent.sum(axis=1).tolist() == [5, 0, 90] and sorted(sent.sum(axis=0)) == [23, 24, 24, 24]


def test_mixture_follows_the_weights(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'ten bytes.' as text", "if(id % 4 = 0, null, 's') as source", "7 as copy")
    assert mix_sources(docs.where("false")).count() == 0
    mixed = mix_sources(docs.where("source is not null"), weights={"s": 2.0, "absent": 1.0}, size=3.0)
    assert mixed.count() == pytest.approx(45_000, rel=0.03)
    even = mix_sources(docs, temperature=0.0).groupBy("source").count().collect()
    assert [r["count"] for r in even] == pytest.approx([10_000, 10_000], rel=0.05)
    ends = spark.range(1).select(poisson_ends(F.lit(2.5)).alias("e")).first().e
    assert ends[:2] == pytest.approx([np.exp(-2.5), 3.5 * np.exp(-2.5)]) and ends[-1] == pytest.approx(1)


def test_contained_items(spark):
    item = " ".join(f"w{k}" for k in range(40))
    far = " ".join(f"v{k}" for k in range(9000))
    rows = [(1, f"{far} {item} {far}", "a"), (2, far, "a"), (3, None, None), (4, "", "a"), (5, item.upper().replace("W20", "w20 x"), "a"), (6, "two words", "b")]
    items = spark.createDataFrame([(1, item), (2, None), (3, "two  words"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    found = docs.join(find_contained(docs, items), F.xxhash64("text") == F.col("text_key"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (5, 1), (6, 3)}
    assert sorted(r.doc_id for r in decontaminate(docs, items).collect()) == [2, 3, 4]


def test_repetitive_and_short_items_inside_longer_texts(spark):
    far = " ".join(f"v{k}" for k in range(3000))
    grid = " ".join(f"start{k} " + "0 " * 60 for k in range(10))
    rows = [(1, f"{far} {grid} {far}", "a"), (2, far, "a"), (3, f"{far} Two\nwords {far} two words", "a"), (4, "two other words", "a"), (5, "words", "a")]
    items = spark.createDataFrame([(1, grid), (2, "two words"), (3, "two words here")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    found = docs.join(find_contained(docs, items), F.xxhash64("text") == F.col("text_key"))
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(1, 1, 1.0), (3, 2, 1.0)}


def test_nearest_vectors_reach_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1)), np.tile(rng.normal(size=16), (300, 1))])
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10, shard_vectors=600).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(points)), -scores))[:10]
        hits += len(set(best) & set(group.vec_id))
        assert sorted(group["rank"]) == list(range(1, 11))
    assert found.query_id.nunique() == 36 and hits >= 0.9 * 360


def test_very_long_vectors_leave_the_others_their_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[:3] *= [[1e4], [-1e4], [1e7]]
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 7"), k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(group.vec_id))
    assert found.query_id.nunique() == 30 and hits >= 0.95 * 300, hits


def test_toxicity_of_texts_unseen_in_training(spark):
    clean = [f"plain words about topic{k % 7} and others" for k in range(400)]
    rude = [f"you are a made{k % 3} insultword about topic{k % 7}" for k in range(60)]
    model = fit_toxicity(rude[:40], clean[:300] + rude[40:], 0.15)
    docs = spark.createDataFrame([(1, rude[50], "a"), (2, clean[350], "a"), (3, None, None), (4, "", "a")], DOCS)
    found = {r.doc_id: r.toxicity for r in with_toxicity(docs, model).collect()}
    assert found[1] > 0.5 > max(found[2], found[3]) and found[3] == found[4]
    assert fit_toxicity([], clean, 0.2).score("x") == pytest.approx(0.2)


def test_sparse_sites_are_drawn_to_the_whole(spark):
    good, bad = "Some plain words follow each other here.", "BUY!! NOW!! $$$ ### BUY!! NOW!!"
    model = fit_evidence([good, bad] * 30, [1, 0] * 30)
    rows = [(k, good if k % 5 else bad, "large", "x") for k in range(100)] + [(200, bad, "small", None), (201, None, None, None)]
    found = {r.doc_id: r for r in site_scores(spark.createDataFrame(rows, DOCS + ", lang string"), model).collect()}
    assert len(found) == 102 and found[1].score > 0.5 > found[0].score
    assert found[200].evidence < 0 < found[200].site_mean
    assert re.match(r"0\.\d", str(found[200].section_mean))
