"""Learned operators by held-out accuracy, vector search against brute force, and page texts."""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from documents import no_documents, odd_documents, prose
from touchline.llm import compression_quality, page_text, toxicity, vector_search


def labelled(spark, first):
    """Made-up documents: toxic ones hold an invented insult, bad ones shout in symbols."""
    rows = []
    for i in range(first, first + 160):
        words = prose(i, 70).split()
        toxic, bad = i % 4 == 0, i % 5 == 0
        if toxic:
            words[i % 60] = "zzgrumplet"
        text = ". ".join(" ".join(words[k:k + 10]) for k in range(0, 70, 10))
        rows.append((i, text.upper().replace(" ", "### ") if bad else text, int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.fixture(scope="module")
def known(spark):
    return labelled(spark, 0), labelled(spark, 1000)


def test_toxic_documents_and_their_sentences_are_found(known):
    train, held_out = known
    model = toxicity.fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(held_out, model).join(held_out, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in scored]) > 0.95
    for r in scored:
        if r["toxic"] and r["score"] >= 0.5:
            assert "zzgrumplet" in r["text"].lower().split(".")[r["toxic_sentences"][0]]


def test_clean_texts_stay_clean_at_any_length(known):
    train, _ = known
    clean = "abc de fgh. " * 100_000
    model = toxicity.fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    assert model.chance(clean)[0] < 0.01 and model.chance(clean + "zzgrumplet")[0] > 0.5
    unmarked = toxicity.fit_noisy_or(["abc", "de"], np.array([0, 0]))
    assert unmarked.chance(clean)[0] < 0.01


def test_quality_is_told_by_compression(known):
    train, held_out = known
    model = compression_quality.fit_quality(train.select("doc_id", "text"), train.select("doc_id", "quality"))
    scored = compression_quality.score_quality(held_out, model).join(held_out, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scored]) > 0.95


def test_scores_of_odd_documents_and_without_labels(spark):
    docs = odd_documents(spark)
    for labels in (docs.select("doc_id", F.lit(1).alias("label")), docs.select("doc_id", F.lit(None).cast("int").alias("label"))):
        for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity),
                           (compression_quality.fit_quality, compression_quality.score_quality)):
            model = fit(docs, labels, "label")
            assert all(0 <= r["score"] <= 1 for r in score(docs, model).collect())
            assert score(no_documents(spark), model).count() == 0


def test_nearest_vectors_reach_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(1500, 40)) * rng.uniform(0.5, 2, (1500, 1)))]
    vectors += [(2000 + i, vectors[0][1], "copy") for i in range(60)]
    odd = [(3000, None, ""), (3020, [0.0] * 40, ""), (3040, [float("nan")] * 40, ""), (3060, [1.0, None], ""), (3080, [], ""),
           (3100, [1.0, 2.0], "")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, rank string")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect()
    ids, x = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    asked = [i for i in ids if i % 20 == 0]
    assert {r["query_id"] for r in found} == set(asked) and len(found) == 20 * len(asked)
    hits = 0
    for query in asked:
        scores = x @ x[ids == query][0]
        order = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        mine = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        hits += len(set(order) & set(mine))
        if query >= 2000:  # copies tie, and smaller ids come first
            assert mine == order
    assert hits / len(found) > 0.9
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_lists_of_two_levels_hold_the_near_vectors_however_they_are_tiled(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    x = centres[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 24))
    longest = float(np.sqrt((x ** 2).sum(1)).max())
    index = vector_search.fit_index(x, longest, len(x), k=5, list_rows=50, most_centres=10)
    assert (len(index.centres), len(index.offsets)) == (10, 6) and index.probes < 60
    more = vector_search.fit_index(x, longest, 10 * len(x), k=5, list_rows=500, most_centres=10)
    assert len(more.centres) * len(more.offsets) == 60
    listed = spark.createDataFrame([(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, index.own_list(index.lifted(x))))],
                                   "id long, v array<double>, list long")
    asked = spark.createDataFrame([(i, x[i].tolist(), float("-inf")) for i in range(100)], "q long, v array<double>, floor double")

    def found(**tiles):
        rows = vector_search.search_lists(listed, asked, index, 0, index.probes, 5, **tiles).collect()
        best = {}
        for r in sorted(rows, key=lambda r: (r["q"], -r["score"], r["id"])):
            best.setdefault(r["q"], []).append(r["id"])
        return {q: ids[:5] for q, ids in best.items()}

    whole = found()
    assert found(tile_rows=20, tile_queries=7) == whole
    true = {q: set(np.argsort(-(x @ x[q]), kind="stable")[:5]) for q in range(100)}
    assert np.mean([len(true[q] & set(whole[q])) / 5 for q in range(100)]) > 0.9


def test_visits_to_many_lists_are_worked_out_in_parts():
    rng = np.random.default_rng(3)
    index = vector_search.VectorIndex(rng.normal(size=(40, 5)), rng.normal(size=(40, 5)) / 9, 1.0)
    batch = pd.DataFrame({"q": range(500), "v": list(rng.normal(size=(500, 4)))})
    parts = list(vector_search._visits(index, 0, 1600, 20, False)([batch]))
    assert max(part["lists"].map(len).sum() for part in parts) <= vector_search.VISITS
    sent = pd.concat(parts)
    assert len(sent) == 500 * 80
    assert sent.groupby("q")["lists"].agg(lambda lists: sorted(np.concatenate(list(lists))) == list(range(1600))).all()


def test_the_partial_distance_test_keeps_almost_all_pairs_within_reach():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(4000, 64))
    x[:50] = x[50:100] + 0.5 * rng.normal(size=(50, 64))
    longest = float(np.sqrt((x ** 2).sum(1)).max())
    index = vector_search.fit_index(x, longest, len(x), k=10)
    floor = np.sort(x[:200] @ x.T, axis=1)[:, -10] - 1e-9
    q, r, score = vector_search.scan(index, index.rotation(), x[:200], floor, x, 10)
    assert len(q) > 0.95 * 2000 and np.allclose(score, (x[q] * x[r]).sum(1))


# A page made up for the test.
PAGE = """<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body class="no-sidebar"><nav><a>Home</a></nav>
<div class="cookie-notice">We use many cookies and would like you to accept all of them today.</div>
<div class="content"><h1>Fish &amp; chips</h1><p>A <b>fai</b>r   text<br>of two lines.<ul><li>one<li>two</ul><p>The end.
<form><p>mail me news</form></div><div id="comments"><p>I have a lot to say about this article and will say it.</p></div>
<footer>&copy; us</footer>"""


def test_main_text_leaves_everything_else_out(spark):
    text = "Fish & chips A fair text of two lines. one two The end."
    assert page_text.main_text(PAGE, page_text.PageWeights()) == text
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None), (3, "", ""), (4, "just text", "")],
                                  "page_id long, html string, text string")
    weights = page_text.fit_page_weights(pages)
    rows = page_text.extract_text(pages, weights).collect()
    assert [(r["page_id"], r["text"]) for r in rows] == [(1, text), (2, ""), (3, ""), (4, "just text")]
    assert page_text.extract_text(pages.limit(0), weights).count() == 0


@pytest.mark.parametrize("html", [
    '<p class="notice">Mind the gap<p>{0}<p>{1}',
    '<ul><li class="share">Tell all<li>{0}<li>{1}</ul>',
    '<table><tr><td class="ad">Buy now<td>{0}<tr><td>{1}</table>',
    '<dl><dt class="promo">Buy<dd>{0}<dd>{1}</dl>',
    '<div><div><span class="ad">Buy now</div>{0}</div><p>{1}'])
def test_side_elements_without_end_tags_end_where_html_ends_them(html):
    texts = prose(1, 40), prose(2, 40)
    assert page_text.main_text(f"<body>{html.format(*texts)}</body>", page_text.PageWeights()) == " ".join(texts)


@pytest.mark.parametrize("html", [
    '<article><section id="search-methods"><p>{0}</section><h2 id="related">{1}</h2></article>',
    '<h2 id="related-work">{0}</h2><div id="legal-history">{1}</div>',
    '<div class="layout sidebar-right"><p>{0}<div class="ad">Buy now</div><p>{1}</div><div>Call us</div>',
    '<form action="/"><p>{0}<p>{1}</form>'])
def test_a_side_name_alone_loses_no_main_text(html):
    texts = prose(1, 40), prose(2, 40)
    assert page_text.main_text(f"<body>{html.format(*texts)}</body>", page_text.PageWeights()) == " ".join(texts)


def test_weights_learned_from_marked_pages_find_the_marked_text():
    pages = [f"<body><ul>{'<li><a>x</a>' * 9}</ul><div>see {prose(i, 4)}</div><article><h1>{prose(i, 5)}</h1><p>{prose(i, 60)}"
             f"</p></article><div>{prose(i, 3)}</div></body>" for i in range(30)]
    weights = page_text.learn_weights(pages)
    assert page_text.main_text(pages[3], weights) == f"{prose(3, 5)} {prose(3, 60)}"


def test_learned_weights_find_text_that_default_weights_miss():
    # Made-up pages: authors marked the text of some; the same blurb stands beside it on all.
    def page(i, mark):
        blurb = f'<div class="teaser-row"><p>{prose(i, 40)}</p><p>{prose(i + 50, 30)}</p></div>'
        return f"<body>{blurb}<{mark}><h1>{prose(i + 100, 5)}</h1><div>{prose(i + 150, 90)}</div></{mark}>{blurb}</body>"

    weights = page_text.learn_weights([page(i, "article") for i in range(20)])
    wanted = f"{prose(130, 5)} {prose(180, 90)}"
    assert page_text.main_text(page(30, "div"), weights) == wanted
    assert page_text.main_text(page(30, "div"), page_text.PageWeights()) != wanted


def test_best_stretch_matches_trying_all():
    rng = np.random.default_rng(3)
    weights = page_text.PageWeights(tags={"b": -3.0, "i": -1.0, "u": -0.5})
    for _ in range(200):
        tokens = [rng.choice(["<b>", "<i>", "<u>", "x", "y z"]) for _ in range(12)]
        worth = {"<b>": -3.0, "<i>": -1.0, "<u>": -0.5, "x": 1, "y z": 2}
        html = " ".join(tokens)
        best = max([sum(worth[t] for t in tokens[a:b]) for a in range(12) for b in range(a + 1, 13)] + [0])
        text = page_text.main_text(html, weights)
        chosen = [" ".join(t for t in tokens[a:b] if "<" not in t) for a in range(12) for b in range(a + 1, 13)
                  if sum(worth[t] for t in tokens[a:b]) == best]
        assert text in chosen or (not text and best == 0)


def test_broken_pages_take_no_longer():
    start = time.perf_counter()
    assert page_text.main_text('<div class="ad">' * 1000 + "deep words", page_text.PageWeights()) == "deep words"
    for html in ("<a " * 350_000, '<a href="' * 100_000, "<!" * 300_000, "<script" * 100_000, "<div>" * 50_000):
        page_text.main_text(html, page_text.PageWeights())
    assert time.perf_counter() - start < 20
