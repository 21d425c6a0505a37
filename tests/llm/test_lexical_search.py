"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import pytest

from documents import no_documents, odd_documents, prose
from touchline.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def every_score(documents, items, k):
    held = [(i, Counter(split(text))) for i, text in documents]
    size = sum(1 for _, c in held if c)
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * size // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in split(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def docs(spark):
    # Many short documents of few different words, so that masks and scores repeat, and one without an id.
    short = [(i, " ".join("abcdefgh"[(i * k + k * k) % 8] * (1 + i % 2) for k in range(i % 11)), None, None, None, None, None, None)
             for i in range(100, 500)]
    more = spark.createDataFrame([*short, (None, "a b c", None, None, None, None, None, None)], odd_documents(spark).schema)
    return odd_documents(spark).unionByName(more).cache()


def test_ranks_match_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_SCORED", 2)
    long = " ".join(prose(7, 9000).split()[:90])  # more terms than a 64-bit mask holds
    items = [(1, "a B c c"), (2, "h"), (3, "nowhere here"), (4, None), (5, ""), (6, long + " a b x"), (7, "x, y; ÇÖDÉ çödé 日本"),
             (7, "aa bb ab"), (None, "gg hh a")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = every_score([(r["doc_id"], r["text"]) for r in docs.collect()], items, 10)
    for block in (10 ** 6, 5):
        monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
        found = lexical_search.ranked_documents(docs.repartition(3), table).collect()
        assert sorted(map(tuple, found), key=str) == expected
    assert len(expected) > 40


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_documents(no_documents(spark), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
