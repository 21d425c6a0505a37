"""Passages of test texts in documents, against comparing all windows."""

import re

import numpy as np
import pytest

from documents import no_documents, odd_documents, prose
from touchline.llm import decontamination, suffixes

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_windows(documents, tests):
    """Number of words, hit words and tests of each document, window by window."""
    rows = []
    for i, text in documents:
        words, hit, items = split(text), set(), set()
        for item, test in tests:
            asked = split(test)
            size = min(10, len(asked))
            windows = {tuple(asked[k:k + size]) for k in range(len(asked) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items.add(str(item))
        rows.append((i, len(words), len(hit), sorted(items)))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.fixture(scope="module")
def tests(spark):
    long = prose(7, 9000).split()
    rows = [(1, prose(1, 60).upper()), (10, "x y z " * 9), (2, " ".join(long[400:425])), (3, " ".join(long[-9:])),
            (4, "Two"), (5, None), (6, "?!"), (None, prose(3, 30)), (7, " ".join([*long[30:45], "q", *long[45:58]])),
            (8, prose(3, 12)), (8, prose(5, 10)), (9, prose(99, 40))]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("block", [10, 10 ** 6])
def test_hits_match_comparing_all_windows(docs, tests, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)  # one test a block, and all in one
    found = decontamination.contamination(docs, tests).collect()
    expected = by_windows([(r["doc_id"], r["text"]) for r in docs.collect()], [r for r in tests.collect() if r[0] is not None])
    assert sorted(map(tuple, found), key=str) == expected
    assert sum(row[2] > 0 for row in expected) >= 5


def test_affected_documents_are_removed(docs, tests, spark):
    clean = decontamination.without_contaminated(docs, tests)
    hit = {r["doc_id"] for r in decontamination.contamination(docs, tests).where("n_hit > 0").collect()}
    assert clean.columns == docs.columns
    assert sorted(clean.collect(), key=str) == sorted((r for r in docs.collect() if r["doc_id"] not in hit), key=str)
    assert decontamination.without_contaminated(docs, tests.limit(0)).count() == docs.count()
    assert decontamination.without_contaminated(no_documents(spark), tests).count() == 0


def test_longest_matches_and_their_places(docs, tests):
    found = {r["item_id"]: tuple(r)[1:] for r in decontamination.longest_matches(docs, tests).collect()}
    assert found["2"] == (25, 0, 400, 11) and found["3"] == (9, 0, 8991, 11)
    assert found["7"] == (15, 0, 30, 11) and found["1"][0] == 60 and "9" not in found


def test_suffix_array_orders_all_suffixes():
    values = np.random.default_rng(0).integers(0, 3, 500).astype(np.uint64)
    order = suffixes.suffix_array(values, 500)
    assert order.tolist() == sorted(range(500), key=lambda i: values[i:].tolist())
