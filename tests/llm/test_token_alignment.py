"""Aligned tokens against both tokenizers' own ids, merged one token at a time."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from documents import SCHEMA, no_documents, odd_documents
from touchline.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def byte_letters():
    kept = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_groups(texts):
    """Groups of (A ids, B ids) of each text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, letters = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), byte_letters()
    a.encode_special_tokens = True
    for text in texts:
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        pieces = [b.id_to_piece(i) for i in b_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, pieces)]
        groups, left, right, j, at_a, at_b = [], [], [], 0, 0, 0
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            for i, x in zip(a_ids, a_bytes):
                left.append(i)
                at_a += len(x)
                while at_b < at_a and at_b + len(b_bytes[j]) <= at_a:
                    right.append(b_ids[j])
                    at_b += len(b_bytes[j])
                    j += 1
                if at_a == at_b:
                    groups.append((left, right))
                    left, right = [], []
        yield groups


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["a  b", " lead", "trail ", "tab\there\r\n\n x", "<|endoftext|> </s> <unk>", "▁odd", "don't we'll 12345 ½ ﬁ é é",
             "😀👍🏽 日本語 текст", " nbsp", "\x00nul", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa", " ", "x"]
    more = spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in enumerate(texts, 100)], SCHEMA)
    return odd_documents(spark).unionByName(more).cache()


def test_statistics_match_merging_token_by_token(docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", 7)
    rows = docs.select("doc_id", "text").collect()
    groups = list(plain_groups([r["text"] for r in rows]))
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = []
    for row, own in zip(rows, groups):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        links = [(a[-1], b[-1]) for a, b in own]
        expected.append((row["doc_id"], sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
                         sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                         hashlib.sha256(written.encode()).hexdigest() if own else ""))
    found = token_alignment.alignment_statistics(docs.repartition(3), *PATHS).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert sum(row[3] > 0 for row in expected) > 12


def test_lanes_don_t_change_the_links():
    rng = np.random.default_rng(1)
    sizes = [1, 900, 3, 2000]
    ends = np.cumsum(sizes)
    a, b = (np.union1d(ends, rng.choice(np.arange(1, ends[-1]), 1200, replace=False)) for _ in range(2))
    first = np.concatenate([[0], np.searchsorted(a, ends) + 1])
    links = token_alignment.lockstep(a, first, b)
    assert a[links[0]].tolist() == b[links[1]].tolist() == np.intersect1d(a, b).tolist()


def test_empty_table(spark):
    assert token_alignment.alignment_statistics(no_documents(spark), *PATHS).count() == 0
