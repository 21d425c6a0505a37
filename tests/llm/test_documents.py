"""Document operators against plain versions of the same rules, on small odd tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from documents import no_documents, odd_documents, prose
from touchline.llm import mixing, packing, passages, personal_data, quality_rules, simhash

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_measurements_match_counting_by_hand(docs, texts):
    def count(text):
        words = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))

    ledger = quality_rules.rule_ledger(docs).collect()
    assert sorted((r["doc_id"], *r[1:6]) for r in ledger) == sorted((i, *count(t)) for i, t in texts)
    assert all(bool(r["failed"] & 1) == (r["n_words"] < 50) for r in ledger)


def test_ablations_count_what_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,)], "failed long")
    rules = {"a": "x", "b": "y"}
    rows = quality_rules.ablations(ledger, {"p": ("a", "b")}, rules).collect()
    assert {(r["rule"], r["rejected"], r["only_this"]) for r in rows} == {("a", 3, 2), ("b", 2, 1)}


def test_accepted_documents_keep_their_columns(docs):
    kept = quality_rules.accepted_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6, 7, 11}


def test_accepted_documents_follow_the_ledger(docs):
    rules = {**quality_rules.RULES, "long_text": "n_words > 100"}  # a rule of one's own is a bit like the others
    for policy in (*quality_rules.POLICIES.values(), ("long_text",), ()):
        ledger = quality_rules.rule_ledger(docs, rules=rules)
        expected = ledger.where(quality_rules.passes(F.col("failed"), policy, rules)).select("doc_id").collect()
        assert sorted(quality_rules.accepted_documents(docs, policy, rules=rules).select("doc_id").collect()) == sorted(expected)


def test_near_duplicates_match_comparing_all_pairs(spark, docs, texts):
    def plain(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        if not words:
            return 0
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"], r["fingerprint"]) for r in rows) == sorted((i, f"{plain(t):016x}") for i, t in texts)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] < 5} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3}


def test_links_join_every_pair_within_the_radius(spark):
    rng = np.random.default_rng(0)
    prints = {int(x) for x in rng.integers(-2 ** 62, 2 ** 62, 60)}
    for base in list(prints)[:20]:  # chains of fingerprints one or two bits apart
        for _ in range(6):
            base ^= (1 << int(rng.integers(62))) | (1 << int(rng.integers(62)))
            prints.add(base)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    parent = {p: p for p in prints}

    def root(x, of):
        while of[x] != x:
            x = of[x]
        return x

    for a in prints:
        for b in prints:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2:
                parent[root(a, parent)] = root(b, parent)
    found = {p: p for p in prints}
    for r in simhash.fingerprint_links(table).collect():
        assert r["a"] in prints and r["b"] in prints
        found[root(r["a"], found)] = root(r["b"], found)
    groups = [Counter(Counter(root(p, of) for p in prints).values()) for of in (parent, found)]
    assert groups[0] == groups[1]


@pytest.mark.parametrize("prefix_runs", [5_000, 1])  # subtrees for all prefixes, and full-length prefixes for most
def test_removed_passages_match_comparing_all_windows(spark, monkeypatch, prefix_runs):
    monkeypatch.setattr(passages, "PREFIX_RUNS", prefix_runs)
    monkeypatch.setattr(passages, "GROUP_RUNS", 10)
    # One passage between different words in many documents, and parts of it in others.
    shared = prose(50, 70).split()
    more = [(i, " ".join([prose(i, i % 60), *shared[i % 7:70 - i % 11], prose(-i, 40)]), None, None, None, None, None, None)
            for i in range(100, 130)]
    docs = odd_documents(spark).unionByName(spark.createDataFrame(more, odd_documents(spark).schema)).cache()
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    first = {}
    split = [(i, re.findall(WORD, t)) for i, t in texts]
    for i, words in split:
        for k in range(len(words) - 49):
            key = tuple(words[k:k + 50])
            first[key] = min(i, first.get(key, i))
    expected = []
    for i, words in split:
        cut = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in cut)
        expected.append((i, len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    assert any(row[2] for row in expected)
    assert sorted(map(tuple, passages.without_repeats(docs).collect())) == sorted(expected)


# Addresses, numbers and keys below are made up for the test.
PRIVATE = ["a@b@c.org x@y.com.z@q.de @x.com", "1.2.3.4.5 5.999.1.1.1 +1 (826) 555-4081 190.137.223.204",
           "4111 1111 1111 1111 x 4111-1111-1111-1112 +1+12345678901", ""]


def test_base_spans_match_plain_patterns():
    def luhn(number):
        digits = [int(c) for c in reversed(re.sub("[^0-9]", "", number))]
        return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10))
                                               for k, d in enumerate(digits)) % 10 == 0

    patterns = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
                "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
                "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
                "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15)}
    for text in PRIVATE:
        expected = {(kind, m.start(), m.end()) for kind, (p, valid) in patterns.items()
                    for m in re.finditer(p, text) if valid(m[0])}
        assert {s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS} == expected


def test_address_parts_of_any_length():
    assert personal_data.find_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)]
    assert personal_data.find_spans("1.2.3." + "9" * 5000) == []


def test_masking_and_cued_spans():
    assert personal_data.mask("Write to jo@mail.example, now") == "Write to [EMAIL], now"
    assert personal_data.mask('token = "0a1b2c3d4e5f6a7b8c9d"') == 'token = "[SECRET]"'
    assert personal_data.mask("IBAN GB82 WEST 1234 5698 7654 32.") == "IBAN [ACCOUNT]."
    assert personal_data.mask("no data here: 12 tokens") == "no data here: 12 tokens"


def test_personal_data_of_odd_documents(docs, texts):
    rows = personal_data.personal_data(docs).collect()
    assert len(rows) == len(texts) and all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for r in rows)


def test_targets_share_by_weight_below_the_caps(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 300), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 2,100 words for weights 3 (a), 1 (b), 2 (c, empty) and 3 (null): a and null are full at twice their size.
    assert found == {"a": 200.0, "b": 1300.0, "c": 0.0, None: 600.0}


def test_permutation_covers_every_index():
    for size in (1, 2, 5, 64, 1000):
        image = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(image) == list(range(size))


def test_the_mix_is_the_same_for_any_split_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_DOCS", 50)  # several runs a source
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 40)
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 90), "abc"[i % 7 % 3]) for i in range(600)], "doc_id long, text string, source string")
    one, many = (sorted(map(tuple, mixing.words_taken(d).collect())) for d in (docs.coalesce(1), docs.repartition(8)))
    assert one == many and len({row[4] / row[1] for row in one}) > 2


def test_mix_comes_near_targets_and_gives_the_counted_words(docs, texts):
    rows = mixing.words_taken(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in texts)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    sources = {r["source_size"]: r["target"] for r in rows}
    for size, target in sources.items():
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 0.03 * size
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(WORD, r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in rows)


def assert_gapless(pieces, capacity, slack):
    """Sequences are filled from 0 without gaps, and at most ``slack`` more than the least possible."""
    at = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at[r["sequence_id"]]
        at[r["sequence_id"]] += r["length"]
    assert max(at.values()) <= capacity and len(at) <= -(-sum(at.values()) // capacity) + slack


def fewest_sequences(lengths, capacity):
    """The best packing of a few pieces, by trying every place for each."""
    best = len(lengths)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in sorted({r for r in rooms if r >= lengths[i]}):
            at = rooms.index(room)
            put(i + 1, [*rooms[:at], room - lengths[i], *rooms[at + 1:]])
        put(i + 1, [*rooms, capacity - lengths[i]])

    put(0, [])
    return best


def test_small_packings_are_the_best_or_one_more():
    rng = np.random.default_rng(4)
    extra = []
    for _ in range(60):
        lengths = np.sort(rng.integers(8, 70, 9))[::-1]
        used = sum(times for times, _ in packing.packing_plan(lengths, 100))
        extra.append(used - fewest_sequences(lengths.tolist(), 100))
    assert set(extra) <= {0, 1} and sum(extra) <= 6


def test_packed_pieces_hold_the_tokenizers_ids_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.packed_token_ids(docs.coalesce(2), TOKENIZER, capacity=256, held_tokens=10_000).collect()
    placed = packing.pack_documents(docs, TOKENIZER, capacity=256).collect()
    assert sorted(r[:5] for r in rows) == sorted(r[:5] for r in placed)
    assert_gapless(placed, 256, slack=1)
    wanted = Counter((i, tuple(tokenizer.encode(t, add_special_tokens=False).ids) + (0,)) for i, t in texts)
    ids = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
        ids.setdefault((r["doc_id"], r["start"]), []).append(np.frombuffer(r["ids"], "<u4").tolist())
    for (doc, text_ids), copies in wanted.items():
        pieces = [(start, p) for (i, start), p in ids.items() if i == doc]
        assert all(len(p) == copies for _, p in pieces)
        assert sum((p[0] for _, p in sorted(pieces, key=lambda x: x[0])), []) == list(text_ids)
    assert_gapless(rows, 256, slack=8)


def test_dominant_sets_and_best_fit_use_every_piece():
    lengths = np.random.default_rng(2).integers(1, 101, 5000)
    plan = packing.packing_plan(lengths, 100)
    used = Counter()
    for times, held in plan:
        assert sum(held) <= 100
        for length in held:
            used[length] += times
    assert used == Counter(lengths.tolist())
    assert sum(times for times, _ in plan) <= 1.01 * lengths.sum() / 100 + 1


def test_empty_tables_give_empty_results(spark):
    empty = no_documents(spark)
    for result in (quality_rules.rule_ledger(empty), simhash.near_duplicate_groups(empty), passages.without_repeats(empty),
                   personal_data.personal_data(empty), mixing.words_taken(empty), mixing.mixed_documents(empty),
                   packing.pack_documents(empty, TOKENIZER)):
        assert result.count() == 0


