"""Find and remove training documents that hold passages of test texts, by suffix arrays of the
training text.

Each batch of documents is a shard with a suffix array of its own. Every suffix of the test texts is
looked up in it by binary search; the neighbours of the place found share the longest stretch of words
with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.suffixes import common_length, suffix_array
from touchline.llm.tokens import steps
from touchline.llm.words import Stretches, terms

#: Words of a passage that counts as taken from a test text. Shorter test texts count as a whole.
WINDOW = 10

#: Characters of test texts that are looked up in one pass over the documents.
BLOCK_CHARS = 4_000_000

_GRAM = 3  # words by which stretches that can't hold a passage are told at once
_SLOTS = 1 << 22

# Values that end stretches. Hashes of words take them once in 2**63 words.
_TEXT_END, _TEST_END = np.uint64(0), np.uint64(1)


class TestTexts:
    """Test texts whose passages are ``window`` words long, ready to be looked up."""

    __test__ = False  # not a test case

    def __init__(self, ids: list, texts: list[np.ndarray], window: int):
        self.window, self.ids = window, ids
        self.values = np.concatenate([x for t in texts for x in (t, [_TEST_END])]).astype(np.uint64)
        sizes = np.array([len(t) + 1 for t in texts])
        self.owner = np.repeat(np.arange(len(texts)), sizes)
        self.first = np.cumsum(sizes) - sizes
        self.left = (self.first + sizes - 1)[self.owner] - np.arange(len(self.values))  # words to the text's end
        self.longest = int(sizes.max()) - 1
        self.gram = min(_GRAM, window)
        at = np.flatnonzero(self.left >= self.gram)
        self.grams = np.zeros(_SLOTS, dtype=bool)
        self.grams[Stretches(self.values)(at, at + self.gram) % np.uint64(_SLOTS)] = True


class Shard:
    """The suffix array of some documents' words, without stretches that can't hold a passage."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, tests: TestTexts):
        ends = np.full(len(first) - 1, _TEXT_END)
        values = np.insert(hashes, first[1:], ends)  # a value between documents, which matches nothing
        count = len(values) - tests.gram + 1
        at = np.arange(max(0, count))
        known = tests.grams[Stretches(values)(at, at + tests.gram) % np.uint64(_SLOTS)]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], known.view(np.int8), [0]])))
        begins, sizes = edges[::2], edges[1::2] - edges[::2]
        enough = sizes > tests.window - tests.gram
        begins, sizes = begins[enough], sizes[enough] + tests.gram  # and a place for the end
        place = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        self.place = np.minimum(place, len(values) - 1)
        self.values = values[self.place]
        self.values[np.cumsum(sizes) - 1] = _TEXT_END
        self.stretch = Stretches(self.values)
        self.order = suffix_array(self.values, tests.longest)
        self.text_starts = first + np.arange(len(first))

    def search(self, tests: TestTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up every suffix of the tests that a passage starts with.

        Returns their positions, the most words each has in common with any suffix of the shard, and
        the rank of one that has them."""
        asked = np.flatnonzero(tests.left >= tests.window)
        if not len(self.order):
            return asked, np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
        tested, size = Stretches(tests.values), len(self.values)

        def compare(rank: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at, t = self.order[rank], asked[which]
            same = common_length(self.stretch, at, tested, t, np.minimum(size - at, tests.left[t]))
            after = np.where(at + same < size, self.values[np.minimum(at + same, size - 1)], _TEXT_END)
            return same, after < tests.values[t + same]

        low, high = np.zeros(len(asked), dtype=np.int64), np.full(len(asked), size)
        while len(open_ones := np.flatnonzero(low < high)):
            middle = (low[open_ones] + high[open_ones]) // 2
            _, smaller = compare(middle, open_ones)
            low[open_ones[smaller]] = middle[smaller] + 1
            high[open_ones[~smaller]] = middle[~smaller]
        everyone = np.arange(len(asked))
        before, after = np.maximum(low - 1, 0), np.minimum(low, size - 1)
        (a, _), (b, _) = compare(before, everyone), compare(after, everyone)
        return asked, np.maximum(a, b), np.where(a >= b, before, after)

    def passages(self, tests: TestTexts) -> tuple[np.ndarray, ...]:
        """Every place where a passage of the tests starts, as text and word numbers, and for each text
        the tests it has passages of (pairs of text and test)."""
        asked, common, rank = self.search(tests)
        found = common >= tests.window
        # Suffixes with a whole passage in common are neighbours.
        a, b = self.order[:-1], self.order[1:]
        room = np.minimum(len(self.values) - np.maximum(a, b), tests.window)
        same = common_length(self.stretch, a, self.stretch, b, room) >= tests.window
        family = np.concatenate([[0], np.cumsum(~same)]) if len(self.order) else np.empty(0, np.int64)
        of_test = np.unique(np.column_stack([family[rank[found]], tests.owner[asked[found]]]), axis=0)
        member = np.flatnonzero(np.isin(family, of_test[:, 0]))
        place = self.place[self.order[member]]
        text = np.searchsorted(self.text_starts, place, side="right") - 1
        in_text = np.unique(np.column_stack([text, family[member]]), axis=0)
        begin, end = (np.searchsorted(of_test[:, 0], in_text[:, 1], side) for side in ("left", "right"))
        each = np.repeat(np.arange(len(in_text)), end - begin)
        test = of_test[np.arange(len(each)) - np.repeat(np.cumsum(end - begin) - end, end - begin), 1]
        return text, place - self.text_starts[text], np.unique(np.column_stack([in_text[each, 0], test]), axis=0)


def _blocks(tests: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[list[TestTexts]]:
    """The test texts in blocks of bounded size, each sorted by the length of its passages."""
    held: list[tuple[str, bytes]] = []
    chars = 0

    def block() -> list[TestTexts]:
        words = terms([text for _, text in held])
        texts = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        by_window: dict[int, list[int]] = {}
        for i, t in enumerate(texts):
            by_window.setdefault(min(len(t), window), []).append(i)
        return [TestTexts([held[i][0] for i in rows], [texts[i] for i in rows], length)
                for length, rows in sorted(by_window.items()) if length]

    named = tests.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).dropna()
    for item, text in named.toLocalIterator():
        held.append((item, bytes(text)))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block()
            held, chars = [], 0
    if held:
        yield block()


def _look_up(tests: list[TestTexts], more: bool):
    """Add the passages of one block of tests to each document's ``starts``, ``ends`` and ``items``;
    the text is passed on if ``more`` blocks follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            starts, ends, items = (batch.column(c).to_pylist() for c in ("starts", "ends", "items"))
            sizes = []
            for low, high in steps(texts):
                words = terms(texts[low:high])
                sizes += np.diff(words.first).tolist()
                for test in tests:
                    text, word, pairs = Shard(words.hashes, words.first, test).passages(test)
                    order = np.lexsort((word, text))
                    text, word = text[order], word[order]
                    apart = (text[1:] != text[:-1]) | (word[1:] > word[:-1] + test.window)
                    new = np.flatnonzero(np.concatenate([[True], apart])[: len(text)])
                    last = np.append(new[1:], len(text))[: len(new)] - 1
                    for t, start, end in zip(text[new].tolist(), word[new].tolist(), (word[last] + test.window).tolist()):
                        starts[low + t].append(start)
                        ends[low + t].append(end)
                    for t, item in pairs.tolist():
                        items[low + t].append(test.ids[item])
            kept = ["row", "text"] if more else ["row"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())),
                 pa.array(items, pa.list_(pa.string())), pa.array(sizes, pa.int64())],
                names=[*kept, "starts", "ends", "items", "n_words"])
    return run


def _marked(docs: DataFrame, row: Column, text_col: str, tests: DataFrame, test_id: str, test_text: str,
            window: int) -> DataFrame:
    """``row`` of every document, its number of words, the stretches (of whole passages) that tests have
    too, and those tests. Test texts are taken in blocks; each is one more step of the same tasks."""
    none = F.array().cast("array<bigint>")
    found = docs.select(row.alias("row"), F.col(text_col).cast("binary").alias("text"), none.alias("starts"),
                        none.alias("ends"), F.array().cast("array<string>").alias("items"))
    blocks = list(_blocks(tests, test_id, test_text, window)) or [[]]
    row_type = found.schema["row"].dataType.simpleString()
    for i, block in enumerate(blocks):
        more = i < len(blocks) - 1
        if i:
            found = found.drop("n_words")
        found = found.mapInArrow(_look_up(block, more), f"row {row_type}, " + "text binary, " * more
                                 + "starts array<bigint>, ends array<bigint>, items array<string>, n_words bigint")
    return found


def contamination(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  test_id: str = "item_id", test_text: str = "text", window: int = WINDOW) -> DataFrame:
    """How many words of each document lie in passages of test texts, and whose.

    A passage is ``window`` consecutive words of a test text, or all of a shorter one; words are runs of
    letters, digits and non-ASCII characters, in lower case. Returns the id column, ``n_words``,
    ``n_hit`` and ``items`` (ids of the tests as text, sorted). Null texts have no words; tests without
    an id, text or word are left out. Repeated rows give repeated results.
    """
    found = _marked(docs, F.struct(F.col(id_col).alias("id")), text_col, tests, test_id, test_text, window)
    # Stretches of different blocks can overlap: each counts from where those before it end.
    covered = F.aggregate(
        F.array_sort(F.arrays_zip("starts", "ends")), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda done, x: F.struct(
            (done["n"] + F.greatest(F.lit(0), x["ends"] - F.greatest(x["starts"], done["to"]))).alias("n"),
            F.greatest(done["to"], x["ends"]).alias("to")), lambda done: done["n"])
    return found.select(F.col("row.id").alias(id_col), "n_words", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def without_contaminated(docs: DataFrame, tests: DataFrame, text_col: str = "text", test_id: str = "item_id",
                         test_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a passage of a test text (see ``contamination``)."""
    every = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return _marked(docs, every, text_col, tests, test_id, test_text, window).where(F.size("items") == 0).select("row.*")


def longest_matches(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    test_id: str = "item_id", test_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The longest stretch of words that each test text has in common with any document, if it holds a
    passage: the test's id as text, ``words``, ``test_word`` and ``doc_word`` (where it starts, from 0)
    and the document's id. Among equals the first in the test, then in the smallest id, is given."""
    id_type = docs.schema[id_col].dataType.simpleString()
    found = None
    for block in _blocks(tests, test_id, test_text, window):
        def search(batches: Iterator[pa.RecordBatch], block: list[TestTexts] = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or b"" for t in batch.column("text").to_pylist()]
                for low, high in steps(texts):
                    words = terms(texts[low:high])
                    for test in block:
                        shard = Shard(words.hashes, words.first, test)
                        asked, common, rank = shard.search(test)
                        best = np.lexsort((asked, -common, test.owner[asked]))
                        best = best[np.unique(test.owner[asked[best]], return_index=True)[1]]
                        best = best[common[best] >= test.window]
                        place = shard.place[shard.order[rank[best]]] if len(best) else np.empty(0, np.int64)
                        text = np.searchsorted(shard.text_starts, place, side="right") - 1
                        owner = test.owner[asked[best]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([test.ids[i] for i in owner], pa.string()), pa.array(common[best]),
                             pa.array(asked[best] - test.first[owner]), pa.array(place - shard.text_starts[text]),
                             batch.column("id").take(pa.array(text + low))],
                            names=["item", "words", "test_word", "doc_word", "id"])

        part = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
                .mapInArrow(search, f"item string, words bigint, test_word bigint, doc_word bigint, id {id_type}"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], f"`{test_id}` string, words bigint, test_word bigint, doc_word bigint, `{id_col}` {id_type}")
    first = F.min_by(F.struct("words", "test_word", "doc_word", "id"), F.struct(-F.col("words"), "test_word", "id", "doc_word"))
    return (found.groupBy("item").agg(first.alias("best"))
            .select(F.col("item").alias(test_id), "best.words", "best.test_word", "best.doc_word", F.col("best.id").alias(id_col)))
