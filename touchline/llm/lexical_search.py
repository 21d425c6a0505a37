"""Ranked search for whole texts: documents are grouped by which of an item's terms they hold, and only
groups that can still reach the best documents are scored.

A term weighs ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` with N documents that have terms and
df that have this one. A document of n terms adds ``w * ((10**9 * tf) div (1000 * tf + 8 * m))`` for each
of an item's terms, where ``m = 25 + (75 * n * N) div L`` and L is the number of terms in all documents.
Whole numbers keep results the same on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from touchline.llm.tokens import steps
from touchline.llm.words import terms
from touchline.sources.workspace import run_dir

#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

#: Documents scored at first for an item and batch; each further turn takes twice as many.
FIRST_SCORED = 64


@dataclass(frozen=True)
class Items:
    """Search items: the sorted hashes of all their terms, and for each item its different terms (as
    numbers of those hashes) and how often it has them."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The items in blocks of bounded size."""
    def block(held: list) -> Items:
        words = terms([text for _, text in held])
        vocabulary, number = np.unique(words.hashes, return_inverse=True)
        counted = [np.unique(number[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]
        return Items([i for i, _ in held], vocabulary, [t for t, _ in counted], [n for _, n in counted])

    held, chars = [], 0
    for item, text in items.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        held.append((item, bytes(text or b"")))
        chars += len(held[-1][1])
        if chars >= BLOCK_CHARS:
            yield block(held)
            held, chars = [], 0
    if held:
        yield block(held)


def _postings(vocabulary: np.ndarray):
    """Each document's number of terms, and which terms of the vocabulary it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            for low, high in steps(texts):
                words = terms(texts[low:high])
                sizes = np.diff(words.first)
                term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[term] == words.hashes
                text = np.repeat(np.arange(high - low), sizes)[known]
                key, tf = np.unique(text * len(vocabulary) + term[known], return_counts=True)
                ends = np.searchsorted(key, np.arange(high - low + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32)))
                         for x in (key % len(vocabulary), tf)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, high - low), pa.array(sizes), *lists],
                                                 names=["id", "n", "terms", "tf"])
    return run


def _frequencies(size: int):
    """Documents of this task that have each term, and (as terms -1 and -2) documents with any and all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, some, every = np.zeros(size, dtype=np.int64), 0, 0
        for batch in batches:
            df += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
            n = batch.column("n").to_numpy()
            some, every = some + int((n > 0).sum()), every + int(n.sum())
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1, -2], found])),
                                          pa.array(np.concatenate([[some, every], df[found]]))], names=["term", "count"])
    return run


class _Best:
    """The ``k`` best documents of an item so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, object)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _score_batch(best: _Best, weights: np.ndarray, ranges: list[slice], doc: np.ndarray, part: np.ndarray,
                 ids: np.ndarray) -> None:
    """Score one item on a batch. ``ranges`` says where each of its terms has its documents in ``doc``,
    with what each adds for a weight of one in ``part``."""
    docs, slot = np.unique(np.concatenate([doc[r] for r in ranges]), return_inverse=True)
    if not len(docs):
        return
    row = np.repeat(np.arange(len(ranges)), [r.stop - r.start for r in ranges])
    parts = np.zeros((len(ranges), len(docs)), dtype=np.int64)
    parts[row, slot] = np.concatenate([part[r] for r in ranges])
    present = np.zeros((-(-len(ranges) // 64) * 64, len(docs)), dtype=bool)
    present[row, slot] = True
    masks = np.ascontiguousarray(np.packbits(present, axis=0).T)
    masks = masks.view(np.uint64)[:, 0] if masks.shape[1] == 8 else masks.view(f"V{masks.shape[1]}")[:, 0]
    _, first, group = np.unique(masks, return_index=True, return_inverse=True)
    # No document of a mask can score more than the most that any adds for each of its terms.
    most = (weights * parts.max(axis=1)) @ present[: len(ranges), first]
    bound = most[group]
    order = np.argsort(-bound, kind="stable")
    done, size = 0, FIRST_SCORED
    while done < len(order) and bound[order[done]] >= best.least:
        turn = order[done:done + size]
        best.add(weights @ parts[:, turn], ids[docs[turn]])
        done, size = done + size, size * 2


def _search(items: Items, documents: int, total: int, df: np.ndarray, k: int, id_type: pa.DataType, item_type: pa.DataType):
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in items.ids]
        for batch in batches:
            lists, n = batch.column("terms"), batch.column("n").to_numpy()
            doc = np.repeat(np.arange(len(n)), np.diff(lists.offsets.to_numpy()))
            term, tf = lists.flatten().to_numpy(), batch.column("tf").flatten().to_numpy().astype(np.int64)
            m = 25 + 75 * n * documents // max(1, total)
            part = 10 ** 9 * tf // (1000 * tf + 8 * m[doc])
            by_term = np.argsort(term, kind="stable")
            doc, part = doc[by_term], part[by_term]
            start = np.searchsorted(term[by_term], np.arange(len(weight) + 1))
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for own, wanted, repeats in zip(best, items.terms, items.repeats):
                if len(wanted):
                    _score_batch(own, weight[wanted] * repeats, [slice(start[t], start[t + 1]) for t in wanted], doc, part, ids)
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array([items.ids[i] for i in number], item_type),
             pa.array([i for b in best for i in b.ids], id_type), pa.array([s for b in best for s in b.scores], pa.int64())],
            names=["number", "item", "id", "score"])
    return run


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item, equal scores by smaller id.

    Terms are runs of letters, digits and non-ASCII characters, in lower case. Documents without an id
    count in the statistics but aren't ranked; repeated rows are ranked each, and so are items with the
    same id. Null texts have no terms. Returns the item's id, ``rank`` from 1, the document's id and
    ``score``. Each document's share of the items' terms is kept in the shared work folder; a task sends
    on only the ``k`` best of its documents for each item.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType, items.schema[item_id].dataType
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"number bigint, item {item_type.simpleString()}, id {id_type.simpleString()}, score bigint"
    found = spark.createDataFrame([], schema)
    for block_number, block in enumerate(_blocks(items, item_id, item_text)):
        if not len(block.vocabulary):
            continue
        path = run_dir(spark, "item-terms")
        named.mapInArrow(_postings(block.vocabulary), f"id {id_type.simpleString()}, n bigint, terms array<int>, tf array<int>"
                         ).write.parquet(path)
        stored = spark.read.parquet(path)
        counts = dict(stored.select("n", "terms").mapInArrow(_frequencies(len(block.vocabulary)), "term bigint, count bigint")
                      .groupBy("term").agg(F.sum("count")).collect())  # a row per term of the block
        df = np.array([counts.get(t, 0) for t in range(len(block.vocabulary))])
        search = _search(block, counts.get(-1, 0), counts.get(-2, 0), df, k, to_arrow_type(id_type), to_arrow_type(item_type))
        best = stored.where("id is not null and size(terms) > 0").mapInArrow(search, schema)
        found = found.unionByName(best.withColumn("number", F.col("number") + block_number * 2 ** 40))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_col), "score"))
