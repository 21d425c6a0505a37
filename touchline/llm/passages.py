"""Remove passages that an earlier document already has, word for word.

Suffixes of the documents are dealt by their prefixes into groups that fit in memory, and each group builds
its part of the suffix tree. Inner nodes at least a window deep are the maximal repeats. Two things keep the
groups small. Of the 20-word prefixes that start in a window, the one with the least hash stands for the
window; only prefixes found in several documents go on, and equal surroundings go on once. And where a
prefix still has too many suffixes, it is made as long as the window, which leaves one node to a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.suffixes import suffix_array
from touchline.llm.tokens import steps
from touchline.llm.words import Stretches, Words

#: Words of the short prefixes.
PREFIX_WORDS = 20

#: Places over which the windows of one node are spread.
SALTS = 32

#: Stretches of text that one task builds subtrees of, about, and those of one prefix at most.
GROUP_RUNS, PREFIX_RUNS = 20_000, 5_000


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows that lie in one text, and the number of that text."""
    count = np.maximum(0, np.diff(words.first) - window + 1)
    text = np.repeat(np.arange(len(count)), count)
    return np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + words.first[text], text


def _runs(words: Words, stretch: Stretches, window: int) -> tuple[np.ndarray, ...]:
    """Windows in runs that share their least prefix.

    Of the short prefixes that start in a window, the one with the least hash stands for it; the same
    window picks the same prefix in every document. Returns for each run: the prefix, the hash of all
    its words, the text, the first window in it and the number of windows.
    """
    starts, text = _windows(words, window)
    if not len(starts):
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    at = np.arange(words.first[-1] - PREFIX_WORDS + 1)
    prefixes = stretch(at, at + PREFIX_WORDS)
    picked = starts + np.lib.stride_tricks.sliding_window_view(prefixes, window - PREFIX_WORDS + 1)[starts].argmin(1)
    begins = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(begins, len(starts)))
    first, text = starts[begins], text[begins]
    content = stretch(first, first + count - 1 + window) + count.astype(np.uint64)
    return prefixes[picked[begins]].view(np.int64), content.view(np.int64), text, first - words.first[text], count


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut down to a bounded amount of text."""
    for batch in batches:
        for low, high in steps(batch["text"].tolist()):
            yield batch.iloc[low:high]


def _deep_nodes(runs: pd.DataFrame, window: int) -> pd.DataFrame:
    """The inner nodes, at least ``window`` words deep, of the suffix trees of some stretches of text.

    Returns each window below such a node whose document isn't the one with the smallest id there."""
    runs = runs.sort_values(["id", "version", "start"], ignore_index=True)
    parts = [np.frombuffer(w, "<u4").astype(np.uint64) + np.uint64(1) for w in runs["words"]]
    sizes = np.array([len(p) + 1 for p in parts])
    values = np.zeros(sizes.sum(), dtype=np.uint64)  # a 0 ends each stretch
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(parts)), sizes)
    values[np.arange(len(values)) != (first + sizes - 1)[owner]] = np.concatenate(parts)
    order = suffix_array(values, window)
    order = order[(first + sizes - 1)[owner[order]] - order >= window]  # suffixes that reach the depth
    stretch = Stretches(values)
    key = stretch(order, order + window)
    node = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
    # Stretches are sorted by id, so the first one below a node is the smallest document's.
    least = np.full(node[-1] + 1, len(parts))
    np.minimum.at(least, node, owner[order])
    ids, _ = pd.factorize(runs["id"])
    later = ids[owner[order]] != ids[least[node]]
    at, run = order[later], owner[order[later]]
    return pd.DataFrame({"id": runs["id"].array[run], "version": runs["version"].array[run],
                         "start": runs["start"].to_numpy()[run] + at - first[run], "words": window})


def repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Stretches of words covered by windows that a document with a smaller id has too.

    ``docs`` has ``id``, ``version`` (a hash of the text) and ``text`` (binary). Returns ``id``,
    ``version``, ``start`` and ``words``; stretches may overlap.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    key = f"id {id_type}, version long"

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batches(batches):
            words = Words(batch["text"].tolist())
            prefix, content, text, start, count = _runs(words, Stretches(words.hashes), window)
            yield pd.DataFrame({"id": batch["id"].array[text], "version": batch["version"].array[text],
                                "prefix": prefix, "content": content, "start": start, "count": count})

    runs = docs.mapInPandas(split, f"{key}, prefix long, content long, start int, count int")
    # Prefixes found in two documents at least; all other text is done with here.
    shared = (runs.groupBy("prefix").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low != high").select("prefix").checkpoint())
    met = runs.join(shared, "prefix").checkpoint()
    # Runs with equal words below one prefix: all but the smallest document's are repeats.
    branches = met.groupBy("prefix", "content").agg(F.min("id").alias("owner")).checkpoint()
    forks = branches.groupBy("prefix").agg(F.count("*").alias("forks")).where("forks > 1").checkpoint()
    placed = met.join(branches.join(forks, "prefix", "left").checkpoint(), ["prefix", "content"]).checkpoint()
    whole = placed.where("id > owner").select("id", "version", "start", (F.col("count") + window - 1).alias("words"))

    # Owners' runs below a fork may still share some windows: subtrees tell which.
    total = forks.agg(F.sum(F.when(F.col("forks") <= PREFIX_RUNS, F.col("forks")))).first()[0] or 0
    group = F.when(F.col("forks") <= PREFIX_RUNS, F.pmod("prefix", F.lit(total // GROUP_RUNS + 1))).otherwise(-1)
    open_runs = (placed.where("id = owner and forks is not null").groupBy("id", "version")
                 .agg(*[F.collect_list(c).alias(name) for c, name in (("start", "starts"), ("count", "counts"), (group, "groups"))]))

    def follow(long_prefixes: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Runs with their words for the groups of short prefixes, or windows for prefixes of full length."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in _batches(batches):
                words = Words(batch["text"].tolist())
                text = np.repeat(np.arange(len(batch)), [len(s) for s in batch["starts"]])
                start, count, group = (np.concatenate(batch[c].tolist()).astype(np.int64) for c in ("starts", "counts", "groups"))
                wanted = (group < 0) == long_prefixes
                text, start, count, group = text[wanted], start[wanted], count[wanted], group[wanted]
                begin = start + words.first[text]
                if long_prefixes:
                    each = np.repeat(np.arange(len(start)), count)
                    offset = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                    node = Stretches(words.hashes)(begin[each] + offset, begin[each] + offset + window).view(np.int64)
                    text, columns = text[each], {"node": node, "start": start[each] + offset}
                else:
                    short = (words.hashes >> np.uint64(32)).astype("<u4")
                    columns = {"group": group, "start": start, "words": [
                        short[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + count - 1 + window).tolist())]}
                yield pd.DataFrame({"id": batch["id"].array[text], "version": batch["version"].array[text], **columns})
        return run

    texts = docs.join(open_runs, ["id", "version"])
    in_groups = (texts.where(F.exists("groups", lambda g: g >= 0))
                 .mapInPandas(follow(False), f"{key}, group long, start int, words binary").groupBy("group")
                 .applyInPandas(lambda runs: _deep_nodes(runs, window), f"{key}, start int, words int"))
    deep = (texts.where(F.exists("groups", lambda g: g < 0))
            .mapInPandas(follow(True), f"{key}, node long, start int"))
    # A passage can be in a third of all documents, so nodes are met in several places.
    nodes = (deep.groupBy("node").agg(F.min("id").alias("owner"), F.max("id").alias("high"))
             .where("owner != high").select("node", "owner", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    rest = (deep.withColumn("salt", F.pmod(F.xxhash64("id", "start"), F.lit(SALTS)).cast("int"))
            .join(nodes, ["node", "salt"]).where("id > owner")
            .select("id", "version", "start", F.lit(window).alias("words")))
    return whole.unionByName(in_groups).unionByName(rest)


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    keep_text: bool = False) -> DataFrame:
    """Every document without the words covered by a window of ``window`` words that also starts in a
    document with a smaller id. Words are split at ASCII white space.

    Returns the id column, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by
    one space) and, with ``keep_text``, those words as ``kept_text``. Null texts have no words. Rows
    without an id are neither compared nor changed; repeated ids don't count as each other's source.
    Windows are compared by hashes of their words, of 32 bits each at least.
    """
    if window <= PREFIX_WORDS:
        raise ValueError(f"windows must be longer than {PREFIX_WORDS} words")
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    named = named.withColumn("version", F.xxhash64("text"))
    # Both joins with the texts are part of one plan, so the texts are shuffled once for both.
    compared = named.where(F.col("id").isNotNull())
    repeats = (repeated_words(compared, window).groupBy("id", "version")
               .agg(F.collect_set(F.struct("start", "words")).alias("cuts")))
    cuts = repeats.select("id", "version", F.col("cuts.start").alias("starts"), F.col("cuts.words").alias("lengths"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, lengths in zip(batch["text"], batch["starts"], batch["lengths"]):
                words = text.split()
                kept = words
                if starts is not None:
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, np.asarray(starts) + lengths, -1)
                    kept = [w for w, covered in zip(words, np.cumsum(depth).tolist()) if not covered]
                joined = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(),
                             *([joined.decode()] if keep_text else [])))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", *["kept_text"] * keep_text])
            out.insert(0, "id", batch["id"].array)
            yield out

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    unchanged = named.where(F.col("id").isNull()).select(
        "id", "version", "text", F.lit(None).cast("array<int>").alias("starts"), F.lit(None).cast("array<int>").alias("lengths"))
    joined = compared.join(cuts, ["id", "version"], "left").unionByName(unchanged)
    return joined.mapInPandas(cut, schema).withColumnRenamed("id", id_col)
