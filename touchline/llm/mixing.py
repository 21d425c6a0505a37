"""Mix sources to target weights by drawing fixed-length blocks of their words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from touchline.sources.workspace import run_dir

#: Words of a block. Sources under 50 blocks of this length get shorter ones.
BLOCK_WORDS = 256

#: Slots of an output shard on average, and documents of a source whose offsets one task sums.
SHARD_SLOTS, RUN_DOCS = 50_000, 20_000

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has a row per source: ``source`` and ``source_size``. Sources in order of code
    points, null last, weigh ``weights`` in turn and share ``share`` of all words by weight. No
    source gives more than ``most`` times its size; what it can't give is shared by the others
    in the same way until none is above. Adds ``number`` (from 0) and ``target``.

    The windows run over one row per source, not over documents.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "number")
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.withColumn("number", (F.row_number().over(in_order) - 1).cast("int"))
            .withColumn("weight", cycle[F.col("number") % len(weights)])
            .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
            .withColumn("level", F.col("cap") / F.col("weight"))  # the words per weight at which a source is full
            .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
            .withColumn("full_cap", F.sum("cap").over(by_level))
            .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_level))
            .withColumn("full", F.col("full_cap") + F.col("level") * F.col("open_weight") <= F.col("total"))
            .withColumn("rest", F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything))
            .withColumn("rest_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
            .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(
                F.least("cap", F.col("rest") * F.col("weight") / F.col("rest_weight"))))
            .select("source", "source_size", "number", "target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Images of ``index`` under a pseudorandom permutation of 0..size-1 chosen by ``key``.

    Four Feistel rounds permute the next power of four; results beyond ``size`` go round again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(2, size))) + 1) // 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    size, key = size.astype(np.uint64), key.astype(np.uint64)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        a, b = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            mixed = (b + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            a, b = b, (a ^ (mixed >> np.uint64(32))) & low[todo]
        out[todo] = (a << half[todo]) | b
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Slots of the output shards and the block each one holds.

    Each source's number of slots is given by its target. Shard by shard, counts of slots are drawn
    multinomially by the shares that the sources have left; the last shard takes the rest, so every
    source gets its number. A source's slots are numbered through the shards and map to its blocks
    through one permutation for each pass, so all blocks are used once before any is used again.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True).sort_values("number", ignore_index=True)
        rng, left = np.random.default_rng(seed), rows["slots"].to_numpy().copy()
        for shard in range(shards):
            counts, size = np.zeros_like(left), left.sum() // (shards - shard)
            while counts.sum() < size:
                rest = left - counts
                counts = np.minimum(left, counts + rng.multinomial(size - counts.sum(), rest / rest.sum()))
            yield pd.DataFrame({"number": rows["number"], "blocks": rows["blocks"], "shard": shard,
                                "first": rows["slots"] - left, "count": counts})
            left = left - counts

    @F.pandas_udf("long")
    def block_of(slot: pd.Series, blocks: pd.Series, number: pd.Series) -> pd.Series:
        slot, blocks = slot.to_numpy(), blocks.to_numpy()
        key = (number.to_numpy().astype(np.int64) * 1_000_003 + slot // blocks) * 65_537 + seed
        return pd.Series(permuted(slot % blocks, blocks, key))

    drawn = (sources.where("slots > 0").select("number", "slots", "blocks").coalesce(1)  # a row per source
             .mapInPandas(draw, "number int, blocks long, shard long, first long, count long").where("count > 0"))
    return (drawn.repartition("number", "shard")
            .select("number", "blocks", "shard", F.explode(F.expr("sequence(first, first + count - 1)")).alias("slot"))
            .select("number", "shard", "slot", F.expr("cast(slot div blocks as int)").alias("pass"),
                    block_of("slot", "blocks", "number").alias("block")))


def draw_mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", seed: int = 7,
             block_words: int = BLOCK_WORDS, carry: Sequence[str | Column] = (),
             order: Sequence[str | Column] = ()) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all ``docs``. Returns two tables.

    The first has a row per input row: ``row`` (its number), ``size`` in words, ``source_size``,
    ``target`` and the columns ``carry``. The second has the mix: for every ``shard`` and ``slot``
    the pieces of documents in its block, as ``row``, ``first_word``, ``words`` and ``pass``
    (0 the first time a block is used). Null texts have no words; null is a source of its own.

    A source's documents follow each other by a hash of the text and the columns ``order``, so the same
    documents give the same mix however they are stored. Rows equal in all of these can change places.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "document-sizes")
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(_WORD)).cast("long")
    (docs.select(*carry, F.col(source_col).alias("_source"), size.alias("size"),
                 F.xxhash64(text_col, *order).alias("_key"), F.monotonically_increasing_id().alias("row")).write.parquet(path))
    sized = spark.read.parquet(path)
    runs = max(1, sized.count() // RUN_DOCS)

    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.expr("source_size div 50")))
    sources = source_targets(sized.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size")))
    sources = (sources.withColumn("length", length.cast("long"))
               .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
               .withColumn("slots", F.when(F.col("source_size") > 0, F.round(
                   F.col("target") / F.col("source_size") * F.col("blocks"))).otherwise(0).cast("long")))
    sources = sources.checkpoint()
    shards = max(1, (sources.agg(F.sum("slots")).first()[0] or 0) // SHARD_SLOTS)

    placed = (sized.join(sources, F.col("_source").eqNullSafe(F.col("source")))
              .withColumn("run", F.pmod("_key", F.lit(runs))))
    # Offsets in a source's stream of words: sums over runs first, then within each run.
    before_run = (placed.groupBy("number", "run").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(Window.partitionBy("number").orderBy("run")) - F.col("words"))
        .drop("words"))
    within = Window.partitionBy("number", "run").orderBy("_key", "row")
    pieces = (placed.where("size > 0").select("row", "_key", "size", "number", "run", "length")
              .withColumn("ahead", F.sum("size").over(within) - F.col("size"))
              .join(before_run, ["number", "run"])
              .withColumn("start", F.col("before") + F.col("ahead"))
              .withColumn("block", F.explode(F.expr("sequence(start div length, (start + size - 1) div length)")))
              .withColumn("from", F.greatest(F.col("start"), F.col("block") * F.col("length")))
              .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length")))
              .select("number", "block", "row", (F.col("from") - F.col("start")).alias("first_word"),
                      (F.col("to") - F.col("from")).alias("words")))
    # Slots come from one row per source, so their number is underestimated: never broadcast them.
    mix = _slots(sources, shards, seed).hint("merge").join(pieces, ["number", "block"]).drop("number", "block")
    return placed.select("row", *[c for c in sized.columns if c not in ("row", "size", "_source", "_key")],
                         "size", "source_size", "target"), mix


def words_taken(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of every document the mix takes, repeats counted: the id column, ``size``,
    ``source_size``, ``target`` (of its source) and ``taken``."""
    sized, mix = draw_mix(docs, text_col, source_col, seed, block_words, carry=[F.col(id_col).alias("_id")], order=[id_col])
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return (sized.join(taken, "row", "left")
            .select(F.col("_id").alias(id_col), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", seed: int = 7,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document whose blocks are used a second time appears twice. Each time its text holds the
    words taken in that pass, in order, with the white space between them; a document taken
    whole keeps its text unchanged, and one without words doesn't appear.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "mixed-documents")
    docs.withColumn("_mix_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    plain = [f"`{f.name}`" for f in docs.schema if isinstance(f.dataType, AtomicType)]
    rows, mix = draw_mix(stored, text_col, source_col, seed, block_words, carry=[F.col("_mix_row").alias("_id")], order=plain)
    spans = (mix.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_spans"))
             .join(rows.select("row", "_id", "size"), "row")
             .select(F.col("_id").alias("_mix_row"), "_spans", F.col("size").alias("_size")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series, sizes: pd.Series) -> pd.Series:
        out = []
        for text, taken, size in zip(texts, spans, sizes):
            if sum(s["words"] for s in taken) < size:
                at = [m.span() for m in re.finditer(_WORD, text)]
                merged: list[list[int]] = []
                for s in taken:
                    if merged and merged[-1][1] == s["first_word"]:
                        merged[-1][1] += s["words"]
                    else:
                        merged.append([s["first_word"], s["first_word"] + s["words"]])
                text = "\n".join(text[at[a][0]:at[b - 1][1]] for a, b in merged)
            out.append(text)
        return pd.Series(out)

    joined = stored.join(spans, "_mix_row").withColumn(text_col, cut(F.col(text_col), "_spans", "_size"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns])
