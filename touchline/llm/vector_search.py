"""Nearest vectors by inner product: an inverted-list index whose lists are scanned a few
dimensions at a time, so that most candidates are given up early."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.workspace import run_dir

#: Vectors that the index is fitted on, about, and queries among them that set the number of lists searched.
FIT_VECTORS, FIT_QUERIES = 20_000, 300

#: Share of true neighbours that the searched lists must hold, measured on the fitted vectors.
RECALL = 0.97

#: Vectors in a list, about, and most centres of each of the two levels. Their pairs are the lists, so
#: lists keep this size up to a thousand million vectors; beyond that they grow and are cut into more tiles.
LIST_ROWS, MOST_CENTRES = 1_000, 1_024

#: Rows of neighbouring lists (a shelf), and queries that visit them, compared in one task; and pairs of them
#: held in memory at once.
TILE_ROWS, TILE_QUERIES, PAIRS = 20_000, 5_000, 2_000_000

#: Shelves that there are at least, if there are as many lists, so that small tables are spread too; and visits
#: to lists that are worked out at once.
LEAST_SHELVES, VISITS = 64, 200_000

#: Dimensions looked at before each test, and how many standard deviations a candidate must be too far.
BLOCK, DOUBT = 16, 2.5

#: Share of pairs still alive below which they are followed one by one instead of as a matrix.
FEW = 0.05


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


@dataclass(frozen=True)
class VectorIndex:
    """Centres of two levels, the longest vector's length, and how many lists a query visits.

    A list belongs to a centre of the first level and an offset from it, one of the second level.
    Vectors are divided by the longest length and get one more component that brings them all to
    length 1, and so are queries, with 0 there. Then the largest inner product is the smallest
    distance, which partial sums over dimensions approach from below.
    """

    centres: np.ndarray
    offsets: np.ndarray
    longest: float
    probes: int = 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - _squares(scaled), 0))])

    def asked(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack([queries / np.sqrt(_squares(queries))[:, None], np.zeros(len(queries))])

    def rotation(self) -> np.ndarray:
        """A fixed random rotation, after which any few dimensions speak for the whole distance."""
        size = self.centres.shape[1]
        return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]

    def own_list(self, points: np.ndarray) -> np.ndarray:
        first = _nearest(points, self.centres)
        return first * len(self.offsets) + _nearest(points - self.centres[first], self.offsets)

    def list_distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from every point to every list's centre, less the point's own square."""
        both = (_squares(self.centres)[:, None] + _squares(self.offsets) + 2 * self.centres @ self.offsets.T)
        far = both - 2 * (points @ self.centres.T)[:, :, None] - 2 * (points @ self.offsets.T)[:, None, :]
        return far.reshape(len(points), -1)

    def nearest_lists(self, points: np.ndarray, first: int, last: int) -> np.ndarray:
        """Each point's nearest lists from place ``first`` (from 0) to before ``last``, nearest first."""
        step = max(1, PAIRS // (len(self.centres) * len(self.offsets)))
        found = [np.empty((0, last - first), dtype=np.int64)]
        for start in range(0, len(points), step):
            far = self.list_distances(points[start:start + step])
            near = np.argpartition(far, last - 1, axis=1)[:, :last]
            order = np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable")
            found.append(np.take_along_axis(near, order, 1)[:, first:])
        return np.concatenate(found)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (_squares(centres) - 2 * points @ centres.T).argmin(1)


def _k_means(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), count, replace=False)]
    for _ in range(8):
        own, sums = _nearest(points, centres), np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=count)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(1, sizes), centres)
    return centres


def fit_index(vectors: np.ndarray, longest: float, total: int, k: int, list_rows: int = LIST_ROWS,
              most_centres: int = MOST_CENTRES) -> VectorIndex:
    """Centres by k-means for ``total`` vectors, and the fewest lists that hold ``RECALL`` of the ``k``
    nearest vectors of some fitted ones. Among fewer vectors neighbours lie farther apart than among
    all, so this errs on the side of more lists."""
    rng = np.random.default_rng(5)
    lists, most = -(-total // list_rows), min(most_centres, len(vectors))
    first = min(lists, most)
    index = VectorIndex(np.zeros((1, vectors.shape[1] + 1)), np.zeros((1, vectors.shape[1] + 1)), longest)
    points = index.lifted(vectors)
    index = replace(index, centres=_k_means(points, first, rng))
    second = min(-(-lists // first), most)
    if second > 1:
        rest = points - index.centres[_nearest(points, index.centres)]
        index = replace(index, offsets=_k_means(rest, second, rng))
    own, visits = index.own_list(points), [1]
    for query in rng.choice(len(vectors), min(FIT_QUERIES, len(vectors)), replace=False):
        near = np.argsort(-(vectors @ vectors[query]), kind="stable")
        far = index.list_distances(index.asked(vectors[query][None]))[0]
        visits.extend(np.searchsorted(np.sort(far), far[own[near[near != query][:k]]]) + 1)
    needed = np.sort(visits)[int(np.ceil(RECALL * len(visits))) - 1]
    return replace(index, probes=int(needed))


def _blocks(points: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Dimensions seen after each block, and two matrices whose product is the squared distance in it."""
    for start in range(0, points.shape[1], BLOCK):
        a, b = points[:, start:start + BLOCK], others[:, start:start + BLOCK]
        yield (start + a.shape[1], np.column_stack([a, _squares(a), np.ones(len(a))]).astype(np.float32),
               np.column_stack([-2 * b, np.ones(len(b)), _squares(b)]).astype(np.float32))


def _within_reach(blocks: list, reach: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that no test gives up.

    Under a random rotation the share of a squared distance that falls on some of the dimensions has
    a beta distribution. A pair is given up where its distance so far is more than a pair just within
    reach would have, but for ``DOUBT`` standard deviations.
    """
    far, q, r = np.float32(0), None, None
    for seen, a, b in blocks:
        share = seen / size
        limit = (reach * (share + DOUBT * np.sqrt(share * (1 - share) / (size / 2 + 1))) + 1e-5).astype(np.float32)
        if q is None:
            far = far + a @ b.T
            alive = far <= limit[:, None]
            if seen == size or np.count_nonzero(alive) < FEW * alive.size:
                q, r = np.nonzero(alive)
                far = far[q, r]
        else:
            far = far + np.einsum("ij,ij->i", a[q], b[r])
            alive = far <= limit[q]
            q, r, far = q[alive], r[alive], far[alive]
    return q, r


def scan(index: VectorIndex, rotation: np.ndarray, queries: np.ndarray, floor: np.ndarray, rows: np.ndarray, k: int):
    """The ``k`` best pairs (query, row) of each query, best first, with their inner products.

    Only products of ``floor`` or more count. Where it is not yet known (minus infinity), rows are
    picked by a plain matrix product. Equal products keep the order of the rows.
    """
    points, asked = index.lifted(rows) @ rotation, index.asked(queries) @ rotation
    blocks = list(_blocks(asked, points))
    lengths = np.sqrt(_squares(queries)) * index.longest
    known = np.isfinite(floor)
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
    step = max(1, PAIRS // len(rows))
    for part in (np.flatnonzero(known), np.flatnonzero(~known)):
        for start in range(0, len(part), step):
            some = part[start:start + step]
            if known[some[0]]:
                reach = 2 - 2 * floor[some] / lengths[some]
                q, r = _within_reach([(seen, a[some], b) for seen, a, b in blocks], reach, points.shape[1])
            else:
                products = queries[some] @ rows.T
                cut = np.partition(products, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
                q, r = np.nonzero(products >= (cut - 1e-9 * lengths[some])[:, None])
            q = some[q]
            score = np.einsum("ij,ij->i", queries[q], rows[r])
            good = score >= floor[q]
            q, r, score = q[good], r[good], score[good]
            order = np.lexsort((r, -score, q))
            q, r, score = q[order], r[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append((q[best], r[best], score[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _visits(index: VectorIndex, first: int, last: int, shelf_lists: int, count: bool) -> Callable:
    """Queries with each shelf they visit and their ``lists`` there, or with ``count`` how many queries visit
    each shelf. However many lists a query visits, only ``VISITS`` are held at once."""
    step = max(1, VISITS // last)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), step):
                some = batch.iloc[start:start + step]
                lists = np.sort(index.nearest_lists(index.asked(_matrix(some["v"])), first, last), axis=1)
                shelf = lists // shelf_lists
                begins = np.column_stack([np.ones(len(some), dtype=bool), shelf[:, 1:] != shelf[:, :-1]])
                if count:
                    shelves, visits = np.unique(shelf[begins], return_counts=True)
                    yield pd.DataFrame({"shelf": shelves, "visits": visits})
                else:
                    yield some.iloc[np.nonzero(begins)[0]].assign(
                        shelf=shelf[begins], lists=np.split(lists.ravel(), np.flatnonzero(begins)[1:]))

    return run


def search_lists(listed: DataFrame, queries: DataFrame, index: VectorIndex, first: int, last: int, k: int,
                 tile_rows: int = TILE_ROWS, tile_queries: int = TILE_QUERIES) -> DataFrame:
    """The ``k`` best rows (``id``, ``score``) of each tile for every query ``q`` that visits it.

    ``listed`` has ``id``, ``v`` and ``list``, ``queries`` has ``q``, ``v`` and the ``floor`` to reach.
    Lists stand on shelves of about ``tile_rows`` rows. Each shelf's rows and visiting queries are cut into
    tiles of bounded size, so a query is sent once per shelf, not once per list, and a row once per
    ``tile_queries`` queries that visit its shelf, and not at all if none does.
    """
    rotation, count = index.rotation(), len(index.centres) * len(index.offsets)
    shelf_lists = max(1, min(tile_rows // LIST_ROWS, count // LEAST_SHELVES))
    listed = listed.withColumn("shelf", F.floor(F.col("list") / shelf_lists))
    visits = queries.mapInPandas(_visits(index, first, last, shelf_lists, True), "shelf long, visits long")
    # One short row per shelf, of which there are MOST_CENTRES squared at most, so they can be broadcast.
    tiles = F.broadcast(
        listed.groupBy("shelf").agg(F.count("*").alias("n")).join(visits.groupBy("shelf").agg(F.sum("visits").alias("visits")), "shelf")
        .select("shelf", F.ceil(F.col("n") / tile_rows).cast("int").alias("row_tiles"),
                F.ceil(F.col("visits") / tile_queries).cast("int").alias("query_tiles")).checkpoint())
    keys = ["shelf", "row_tile", "query_tile"]
    rows = (listed.join(tiles, "shelf").withColumn("row_tile", F.pmod(F.xxhash64("id"), "row_tiles").cast("int"))
            .select("id", "v", "list", "shelf", "row_tile", F.explode(F.expr("sequence(0, query_tiles - 1)")).alias("query_tile")))
    sent = (queries.mapInPandas(_visits(index, first, last, shelf_lists, False),
                                queries.schema.simpleString()[7:-1] + ",shelf:long,lists:array<long>")
            .join(tiles, "shelf").withColumn("query_tile", F.pmod(F.xxhash64("q"), "query_tiles").cast("int"))
            .select("q", "v", "floor", "lists", "shelf", "query_tile", F.explode(F.expr("sequence(0, row_tiles - 1)")).alias("row_tile")))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"q": [], "id": [], "score": []})]
        if len(queries) and len(rows):
            asked, floor, names = _matrix(queries["v"]), queries["floor"].to_numpy(), queries["q"].to_numpy()
            asks = np.repeat(np.arange(len(queries)), queries["lists"].map(len))
            visited = np.concatenate(queries["lists"].to_list())
            for number, some in rows.sort_values("id").groupby("list"):
                here = asks[visited == number]
                if len(here):
                    q, r, score = scan(index, rotation, asked[here], floor[here], _matrix(some["v"]), k)
                    found.append(pd.DataFrame({"q": names[here[q]], "id": some["id"].to_numpy()[r], "score": score}))
        best = pd.concat(found[1:] or found).sort_values(["score", "id"], ascending=[False, True])
        return best.groupby("q").head(k)

    id_type = listed.schema["id"].dataType.simpleString()
    return (sent.groupBy(*keys).cogroup(rows.groupBy(*keys))
            .applyInPandas(compare, f"q {id_type}, id {id_type}, score double"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", list_rows: int = LIST_ROWS) -> DataFrame:
    """For every row that ``is_query`` picks, the ``k`` rows with the largest inner product found.

    The row itself is no candidate; ties go to smaller ids. Unusable vectors (see ``usable``), those
    not of the commonest length and rows without an id take no part. Of equal vectors only the k + 1
    smallest ids can be an answer, so no more are searched, and equal queries are searched once.
    Returns ``query_id``, ``rank`` from 1, the id column and ``score`` in double precision.
    """
    spark = vectors.sparkSession
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kind = "array<float>" if single else "array<double>"
    named = (vectors.withColumn("_asks", F.coalesce(is_query, F.lit(False)))
             .select(F.col(id_col).alias("id"), F.col(vector_col).cast(kind).alias("v"), "_asks")
             .where(usable(F.col("v")) & F.col("id").isNotNull()))
    length = named.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if length is None:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, `{id_col}` {id_type}, score double")
    named = named.where(F.size("v") == length["n"])
    copies = Window.partitionBy("v").orderBy("id")
    rows = named.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "v")
    asked = named.where("_asks").groupBy("v").agg(F.min("id").alias("q"))

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    total, longest = named.agg(F.count("*"), F.max(norm)).first()
    fitted = named.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, FIT_VECTORS / total)))
    sample = fitted.select("id", "v").toPandas().sort_values("id")
    if not len(sample):
        sample = named.orderBy("id").limit(1).toPandas()
    index = fit_index(_matrix(sample["v"]), float(longest), total, k, list_rows)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=index.own_list(index.lifted(_matrix(batch["v"]))))

    listed_path, asked_path = run_dir(spark, "vector-lists"), run_dir(spark, "vector-queries")
    rows.mapInPandas(assign, f"id {id_type}, v {kind}, list long").write.parquet(listed_path)
    asked.write.parquet(asked_path)
    listed, asked = spark.read.parquet(listed_path), spark.read.parquet(asked_path)
    best = Window.partitionBy("q").orderBy(F.desc("score"), "id")

    def top(found: DataFrame) -> DataFrame:
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)

    # The nearest lists give each query a score to beat in the others.
    near = -(-index.probes // 8)
    unknown = F.lit(float("-inf"))
    first = top(search_lists(listed, asked.select("q", "v", unknown.alias("floor")), index, 0, near, k + 1)).checkpoint()
    found = first.drop("place")
    if index.probes > near:
        floors = first.where(F.col("place") == k + 1).select("q", F.col("score").alias("floor"))
        rest = asked.join(floors, "q", "left").select("q", "v", F.coalesce("floor", unknown).alias("floor"))
        found = found.unionByName(search_lists(listed, rest, index, near, index.probes, k + 1))
    answers = asked.join(top(found).drop("place"), "q").select("v", F.col("id").alias("found"), "score")
    last = Window.partitionBy("id").orderBy(F.desc("score"), "found")
    return (named.where("_asks").select("id", "v").join(answers, "v").where("id != found")
            .withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "score"))
