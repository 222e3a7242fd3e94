"""Approximate nearest neighbours from one pruned graph for each shard of the vectors.

Vectors are dealt into shards of a fixed size by a hash. Each shard has its own directed
graph, which one task builds and which is stored as a table. Queries are searched in
every shard, in blocks, and the best of all shards' answers win. Their distances are
taken anew from the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.vector_graph import TOGETHER, build, search
from ledgerwatch.session import materialize

#: Vectors in one shard, about. Larger shards make queries cheaper and graphs dearer.
SHARD_VECTORS = 10_000
#: Queries that are searched in one copy of a shard.
QUERY_BLOCK = 50_000
#: Nearest vectors that a search keeps in each shard.
BEAM = 128


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that have a direction: finite, without null parts, and not all zero.

    Rows without an id are left out, too. Repeated rows count once.
    """
    numbers = F.col("vector").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)).select("vec_id", "vector").distinct()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long lists."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _centred(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return ((vectors - centre) / scale).astype(np.float32)


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A stored table of graphs over rows (vec_id, vector), as ``usable_vectors`` gives them.

    One row for each different vector of a shard: ``shard``, ``size`` (the number of its
    components), ``node``, ``vector``, the nodes it has ``edges`` to, whether it is the
    ``entry`` of searches, and all its ``vec_ids`` in order. Vectors of different
    length lie in different graphs.
    """
    shards = max(1, -(-vectors.count() // shard_vectors))
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("size"), "vec_id", "vector")
    kind = vectors.schema["vector"].dataType.simpleString()
    schema = f"shard int, size int, node int, vector {kind}, edges array<int>, entry boolean, vec_ids array<long>"

    def graph(table: pa.Table) -> pa.Table:
        # Equal vectors are one node, however many there are.
        table = table.sort_by("vec_id")
        own, ids = _matrix(table["vector"]), table["vec_id"].to_numpy()
        _, first, node = np.unique(own, axis=0, return_index=True, return_inverse=True)
        # Nodes stand in the order of a hash, which mixes them well for the growing graph.
        shuffled = np.random.default_rng(0).permutation(len(first))
        place = np.empty_like(shuffled)
        place[shuffled] = np.arange(len(first))
        first, node = first[shuffled], place[node.ravel()]
        wide = own[first].astype(np.float64)
        centre = wide.mean(0)
        edges, entry = build(_centred(wide, centre, np.abs(wide - centre).max() or 1.0))
        order, bounds = np.argsort(node, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(node))])
        n = len(first)
        return pa.Table.from_arrays(
            [
                table["shard"].slice(0, n).combine_chunks(),
                table["size"].slice(0, n).combine_chunks(),
                pa.array(np.arange(n, dtype=np.int32)),
                table["vector"].take(pa.array(first)).combine_chunks(),
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * edges.shape[1], pa.array(edges.ravel())),
                pa.array(np.arange(n) == entry),
                pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids[order])),
            ],
            ["shard", "size", "node", "vector", "edges", "entry", "vec_ids"],
        )

    return materialize(dealt.groupBy("shard", "size").applyInArrow(graph, schema), "vector-graphs")


def _smallest_ids(lists: pa.ListArray, k: int) -> np.ndarray:
    """The first ``k`` ids of each list as a row, filled up with the largest number."""
    starts = lists.offsets.to_numpy()
    place = starts[:-1, None] + np.arange(k)
    ids = lists.values.to_numpy()
    return np.where(place < starts[1:, None], ids[np.minimum(place, len(ids) - 1)], np.iinfo(np.int64).max)


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest vectors found for each query (vec_id, vector): query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance; equal ones are ranked by the smaller id. Vectors
    with the query's own id are no answer. Queries find vectors of their own length
    only. A query id with several vectors gets the nearest ones to any of them.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    # Aliases keep these columns apart from the index's own when both sides are grouped.
    graphs = index.select(F.col("shard").alias("shard"), F.col("size").alias("size")).distinct()
    asked = queries.select(F.size("vector").alias("size"), block.alias("block"), "vec_id", "vector").join(graphs, "size")
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(graph: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if graph.num_rows and asked.num_rows:
            graph = graph.sort_by("node")
            wide, targets = (_matrix(t["vector"]).astype(np.float64) for t in (graph, asked))
            centre = wide.mean(0)
            scale = np.abs(wide - centre).max() or 1.0
            vectors, edges = _centred(wide, centre, scale), _matrix(graph["edges"])
            entry = int(np.flatnonzero(graph["entry"].to_numpy())[0])
            names = _smallest_ids(graph["vec_ids"].combine_chunks(), k + 1)
            askers = asked["vec_id"].to_numpy()
            for first in range(0, len(targets), TOGETHER):
                own, asker = targets[first : first + TOGETHER], askers[first : first + TOGETHER]
                found = search(vectors, edges, entry, _centred(own, centre, scale), max(beam, k + 1))
                far = np.sqrt(((wide[found] - own[:, None]) ** 2).sum(2))
                far[found < 0] = np.inf
                # One more than k nodes, as the nearest may be the query itself.
                best = np.lexsort((names[found, 0], far))[:, : k + 1]
                far, found = np.take_along_axis(far, best, 1), np.take_along_axis(found, best, 1)
                ids = names[found]
                far = np.where((ids == asker[:, None, None]) | (ids == np.iinfo(np.int64).max), np.inf, far[:, :, None]).reshape(len(own), -1)
                ids = ids.reshape(len(own), -1)
                best = np.lexsort((ids, far))[:, :k]
                far, ids = np.take_along_axis(far, best, 1), np.take_along_axis(ids, best, 1)
                row, place = np.nonzero(np.isfinite(far))
                out.append((asker[row], ids[row, place], far[row, place]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["shard", "size", "block"]
    found = copies.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(find, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten nearest vectors to every vector whose id is divisible by 100, out of all vectors."""
    stored = spark.read.parquet(f"{tables}/embeddings.parquet")
    vectors = materialize(usable_vectors(stored.select("vec_id", F.col("embedding").alias("vector"))), "vectors")
    return search_index(build_index(vectors), vectors.where("vec_id % 100 = 0"), k)
