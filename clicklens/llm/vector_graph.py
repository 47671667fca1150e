"""Approximate nearest neighbours by cosine, with one pruned graph per shard.

Equal vectors are merged first. Each shard links its vectors to a directed
graph: greedy searches propose neighbours, and pruning keeps an edge only if no
kept neighbour is much nearer to its end (so edges point in many directions). A
beam search queries every shard, in blocks of queries, and the best answers of
all shards are ranked by the exact cosine in double precision.

Defined results: vectors that are NULL, all zero, or hold a NULL or non-finite
number take no part. Vectors are compared with those of their own length only.
Of rows that repeat an id, the smallest vector counts. Ties go to the smaller id.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.session import run_folder, ship_package

SHARD_ROWS, QUERY_ROWS = 4000, 4000
#: Edges per vector, width of the beam, and how much nearer a kept neighbour must be to drop an edge.
DEGREE, BEAM, SLACK = 32, 80, 1.2
STEP = 500


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors met by a greedy search from a few fixed entries, for all queries at once: rows and cosines."""
    n, q = len(vectors), len(queries)
    beam = min(beam, n)
    entry = np.unique(np.linspace(0, n - 1, beam).astype(int))
    beam = len(entry)
    rows = np.tile(entry, (q, 1))
    near = queries @ vectors[entry].T
    order = np.argsort(-near, 1)
    rows, near = np.take_along_axis(rows, order, 1), np.take_along_axis(near, order, 1)
    seen = np.zeros((q, n), bool)
    seen[:, entry] = True
    done = np.zeros((q, beam), bool)
    active = np.arange(q)
    while len(active):
        pick = np.argmin(done[active], 1)
        at = rows[active, pick]
        done[active, pick] = True
        new = links[at]
        fresh = (new >= 0) & ~seen[active[:, None], new]
        seen[active[:, None], np.where(new >= 0, new, at[:, None])] = True
        value = np.where(fresh, np.einsum("qrd,qd->qr", vectors[new], queries[active]), -np.inf)
        all_near = np.concatenate([near[active], value], 1)
        order = np.argsort(-all_near, 1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, 1)
        rows[active] = np.take_along_axis(np.concatenate([rows[active], new], 1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], 1), order, 1)
        active = active[~done[active].all(1)]
    return rows, near


def prune(vectors: np.ndarray, points: np.ndarray, options: np.ndarray, degree: int) -> np.ndarray:
    """For each point, up to ``degree`` of its options (-1: none) that are diverse, nearest first."""
    options = np.sort(options, 1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    options[options == points[:, None]] = -1
    own = vectors[options]
    far = np.where(options >= 0, 1 - np.einsum("pod,pd->po", own, vectors[points]), np.inf)
    apart = 1 - own @ own.transpose(0, 2, 1)
    out = np.full((len(points), degree), -1)
    line = np.arange(len(points))
    for k in range(degree):
        best = far.argmin(1)
        open_ = np.isfinite(far[line, best])
        if not open_.any():
            break
        out[open_, k] = options[line, best][open_]
        far[SLACK * apart[line, best] <= far] = np.inf
        far[line, best] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbours of each vector (-1: none), from a random start and one pass of search, pruning and back links."""
    n = len(vectors)
    random = np.random.default_rng(5)
    links = random.integers(0, n, (n, degree))
    for batch in np.array_split(random.permutation(n), -(-n // STEP)):
        found, _ = beam_search(vectors, links, vectors[batch], beam)
        links[batch] = prune(vectors, batch, np.concatenate([found, links[batch]], 1), degree)
        ends, starts = links[batch].ravel(), np.repeat(batch, degree)
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        points, first, count = np.unique(ends, return_index=True, return_counts=True)
        back = np.full((len(points), degree), -1)
        place = np.arange(len(ends)) - np.repeat(first, count)
        fits = place < degree
        back[np.repeat(np.arange(len(points)), count)[fits], place[fits]] = starts[fits]
        real = points >= 0
        if real.any():
            links[points[real]] = prune(vectors, points[real], np.concatenate([links[points[real]], back[real]], 1), degree)
    return links


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build(table: pa.Table) -> pa.Table:
    vectors = _matrix(table["vector"])
    return pa.table({"shard": table["shard"][:1], "width": table["width"][:1], "ids": [table["ids"].to_pylist()],
                     "vectors": [vectors.tobytes()], "links": [build_graph(_unit(vectors)).astype(np.int32).tobytes()]})


def _query(graph: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    out: list[tuple[int, int, float]] = []
    if len(graph) and len(queries):
        ids = graph["ids"][0].as_py()
        vectors = np.frombuffer(graph["vectors"][0].as_py(), np.float64).reshape(len(ids), -1)
        links = np.frombuffer(graph["links"][0].as_py(), np.int32).reshape(len(ids), -1)
        unit, norm = _unit(vectors), np.linalg.norm(vectors, axis=1)
        asked = _matrix(queries["vector"])
        for batch in np.array_split(np.arange(len(asked)), -(-len(asked) // STEP)):
            rows, near = beam_search(unit, links, _unit(asked[batch]), BEAM)
            # Whatever may be among the nearest is measured again in double precision.
            near = near >= near[:, min(k, near.shape[1] - 1), None] - 1e-5
            for i, found in zip(batch, map(np.compress, near, rows)):
                own = queries["id"][int(i)].as_py()
                score = vectors[found] @ asked[i] / (norm[found] * np.linalg.norm(asked[i]))
                best = sorted((-s, x) for s, r in zip(score.tolist(), found) for x in ids[r] if x != own)[:k]
                out += [(own, x, -s) for s, x in best]
    return pa.table({"query_id": pa.array([x[0] for x in out], pa.int64()), "vec_id": pa.array([x[1] for x in out], pa.int64()),
                     "score": pa.array([x[2] for x in out], pa.float64())})


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query (same columns), without the query's own id: query_id, rank, vec_id, score."""
    spark = rows.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "vector-graph")
    finite = "exists(vector, x -> x <> 0) AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    clean = lambda df: (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                        .where(f"id IS NOT NULL AND {finite}").groupBy("id").agg(F.min("vector").alias("vector")))
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    merged = (clean(rows).withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
              .withColumn("width", F.size("vector")).withColumn("at", F.xxhash64("vector")))
    merged.write.parquet(os.path.join(folder, "vectors"))
    merged = spark.read.parquet(os.path.join(folder, "vectors"))
    shards = merged.count() // SHARD_ROWS + 1
    graphs = merged.withColumn("shard", F.pmod("at", F.lit(shards))).groupBy("shard", "width").applyInArrow(
        _build, "shard long, width int, ids array<array<long>>, vectors binary, links binary")
    graphs.write.parquet(os.path.join(folder, "graphs"))
    asked = clean(queries)
    parts = asked.count() // QUERY_ROWS + 1
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = asked.withColumn("width", F.size("vector")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn("shard", each(shards))
    graphs = spark.read.parquet(os.path.join(folder, "graphs")).withColumn("part", each(parts))
    keys = ("shard", "width", "part")
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda g, q: _query(g, q, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest(rows, rows.where("vec_id % 50 = 0"))
