"""Connected components of large graphs: spanning forests within tasks, star contraction across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import ensure_checkpoint_dir, ship_package

#: Links that a task holds in memory at a time.
LINKS_AT_ONCE = 1_000_000


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with fewest links: every node but the smallest of its component, and that smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    left, right = ends[:len(a)], ends[len(a):]
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        apart = low < high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[below], nodes[root[below]]


def _contracted(links: DataFrame, at_once: int) -> DataFrame:
    """Each task's links, up to ``at_once`` at a time, replaced by stars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if held and rows + len(batch) > at_once:
                yield stars(held)
                held, rows = [], 0
            held.append(batch)
            rows += len(batch)
        if held:
            yield stars(held)

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spanning_stars(table["a"].to_numpy(), table["b"].to_numpy())], ["a", "b"])

    return links.mapInArrow(run, "a long, b long")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or is the centre of its component."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return not ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").take(1)


def connected_components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (columns ``a``, ``b``).

    Tasks first drop the links that their own ones make superfluous. While more are left than one task may hold, each
    round hangs the neighbours of every node under the smallest of them, first those above the node, then those below
    it, until every component is a star. Every step is an aggregate with a partial result per task and a join that
    Spark can split, so one node may have any number of links. Links with a NULL end or between equal ends are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ship_package(links.sparkSession)
    links = _contracted(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")), at_once).checkpoint()
    while links.count() > at_once:
        links = links.distinct().checkpoint()
        if _all_stars(links):
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").unionByName(low.toDF("a", "b"))
        links = _contracted(down, at_once).checkpoint()
    else:
        links = _contracted(links.coalesce(1), at_once).checkpoint()
    return links.toDF("node", "component").unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
