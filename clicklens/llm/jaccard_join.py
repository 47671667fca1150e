"""Similarity join of whole texts by the Jaccard index of their word n-grams.

Texts with the same n-gram set form one class, and only one of them goes on.
Classes that agree on any of several min-hash keys are candidates; connected
candidates form a pool. Each pool is searched exactly: for a query set, the ids
in its short inverted lists are merged and counted, and those that can still
reach the required overlap are probed in the long lists by binary search
(DivideSkip). Sets already in one component are not compared again, so a group
of thousands of near copies needs about one search each.

A pool too large for one task is cut into parts, and every two parts are searched
together. In a pool with very many parts, each is searched alone first. Groups found
there are merged through one text of each, in rounds, then by dealing all texts to new parts.
Texts still apart meet only in pairs that share a rare n-gram (prefix filter)
and a min-hash key, so many different pages on one template cost little more
than their own length.

Two texts whose index is just at the threshold share no key, and so are missed,
with a probability below one in a million.

Defined results: texts are lower-cased (A-Z). A text shorter than an n-gram has
its whole word sequence as the only one; a NULL or empty text has none and is
linked with nothing. Repeated ids count as one document. Rows without an id have
no component.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components, spanning_stars
from clicklens.llm.words import blocks, find_words, hash_windows, hash_words
from clicklens.session import ensure_checkpoint_dir, run_folder, ship_package

KEYS, ROWS_PER_KEY = 48, 6
#: Texts searched together in one task.
POOL_ROWS = 1000
#: Pools up to this many times larger are searched by pairs of parts, so a text is sent to fewer than twice as many tasks.
PAIRED_PARTS = 4
#: Texts of large pools whose n-grams are counted to tell common from rare ones, and how many common ones are kept.
COUNTED_TEXTS, COMMON_GRAMS = 5000, 200_000
#: Candidates of one search from which on all its lists are merged.
MANY = 50

_DRAW = np.random.Generator(np.random.PCG64(7))
_FACTORS = _DRAW.integers(0, 2**31, KEYS * ROWS_PER_KEY, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _DRAW.integers(0, 2**32, KEYS * ROWS_PER_KEY, dtype=np.uint32)
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of a block of texts, and where each text's begin."""
    words = find_words(data, offsets, lower=True)
    hashes = hash_words(words)
    grams, at = hash_windows(hashes, words.first, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = []
        for i in short:
            own = hashes[words.first[i]:words.first[i + 1]]
            whole.append(np.bitwise_xor.reduce(own * _FOLD ** np.arange(1, len(own) + 1, dtype=np.uint64) + np.uint64(len(own))))
        at = np.concatenate([at, words.first[short]])
        order = np.argsort(at, kind="stable")
        grams, at = np.concatenate([grams, np.array(whole, np.uint64)])[order], at[order]
    return grams, np.searchsorted(at, words.first)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each text."""
    out = []
    for _, _, data, offsets in blocks(texts):
        grams, first = _shingles(data, offsets, size)
        out += [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
    return out


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per text: number of n-grams, a digest of their set, and its min-hash keys."""
    for batch in batches:
        for lo, hi, data, offsets in blocks(batch.column(1)):
            grams, first = _shingles(data, offsets, size)
            sets = [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
            full = np.flatnonzero(np.diff(first))
            keys = np.zeros((len(sets), KEYS), np.uint64)
            digest = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                narrow = (grams >> np.uint64(32)).astype(np.uint32)
                for k in range(KEYS * ROWS_PER_KEY):
                    low = np.minimum.reduceat(narrow * _FACTORS[k] + _SHIFTS[k], first[full])
                    keys[full, k // ROWS_PER_KEY] = (keys[full, k // ROWS_PER_KEY] + low + np.uint64(k + 1)) * _FOLD
                    keys[full, k // ROWS_PER_KEY] ^= keys[full, k // ROWS_PER_KEY] >> np.uint64(29)
            for i in full:
                s = sets[i]
                digest[i] = s.sum(), np.bitwise_xor.reduce((s ^ (s >> np.uint64(33))) * _FOLD)
            count = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo), pa.array(count), pa.array([d.tobytes() for d in digest], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, len(sets) * KEYS + 1, KEYS, dtype=np.int32), keys.reshape(-1).view(np.int64))],
                ["id", "n_shingles", "digest", "keys"])


def _near(classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes with a common min-hash key; ``classes`` has ``id`` and ``keys``.

    Every batch links its own classes first, so a very common key meets others once per batch and not once per class.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            ids = np.repeat(batch.column(0).to_numpy(), KEYS)
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            lowest = ids[first][np.cumsum(first) - 1]
            a, b = spanning_stars(ids[~first], lowest[~first])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([keys[first], a])), pa.array(np.concatenate([ids[first], a])),
                pa.concat_arrays([pa.nulls(int(first.sum()), pa.int64()), pa.array(b, pa.int64())])], ["key", "a", "b"])

    met = classes.select("id", "keys").mapInArrow(meet, "key long, a long, b long")
    return met.select("a", F.coalesce("b", F.min("a").over(Window.partitionBy("key"))).alias("b")).where("a <> b")


def search_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a pool whose Jaccard index is at least ``percent``/100 (a spanning forest)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens, token_of, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists = owner[np.argsort(token_of, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(length)])
    mine = np.split(token_of, np.cumsum(sizes)[:-1])
    group = np.arange(len(sets))
    links = []
    typical = np.add.reduceat(length[token_of], np.cumsum(sizes) - sizes) / sizes
    for q in np.argsort(-typical, kind="stable"):
        own = mine[q]
        by_length = own[np.argsort(length[own], kind="stable")]
        least = -(-percent * sizes[q] // 100)
        aside = least - 1
        short, long = by_length[:len(own) - aside], np.sort(by_length[len(own) - aside:])
        if length[short[-1]] == 1:
            continue
        merged, found = np.unique(np.concatenate([lists[begin[t]:begin[t + 1]] for t in short if length[t] > 1]), return_counts=True)
        able = (group[merged] != group[q]) & (100 * np.minimum(sizes[merged], sizes[q]) >= percent * np.maximum(sizes[merged], sizes[q]))
        merged, found = merged[able], found[able]
        if len(merged) > MANY:
            # With so many candidates, merging the long lists too is cheaper than probing them for each.
            shared = np.bincount(np.concatenate([lists[begin[t]:begin[t + 1]] for t in own]), minlength=len(sets))[merged]
            near = 100 * shared >= percent * (sizes[q] + sizes[merged] - shared)
            for c in merged[near]:
                if group[c] != group[q]:
                    links.append((ids[q], ids[c]))
                    group[group == group[c]] = group[q]
            continue
        for c, shared in zip(merged, found):
            if group[c] == group[q]:
                continue
            place = np.searchsorted(mine[c], long)
            shared += np.count_nonzero(mine[c][np.minimum(place, sizes[c] - 1)] == long)
            if 100 * shared >= percent * (sizes[q] + sizes[c] - shared):
                links.append((ids[q], ids[c]))
                group[group == group[c]] = group[q]
    return links


def _search(docs: DataFrame, pools: DataFrame, size: int, percent: int) -> DataFrame:
    """Links found in each pool; ``pools`` has ``id`` and ``pool``."""

    def run(table: pa.Table) -> pa.Table:
        sets = shingle_sets(table["body"].combine_chunks(), size)
        ids = table["id"].to_numpy()
        full = [i for i, s in enumerate(sets) if len(s)]
        links = search_links(ids[full], [sets[i] for i in full], percent) if len(full) > 1 else []
        return pa.table({"a": pa.array([int(a) for a, _ in links], pa.int64()), "b": pa.array([int(b) for _, b in links], pa.int64())})

    return docs.join(pools, "id").select("pool", "id", "body").groupBy("pool").applyInArrow(run, "a long, b long")


def _common_grams(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that several texts of a sample have, sorted, and in how many. They decide what is searched first, not what is found."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingle_sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], ["gram"])

    step = max(1, texts.count() // COUNTED_TEXTS)
    sample = texts.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(step)) == 0)
    counted = sample.select("body").mapInArrow(grams, "gram long").groupBy("gram").count().where("count > 1")
    table = counted.orderBy(F.desc("count"), "gram").limit(COMMON_GRAMS).toArrow()
    found, counts = table["gram"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(found)
    return found[order], counts[order]


def rare_grams(grams: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int]:
    """The rarest n-grams of a set, and how many of them count when the other set is larger.

    With one order for all sets, two whose Jaccard index is at least ``percent``/100 share one of the larger
    set's n-grams returned here and of the smaller set's counted ones.
    """
    n, times = len(grams), np.zeros(len(grams), np.int64)
    if len(common[0]):
        near = np.minimum(np.searchsorted(common[0], grams), len(common[0]) - 1)
        times = np.where(common[0][near] == grams, common[1][near], 0)
    return grams[np.lexsort((grams, times))][:n + 1 - -(-percent * n // 100)], n + 1 - -(-2 * percent * n // (100 + percent))


def _candidates(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of texts with different labels that share a rare n-gram; ``texts`` has ``id``, ``label`` and ``body``."""
    common = _common_grams(texts, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(2), size)
            found = [rare_grams(s, common, percent) for s in sets]
            many = np.array([len(rare) if len(s) else 0 for s, (rare, _) in zip(sets, found)], np.int64)
            yield pa.RecordBatch.from_arrays([
                *(pa.array(np.repeat(x, many)) for x in (batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.array([len(s) for s in sets], np.int64))),
                pa.array(np.concatenate([np.zeros(0, np.uint64), *(rare for rare, _ in found)]).view(np.int64)),
                pa.array(np.concatenate([np.zeros(0, bool), *(np.arange(n) < short for n, (_, short) in zip(many, found))]))],
                ["id", "label", "n", "gram", "short"])

    grams = texts.select("id", "label", "body").mapInArrow(run, "id long, label long, n long, gram long, short boolean")
    shared = grams.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("gram")
    grams = grams.join(shared, "gram").checkpoint()
    # Texts of an n-gram's largest group are only paired with the others, never with each other.
    main = grams.groupBy("gram", "label").count().groupBy("gram").agg(F.max_by("label", "count").alias("main"))
    rest = grams.join(main, "gram").where("label <> main").drop("main")
    reaches = "({0}.short AND ({0}.n < {1}.n OR {0}.n = {1}.n AND {0}.id < {1}.id) AND 100 * {0}.n >= %d * {1}.n)" % percent
    pairs = rest.alias("x").join(grams.alias("y"), F.expr(f"x.gram = y.gram AND x.label <> y.label AND ({reaches.format('x', 'y')} OR {reaches.format('y', 'x')})"))
    return pairs.select(F.expr("least(x.id, y.id)").alias("a"), F.expr("greatest(x.id, y.id)").alias("b")).distinct()


def _compare(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose Jaccard index is at least ``percent``/100."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    left, right = docs.select(F.col("id").alias("a"), F.col("body").alias("x")), docs.select(F.col("id").alias("b"), F.col("body").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _with(links: DataFrame, more: DataFrame) -> DataFrame:
    """Both tables of links, in no more partitions than one shuffle makes."""
    return links.unionByName(more).coalesce(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _link_parts(docs: DataFrame, keys: DataFrame, large: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """``links`` and those between the parts of large pools; ``large`` has ``node`` and ``component``, ``keys`` the min-hash keys by ``id``."""
    path = run_folder(docs.sparkSession, "large-pools")
    docs.join(large.select(F.col("node").alias("id")), "id").select("id", "body").write.parquet(path)
    docs = docs.sparkSession.read.parquet(path)

    def labelled() -> DataFrame:
        done = connected_components(links).withColumnRenamed("component", "label")
        return large.join(done, "node", "left").select("node", "component", F.coalesce("label", "node").alias("label")).checkpoint()

    before = None
    while True:
        now = labelled()
        groups = now.groupBy("component", "label").count().where("count > 1")
        heads = groups.join(groups.groupBy("component").agg(F.count("*").alias("heads")).where("heads > 1"), "component").checkpoint()
        count = heads.count()
        if not count or before and 2 * count > before:
            break
        part = F.pmod(F.xxhash64("label", F.lit(count)), F.ceil(F.col("heads") / POOL_ROWS).cast("long"))
        pools = heads.select(F.col("label").alias("id"), F.struct("component", part.alias("part")).alias("pool"))
        links, before = _with(links, _search(docs, pools, size, percent)).checkpoint(), count
    # Groups whose first texts differ may still have many links. Dealing all texts anew finds one of them in most cases,
    # so that few are left for the comparison in pairs.
    before, turn = None, 0
    while True:
        apart = now.groupBy("component").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        left = now.join(apart.select("component", "n"), "component").withColumnRenamed("node", "id").checkpoint()
        count = left.select("label").distinct().count()
        if not count:
            return links
        if before and 10 * count > 9 * before:
            break
        turn += 1
        part = F.pmod(F.xxhash64("id", F.lit(turn)), F.ceil(F.col("n") / POOL_ROWS).cast("long"))
        pools = left.select("id", F.struct("component", part.alias("part")).alias("pool"))
        links, before = _with(links, _search(docs, pools, size, percent)).checkpoint(), count
        now = labelled()
    pairs = _candidates(docs.join(left.select("id", "label"), "id"), size, percent)
    pairs = (pairs.join(keys.select(F.col("id").alias("a"), F.col("keys").alias("x")), "a").join(keys.select(F.col("id").alias("b"), F.col("keys").alias("y")), "b")
             .where(F.arrays_overlap("x", "y")).select("a", "b").checkpoint())
    return _with(links, _compare(pairs, docs, size, percent)).checkpoint()


def similar_components(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id it is linked with, directly or not."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    signed = docs.mapInArrow(lambda b: _sign(b, size), "id long, n_shingles long, digest binary, keys array<long>").checkpoint()
    known = signed.where("id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy("digest").agg(F.min("id").alias("id"), F.min_by("keys", "id").alias("keys"))
    member = connected_components(_near(classes))

    pool_size = member.groupBy("component").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / POOL_ROWS).cast("long")
    placed = member.join(pool_size, "component").withColumn("parts", parts).withColumnRenamed("node", "id").checkpoint()
    slots = max(1, placed.count() // POOL_ROWS)
    pool = lambda g, i, j: F.struct(g.cast("long").alias("g"), i.cast("long").alias("i"), j.cast("long").alias("j")).alias("pool")
    small = placed.where("parts = 1").select("id", pool(F.lit(-1), F.pmod(F.xxhash64("component"), F.lit(slots)), F.lit(0)))
    halves = placed.where(F.col("parts").between(2, PAIRED_PARTS)).withColumn("halves", F.ceil(2 * F.col("n") / POOL_ROWS).cast("long"))
    halves = halves.withColumn("own", F.pmod(F.xxhash64("id"), "halves")).withColumn("other", F.explode(F.expr("sequence(0L, halves - 1)"))).where("own <> other")
    paired = halves.select("id", pool(F.col("component"), F.least("own", "other"), F.greatest("own", "other")))
    large = placed.where(F.col("parts") > PAIRED_PARTS)
    alone = large.select("id", pool(F.col("component"), F.pmod(F.xxhash64("id"), "parts"), F.lit(0)))
    links = _search(docs, small.unionByName(paired).unionByName(alone), size, percent).checkpoint()
    if large.take(1):
        links = _link_parts(docs, classes, large.select(F.col("id").alias("node"), "component"), links, size, percent)
    same_id = known.select(F.col("id").alias("a"), "digest").join(classes.select("digest", F.col("id").alias("b")), "digest").select("a", "b")
    found = connected_components(_with(links, same_id))
    return (signed.join(found, signed["id"] == found["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of 4-word sequences overlap by 85 percent or more."""
    return similar_components(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), 4, 85)


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates (the smallest id), all columns unchanged; repeats of its row go too.

    Different texts under one id are different documents. Rows without an id all stay.
    """
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, text_col))
    texts = docs.select(key.alias("key"), F.col(id_col).alias("own"), F.col(text_col).alias("body"))
    groups = similar_components(texts, id_col="key", text_col="body").select("key", "component_id")
    members = groups.join(texts.select("key", "own").distinct(), "key").distinct()
    first = members.groupBy("component_id").agg(F.min(F.struct("own", "key")).alias("first"))
    gone = members.join(first, "component_id").where("key <> first.key").select(F.col("key").alias("gone"))
    kept = docs.join(gone, key == gone["gone"], "left_anti")
    return kept.where(F.col(id_col).isNull()).unionByName(kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col]))
