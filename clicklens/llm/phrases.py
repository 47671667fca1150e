"""Phrases whose words stand together more often than apart, per language.

Words get numbers by falling frequency. The words of a pair address a cell in a
square of such numbers; squares are cut into tiles. A busy tile is counted in a
dense array, a sparse one by sorting its cells. As most occurrences belong to
frequent words, few dense tiles take most of them. Pairs that are frequent enough
are numbered by frequency in turn, and followed by a word they make the pairs of
the next round: phrases of three words, then of four.

Texts are read once and kept as blocks of numbers. Tasks count their own blocks
and send packed counts, spread evenly, to the tasks that add them up, so a very
frequent phrase counts once per block there. Vocabularies are joined with the
distinct entries of each block, never sent to all tasks. Frequent pairs are looked up
the same way: a block's packed pairs go out to where their numbers are, and come back.

Defined results: a NULL or empty text has no words; a NULL language is ``und``.
Repeated rows count each time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.session import run_folder, ship_package

BLOCK_BYTES = 2 << 20
#: Side of a tile, and the share of its cells that must occur for it to be counted in a dense array.
TILE, BUSY = 1024, 1 / 16
#: Blocks per task that adds up pairs, pairs that a task packs at a time, and blocks per task that looks pairs up.
PART_BLOCKS, SEND_PAIRS, ASK_BLOCKS = 4, 1 << 18, 16
#: Buckets of the filter for frequent pairs; where it fills up, more pairs are looked up, with the same result.
FILTER_BITS = 1 << 24

_TOKEN = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
_BREAKS = [bytes([c]) for c in b".,;:!?\n\x0b\x0c\r"]

BLOCKS = "block long, lang string, codes binary, words array<struct<word: string, n: long>>"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: the lowest byte of each, then the second of each, and so on.

    Most numbers are small, so their upper bytes take next to no room.
    """
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: pa.Scalar, kind: str) -> np.ndarray:
    """The numbers of type ``kind`` that ``pack`` was given."""
    data = packed.as_buffer()
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as codes into the block's own list of words; -1 ends a piece."""
    number = 0
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for i, (lang, text) in enumerate(zip(batch["lang"], batch["text"])):
            lang, text = lang.as_py(), text.as_py().encode().lower()
            held.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            full = [lang] if size[lang] >= BLOCK_BYTES else []
            for ready in full if i < batch.num_rows - 1 else list(held):
                number += 1
                yield _block((TaskContext.get().partitionId() << 32) + number, ready, held.pop(ready))
                size[ready] = 0


def _block(name: int, lang: str, texts: list[bytes]) -> pa.RecordBatch:
    tokens = pa.array(_TOKEN.findall(b"\n".join(texts)), pa.binary()).dictionary_encode()
    words, codes = tokens.dictionary.to_pylist(), tokens.indices.to_numpy()
    is_word = np.array([w not in _BREAKS for w in words], bool)
    place = np.where(is_word, np.cumsum(is_word) - 1, -1).astype(np.int32)
    codes = place[codes] if len(words) else np.zeros(0, np.int32)
    counts = np.bincount(codes[codes >= 0], minlength=int(is_word.sum())).tolist()
    own = [{"word": w.decode(), "n": n} for w, n in zip((w for w, keep in zip(words, is_word) if keep), counts)]
    return pa.RecordBatch.from_pydict({"block": [name], "lang": [lang], "codes": [pack(codes)],
                                       "words": pa.array([own], pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))})


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, and how often each occurs."""
    across = int(right.max()) // TILE + 1 if len(right) else 1
    tile = (left // TILE) * across + right // TILE
    order = np.argsort(tile, kind="stable")
    tile = tile[order]
    cell = ((left % TILE) * TILE + right % TILE)[order]
    starts = np.flatnonzero(np.diff(tile, prepend=-1))
    sizes = np.diff(np.append(starts, len(tile)))
    busy = sizes >= BUSY * TILE * TILE
    found = []
    for start, size in zip(starts[busy], sizes[busy]):
        counts = np.bincount(cell[start:start + size], minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((np.full(len(cells), tile[start]), cells, counts[cells]))
    rest = np.repeat(~busy, sizes)
    keys, counts = np.unique(tile[rest] * (TILE * TILE) + cell[rest], return_counts=True)
    found.append((keys // (TILE * TILE), keys % (TILE * TILE), counts))
    tile, cell, counts = (np.concatenate(x) for x in zip(*found))
    return (tile // across) * TILE + cell // TILE, (tile % across) * TILE + cell % TILE, counts


def numbered(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Rows with a number ``id`` from 0, by falling ``n``; sorted in parts, so no task sees all."""
    keys = [c for c in counts.columns if c != "n"]
    parts = counts.repartitionByRange(F.desc("n"), *keys).sortWithinPartitions(F.desc("n"), *keys)
    parts.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).write.parquet(path)
    stored = spark.read.parquet(path)
    # One row per partition.
    before = stored.groupBy("part").agg(F.count("*").alias("size")).withColumn("before", F.sum("size").over(Window.orderBy("part")) - F.col("size"))
    return stored.join(F.broadcast(before.select("part", "before")), "part").withColumn("id", F.col("before") + F.col("at")).drop("part", "at", "before")


def _first(entries: pa.Table, block: pa.Table, kind: str) -> pa.Table:
    """Put the numbers of frequent words in the place of a block's own codes."""
    if not block.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "word": pa.array([], pa.binary()), "phrase": pa.array([], pa.binary())})
    codes = unpack(block["codes"][0], "i4")
    ids = np.full(block["size"][0].as_py() + 1, -1, kind)
    ids[entries["code"].to_numpy()] = entries["id"].to_numpy()
    # A phrase of one word is that word, so it is not stored again.
    return pa.table({"block": block["block"], "word": [pack(ids[codes])], "phrase": pa.array([None], pa.binary())})


def _numbers(phrase: pa.Scalar, word: pa.Scalar, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The phrase that begins at each place of a block, and the word there; -1 if not frequent."""
    words = unpack(word, kind).astype(np.int64)
    return unpack(phrase, kind).astype(np.int64) if phrase.is_valid else words, words


def _following(phrase: np.ndarray, word: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where a frequent phrase of ``length`` words is followed by a frequent word, and the numbers of both."""
    at = np.flatnonzero((phrase[:max(0, len(phrase) - length)] >= 0) & (word[length:] >= 0))
    return at, phrase[at], word[at + length]


def _pairs(batches, length: int, kind: str):
    """Distinct pairs of every block with their counts."""
    for batch in batches:
        for block, phrase, word in zip(batch["block"], batch["phrase"], batch["word"]):
            yield block.as_py(), *tile_counts(*_following(*_numbers(phrase, word, kind), length)[1:])


def _bucket(left, right):
    """A number that spreads pairs evenly; the same for numpy arrays and columns."""
    return (left * 1_000_003 + right * 7_919) % FILTER_BITS


def _added(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sums of their counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero((np.diff(left, prepend=-1) != 0) | (np.diff(right, prepend=-1) != 0))
    return left[starts], right[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def _steps(numbers: np.ndarray, kind: str) -> bytes:
    """Numbers in order, packed as the steps between them."""
    return pack(np.diff(numbers, prepend=0).astype(kind))


def _by_part(left: np.ndarray, right: np.ndarray, parts: int, kind: str) -> tuple[np.ndarray, list[bytes], list[bytes], np.ndarray, np.ndarray]:
    """Pairs in order, packed for each part that they belong to; also the order by part, and where each part starts in it."""
    part = _bucket(left, right) % parts
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    return part[order][starts], [_steps(x, kind) for x in _cut(left[order], starts)], [pack(x.astype(kind)) for x in _cut(right[order], starts)], order, starts


def _cut(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    return np.split(values, starts[1:]) if len(starts) else []


def _pairs_of(left: pa.Scalar, right: pa.Scalar, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Packed pairs as numbers again."""
    return np.cumsum(unpack(left, kind), dtype=np.int64), unpack(right, kind).astype(np.int64)


def _send(length: int, parts: int, kind: str):
    """The counts of several blocks at a time, packed for the tasks that add them up."""
    def packed(held: list) -> pa.RecordBatch:
        left, right, n = _added(*(np.concatenate(x) for x in zip(*held)))
        part, left, right, order, starts = _by_part(left, right, parts, kind)
        return pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int64()), "left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary()),
                                           "n": pa.array([pack(x.astype("i4")) for x in _cut(n[order], starts)], pa.binary())})

    def send(batches):
        held, size = [], 0
        for _, *counts in _pairs(batches, length, kind):
            held.append(counts)
            size += len(counts[0])
            if size >= SEND_PAIRS:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)
    return send


def _add_up(least: int, kind: str):
    def total(table: pa.Table) -> pa.Table:
        """Pairs that occur ``least`` times or more in all blocks."""
        pairs = [_pairs_of(x, y, kind) for x, y in zip(table["left"], table["right"])]
        left, right, n = _added(*(np.concatenate(x) for x in zip(*pairs)), np.concatenate([unpack(x, "i4") for x in table["n"]]).astype(np.int64))
        often = n >= least
        return pa.table({"left": left[often], "right": right[often], "n": n[often]})
    return total


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """One bit per bucket that holds a frequent pair. Its size is fixed, so every task can have it."""
    bucket = _bucket(F.col("left"), F.col("right"))
    bits = frequent.select(F.shiftright(bucket, 5).alias("at"), F.pow(F.lit(2.0), bucket % 32).cast("long").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def _ask(length: int, bits: np.ndarray, parts: int, kind: str):
    """Every block's pairs that may be frequent, packed for the tasks that know their numbers."""
    def ask(batches):
        for block, left, right, _ in _pairs(batches, length, kind):
            bucket = _bucket(left, right)
            maybe = (bits[bucket >> 5] >> (bucket & 31).astype(np.uint32)) & 1 == 1
            left, right = left[maybe], right[maybe]
            order = np.lexsort((right, left))
            part, left, right, *_ = _by_part(left[order], right[order], parts, kind)
            yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int64()), "block": np.full(len(part), block),
                                              "left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary())})
    return ask


def _finder(left: np.ndarray, right: np.ndarray, ids: np.ndarray):
    """A function that gives the number of each pair among these; -1 if it is not there."""
    width = int(right.max(initial=0)) + 1
    keys = left * width + right
    order = np.argsort(keys)
    keys, ids = np.append(keys[order], -1), np.append(ids[order], -1)

    def find(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        asked = left * width + right
        at = np.searchsorted(keys[:-1], asked)
        return np.where((keys[at] == asked) & (right < width), ids[at], -1)
    return find


def _answer(kind: str):
    def answer(frequent: pa.Table, asked: pa.Table) -> pa.Table:
        """The frequent ones among each block's pairs, with their numbers."""
        find, rows = _finder(*(frequent[c].to_numpy() for c in ("left", "right", "id"))), []
        for block, left, right in zip(asked["block"].to_pylist(), asked["left"], asked["right"]):
            left, right = _pairs_of(left, right, kind)
            ids = find(left, right)
            often = ids >= 0
            if often.any():
                rows.append((block, _steps(left[often], kind), pack(right[often].astype(kind)), pack(ids[often].astype(kind))))
        columns = zip(*rows) if rows else ((), (), (), ())
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["block", "left", "right", "id"])
    return answer


def _next(length: int, kind: str):
    def advance(key, entries: pa.Table, block: pa.Table) -> pa.Table:
        """Put the numbers of frequent longer phrases at the places where they begin."""
        if not block.num_rows:
            return block.select(["block", "word", "phrase"])
        phrase, word = _numbers(block["phrase"][0], block["word"][0], kind)
        at, left, right = _following(phrase, word, length)
        longer = np.full(len(phrase), -1, kind)
        if entries.num_rows:
            pairs = [(*_pairs_of(x, y, kind), unpack(i, kind).astype(np.int64)) for x, y, i in zip(entries["left"], entries["right"], entries["id"])]
            longer[at] = _finder(*(np.concatenate(x) for x in zip(*pairs)))(left, right)
        # A still longer phrase ends in a frequent one of this length, so only words that follow one are needed.
        follows = np.append(np.zeros(length + 1, bool), longer >= 0)[:len(word)]
        return pa.table({"block": block["block"], "word": [pack(np.where(follows, word, -1).astype(kind))], "phrase": [pack(longer)]})
    return advance


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more: lang, phrase, words, n. Also all words per language: lang, n."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "phrases")
    place = lambda name: os.path.join(folder, name)
    stored = lambda df, name: (df.write.parquet(place(name)), spark.read.parquet(place(name)))[1]
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, BLOCKS), "texts")
    words = blocks.select("block", "lang", F.posexplode("words").alias("code", "w")).select("block", "lang", "code", "w.word", "w.n")
    counted = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    # There cannot be more frequent phrases of one length than this.
    most = (totals.agg(F.sum("n")).first()[0] or 0) // least
    kind = "i4" if most < 2 ** 31 else "i8"
    vocabulary = numbered(spark, counted.where(F.col("n") >= least), place("words"))
    entries = words.drop("n").join(vocabulary.select("lang", "word", "id"), ["lang", "word"]).select("block", "code", "id")
    state = "block long, word binary, phrase binary"
    codes = spark.read.parquet(place("texts")).select("block", "codes", F.size("words").alias("size"))
    blocks = stored(entries.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(lambda e, b: _first(e, b, kind), state), "places-1")
    number = blocks.count()
    parts, lookups = number // PART_BLOCKS + 1, number // ASK_BLOCKS + 1
    known = vocabulary.select("id", "lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n")
    single, found = known, [known]
    for length in range(1, longest):
        sent = blocks.mapInArrow(_send(length, parts, kind), "part long, left binary, right binary, n binary")
        frequent = numbered(spark, sent.groupBy("part").applyInArrow(_add_up(least, kind), "left long, right long, n long"), place(f"frequent-{length}"))
        right = single.select(F.col("id").alias("right"), F.col("phrase").alias("last"))
        known = stored(frequent.join(known.select(F.col("id").alias("left"), "lang", "phrase"), "left").join(right, "right").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), F.lit(length + 1).alias("words"), "n"), f"phrases-{length + 1}")
        found.append(known)
        if length + 1 < longest:
            # Counting a block again takes less than storing all of its pairs.
            asked = spark.read.parquet(place(f"places-{length}")).mapInArrow(
                _ask(length, _frequent_bits(frequent), lookups, kind), "part long, block long, left binary, right binary")
            numbers = frequent.select((_bucket(F.col("left"), F.col("right")) % lookups).alias("part"), "left", "right", "id")
            entries = numbers.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(_answer(kind), "block long, left binary, right binary, id binary")
            blocks = stored(entries.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(_next(length, kind), state), f"places-{length + 1}")
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases.drop("id"), totals


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, covered: int = 80, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how rarely their parts occur without each other.

    A phrase seen a times is cut in two at its weakest place; its score is 2,000,000 a / (l + r), where l and r count its
    parts. It is left out if a longer phrase around it accounts for ``covered`` percent of its occurrences. Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score.
    """
    phrases, totals = count_phrases(docs, longest, least, text_col, lang_col)
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    split = phrases.where("words > 1").withColumn("w", F.split("phrase", " ")).withColumnRenamed("n", "a")
    cuts = split.select("lang", "phrase", "a", "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    counts = lambda key, n: phrases.select("lang", F.col("phrase").alias(key), F.col("n").alias(n))
    # Decimals hold products past 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV CAST(CAST(l AS DECIMAL(20, 0)) + r AS DECIMAL(21, 0))")
    weakest = (cuts.join(counts("head", "l"), ["lang", "head"]).join(counts("tail", "r"), ["lang", "tail"]).withColumn("score", score)
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = split.where("words > 2").select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    around = inner.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    alone = F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered)
    best = (weakest.join(around, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", rank.cast("long")).where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the table ``documents``."""
    return collocations(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
