"""Removing passages that occur more than once, anywhere in the corpus.

A window of ``size`` consecutive words is repeated if the same words also start
somewhere else. All words under repeated windows are removed.

Consecutive windows with the same minimiser (the lowest hash among their short
word runs) form one super-k-mer: a single packed string that holds them all.
Equal windows have equal minimisers, so a first pass counts only minimisers, and
only strings whose minimiser occurs again travel to its bucket. There equal
strings are merged, then their windows are sorted and counted exactly. A common
line between different neighbours gives one minimiser a string per text; the
windows of such minimisers are counted across tasks, by a digest of each. Equal
texts are handled once and counted, so groups of copies cost one text.

Defined results: a NULL or empty text has no words and keeps none. Texts shorter
than a window lose nothing. Repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.words import blocks, find_words, hash_windows, hash_words
from clicklens.session import ensure_checkpoint_dir, run_folder, ship_package

WINDOW = 35
#: Words in the short runs among which the minimiser is chosen.
RUN = 8
#: Places of one minimiser whose strings one task may sort, and groups in which the places of a minimiser are looked up.
BUCKET_STRINGS, SPREAD = 2000, 8


class Packed:
    """A block of texts with their words joined by one space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words = words = find_words(data, offsets)
        lengths = words.ends - words.starts + 1
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(self.starts - words.starts, lengths)
        last = self.ends - 1
        if len(place):
            place[last] = 0
        joined = data[place]
        joined[last] = 32
        self.bytes = joined.tobytes()

    def text(self, first: int, end: int) -> bytes:
        """Words ``first`` to ``end`` (exclusive)."""
        return self.bytes[self.starts[first]:self.ends[end - 1] - 1] if end > first else b""


def super_kmers(words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first word and number of windows of every super-k-mer of a block."""
    runs, at = hash_windows(hash_words(words), words.first, min(RUN, size))
    per_text = np.searchsorted(at, words.first)
    width = size - min(RUN, size) + 1
    keys, starts, counts = [], [], []
    for text in np.flatnonzero(np.diff(per_text) >= width):
        own = runs[per_text[text]:per_text[text + 1]]
        low = np.arange(len(own) - width + 1) + np.lib.stride_tricks.sliding_window_view(own, width).argmin(1)
        begin = np.flatnonzero(np.diff(low, prepend=-1))
        keys.append(own[low[begin]])
        starts.append(begin + words.first[text])
        counts.append(np.diff(begin, append=len(low)))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(starts), np.concatenate(counts)


def _minimisers(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, _, data, offsets in blocks(batch.column(1)):
            words = find_words(data, offsets)
            keys, starts, _ = super_kmers(words, size)
            text = np.searchsorted(words.first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts[lo + text]), pa.array((starts - words.first[text]).astype(np.int32))],
                                             ["minimiser", "text", "start"])


def _strings(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The packed strings of the marked super-k-mers of each text."""
    for batch in batches:
        texts, marks = batch.column(0).to_pylist(), batch.column(2)
        for lo, hi, data, offsets in blocks(batch.column(1)):
            packed = Packed(data, offsets)
            first = packed.words.first
            keys, starts, counts = super_kmers(packed.words, size)
            wanted = np.sort(np.concatenate([2 * first[i - lo] + marks[i].values.to_numpy() for i in range(lo, hi)]))
            out = np.flatnonzero(np.isin(starts, wanted >> 1))
            common = wanted[np.searchsorted(wanted >> 1, starts[out])] & 1 == 1
            text = np.searchsorted(first, starts[out], "right") - 1
            strings = [packed.text(starts[i], starts[i] + counts[i] + size - 1) for i in out]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[out].view(np.int64)), pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in strings], pa.binary()),
                pa.array(strings, pa.binary()), pa.array([texts[lo + t] for t in text], pa.int64()), pa.array((starts[out] - first[text]).astype(np.int32)), pa.array(common)],
                ["minimiser", "string_id", "string", "text", "start", "common"])


def windows_of(string: bytes, size: int) -> list[bytes]:
    """All windows of a packed string, in order."""
    cuts = [-1, *(i for i, c in enumerate(string) if c == 32), len(string)]
    return [string[cuts[i] + 1:cuts[i + size]] for i in range(len(cuts) - size)]


def repeated_windows(strings: list[tuple[bytes, bytes, int]], size: int) -> list[tuple[bytes, list[int]]]:
    """For each string (id, words, places, 2 for several) of one bucket: which of its windows occur at two places or more."""
    windows = []
    for n, (_, string, places) in enumerate(strings):
        windows += [(window, n, i, places) for i, window in enumerate(windows_of(string, size))]
    windows.sort()
    found: list[list[int]] = [[] for _ in strings]
    for _, same in groupby(windows, lambda x: x[0]):
        same = list(same)
        if sum(x[3] for x in same) > 1:
            for _, n, i, _ in same:
                found[n].append(i)
    return [(strings[n][0], sorted(x)) for n, x in enumerate(found) if x]


def _count(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of all strings; rows come sorted by minimiser."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    ids, windows = [], []
    for _, bucket in groupby(rows, lambda row: row[0]):
        for string_id, found in repeated_windows([row[1:] for row in bucket], size):
            ids.append(string_id)
            windows.append(found)
        if len(ids) > 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(windows, pa.list_(pa.int32()))], ["string_id", "windows"])
            ids, windows = [], []
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(windows, pa.list_(pa.int32()))], ["string_id", "windows"])


def _digests(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A digest of every window of every string."""
    for batch in batches:
        found = [[hashlib.blake2b(w, digest_size=16).digest() for w in windows_of(s, size)] for s in batch.column(1).to_pylist()]
        string = np.repeat(np.arange(len(found)), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(string)), pa.array([i for x in found for i in range(len(x))], pa.int32()),
            pa.array([d for x in found for d in x], pa.binary()), batch.column(2).take(pa.array(string))], ["string_id", "start", "window", "places"])


def _remove(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The words of each text outside repeated windows."""
    for batch in batches:
        copies, found = batch.column(2).to_pylist(), batch.column(3)
        for lo, hi, data, offsets in blocks(batch.column(1)):
            packed = Packed(data, offsets)
            counts, removed, kept = packed.words.counts, [], []
            for i in range(lo, hi):
                first, n = int(packed.words.first[i - lo]), int(counts[i - lo])
                gone = np.zeros(n + 1, np.int32)
                if copies[i] and copies[i] > 1 and n >= size:
                    gone[0] = 1
                elif found[i].is_valid:
                    starts = np.unique(found[i].values.to_numpy())
                    gone[starts] += 1
                    gone[starts + size] -= 1
                edges = np.flatnonzero(np.diff(np.cumsum(gone[:n]) > 0, prepend=True, append=True))
                kept.append(b" ".join(packed.text(first + a, first + b) for a, b in zip(edges[::2], edges[1::2])))
                removed.append(n - int((edges[1::2] - edges[::2]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])


def _at_two_places(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key with ``places``: 2 if it begins at several places (text and start), else 1. Copies of a text are one place.

    ``n`` counts the key's rows.
    """
    ends = [f(c).alias(f"{n}_{c}") for c in ("text", "start") for n, f in (("low", F.min), ("high", F.max))]
    several = F.expr("low_text < high_text OR low_start < high_start")
    return rows.groupBy(*keys).agg(*ends, F.count("*").alias("n")).select(*keys, F.when(several, 2).otherwise(1).alias("places"), "n")


def _repeated(strings: DataFrame, size: int) -> DataFrame:
    """The repeated windows of each string: ``string_id`` and ``windows``, the places of their first words."""
    merged = _at_two_places(strings.where("NOT common"), "minimiser", "string_id", "string").drop("n")
    counted = (merged.repartition("minimiser").sortWithinPartitions("minimiser")
               .mapInArrow(lambda b: _count(b, size), "string_id binary, windows array<int>"))
    merged = _at_two_places(strings.where("common"), "string_id", "string")
    windows = merged.mapInArrow(lambda b: _digests(b, size), "string_id binary, start int, window binary, places int")
    again = windows.groupBy("window").agg(F.sum("places").alias("n")).where("n > 1").select("window")
    return counted.unionByName(windows.join(again, "window").groupBy("string_id").agg(F.collect_list("start").alias("windows")))


def remove_repeats(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept``, its other words joined by one space."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "repeated-passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.xxhash64(text_col).alias("text"))
    begins = stored(docs.select("text", "body").mapInArrow(lambda b: _minimisers(b, size), "minimiser long, text long, start int"), "minimisers")
    # Each minimiser that begins again meets its places in SPREAD groups, as one of them may hold a large share of all.
    # A mark is a place, doubled, plus 1 if its minimiser is a common one.
    again = _at_two_places(begins, "minimiser").where("places > 1").select(
        "minimiser", (F.col("n") > BUCKET_STRINGS).cast("long").alias("common"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("group"))
    grouped = begins.withColumn("group", F.pmod("text", F.lit(SPREAD)).cast("int"))
    marks = grouped.join(again, ["minimiser", "group"]).groupBy("text").agg(F.collect_set(F.col("start") * 2 + F.col("common")).alias("marks"))
    copies = docs.groupBy("text").agg(F.count("*").alias("copies"), F.min("id").alias("one"))
    asked = stored(copies.join(marks, "text", "left").where("copies > 1 OR marks IS NOT NULL"), "marks")
    chosen = docs.join(asked.where("marks IS NOT NULL").select("text", "one", "marks"), "text").where("id <=> one").select("text", "body", "marks")
    strings = stored(chosen.mapInArrow(lambda b: _strings(b, size), "minimiser long, string_id binary, string binary, text long, start int, common boolean"), "strings")
    places = strings.select("string_id", "text", "start").distinct()
    repeats = (places.join(_repeated(strings, size), "string_id").select("text", F.transform("windows", lambda w: w + F.col("start")).alias("windows"))
               .groupBy("text").agg(F.flatten(F.collect_list("windows")).alias("windows")))
    found = stored(asked.select("text", "copies").join(repeats, "text", "left").where("copies > 1 OR windows IS NOT NULL"), "repeats")
    out = (docs.join(found, "text", "left").select("id", "body", "copies", "windows")
           .mapInArrow(lambda b: _remove(b, size), f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string"))
    return out.withColumnRenamed("id", id_col)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words and more that occur twice in the documents; return counts and a digest of what stays."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
