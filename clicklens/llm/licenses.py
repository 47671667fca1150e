"""License notices in texts: fixed phrases, and longer notices with a few errors.

A notice of up to e errors is cut into e + 2 seeds, two of which must occur
unchanged. One automaton finds the seeds of all notices; where two of one notice
meet, it is matched with a bounded number of inserted, deleted and changed letters.

Texts are compared as lower-case words (A-Z; letters, digits and all that is not
ASCII) joined by one space, so punctuation and line breaks do not matter.

Defined results: a NULL or empty text has no words and no license. Each row is
judged by itself; repeated rows get the same result.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.session import ship_package

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the gnu general public license version": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons attribution": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
}
#: Letters of a notice for each error it may have.
LETTERS_PER_ERROR = 10

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Scanner:
    """Finds phrases exactly and notices with errors in words joined by one space."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.phrases = phrases
        self.notices = []
        self.seeds = ahocorasick.Automaton()
        for number, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // LETTERS_PER_ERROR
            cuts = [len(notice) * i // (errors + 2) for i in range(errors + 3)]
            pattern = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}")
            self.notices.append((len(notice), label, errors, pattern))
            for start, end in zip(cuts, cuts[1:]):
                found = self.seeds.get(notice[start:end], [])
                self.seeds.add_word(notice[start:end], found + [(number, start, end - start)])
        self.seeds.make_automaton()

    def exact(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and label of every place of a phrase, overlaps included."""
        found = []
        padded = f" {text} "
        for phrase, label in self.phrases.items():
            at = padded.find(f" {phrase} ")
            while at >= 0:
                found.append((at, at + len(phrase), label))
                at = padded.find(f" {phrase} ", at + 1)
        return found

    def fuzzy(self, text: str) -> list[tuple[int, int, str, int, float]]:
        """Start, end, label, errors and likeness of every notice."""
        windows: dict[int, list[tuple[int, int, set[int]]]] = {}
        for last, places in self.seeds.iter(text):
            for number, offset, size in places:
                length, _, errors, _ = self.notices[number]
                start = max(0, last + 1 - size - offset - errors)
                end = last + 1 - size - offset + length + errors
                own = windows.setdefault(number, [])
                if own and start <= own[-1][1]:
                    own[-1] = min(start, own[-1][0]), max(end, own[-1][1]), own[-1][2] | {offset}
                else:
                    own.append((start, end, {offset}))
        found = []
        for number, own in windows.items():
            length, label, _, pattern = self.notices[number]
            for start, end, seeds in own:
                for m in pattern.finditer(text, start, end) if len(seeds) > 1 else ():
                    errors = sum(m.fuzzy_counts)
                    found.append((m.start(), m.end(), label, errors, 1 - errors / length))
        return sorted(found)


_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("likeness", pa.float64())]))


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """All rows and columns, with ``license_words`` (number of words), ``license_phrases`` and ``license_notices``.

    Both lists hold label, first and last word (from 0), errors and likeness (0 to 1), in order of their first word. Columns
    of these names are replaced.
    """
    ship_package(docs.sparkSession)
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices

    def scan(batches):
        scanner = Scanner(phrases, notices)
        for batch in batches:
            counts, exact, fuzzy = [], [], []
            for text in batch[text_col]:
                words = _WORD.findall((text.as_py() or "").encode().lower())
                joined = b" ".join(words)
                plain = joined.decode("latin-1")
                places, found = scanner.exact(plain), scanner.fuzzy(plain)
                if places or found:
                    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                    # A fuzzy match may begin or end with a space.
                    span = lambda start, end: (int(np.searchsorted(gaps, start, "right")), int(np.searchsorted(gaps, max(start, end - 1))))
                    places = sorted((*span(a, b), label) for a, b, label in places)
                    found = [(*span(a, b), label, e, like) for a, b, label, e, like in found]
                counts.append(len(words))
                exact.append([(label, a, b, 0, 1.0) for a, b, label in places])
                fuzzy.append([(label, a, b, e, like) for a, b, label, e, like in found])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64()), pa.array(exact, _SPANS), pa.array(fuzzy, _SPANS)], [*batch.schema.names, *added])

    added = ["license_words", "license_phrases", "license_notices"]
    spans = "array<struct<label string, first_word long, last_word long, errors int, likeness double>>"
    kept = docs.drop(*added)
    return kept.mapInArrow(scan, StructType([*kept.schema.fields, *StructType.fromDDL(f"license_words long, license_phrases {spans}, license_notices {spans}").fields]))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document: places of the fixed phrases, all labels, and how sure the best find is."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = lambda column: F.concat_ws(",", F.array_sort(F.array_distinct(column)))
    base, more = F.col("license_phrases"), F.col("license_notices")
    likeness = F.greatest(F.array_max(base["likeness"]), F.array_max(more["likeness"]), F.lit(0.0))
    return find_licenses(docs).select(
        "doc_id", F.col("license_words").alias("n_words"), F.size(base).cast("long").alias("n_base"), F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"), labels(base["label"]).alias("base_labels"),
        labels(F.concat(base["label"], more["label"])).alias("labels"), likeness.alias("score"), F.col("license_notices").alias("notices"))
