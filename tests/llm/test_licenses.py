"""License notices: fixed phrases against a loop over words, notices with planted errors."""

from __future__ import annotations

import re

import numpy as np

from clicklens.llm import licenses as L


def test_phrases_match_a_loop_over_words(spark):
    rng = np.random.default_rng(4)
    parts = ["MIT", "license", "Apache", "gnu", "general", "public", "CC", "by", "é", "7", "mit license mit license"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". ", "×"]) for _ in range(rng.integers(0, 40))) for _ in range(150)] + [None, "", "--"]
    got = L.find_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, license_words string").repartition(3)).collect()
    assert len(got) == len(texts)
    for r in got:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), texts[r.id] or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted((i, i + len(p.split()) - 1, label) for p, label in L.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert r.license_words == len(words) and [(s.first_word, s.last_word, s.label) for s in r.license_phrases] == want


def test_notices_are_found_with_errors(spark):
    # Notices with made-up typing errors between other words.
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    texts = [f"one two {bsd} three", f"one two {bsd.replace('binary', 'bnary').replace('without', 'wit-hout')} three", "use in source and permitted forms of binary modification",
             "word " * 50_000 + "Released under the M1T licence."]
    got = [r.license_notices for r in L.find_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()]
    assert [(s.label, s.first_word, s.last_word, s.errors) for s in got[0]] == [("bsd", 2, 15, 0)]
    assert [(s.label, s.first_word, s.errors) for s in got[1]] == [("bsd", 2, 2)] and 0.9 < got[1][0].likeness < 1
    assert got[2] == [] and [(s.label, s.first_word, s.errors) for s in got[3]] == [("mit", 50_000, 2)]


def test_odd_rows_keep_their_place(odd_docs, no_docs):
    assert L.find_licenses(odd_docs).count() == odd_docs.count()
    assert L.find_licenses(no_docs).count() == 0
