"""Operators that compare texts, pages or vectors with each other, against brute force on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import components, jaccard_join, mixing, ngram_lm, substring_dedup, vector_graph, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def smallest_reachable(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in parent}


def test_components_of_random_graphs(spark):
    pick = random.Random(4)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(40)] + [(7, i) for i in range(2000, 2050)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = smallest_reachable({x for l in links if l[0] != l[1] for x in l}, links)
    assert {r.node: r.component for r in found.collect()} == expected


@pytest.mark.parametrize("pool_rows", [4, 1000])
def test_similar_components(spark, odd_docs, no_docs, monkeypatch, pool_rows):
    """A chain of texts, each a few words from the last, also when its pool is searched in parts."""
    monkeypatch.setattr(jaccard_join, "POOL_ROWS", pool_rows)
    pick, texts = random.Random(6), []
    for start in range(6):
        words = [f"s{start}w{i}" for i in range(120)]
        for _ in range(8):
            texts.append(" ".join(words))
            words = words.copy()
            for _ in range(pick.randint(1, 4)):
                words[pick.randrange(120)] = f"n{pick.random()}"
    texts += [None, "", "Two words", "two  WORDS", "two"]
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(docs, 4, 85).collect()}
    component = smallest_reachable(range(len(texts)), links)
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    kept = jaccard_join.distinct_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 3, 4, 5, 6, 7, 8, 10]
    assert [r.text for r in rows if r.doc_id == 3] == ["another text with the same id"]
    assert jaccard_join.similar_components(no_docs).count() == 0


def test_pages_on_one_template_are_searched_in_small_pools(spark, monkeypatch):
    """Different pages with a long common part chain into one pool; the near copies among them are found, and no task gets them all."""
    monkeypatch.setattr(jaccard_join, "POOL_ROWS", 20)
    search, largest = jaccard_join._search, []

    def watched(docs, pools, size, percent):
        largest.append(pools.groupBy("pool").count().agg(F.max("count")).first()[0] or 0)
        return search(docs, pools, size, percent)

    monkeypatch.setattr(jaccard_join, "_search", watched)
    template = [f"t{i}" for i in range(120)]
    pages = [template + [f"p{i}w{k}" for k in range(40)] for i in range(300)]
    copies = [[*pages[i][:-2], "other", "end"] for i in range(0, 300, 10)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(pages + copies)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_components(docs, 4, 85).collect()}
    assert found == {i: i if i < 300 else (i - 300) * 10 for i in range(330)}
    assert max(largest) < 60


def test_groups_with_many_links_are_joined_before_pairs_are_compared(spark, monkeypatch):
    """Each text is like the 15 before and after it, so groups meet in many pairs though their first texts differ."""
    monkeypatch.setattr(jaccard_join, "POOL_ROWS", 50)
    compare, found = jaccard_join._compare, []

    def counted(*args):
        near = compare(*args)
        found.append(near.count())
        return near

    monkeypatch.setattr(jaccard_join, "_compare", counted)
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 200))) for i in range(400)], "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.similar_components(docs, 4, 85).collect()} == {0}
    assert sum(found) < 400


def test_pools_of_a_few_parts_need_one_search(spark, monkeypatch):
    """All pairs of different pages on one template meet in that search, so none is compared again by itself."""
    monkeypatch.setattr(jaccard_join, "POOL_ROWS", 40)
    search, searches = jaccard_join._search, []
    monkeypatch.setattr(jaccard_join, "_search", lambda *args: searches.append(1) or search(*args))
    pages = [[f"t{k}" for k in range(120)] + [f"p{i}w{k}" for k in range(30)] for i in range(100)]
    copies = [[*pages[i][:-2], "other", "end"] for i in range(0, 100, 10)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(pages + copies)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_components(docs, 4, 85).collect()}
    assert found == {i: i if i < 100 else (i - 100) * 10 for i in range(110)}
    assert len(searches) == 1


def test_repeated_passages(odd_docs, no_docs):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in odd_docs.collect()]
    for size in (5, 35):
        seen = Counter(tuple(w[i:i + size]) for _, w in rows for i in range(len(w) - size + 1))
        expected = Counter()
        for doc_id, words in rows:
            gone = {i + k for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] > 1 for k in range(size)}
            expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
        assert Counter(tuple(r) for r in substring_dedup.remove_repeats(odd_docs, size).collect()) == expected
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_common_line_between_different_words(spark, monkeypatch):
    """One line in all texts gives its minimiser a string per text; no task gets them all, and the repeated windows are found."""
    monkeypatch.setattr(substring_dedup, "BUCKET_STRINGS", 10, raising=False)
    frame, largest = type(spark.range(0)), []
    repartition = frame.repartition

    def watched(self, *keys):
        if "minimiser" in keys:
            largest.append(self.groupBy("minimiser").count().agg(F.max("count")).first()[0] or 0)
        return repartition(self, *keys)

    monkeypatch.setattr(frame, "repartition", watched)
    line = [f"line{i}" for i in range(9)]
    texts = [[f"a{i // 2 if i < 20 else i}x{k}" for k in range(15)] + line + [f"b{i}x{k}" for k in range(15)] for i in range(60)]
    seen = Counter(tuple(w[i:i + 12]) for w in texts for i in range(len(w) - 11))
    expected = {n: len({i + k for i in range(len(w) - 11) if seen[tuple(w[i:i + 12])] > 1 for k in range(12)}) for n, w in enumerate(texts)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(docs, 12).collect()} == expected
    assert expected[0] == 24 and expected[59] == 0
    assert max(largest) <= 10


def test_language_model_counts(odd_docs, no_docs):
    rows = [(r.doc_id, WORD.findall((r.text or "").translate(LOWER)) + ["\0"]) for r in odd_docs.collect()]
    count = Counter(w for i, words in rows if i != 7 for w in words)
    total, distinct = sum(count.values()), len(count)
    scored, learnt = ngram_lm.score_texts(odd_docs, F.coalesce(F.col("doc_id") != 7, F.lit(True)), F.coalesce(F.col("doc_id") == 1, F.lit(False)))
    assert learnt == total
    found = scored.collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == Counter(
        (i, len(w), sum(count[x] > 0 for x in w), round(sum(math.log10((count[x] + 1) / (total + distinct + 1)) for x in w), 6)) for i, w in rows)
    assert all(r.score < 0 for r in found)
    assert np.allclose(ngram_lm.mixture({5_010_010: 3}, 10).sum(1), 1)
    assert ngram_lm.score_texts(no_docs, F.lit(True), F.lit(True))[0].count() == 0


def test_mixing_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, " ".join(["w"] * (i % 37)), ["a", "b", "c", "tiny", None][min(i % 9, 4)] if i % 50 else "tiny") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for table in (docs, odd_docs):
        sizes, names = Counter(), sorted({r.source for r in table.collect()}, key=lambda s: (s is None, s or ""))
        for r in table.collect():
            sizes[r.source] += len(WORD.findall(r.text or ""))
        weight, left = {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values())
        target, open_ = {}, list(names)
        while open_:
            share = left / sum(weight[s] for s in open_)
            full = [s for s in open_ if share * weight[s] > 3 * sizes[s]]
            for s in full or open_:
                target[s] = 3 * sizes[s] if full else share * weight[s]
            left -= sum(target[s] for s in full)
            open_ = [s for s in open_ if s not in target]
        cuts = {r.source: r for r in mixing.mix_plan(table)[1].collect()}
        mixed = Counter()
        for r in mixing.mix_documents(table).collect():
            mixed[r.source] += len(WORD.findall(r.text or ""))
        for s in names:
            assert cuts[s].target == pytest.approx(target[s])
            assert abs(mixed[s] - target[s]) <= 3
    assert mixing.mix_documents(docs).exceptAll(mixing.mix_documents(docs.repartition(7))).count() == 0
    assert mixing.mix_documents(no_docs).count() == 0


def test_archive_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    big = "<p>é</p>" * 200
    rows = [(i, f"http://h{i % 3}.example.org/p{i % 5}", f"<html>{i}\r\n\r\n</html>") for i in range(40)]
    rows += [(50, "https://Big.example.org:80/a\nb", big), (51, None, big), (51, None, big), (52, "x", big), (53, "", ""), (54, "y", None), (None, "z", "no id"), (55, "s", "same"), (56, "s", "same")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, key string").repartition(4)
    warc.write_archive(pages, str(tmp_path / "archive"))
    found = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in warc.read_archive(pages, str(tmp_path / "archive")).collect())
    expected = Counter()
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == big and page_id != 52
        expected[page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 52 if revisit else None, None if revisit else html or ""] += 1
    assert found == expected
    warc.write_archive(pages.limit(0), str(tmp_path / "empty"))
    assert warc.read_archive(pages, str(tmp_path / "empty")).count() == 0


def test_index_lines_sort_like_their_keys():
    keys = [(warc.capture_key(url), page) for url in ("h/a", "h/a\x01", "h/a\x08b", "h/a\tb", "h/a b") for page in (None, -1, 3)]
    order = lambda x: (x[0].encode(), x[1] is not None, x[1] or 0)
    assert sorted(keys, key=order) == sorted(keys, key=lambda x: warc._line_key(*x))


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 300)
    random_ = np.random.default_rng(2)
    data = random_.normal(size=(900, 12)).astype(np.float32)
    data[100:140] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2001, [0.0] * 12), (2002, [None] * 12), (2003, [math.nan] * 12), (2004, [math.inf] * 12), (2005, [1.0, 2.0]), (5, data[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_graph.nearest(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    exact = data.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, got in found.items():
        score = np.round(exact @ exact[q], 12)
        score[q] = -9
        best = np.lexsort((np.arange(900), -score))[:5]
        hits += len(set(best) & {i for i, _ in got.values()})
        assert all(abs(score[i] - s) < 1e-9 for i, s in got.values())
    assert hits / (5 * len(found)) >= 0.9
    assert [found[120][k][0] for k in range(1, 6)] == [100, 101, 102, 103, 104]
    assert vector_graph.nearest(table.limit(0), table).count() == 0
