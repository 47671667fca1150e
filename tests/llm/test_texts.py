"""Operators on single texts against plain Python versions, the tokenizers library, and held-out rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicklens.llm import bpe, language_id, pii, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def valid(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or max(map(int, found.split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_personal_data_matches_plain_patterns(spark, odd_docs):
    pick = random.Random(3)
    # Made-up numbers and addresses.
    parts = ["4111 1111 1111 1111", "4111111111111112", "+1 (888) 555-6841", "é", "🙂", "a.b@c.de", "@", " ", "-", ".", "1.2.3.4", "10.0.0.1", "008.8.8.0", "1.2.3.256", "+", "12", "_x@q.r.s ", "(555) 123-4567", "bob (at) site (dot) com", "\n"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(400)] + ["9" * 3000, "a" * 3000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans, model = pii.find_spans(docs)
    for row in spans.collect():
        found = [(s.kind, s.start, s.end) for s in row.spans if s.exact]
        assert found == base_spans(texts[row.doc_id])
    clean = docs.select("doc_id", pii.redacted("text", model).alias("text")).collect()
    assert clean[-1].text is None or any(r.text is None for r in clean)
    assert not any(s[0] == "email" for r in clean for s in base_spans(r.text))
    assert pii.find_spans(odd_docs)[0].count() == odd_docs.count()


def test_overlapping_finds_are_redacted_whole(spark):
    # Made-up numbers and addresses.
    texts = ["é🙂 call +33 1.42.68.53.00 now, or a.b@c.de", "1.2.3.4", "nothing", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    model = pii.SpanModel({k: -9.0 for k in pii.KINDS}, (0.0, 0.0, 0.0))
    assert [r.text for r in docs.select(pii.redacted("text", model).alias("text")).collect()] == ["é🙂 call [PHONE] now, or [EMAIL]", "[IP]", "nothing", ""]


def test_personal_data_of_nothing(no_docs):
    assert pii.find_spans(no_docs)[0].count() == 0


def test_encoding_equals_the_tokenizers_library(odd_docs, no_docs):
    definition = bpe.read_definition()
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own, pick = bpe.Encoder(definition), random.Random(5)
    for _ in range(1500):
        text = "".join(pick.choices(list("abeiothn  \n\t'sTRÉéß中ΣİǺ̂\xa0\x85\x1c12½!?#<|>🙂ﬁ"), k=pick.randint(0, 40))) + pick.choice(["", "<|endoftext|>", "aaaaaa", "'ll"])
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode([own.encode(text)]).to_pylist() == [theirs.decode(ids, skip_special_tokens=False)]
    texts = Counter((r.doc_id, np.array(theirs.encode(r.text or "", add_special_tokens=False).ids, "<u4").tobytes()) for r in odd_docs.collect())
    assert Counter((r.doc_id, bytes(r.token_ids)) for r in bpe.tokenize(odd_docs, definition).collect()) == texts
    assert bpe.tokenize(no_docs, definition).count() == 0


def statistics(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_and_held_out_accuracy(spark, odd_docs, no_docs):
    good = [("the quick %s fox of %s ran by the %s river and rested " % (i, i * 7, i * 13)) * 2 + " ".join(f"and{j * i % 91} of" for j in range(60)) for i in range(120)]
    bad = [" | ".join(f"X{j * i % 83}## $$" for j in range(80)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3] + [(None, 1), (5, None), (7, 1)], "doc_id long, quality int")
    model = quality_rules.fit_quality(docs, labels)
    held = [r for r in quality_rules.quality_report(docs, model).collect() if r.doc_id % 3 == 0]
    assert np.mean([(r.quality >= quality_rules.KEEP_FROM) == (r.doc_id < 120) for r in held]) > 0.95
    found = Counter(tuple(r)[:6] for r in quality_rules.quality_report(odd_docs, model).collect())
    assert found == Counter((r.doc_id, *statistics(r.text)) for r in odd_docs.collect())
    assert quality_rules.keep_good(odd_docs, model).columns == odd_docs.columns
    unlearnt = quality_rules.fit_quality(no_docs, labels.limit(0))
    assert all(r.kept != r.base_failed for r in quality_rules.quality_report(odd_docs, unlearnt).collect())
    assert quality_rules.quality_report(no_docs, model).count() == 0


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    words = {"en": "the of and with this that".split(), "fr": "le la avec pour dans été".split(), "de": "der die und nicht für über".split()}
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices(words[lang], k=20)), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language(docs.where("doc_id < 120"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[120:]]) > 0.95
    for row in language_id.identify(odd_docs, model).join(odd_docs.select("doc_id", "text"), "doc_id").where("trim(text) = '' OR text IS NULL").collect():
        assert (row.lang_pred, row.score) == ("und", 0.0)
    signs = docs.limit(1).selectExpr("1L AS doc_id", "'½ ² 12 _' AS text")
    assert language_id.identify(signs, model).first().lang_pred == "und"
    assert language_id.fit_language(no_docs).languages == ["und"]
    assert language_id.identify(no_docs, model).count() == 0


def test_rare_languages_are_learnt(spark):
    words = {"en": "the of and with this that".split(), "ga": "agus bhí sé leis an mbád".split()}
    pick = random.Random(9)
    rows = [(i, " ".join(pick.choices(words["ga" if i % 500 == 7 else "en"], k=20)), "ga" if i % 500 == 7 else "en") for i in range(2000)]
    model = language_id.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=100)
    assert model.languages == ["en", "ga"]
    assert model.predict(pa.array(["agus bhí an mbád leis", "this and that"]))[0] == ["ga", "en"]


def test_scores_do_not_depend_on_the_next_text():
    random_ = np.random.default_rng(4)
    language = language_id.LanguageModel(["a", "b"], random_.normal(size=(1 << language_id.BITS, 2)))
    quality = quality_rules.QualityModel(random_.normal(size=(3, 1 << quality_rules.BITS)), 0.0, 1.0, 0.0)
    texts = ["le", "x", "", "word", "été", "the", "a longer text", "b"]
    alone = [pa.array([t]) for t in texts]
    assert np.allclose(language.predict(pa.array(texts))[1], [language.predict(t)[1][0] for t in alone])
    assert np.allclose(quality_rules.judge(pa.array(texts), quality)["quality"], [quality_rules.judge(t, quality)["quality"][0] for t in alone])
