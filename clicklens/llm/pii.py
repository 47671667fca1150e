"""Personal data in texts: exact patterns, and looser finds judged by weak supervision.

E-mail addresses, IP addresses, card and phone numbers that match their pattern
and check are always reported. Looser finds (an address written with "(at)", a
card number of 13 to 15 digits, a phone number without country code) are
candidates. Three labelers vote on every candidate: its pattern, a gazetteer of
known endings, issuers and area codes, and the words in front of it. From the
votes over all texts, expectation-maximisation estimates how reliable each
labeler is; a logistic classifier trained on those estimates decides which
candidates count. All text work is DataFrame expressions; only the counts of
vote patterns (a few dozen rows) are read back.

Defined results: a NULL or empty text has no spans. Repeated rows are searched
one by one. Positions count code points; the end is exclusive.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# Each pattern can only start where a run of its first characters starts (or where the last match ended), so
# a long run that does not match is read once.
_LOCAL = r"[A-Za-z0-9._%+-]"
EXACT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,14}+(?![\x20-]?[0-9])",
    "phone": r"(?<![0-9+().-])(?<![0-9+().-]\x20)(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![\x20().-]?[0-9])",
}
#: A cheap test that must hold for a pattern to match at all; ``digits`` says whether the text has any.
HINT = {"email": "contains({0}, '@')", "ip": "digits", "card": "digits", "phone": "contains({0}, '+')",
        "loose email": "(contains({0}, 'at)') OR contains({0}, 'at]'))", "loose card": "digits", "loose phone": "digits"}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Known endings of mail hosts, card issuers' first digits, area codes, and networks open to the public.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0*(?:0|10|127)\.|0*+192\.0*+168\.|0*+172\.0*+(?:1[6-9]|2[0-9]|3[01])\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|30[0-5]|3[68])",
    "phone": r"^\+?(?:1|33|34|44|49|\(?0?[2-9][0-9]{1,3}\)?)",
}
#: Words in front of a find that speak for it.
CONTEXT = {
    "email": r"(?i)(?:mail|contact|kontakt|contacto|write|reach)[^\n]{0,20}$",
    "ip": r"(?i)(?:\bip\b|address|host|server|adresse|serveur|servidor)[^\n]{0,20}$",
    "card": r"(?i)(?:card|visa|amex|carte|karte|tarjeta|pay)[^\n]{0,20}$",
    "phone": r"(?i)(?:phone|call|tel\b|tel[.:]|mobile|fax|anruf|llama)[^\n]{0,20}$",
}
LABELERS = ("pattern_vote", "known_vote", "context_vote")


# The functions below write SQL expressions: one parse is much quicker than building nested Column objects.


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for a value that is computed once, however often it is used."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def passes_luhn(text: str) -> str:
    """The check sum of payment card numbers, over the digits of a text."""
    digit = "cast(substr(number, i, 1) AS int)"
    doubled = f"CASE WHEN i % 2 = 1 THEN {digit} WHEN {digit} < 5 THEN {digit} * 2 ELSE {digit} * 2 - 9 END"
    return _let("number", f"reverse(regexp_replace({text}, '[^0-9]', ''))",
                f"aggregate(sequence(1, length(number)), 0, (total, i) -> total + {doubled}) % 10 = 0")


def is_valid(kind: str, text: str) -> str:
    return {"email": "true", "ip": f"{text} RLIKE r'^{_PART}(?:\\.{_PART}){{3}}$'", "card": passes_luhn(text),
            "phone": f"length(regexp_replace({text}, '[^0-9]', '')) BETWEEN 8 AND 15"}[kind]


def _pieces(text: str, kind: str, exact: bool, body: str) -> str:
    """``body`` with ``hits``, all matches of a pattern, and ``gaps``, the texts around them (one more)."""
    pattern, hint = (EXACT[kind], HINT[kind]) if exact else (LOOSE[kind], HINT[f"loose {kind}"])
    hits = f"CASE WHEN {hint.format(text)} THEN regexp_extract_all({text}, r'{pattern}', 0) ELSE cast(array() AS array<string>) END"
    gaps = f"CASE WHEN size(hits) > 0 THEN split({text}, r'{pattern}') ELSE array({text}) END"
    return _let("hits", hits, _let("gaps", gaps, body))


def _votes(kind: str, exact: bool) -> str:
    """Fields of ``hit``, the i-th match: its kind, whether it counts in any case, and each labeler's vote."""
    known = "regexp_replace(hit, '[^0-9+()]', '')" if kind in ("card", "phone") else "hit"
    valid = is_valid(kind, "hit")
    return (f"'kind', '{kind}', 'exact', {valid if exact else 'false'}, 'pattern_vote', cast({valid} AS int), "
            f"'known_vote', cast({known} RLIKE r'{GAZETTEER[kind]}' AS int), "
            f"'context_vote', cast(right(gaps[i], 40) RLIKE r'{CONTEXT[kind]}' AS int)")


def _finds(text: str, kind: str, exact: bool) -> str:
    """All finds of one pattern as an array: start, end, kind and votes."""
    start = ("aggregate(slice(gap_sizes, 1, i + 1), 0, (total, x) -> total + x) + "
             "aggregate(slice(hit_sizes, 1, i), 0, (total, x) -> total + x)")
    find = _let("start", start, f"named_struct('start', cast(start AS long), 'end', cast(start + length(hit) AS long), {_votes(kind, exact)})")
    found = _let("gap_sizes", "transform(gaps, x -> length(x))",
                 _let("hit_sizes", "transform(hits, x -> length(x))", f"transform(hits, (hit, i) -> {find})"))
    return _pieces(text, kind, exact, f"filter({found}, find -> find.exact)" if exact else found)


PATTERNS = [(k, e) for k in KINDS for e in (True, False) if e or k in LOOSE]


def _all_finds(text: str) -> str:
    found = f"concat({', '.join(_finds('body', *p) for p in PATTERNS)})"
    return _let("body", f"coalesce({text}, '')", _let("digits", "body RLIKE '[0-9]'", found))


def all_finds(text_col: str) -> Column:
    """An array of all exact and loose finds of a text, by kind and start."""
    return F.expr(_all_finds(f"`{text_col}`"))


@dataclass
class SpanModel:
    """Log-odds that a find is real: a base value by kind, and what each labeler's vote adds."""

    bias: dict[str, float]
    gains: tuple[float, ...]

    def accepts(self, find: str) -> str:
        """SQL: whether a find counts."""
        base = " ".join(f"WHEN '{k}' THEN {b!r}D" for k, b in self.bias.items())
        votes = "".join(f" + {find}.{name} * {gain!r}D" for name, gain in zip(LABELERS, self.gains))
        return f"({find}.exact OR CASE {find}.kind {base} END{votes} >= 0)"


def _estimate(counts: dict[tuple[str, tuple[int, ...]], int], passes: int = 50) -> dict[tuple[str, tuple[int, ...]], float]:
    """Probability that finds with a vote pattern are real, from how far the labelers agree.

    Each labeler has a rate of votes on real finds and one on false ones; both start apart and are
    re-estimated with the share of real finds of each kind, smoothed by one made-up find each.
    """
    right, wrong = [0.8] * len(LABELERS), [0.3] * len(LABELERS)
    share = {k: 0.5 for k in KINDS}
    real: dict[tuple[str, tuple[int, ...]], float] = {}
    for _ in range(passes):
        for kind, votes in counts:
            yes, no = share[kind], 1 - share[kind]
            for v, r, w in zip(votes, right, wrong):
                yes, no = yes * (r if v else 1 - r), no * (w if v else 1 - w)
            real[kind, votes] = yes / (yes + no)
        weigh = lambda test, value: sum(value(real[x]) * n for x, n in counts.items() if test(x))
        for j in range(len(LABELERS)):
            right[j] = (weigh(lambda x: x[1][j], lambda p: p) + 0.8) / (weigh(lambda x: True, lambda p: p) + 1)
            wrong[j] = (weigh(lambda x: x[1][j], lambda p: 1 - p) + 0.3) / (weigh(lambda x: True, lambda p: 1 - p) + 1)
        share = {k: (weigh(lambda x: x[0] == k, lambda p: p) + 1) / (weigh(lambda x: x[0] == k, lambda p: 1) + 2) for k in KINDS}
    return real


def fit_spans(finds: DataFrame, passes: int = 500) -> SpanModel:
    """Train the classifier on all finds (one row per kind and votes, with their number)."""
    rows = finds.groupBy("kind", *LABELERS).count().collect()
    counts = {(r["kind"], tuple(r[v] for v in LABELERS)): r["count"] for r in rows}
    real, total = _estimate(counts), sum(counts.values())
    bias, gains = {k: -1.0 for k in KINDS}, [1.0] * len(LABELERS)
    for _ in range(passes):
        steps = [(k, v, (real[k, v] - 1 / (1 + math.exp(-bias[k] - sum(g * x for g, x in zip(gains, v))))) * n / total) for (k, v), n in counts.items()]
        for kind, votes, step in steps:
            bias[kind] += step
            gains = [g + step * x for g, x in zip(gains, votes)]
    return SpanModel(bias, tuple(gains))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, SpanModel]:
    """One row per document, with its id and ``spans`` (the accepted finds by kind and start); and the classifier.

    Texts are searched once: the finds are stored, the classifier learns from them and then judges them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = docs.select(F.col(id_col), all_finds(text_col).alias("spans")).checkpoint()
    model = fit_spans(found.select(F.inline("spans")))
    return found.withColumn("spans", F.expr(f"filter(spans, find -> {model.accepts('find')})")), model


def redacted(text_col: str, model: SpanModel) -> Column:
    """The text with every accepted find replaced by its kind in brackets; NULL stays NULL.

    Finds that overlap are replaced as one, by the kind of the longest, so that no part of any stays readable.
    """
    spans = (f"array_sort(transform(filter({_all_finds('t')}, find -> {model.accepts('find')}), "
             "x -> named_struct('start', x.start, 'end', x.end, 'kind', x.kind, 'longest', x.end - x.start)))")
    last = "element_at(done, -1)"
    joined = (f"named_struct('start', {last}.start, 'end', greatest({last}.end, x.end), "
              f"'kind', CASE WHEN x.longest > {last}.longest THEN x.kind ELSE {last}.kind END, 'longest', greatest({last}.longest, x.longest))")
    merged = ("aggregate(spans, cast(array() AS array<struct<start: bigint, end: bigint, kind: string, longest: bigint>>), (done, x) -> "
              f"CASE WHEN size(done) > 0 AND {last}.end > x.start THEN concat(slice(done, 1, size(done) - 1), array({joined})) ELSE concat(done, array(x)) END)")
    before = "CASE WHEN i = 0 THEN 0 ELSE merged[i - 1].end END"
    shown = f"transform(merged, (x, i) -> concat(substring(t, cast({before} + 1 AS int), cast(x.start - {before} AS int)), '[', upper(x.kind), ']'))"
    text = f"CASE WHEN size(merged) = 0 THEN t ELSE concat(array_join({shown}, ''), substring(t, cast({last.replace('done', 'merged')}.end + 1 AS int))) END"
    out = _let("t", f"`{text_col}`", _let("spans", spans, _let("merged", merged, text)))
    return F.expr(f"CASE WHEN `{text_col}` IS NOT NULL THEN {out} END")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact finds per kind in every document; return digests of them and all accepted spans."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    of = "filter({}, x -> x.kind = '{}')"
    counts = ", ".join(f"'n_{k}', cast(size({of.format('exact', k)}) AS long)" for k in KINDS)
    ordered = ", ".join(f"array_sort(transform({of.format('spans', k)}, x -> named_struct('start', x.start, 'end', x.end, 'kind', x.kind)))" for k in KINDS)
    exact = _let("exact", "filter(spans, x -> x.exact)", f"named_struct({counts}, 'base_sha256', sha2(cast({listed.format('exact')} AS binary), 256))")
    return (find_spans(docs)[0].selectExpr("doc_id", f"{exact} AS exact", f"{listed.format(f'concat({ordered})')} AS spans")
            .select("doc_id", "exact.*", "spans"))
