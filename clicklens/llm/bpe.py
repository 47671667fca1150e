"""Byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding.

For each prefix of a word there is exactly one token that ends its encoding.
Vocabulary matches that end at the prefix are candidates; the right one fits
the last token of the prefix before it. Two tokens fit if merging would never
join pieces across their border. Back-pointers then give the ids.

Works with vocabularies of lower-cased words whose last piece carries an
end-of-word mark. Words are encoded once and remembered per Python worker.

Defined results: a NULL or empty text, or one of white space alone, has no
tokens and decodes to the empty text. Repeated rows are encoded one by one.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import ship_package

END, END_MARK = "\n", "</w>"
#: Stands for the token before a word's first.
START = 1 << 31
#: Words of recent use remembered per task, and as many older ones.
REMEMBERED_WORDS = 100_000
#: Bytes of ids that are decoded and passed on together.
BATCH_BYTES = 4 << 20

_NEVER = float("inf")
_SPACE = regex.compile(r"\p{White_Space}+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_ODD_SPACE = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Encoder:
    """Encodes and decodes with one vocabulary; ``definition`` is the text of its JSON file."""

    def __init__(self, definition: str):
        stored = json.loads(definition)
        vocabulary = stored["model"]["vocab"]
        tokens = {i: t for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        tokens |= {i: t for t, i in self.special.items()}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._packed = {i: i.to_bytes(4, "little") for i in tokens}
        self._strings = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        self._letters = dict(enumerate(_byte_letters()))
        text_of = {i: t.removesuffix(END_MARK) + END * t.endswith(END_MARK) for t, i in vocabulary.items() if t not in self.special}
        ids = {t: i for i, t in text_of.items()}
        self._merges: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        plain = lambda t: t.removesuffix(END_MARK) + END * t.endswith(END_MARK)
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = map(plain, merge if isinstance(merge, list) else merge.split(" "))
            pair = ids[left], ids[right]
            self._merges[pair] = rank
            self._made.setdefault(ids[left + right], (rank, *pair))
        self._right, self._left, self._fit = {}, {}, {}
        self._matches = ahocorasick.Automaton()
        whole: set[int] = set()
        for i, text in sorted(text_of.items(), key=lambda x: self._made.get(x[0], (-1,))[0]):
            rank, a, b = self._made.get(i, (-1, 0, 0))
            if rank < 0 or a in whole and b in whole and self._apart(a, b, rank):
                whole.add(i)
                self._matches.add_word(text, (i, len(text)))
        self._matches.make_automaton()
        self._pieces = _Remembered(self._encode_piece)
        self._words = _Remembered(self._encode_chunk)

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """Pieces that stand at one end of a token while it is built, and the rank at which each goes."""
        known = self._right if side == 2 else self._left
        if token not in known:
            out, gone, piece = [], _NEVER, token
            while True:
                out.append((piece, gone))
                if piece not in self._made:
                    break
                gone, piece = self._made[piece][0], self._made[piece][side]
            known[token] = out
        return known[token]

    def _apart(self, left: int, right: int, until: float = _NEVER) -> bool:
        """Whether merges before rank ``until`` leave the border between two tokens alone."""
        for a, a_gone in self._border(left, 2):
            for b, b_gone in self._border(right, 1):
                rank = self._merges.get((a, b))
                # Of equal merges the leftmost goes first: the left token's own, then the one across the border.
                if rank is not None and rank < until and rank < a_gone and rank <= b_gone:
                    return False
        return True

    def _encode_piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self._letters)
        text = piece + END
        # Per prefix: its last token, and where that token starts. The longest match that fits is the only one.
        last, begin = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        last[0] = START
        fit = self._fit
        for end, (token, size) in self._matches.iter(text):
            end += 1
            if last[end] < 0:
                before = last[end - size]
                if before >= 0:
                    pair = before << 32 | token
                    fits = fit.get(pair)
                    if fits is None:
                        fits = fit[pair] = before == START or self._apart(before, token)
                    if fits:
                        last[end], begin[end] = token, end - size
        ids, at = [], len(text)
        while at:
            ids.append(self._packed[last[at]])
            at = begin[at]
        ids.reverse()
        return b"".join(ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space."""
        if chunk.isascii() and chunk.isalpha():
            return self._pieces[chunk.lower()]
        ids = []
        for part in self._specials.split(chunk) if any(map(chunk.__contains__, self.special)) else [chunk]:
            if part in self.special:
                ids.append(self._packed[self.special[part]])
            elif part:
                part = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids += map(self._pieces.__getitem__, _PIECES.findall(part))
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        text = text or ""
        chunks = _SPACE.split(text) if _ODD_SPACE.search(text) else text.split()
        return b"".join(map(self._words.__getitem__, chunks))

    def decode(self, texts: list[bytes]) -> pa.Array:
        """For the ids of each text, the tokens' strings, joined by one space."""
        ids = np.frombuffer(b"".join(texts), "<u4")
        ends = (np.cumsum([0, *map(len, texts)]) // 4).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, self._strings.take(pa.array(ids))), " ")


class _Remembered(dict):
    """Results by key. When full, those not asked for since the last time it was full are forgotten."""

    def __init__(self, make):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) < 100:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenize(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``token_ids`` (binary, little-endian 32-bit) and ``decoded`` (text)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Belongs to the task, so that workers keep nothing afterwards.
        encoder = Encoder(shared.value)
        for batch in batches:
            lo, size, ids = 0, 0, []
            for row, text in enumerate(batch.column(1)):
                ids.append(encoder.encode(text.as_py()))
                size += len(ids[-1])
                if size > BATCH_BYTES or row + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, len(ids)), pa.array(ids, pa.binary()), encoder.decode(ids)], ["id", "token_ids", "decoded"])
                    lo, size, ids = row + 1, 0, []

    key = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    out = key.mapInArrow(run, f"id {key.schema[0].dataType.simpleString()}, token_ids binary, decoded string")
    return out.withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return tokenize(docs, read_definition()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
