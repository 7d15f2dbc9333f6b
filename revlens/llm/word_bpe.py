"""Encode texts with a word-level BPE vocabulary, and decode the ids.

Reads vocabulary files in the JSON form of the ``tokenizers`` library whose
words end in a suffix symbol, and gives the ids and texts that library gives,
without added special tokens. Strings of special tokens inside a text become
their ids.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .merges import MergeTable, WordIndex, merge_words, text_blocks

MAX_CACHED_WORDS = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself for visible Latin-1 characters, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordBpe:
    """One vocabulary, with a bounded cache of merged words."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        steps = spec["normalizer"]["normalizers"]
        self.composed = any(s["type"] == "NFC" for s in steps)
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        split = next(s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = MergeTable(
            [vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs],
            range(len(pairs)), [vocab[a + b] for a, b in pairs],
        )
        symbols = byte_symbols()
        self.inner = np.array([vocab[c] for c in symbols], np.int64)
        self.last = np.array([vocab[c + end] for c in symbols], np.int64)
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self._clear()

    def _clear(self) -> None:
        self.index = WordIndex()
        self.flat, self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def _normal(self, text: str) -> str:
        if self.composed:
            text = unicodedata.normalize("NFC", text)
        # Characters are lowered one by one, so a capital sigma has one form.
        return text.replace("Σ", "σ").lower() if self.lower else text

    def _chunks(self, text: str) -> list:
        """Parts of a text between blanks; a special token's string gives its id."""
        if self.cut is None or not any(s in text for s in self.special):
            return self._normal(text).replace("\n", " ").split(" ")
        out: list = []
        for part in self.cut(text):
            out += [self.special[part]] if part in self.special else self._normal(part).replace("\n", " ").split(" ")
        return out

    def _merge_pending(self) -> None:
        pending, self.index.pending = self.index.pending, []
        if not pending:
            return
        # The split pattern never joins text across a blank, so chunks are cut alone.
        words = [[b"\0"] if isinstance(c, int) else [w.encode() for w in self.words(c)] for c in pending]
        per_chunk = np.array([len(w) for w in words], np.int64)
        coded = [w for chunk in words for w in chunk]
        sizes = np.array([len(w) for w in coded], np.int64)
        raw = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum(sizes) - 1
        sym = self.inner[raw]
        sym[ends] = self.last[raw[ends]]
        sym, sizes = merge_words(sym, sizes, self.table)
        bounds = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(per_chunk))]
        own = [i for i, c in enumerate(pending) if isinstance(c, int)]
        sym[bounds[own]] = [pending[i] for i in own]
        self.starts = np.append(self.starts, bounds[:-1] + len(self.flat))
        self.sizes = np.append(self.sizes, np.diff(bounds))
        self.flat = np.append(self.flat, sym)

    def encode(self, texts) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        out: list[np.ndarray] = []
        for block in text_blocks(texts):
            if len(self.index) > MAX_CACHED_WORDS:
                self._clear()
            numbers = [self.index.numbers(self._chunks(text)) for text in block]
            self._merge_pending()
            words = np.concatenate(numbers)
            sizes = self.sizes[words]
            ends = np.cumsum(sizes)
            ids = self.flat[np.repeat(self.starts[words] - (ends - sizes), sizes) + np.arange(sizes.sum())].astype(np.int32)
            upto = np.append(0, ends)[np.cumsum([len(n) for n in numbers])]
            out += np.split(ids, upto[:-1])
        return out

    def decode(self, ids) -> str:
        """The symbols of the ids, one space between them."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def _load(content: bytes) -> WordBpe:
    return WordBpe(content)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def row_slices(sizes: list[int], most: int = 1_000_000):
    """(start, rows) of stretches of about ``most`` bytes."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        held += size or 0
        if held >= most or i == len(sizes) - 1:
            yield start, i + 1 - start
            start, held = i + 1, 0


def encode(docs: DataFrame, path: str, text: str = "text", out: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """The documents with the token ids of every whole text in place of the text.

    Null and empty texts get an empty array. ``decoded`` names a column for the
    text that the ids stand for (see ``decode``), made in the same pass. The
    vocabulary file at ``path`` is read once, where this is called, and travels
    with the tasks. Columns already named like new ones are replaced.
    """
    ship_package(docs.sparkSession)
    content = read_file(path)
    docs = docs.drop(*{out, decoded} - {None, text})
    schema = T.StructType([f for f in docs.schema if f.name != text] + [T.StructField(out, T.ArrayType(T.IntegerType()))])
    schema = schema.add(decoded, T.StringType()) if decoded else schema

    def run(batches):
        model = _load(content)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            # Few texts at a time, whatever their lengths.
            for start, rows in row_slices(pc.binary_length(batch.column(at)).to_pylist()):
                part = batch.slice(start, rows)
                ids = model.encode(part.column(at).to_pylist())
                offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
                columns = [c for i, c in enumerate(part.columns) if i != at]
                columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(ids)))
                if decoded:
                    columns.append(pa.array([model.decode(i) for i in ids], part.column(at).type))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, special tokens included.

    Word ends keep the vocabulary's suffix, and symbols are joined by one
    space, as the vocabulary names no other decoder. No ids give empty text.
    """
    ship_package(tokens.sparkSession)
    content = read_file(path)

    @F.pandas_udf("string")
    def text(values: pd.Series) -> pd.Series:
        model = _load(content)
        return pd.Series([model.decode(v) for v in values], dtype=object)

    return tokens.withColumn(out, text(F.col(ids)))
