"""Count the tokens of texts under a SentencePiece BPE model.

Merges never cross from a word into the blanks after it, so a text is the sum
of its words. Distinct words are merged together as ragged numpy arrays, each
word applying its lowest-rank pair in every round; the surviving symbols are
the tokens. Characters outside the model count one token for each UTF-8 byte.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .merges import MergeTable, WordIndex, merge_words, text_blocks

MAX_CACHED_WORDS = 500_000
BLANK = "▁"


class PieceCounter:
    """One model, with a bounded cache of counted words."""

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        model.ParseFromString(content)
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep texts as they are are supported")
        self.prefix = BLANK if spec.add_dummy_prefix else ""
        normal = proto.ModelProto.SentencePiece.NORMAL
        pieces = {p.piece: p.score for p in model.pieces if p.type == normal}
        if any(re.search(f"[^{BLANK}]{BLANK}|.\n|\n.", p, re.S) for p in pieces):
            raise ValueError("a piece spans two words")
        chars = {c for p in pieces for c in p}
        number = {s: i for i, s in enumerate({**pieces, **dict.fromkeys(chars)})}
        ranks = dict(zip(pieces, np.unique([-s for s in pieces.values()], return_inverse=True)[1].tolist()))
        pairs = [
            (number[p[:i]], number[p[i:]], ranks[p], number[p])
            for p in pieces for i in range(1, len(p)) if p[:i] in number and p[i:] in number
        ]
        self.table = MergeTable(*zip(*pairs))
        # Symbols beyond the pieces: characters of one to four bytes.
        points = np.arange(0x110000)
        bytes_of = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        self.symbol = len(number) + bytes_of
        for c in chars:
            self.symbol[ord(c)] = number[c]
        self.weight = np.append(np.ones(len(number), np.int64), [0, 1, 2, 3, 4])
        for c in chars - pieces.keys():
            self.weight[number[c]] = len(c.encode())
        self.words = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+").findall
        self._clear()

    def _clear(self) -> None:
        self.index, self.tokens = WordIndex(), np.empty(0, np.int64)

    def _merge_pending(self) -> None:
        pending, self.index.pending = self.index.pending, []
        if pending:
            sizes = np.array([len(w) for w in pending], np.int64)
            points = np.frombuffer("".join(pending).encode("utf-32-le"), np.uint32)
            sym, sizes = merge_words(self.symbol[points], sizes, self.table)
            self.tokens = np.append(self.tokens, np.add.reduceat(self.weight[sym], np.cumsum(sizes) - sizes))

    def count(self, texts) -> np.ndarray:
        out = []
        for block in text_blocks(texts):
            if len(self.index) > MAX_CACHED_WORDS:
                self._clear()
            numbers = [
                self.index.numbers(self.words(self.prefix + text.replace(" ", BLANK)) if text else [])
                for text in block
            ]
            self._merge_pending()
            out += [self.tokens[n].sum() for n in numbers]
        return np.array(out, np.int64)


@lru_cache(maxsize=2)
def _load(content: bytes) -> PieceCounter:
    return PieceCounter(content)


def count_tokens(docs: DataFrame, path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, without begin or end tokens.

    Null and empty texts have 0. Strings that look like control tokens are
    ordinary text. The model file at ``path`` is read once, where this is
    called. A column already named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    with open(path, "rb") as file:
        content = file.read()

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(_load(content).count(texts))

    return docs.withColumn(out, tokens(F.col(text)))
