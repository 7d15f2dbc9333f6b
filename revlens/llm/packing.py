"""Pack tokenized documents into training sequences without padding.

Every document is cut into pieces whose lengths are powers of two: as many of
the longest as fit, then one for each bit of the rest. Each piece is a sequence
of its own, so no sequence holds two documents. Sequences of equal length make
up full batches, and are read by a filter on ``length``.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import ship_package
from .storage import stored
from .word_bpe import byte_symbols, read_file, row_slices

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteBpe:
    """A byte-level vocabulary in the JSON form of the ``tokenizers`` library.

    tiktoken gives the same ids several times faster where ids follow the ranks
    of the merges. It refuses some texts with extremely long white space; those
    go through ``tokenizers``.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        steps = spec["pre_tokenizer"]
        plain = steps["type"] == "ByteLevel" and steps.get("use_regex", True) and not steps["add_prefix_space"]
        if merged != sorted(merged) or not plain or spec["normalizer"]:
            raise ValueError("not a plain byte-level vocabulary with ids in the order of its merges")
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.exact = tokenizers.Tokenizer.from_str(content.decode())

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; strings of special tokens inside it become their ids."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def _load(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def piece_lengths(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The document (its place in ``sizes``) and the length of every piece, in order."""
    powers = most >> np.arange(most.bit_length())
    counts = (sizes[:, None] & powers > 0).astype(np.int64)
    counts[:, 0] = sizes // most
    return np.repeat(np.arange(len(sizes)), counts.sum(axis=1)), np.repeat(np.tile(powers, len(sizes)), counts.ravel())


def pack(docs: DataFrame, path: str, most: int = 1024, end: int = 0, text: str = "text") -> DataFrame:
    """One row for each piece of each document, with the other columns of ``docs``.

    ``token_ids`` holds the piece's ids, ``start`` the number of its document's
    ids before it, ``length`` their number, at most ``most`` (a power of two),
    and ``doc_tokens`` that of the whole document, closed by the id ``end``.
    ``sequence_id`` is unique and ``offset`` always 0. Null and empty texts
    consist of ``end`` alone. Columns already named like new ones are replaced.

    The result is stored, so that the ids of sequences stay as they are, and
    sorted by length within its files, so that one length is read without the
    others. ``path`` names the vocabulary file, which travels with the tasks.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("the longest sequence must be a power of two")
    ship_package(docs.sparkSession)
    content = read_file(path)
    new = T._parse_datatype_string("start long, length long, token_ids array<int>, doc_tokens long, sequence_id long, offset long")
    docs = docs.drop(*{f.name for f in new} - {text})
    schema = T.StructType([f for f in docs.schema if f.name != text] + new.fields)

    def run(batches):
        model = _load(content)
        # Partitions number their sequences apart from each other.
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for first, rows in row_slices(pc.binary_length(batch.column(at)).to_pylist()):
                part = batch.slice(first, rows)
                ids = [x for value in part.column(at).to_pylist() for x in (model.encode(value or ""), [end])]
                sizes = np.array([len(x) + 1 for x in ids[::2]], np.int64)
                own, length = piece_lengths(sizes, most)
                ends = np.cumsum(length)
                flat = np.concatenate(ids).astype(np.int32)
                columns = [c.take(pa.array(own)) for i, c in enumerate(part.columns) if i != at]
                columns += map(pa.array, (ends - length - (np.cumsum(sizes) - sizes)[own], length))
                columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), flat))
                columns += map(pa.array, (sizes[own], number + np.arange(len(own)), np.zeros(len(own), np.int64)))
                number += len(own)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return stored(docs.mapInArrow(run, schema).sortWithinPartitions("length"), "sequences")
