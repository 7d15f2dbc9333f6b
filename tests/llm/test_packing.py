import os

import numpy as np
import pytest
import tokenizers

from revlens.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_tokenizers():
    with open(PATH, "rb") as file:
        model = packing.ByteBpe(file.read())
    reference = tokenizers.Tokenizer.from_file(PATH)
    texts = ["", " ", "It's  50 °C\r\n\t x", "a<|endoftext|>b", "日本語 é 🙂‍↕️", " " * 5000 + "x", "\n" * 1_500_000, "ab" * 50_000]
    for text in texts:
        assert model.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_pieces_make_up_the_documents(spark):
    words = "packing cuts every text into parts of equal lengths "
    rows = [(1, words * 300), (2, None), (2, ""), (3, "one"), (3, "one"), (None, words)]
    docs = spark.createDataFrame([(*r, 7, i) for i, r in enumerate(rows)], "doc_id long, text string, length int, row int").repartition(3)
    pieces = packing.pack(docs, PATH, most=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    reference = tokenizers.Tokenizer.from_file(PATH)
    for i, (key, text) in enumerate(rows):
        own = sorted((p for p in pieces if p.row == i), key=lambda p: p.start)
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((p.token_ids for p in own), []) == ids
        at = 0
        for p in own:
            assert (p.doc_id, p.start, p.length, p.doc_tokens, p.offset) == (key, at, len(p.token_ids), len(ids), 0)
            assert p.length <= 64 and p.length & (p.length - 1) == 0
            at += p.length
        assert len(own) == len(ids) // 64 + (len(ids) % 64).bit_count()
    assert packing.pack(docs.limit(0), PATH).collect() == []
    with pytest.raises(ValueError):
        packing.pack(docs, PATH, most=1000)


def test_piece_lengths():
    own, length = packing.piece_lengths(np.array([1, 13, 8, 21]), 8)
    assert own.tolist() == [0, 1, 1, 1, 2, 3, 3, 3, 3]
    assert length.tolist() == [1, 8, 4, 1, 8, 8, 8, 4, 1]
