import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from revlens.llm import piece_counts, word_bpe

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [
    " ", "  ", "\n", "\t", "The", "ing", "'s", "'LL", "Σ", "ΑΣ", "İ", "ß", "é", "日本", "12", "!!", "<s>", "<|endoftext|>",
    " ", "\x1c", "\x85", "​", "😀", "▁", "▁▁", "\x00", "aaaa", "½", "    ",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    mixed = ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(2000)]
    return [*mixed, "", None, "a" * 3000, " " * 300 + "x", "abcdefghij" * 300, "!?" * 500]


def test_ids_and_decoded_text_match_the_library(spark, texts):
    library = tokenizers.Tokenizer.from_file(WORD)
    expected = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, decoded string")
    rows = word_bpe.decode(word_bpe.encode(docs, WORD), WORD).orderBy("id").collect()
    assert [r.token_ids for r in rows] == [e.ids for e in expected]
    assert [r.decoded for r in rows] == [library.decode(e.ids, skip_special_tokens=False) for e in expected]


def test_counts_match_the_library(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = piece_counts.count_tokens(docs, PIECE).orderBy("id").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "")) for t in texts]


def test_a_full_word_cache_is_emptied(monkeypatch):
    monkeypatch.setattr(word_bpe, "MAX_CACHED_WORDS", 2)
    with open(WORD, "rb") as file:
        model = word_bpe.WordBpe(file.read())
    first = model.encode(["some words here", "and others"])
    assert all(np.array_equal(a, b) for a, b in zip(first, model.encode(["some words here", "and others"])))
