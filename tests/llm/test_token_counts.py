import random

import pytest
from rows import documents
from tokenizers import Tokenizer

from closeout_engine.llm import token_counts
from closeout_engine.llm.token_counts import default_vocabulary, with_token_counts

# Invented text: words, digits, marks, several kinds of white space and special strings.
PIECES = ["The", "end", "ing", " ", " ", "\n", "\t", "\x0b", "\x0c\r", "\x1c", "\x85", " ", "　", "12", "'s", "'S", "!", "é", "é", "中文",
          "。", "，", "Σ", "½", "_", "<|endoftext|>", "<|startoftext|>", "aaaa"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    some = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(300)]
    long = "".join(rng.choices(PIECES, k=60_000))
    return [*some, None, "", " ", long, "x" * 70_000, "1a" * 40_000, some[0]]


def test_same_counts_as_encoding_whole_texts(spark, texts):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    docs = documents(spark, texts, extra=["given", "n_tokens"]).repartition(3)
    counted = with_token_counts(docs)
    assert counted.columns == ["doc_id", "lang", "source", "n_chars", "given", "n_bytes", "n_tokens"]
    rows = {r.doc_id: r for r in counted.collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].n_tokens, rows[i].n_bytes) == (len(ids), len((text or "").encode()))


def test_every_cut_is_safe(texts):
    tokenizer = Tokenizer.from_file(default_vocabulary())

    def count(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    for text in filter(None, texts[:100]):
        parts = list(token_counts.pieces(text, size=1))
        assert "".join(parts) == text
        assert sum(map(count, parts)) == count(text)


def test_no_rows(spark):
    assert with_token_counts(documents(spark, [])).count() == 0
