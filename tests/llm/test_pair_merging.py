import os
import random

import pytest
from rows import documents
from tokenizers import Tokenizer

from closeout_engine.llm.pair_merging import decode_tokens, default_vocabulary, encode_and_decode, encode_texts

# Invented texts: letters, spaces, marks and the special token's own string.
PIECES = ["a", "the", " ", "  ", "\n", "\t", "er", "12", "'s", "!", "é", "中", " ", "<|endoftext|>", "aaaa", "\x1c"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(400)]
    return [*some, None, "", "a" * 20_000, " " * 3_000, "".join(rng.choices("abcdefgh", k=5_000)), some[0]]


def test_same_ids_and_texts_as_the_tokenizer(spark, texts):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    encoded = encode_texts(documents(spark, texts, extra=["given", "token_ids"]).repartition(3))
    rows = {r.doc_id: r for r in decode_tokens(encoded, text_col="again").collect()}
    for i, text in enumerate(texts):
        if text is None:
            assert rows[i].token_ids is None and rows[i].again is None
            continue
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert rows[i].token_ids == ids
        assert rows[i].again == tokenizer.decode(ids, skip_special_tokens=False) == text


def test_one_pass_gives_the_same_as_two(spark, texts):
    docs = documents(spark, texts, extra=["given"]).repartition(3)
    both = encode_and_decode(docs, decoded_col="text")
    assert both.columns == [*(c for c in docs.columns if c != "text"), "token_ids", "text"]
    ids = {r.doc_id: r.token_ids for r in encode_texts(docs).collect()}
    assert {r.doc_id: (r.token_ids, r.text) for r in both.collect()} == {i: (ids[i], t) for i, t in enumerate(texts)}


def test_no_rows_and_ids_outside_the_vocabulary(spark):
    assert encode_texts(documents(spark, [])).count() == 0
    odd = spark.createDataFrame([([64, None, -5, 10**6, 65],)], "token_ids array<int>")
    assert [r.text for r in decode_tokens(odd).collect()] == ["ab"]


def test_vocabulary_path_is_a_parameter(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, ["the end"])
    assert encode_texts(docs, vocabulary_path=path).first().token_ids == encode_texts(docs).first().token_ids
