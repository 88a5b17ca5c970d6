"""Token counts, compared with those of the tokenizer's own library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.token_counts import TokenCounter, count_tokens, token_count_report


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_of_all_documents(spark, data_root, documents, definition):
    found = token_count_report(spark, data_root).toPandas().set_index("doc_id").sort_index()
    library = Tokenizer.from_str(definition)
    texts = documents["text"].map(lambda text: text or "")
    assert list(found.index) == list(documents.index)
    assert found["n_tokens"].tolist() == [len(e.ids) for e in library.encode_batch(list(texts), add_special_tokens=False)]
    assert found["n_bytes"].tolist() == [len(text.encode()) for text in texts]
    assert (found["over_limit"] == (found["n_tokens"] > 512)).all()


def test_counts_of_made_up_texts(definition):
    """Texts invented for the test: long pieces, repeats, many scripts and special tokens' own strings."""
    counter, library, chosen = TokenCounter(definition), Tokenizer.from_str(definition), random.Random(5)
    texts = ["a" * 5000, "ab" * 4000, " " * 3000 + "x", "x" + " " * 3000, "=" * 7777, "日本語の文章" * 1000, "word " * 250_000,
             "<|endoftext|> hi<|endoftext|><|endoftext|>", "don't we'll 'S 12³ ½ \x1c\x85\xa0 x", "\n\n\n" * 2000,
             "".join(chosen.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)),
             "".join(chr(chosen.randrange(0x20, 0xD7FF)) for _ in range(5000))]
    texts += ["".join(chosen.choices(" \n\t'sdabc1!é中 ", k=chosen.randrange(60))) for _ in range(200)]
    texts += ["".join(chosen.choices("abcdeilnorstu"[:n], k=2500)) for n in range(1, 13)]
    assert counter.count(texts) == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert counter.count([None, "", "a"]) == [0, 0, 1]


def test_counts_of_odd_tables(odd_documents, no_documents, definition):
    clashing = odd_documents.withColumn("n_tokens", F.lit("mine"))
    rows = count_tokens(clashing, definition, limit=3).collect()
    library = Tokenizer.from_str(definition)
    assert len(rows) == odd_documents.count()
    for row in rows:
        tokens = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit, row.n_bytes) == (tokens, tokens > 3, len((row.text or "").encode()))
        assert (row.size, row.score) == (5, 0.5)
    assert count_tokens(no_documents, definition).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            TokenCounter(file.read())
