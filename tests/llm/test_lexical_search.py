"""Ranked search, compared with SQL over all documents and with a brute-force ranking of made-up texts."""

import math
import os
import re
from collections import Counter

import pytest

from helpers import assert_same, duckdb_over
from ledgerlake.llm import lexical_search
from ledgerlake.llm.lexical_search import LEXICAL_SEARCH_SQL, search, search_report, write_index


def test_search_equals_sql(spark, data_root):
    assert assert_same(search_report(spark, data_root), duckdb_over(data_root), LEXICAL_SEARCH_SQL) > 0


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(documents, items, best):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    n, words = len(counted), sum(sum(terms.values()) for _, terms in counted)
    holding = Counter(term for _, terms in counted for term in terms)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, terms in counted:
            m = 50 + 50 * sum(terms.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m))
                        for t in set(_terms(text)))
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return rows


@pytest.mark.parametrize("words_per_pass", [100_000, 5])
def test_search_of_odd_tables(spark, odd_documents, no_documents, tmp_path, monkeypatch, words_per_pass):
    monkeypatch.setattr(lexical_search, "WORDS_PER_PASS", words_per_pass)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(lexical_search, "MOST_BROADCAST_PAIRS", words_per_pass)
    texts = [(row.doc_id, row.text) for row in odd_documents.collect()]
    items = [("a", "ONE two four"), ("b", None), ("c", "?!"), ("d", texts[9][1]), ("e", "a b a b smile"), ("f", "nowhere"),
             ("a", "ONE two four"), (None, "three ünder 12")]
    table = spark.createDataFrame(items, "item_id string, text string")
    index = write_index(odd_documents, os.path.join(tmp_path, "index"))
    for best in (3, 50):
        found = [tuple(row) for row in search(index, odd_documents, table, best).collect()]
        assert sorted(found, key=str) == sorted(_brute_force(texts, items, best), key=str)
    empty = write_index(no_documents, os.path.join(tmp_path, "empty"))
    assert search(empty, no_documents, table).count() == 0
    nothing = search(index, odd_documents, table.limit(0))
    assert nothing.columns == ["item_id", "rank", "doc_id", "score"] and nothing.count() == 0
