"""Near duplicates, components, contamination and fingerprints against brute force."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from made_up import words
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.contamination import contamination_report, find_contamination
from ledgerlake.llm.fingerprints import anchors, compare_with_next, fingerprint_report
from ledgerlake.llm import fingerprints, near_duplicates
from ledgerlake.llm.near_duplicates import (common_shingles, estimated_similarity, find_near_duplicates, near_duplicate_report,
                                            registers_of)

links_in_blocks = near_duplicates._links_in_blocks


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def smallest_reachable(ids, links):
    component = {i: i for i in ids}
    while True:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if component == before:
            return component


def brute_groups(texts, size):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if (common := len(sets[a] & sets[b])) and 100 * common >= 80 * len(sets[a] | sets[b])]
    return sets, smallest_reachable(sets, links)


def check_groups(found, texts, size):
    sets, component = brute_groups(texts, size)
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        assert (r.n_shingles, r.component_id, r.kept) == (
            len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)


def test_near_duplicates_match_all_pairs(spark, data_root, documents):
    check_groups(near_duplicate_report(spark, data_root).collect(), documents["text"].to_dict(), 4)


def test_near_duplicates_of_odd_texts(odd_documents, no_documents):
    rows = {r.doc_id: r.text for r in odd_documents.collect()}
    found = find_near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    check_groups(found, rows, 5)
    assert find_near_duplicates(no_documents).collect() == []


def test_large_group_of_near_copies_stays_whole(spark):
    base = words(5, 150).split()
    chosen = random.Random(3)
    texts = {}
    for i in range(300):
        copy = list(base)
        for at in chosen.sample(range(150), 4):
            copy[at] = f"edit{i}"
        texts[i] = " ".join(copy)
    found = find_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4).collect()
    check_groups(found, texts, 4)


def test_single_links_within_a_large_group_are_found(spark, monkeypatch):
    """Most of the group is less similar than asked; a few pairs are similar, and blocks are small."""
    monkeypatch.setattr("ledgerlake.llm.near_duplicates.BLOCK_DOCUMENTS", 50)
    base, chosen, texts = words(5, 400).split(), random.Random(4), {}
    for i in range(0, 400, 2):
        copy = list(base)
        for at in chosen.sample(range(0, 400, 8), 8):
            copy[at] = f"edit{i}"
        texts[i] = " ".join(copy)
        for at in chosen.sample(range(4, 400, 8), 10 + i // 2 % 3):
            copy[at] = f"more{i}"
        texts[i + 1] = " ".join(copy)
    found = find_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4).collect()
    assert 50 < len({r.component_id for r in found}) < 390
    check_groups(found, texts, 4)


def template_pages(n, own_words):
    """Made-up pages of 400 words that share all but a run of their own; every 50th page has a near copy."""
    template, texts = words(6, 400).split(), {}
    for i in range(n):
        page = template[:100] + words(1000 + i, own_words).split() + template[100 + own_words:]
        texts[2 * i] = " ".join(page)
        if i % 50 == 0:
            texts[2 * i + 1] = " ".join(page[:-9] + ["edited"] * 9)
    return texts


@pytest.mark.parametrize("own_words", [48, 70])
def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch, own_words):
    compared = []

    def counted(blocks, *others):
        sides = blocks.groupBy("first", "of_parts", "of_parts_apart").pivot("apart", [True, False]).count()
        compared.append(sum((r["true"] or 0) * (r["false"] or 0) for r in sides.collect()))
        return links_in_blocks(blocks, *others)

    monkeypatch.setattr(near_duplicates, "_links_in_blocks", counted)
    texts = template_pages(300, own_words)
    found = find_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4).collect()
    check_groups(found, texts, 4)
    assert len({r.component_id for r in found}) == 300
    assert compared[0] <= len(texts)


def test_common_shingles_match_set_intersections():
    chosen = np.random.default_rng(2)
    a, b = ([np.unique(chosen.integers(0, 300, n, dtype=np.uint64)) for n in sizes] for sizes in ((0, 5, 90, 200), (1, 0, 150)))
    assert common_shingles(a, b, columns=7).tolist() == [[len(np.intersect1d(x, y)) for y in b] for x in a]


def test_sketches_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64) * np.uint64(2)
    a, b = (registers_of(np.sort(values[part]))[None, :] for part in (slice(0, 2000), slice(500, 2500)))
    estimate, used = estimated_similarity(a, b)
    assert used[0] == 256 and abs(estimate[0] - 0.6) < 0.13


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({x for link in links for x in link}, links)
    assert found == {node: c for node, c in expected.items() if c != node}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def brute_hits(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    w, hit, found = split(text), set(), set()
    for item, own in ((i, split(t)) for i, t in items):
        n = min(window, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(w) - n + 1) if n else ():
            if tuple(w[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


def test_contamination_matches_window_search(spark, data_root, documents):
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/benchmark.parquet").select("item_id", "text").collect()]
    found = contamination_report(spark, data_root).toPandas().set_index("doc_id")
    assert sorted(found.index) == list(documents.index)
    for doc_id, text in documents["text"].items():
        n, hit, own = brute_hits(text, items)
        row = found.loc[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n, hit, len(own), hit > 0)
        assert row.items_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()


@pytest.mark.parametrize("words_per_pass", [1_000_000, 60])
def test_contamination_with_short_odd_and_many_items(spark, odd_documents, no_documents, monkeypatch, words_per_pass):
    monkeypatch.setattr("ledgerlake.llm.contamination.WORDS_PER_PASS", words_per_pass)
    text = words(1, 120).split()
    items = [("p", " ".join(text[20:45])), ("p2", " ".join(text[20:45])), ("short", "two THREE"), ("one", "one"), (None, None),
             ("empty", "?!"), ("same", "a b a b a b a b a b a b"), ("far", " ".join(text[40:50] + ["zz"] + text[60:75]))]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    found = {r.doc_id: r for r in find_contamination(odd_documents, benchmark).collect()}
    for r in odd_documents.collect():
        assert (found[r.doc_id].n_words, found[r.doc_id].n_hit, found[r.doc_id]["items"]) == brute_hits(r.text, items)
    assert find_contamination(no_documents, benchmark).collect() == []
    assert find_contamination(odd_documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_passages_with_changed_words_are_near_matches(spark):
    """Made-up passages in which every sixth word is changed, followed by another one, or left out."""
    item = words(70, 90).split()
    edits = [lambda w: ["changed"], lambda w: [w, "added"], lambda w: []]
    texts = [" ".join(x for i, w in enumerate(item) for x in (edit(w) if i % 6 == 5 else [w])) for edit in edits]
    rows = [(i, f"{words(71, 50)} {t} {words(72, 50)}") for i, t in enumerate(texts)] + [(3, words(73, 200)), (4, " ".join(item)), (5, None)]
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [("long", " ".join(item)), ("other", words(74, 40))], "item_id string, text string")).orderBy("doc_id").collect()
    assert [r.n_hit for r in found] == [0, 0, 0, 0, 90, 0]
    assert [r.near_items for r in found] == [["long"]] * 3 + [[], ["long"], []]
    assert all(r.near_share > 0.8 for r in found[:3]) and found[4].near_share == 1 and found[3].near_share == 0


def test_fingerprints_compare_edited_and_next_texts(spark, data_root, documents):
    found = fingerprint_report(spark, data_root).toPandas().set_index("doc_id").sort_index()
    assert list(found.index) == list(documents.index)
    texts = [t or "" for t in documents["text"]]
    prints = {}
    for text, following, (_, row) in zip(texts, texts[1:] + texts[:1], found.iterrows()):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert row.near_next == 1 if text == following else 0 <= row.near_next <= 1
    long = found[found.n_chars > 500]
    assert long.near_edited.median() > 0.25 and (long.near_edited > long.near_next).mean() > 0.95


def test_fingerprints_of_odd_texts(odd_documents, no_documents):
    found = compare_with_next(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert compare_with_next(no_documents).collect() == []
    alone = compare_with_next(odd_documents.where("doc_id = 9")).collect()
    assert len(alone) == 1 and alone[0].near_next == 1


def test_fingerprints_shuffle_texts_once(spark):
    compared = compare_with_next(spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string"))
    plan = spark._jvm.PythonSQLUtils.explainString(compared._jdf.queryExecution(), "formatted")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\btext#", plan)) == 1


@pytest.mark.parametrize("n_ids", [1, 2, 3, 4, 20])
@pytest.mark.parametrize("group_ids, most_groups", [(32, 4096), (3, 4096), (1, 4096), (1, 4)])
def test_next_texts_across_groups_and_repeated_ids(spark, monkeypatch, n_ids, group_ids, most_groups):
    monkeypatch.setattr(fingerprints, "GROUP_IDS", group_ids)
    monkeypatch.setattr(fingerprints, "MOST_GROUPS", most_groups)
    ids = [i * i - 5 for i in range(n_ids)]
    rows = [(i, f"{i} {copy}") for i in ids for copy in range(1 + i % 3)] + [(None, "no id"), (ids[0], f"{ids[0]} 0")]
    found = fingerprints.with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    following = dict(zip(ids, ids[1:] + ids[:1]))
    expected = [(i, text, "" if i is None else f"{following[i]} 0") for i, text in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("shift", [0, 1, 7])
def test_anchors_of_unspaced_scripts_dont_depend_on_where_a_passage_starts(spark, shift):
    """Random Han characters, made up for the test."""
    chosen = random.Random(8)
    han = lambda n: "".join(chr(chosen.randint(0x4E00, 0x9FA0)) for _ in range(n))
    passage = han(600)
    texts = [(1, han(40) + passage), (2, han(40 + shift) + passage)]
    found = compare_with_next(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.near_next > 0.7 for r in found)


def test_rows_without_an_id_come_back(spark):
    text = words(80, 60)
    rows = [(None, text), (4, text), (None, words(81, 60)), (None, None), (9, words(82, 60))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    groups = [(r.doc_id, r.component_id, r.kept) for r in find_near_duplicates(frame).collect()]
    assert sorted(groups, key=str) == sorted(
        [(None, 4, False), (4, 4, True), (None, None, True), (None, None, True), (9, 9, True)], key=str)
    compared = compare_with_next(frame).collect()
    assert len(compared) == 5
    assert [r.edited_sha256 for r in compared if r.doc_id is None and r.n_chars == len(text)][:1] == [
        hashlib.sha256(text[:len(text) - len(text) // 2].encode()).hexdigest()]


def test_anchors_locate_a_short_passage_in_long_texts(spark):
    passage = words(60, 60)
    texts = [(1, f"{words(61, 9000)} {passage} {words(62, 9000)}"), (2, f"{words(63, 4000)} {passage} {words(64, 14000)}")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert all(r.near_next > 0 for r in compare_with_next(frame).collect())
    a, b = ({x["hash"]: x.position for x in r.found} for r in frame.orderBy("doc_id").select(anchors(frame.text).alias("found")).collect())
    shared = [(a[h], b[h]) for h in a.keys() & b.keys() if 9000 <= a[h] <= 9056]
    assert len(shared) > 20 and {x - y for x, y in shared} == {5000}
