"""Cross-site lines against a plain count of sites."""

from collections import defaultdict

import pytest

from ledgerlake.llm.boilerplate import boilerplate_report, remove_boilerplate


def plain_removal(rows, min_sites):
    bare = lambda line: line.strip(" \t\r\x0b\x0c")
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites[bare(line)].add(site)
    drop = {line for line, own in sites.items() if line and len(own - {None}) >= min_sites}
    result = []
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        kept = [line for line in lines if bare(line) not in drop]
        result.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


def test_report_removes_what_ten_sources_share(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text", "source").collect()]
    assert sorted(map(tuple, boilerplate_report(spark, data_root).collect()), key=str) == plain_removal(rows, 10)


@pytest.mark.parametrize("min_sites", [1, 3, 40])
def test_spread_around_the_threshold(spark, min_sites):
    """Made-up lines on 1 to 60 sites, some padded, some short."""
    rows = [(site, "\n".join(f"  this line is found on {n} sites\r" if site % 2 else f"this line is found on {n} sites"
                             for n in range(1, 61) if site < n) + "\nshort", f"site{site}") for site in range(60)]
    rows += [(100, None, "a"), (101, "", "b"), (102, "this line is found on 40 sites", None), (102, "this line is found on 40 sites", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, remove_boilerplate(frame, min_sites).collect()), key=str) == plain_removal(rows, min_sites)


def test_short_notices_go_and_blank_lines_stay(spark):
    """Made-up pages of twelve sites with a short notice, a menu entry and an empty line."""
    rows = [(site, f"Home\nText of page {site}\n\nAll rights reserved.", f"site{site}") for site in range(12)]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(map(tuple, found)) == [(site, f"Text of page {site}\n", 4, 2) for site in range(12)]


def test_odd_tables(odd_documents, no_documents):
    assert remove_boilerplate(odd_documents).count() == odd_documents.count()
    assert remove_boilerplate(no_documents).collect() == []


def test_rows_without_an_id_lose_their_boilerplate_too(spark):
    rows = [(None if i % 2 else i, f"own line {i}\nshared line", f"site{i}") for i in range(12)]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.text for r in found) == sorted(f"own line {i}" for i in range(12))
