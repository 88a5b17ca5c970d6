"""Language identification, shards, mixtures, token files and the pipeline."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from made_up import words
from ledgerlake.llm.language_id import identify_language, language_report, train_language_model
from ledgerlake.llm.mixture import mix_sources, mixture_report, word_count
from ledgerlake.llm.shards import assign_shards, best_fit_decreasing, shard_report
from ledgerlake.llm.token_files import PieceEncoder, read_token_files, token_report, tokenizer_definition, write_token_files


def test_languages_of_held_out_documents(spark, data_root, documents):
    found = language_report(spark, data_root).toPandas().set_index("doc_id")
    joined = documents.join(found)
    lettered = joined["text"].map(lambda t: any(map(str.isalpha, t or "")))
    assert len(found) == len(documents) and ((found["score"] >= 0) & (found["score"] <= 1)).all()
    assert (joined["lang_pred"][~lettered] == "und").all() and (joined["lang_pred"][lettered] != "und").all()
    assert all(row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, row in found.iterrows())
    test = joined[joined["held_out"] & joined["lang"].notna() & lettered]
    assert (test["lang"] == test["lang_pred"]).mean() > 0.98


def test_languages_of_odd_tables(spark, data_root, odd_documents, no_documents):
    model = train_language_model(spark.read.parquet(f"{data_root}/documents.parquet"), per_language=20)
    found = identify_language(odd_documents, model)
    assert found.columns == [c for c in odd_documents.columns if c != "score"] + ["lang_pred", "score"]
    undetermined = {r.doc_id for r in found.where("lang_pred = 'und'").collect()}
    assert undetermined == {r.doc_id for r in odd_documents.collect() if not any(map(str.isalpha, r.text or ""))}
    nothing = train_language_model(no_documents)
    assert identify_language(odd_documents, nothing).where("lang_pred != 'und' or score != 0").count() == 0
    one = train_language_model(odd_documents.withColumn("lang", F.lit("xx")))
    assert identify_language(odd_documents, one).select("lang_pred").distinct().count() == 2
    assert identify_language(no_documents, model).collect() == []


def test_best_fit_decreasing_fills_shards():
    assert best_fit_decreasing([4, 8, 1, 4, 2, 1], 10) == [1, 0, 1, 1, 0, 1]
    sizes = np.random.default_rng(1).integers(1, 100, 2000).tolist()
    room = np.bincount(best_fit_decreasing(sizes, sum(sizes) / 7, 7), weights=sizes)
    assert len(room) == 7 and room.max() - room.min() <= 2
    assert best_fit_decreasing([], 5, 3) == []


def check_shards(found, texts, shards):
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    for k in range(shards):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))
    together = {}
    assert all(together.setdefault(texts[r.doc_id] or "", r.shard) == r.shard for r in found)


def test_shards(spark, data_root, documents, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.shards.ROWS_PER_PART", 10)
    found = shard_report(spark, data_root).collect()
    assert len(found) == len(documents)
    check_shards(found, documents["text"].to_dict(), 24)
    sizes = np.bincount([r.shard for r in found], weights=[r["size"] for r in found], minlength=24)
    copies = documents.groupby(documents["text"].fillna(""))["text"].agg(lambda t: len(t) * (len(t.name.encode()) + 8))
    assert sizes.max() <= max(sizes.mean() * 1.05, copies.max())
    odd = assign_shards(odd_documents, 3).collect()
    assert len(odd) == odd_documents.count()
    check_shards(odd, {r.doc_id: r.text for r in odd_documents.collect()}, 3)
    assert assign_shards(no_documents).collect() == []


def plain_targets(sizes, most=3):
    """Share words by weight; set sources above their limit aside and share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, targets, left = {s: 1 + i % 3 for i, s in enumerate(names)}, {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in targets]
        total = sum(weights[s] for s in open_)
        over = [s for s in open_ if left * weights[s] / total > most * sizes[s]]
        if not over:
            return targets | {s: left * weights[s] / total for s in open_}
        for s in over:
            targets[s] = most * sizes[s]
        left = sum(sizes.values()) - sum(targets.values())


def check_mixture(rows):
    sizes, taken, target, largest = {}, {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r["size"])
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert target == pytest.approx(plain_targets(sizes))
    for source, words in taken.items():
        assert abs(words - target[source]) <= max(0.02 * target[source], 0.6 * largest[source]), source


def test_mixture_comes_near_its_targets(spark, data_root, odd_documents, no_documents, monkeypatch):
    report = mixture_report(spark, data_root)
    assert sorted(report.collect()) == sorted(mixture_report(spark, data_root).collect())
    documents = spark.read.parquet(f"{data_root}/documents.parquet").withColumn("size", word_count(F.col("text")))
    rows = mix_sources(documents).collect()
    assert {(r.doc_id, r["size"] * r.copies) for r in rows} == {(r.doc_id, r.taken) for r in report.collect()}
    check_mixture(rows)
    monkeypatch.setattr("ledgerlake.llm.mixture.RANKED_TOGETHER", 3)
    assert sorted(mix_sources(documents).select("doc_id", "copies").collect()) == sorted((r.doc_id, r.copies) for r in rows)
    odd = mix_sources(odd_documents.withColumn("size", word_count(F.col("text"))))
    assert odd.columns == odd_documents.columns + ["source_size", "target", "copies"]
    check_mixture(odd.collect())
    assert mix_sources(no_documents).collect() == []


def plain_ids(texts):
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def check_index(found, ids):
    start = 0
    for r, own in zip(sorted(found, key=lambda r: r.start), ids, strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)


def test_token_files_round_trip(spark, data_root, documents):
    found = token_report(spark, data_root).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == list(documents.index)
    check_index(found, plain_ids(documents["text"]))


def test_token_files_of_odd_texts(odd_documents, no_documents, tmp_path):
    folder = str(tmp_path / "tokens")
    files = write_token_files(odd_documents, folder, tokenizer_definition(), length=16)
    check_index(read_token_files(files, folder).collect(), plain_ids(r.text for r in odd_documents.orderBy("doc_id").collect()))
    first = files.orderBy("first_doc_id").first()
    with pa.memory_map(first.path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch.column("input_ids").type.list_size == 16 and len(batch.column("mask")) == len(batch)
    nothing = write_token_files(no_documents, folder, tokenizer_definition())
    assert read_token_files(nothing, folder).collect() == []


def test_pieces_have_the_ids_that_whole_texts_have():
    texts = ["It's WE'LL 'tis 'then' 1234 a1b2", "ÀÉß ñ÷×", "a b", "tab\tand\r\nline", "<|endoftext|> x", "é", "ﬁ Ω \U0001f600", "'''s"]
    encoder = PieceEncoder(tokenizer_definition())
    assert encoder.splits_words
    assert [np.frombuffer(encoder.encode(t), encoder.dtype).tolist() for t in texts] == [ids[:-1] for ids in plain_ids(texts)]


def test_pipeline_keeps_what_each_stage_should(spark, data_root, odd_documents, no_documents):
    documents = spark.read.parquet(os.path.join(data_root, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, data_root)
        assert kept.schema.simpleString() == documents.schema.simpleString(), name
        odd = stage(spark, odd_documents, data_root)
        assert odd.columns == odd_documents.columns
        assert {(r["size"], r.number, r.row, r.score) for r in odd.collect()} == {(5, 1, "x", 0.5)}
        assert stage(spark, no_documents, data_root).count() == 0
        documents = spark.createDataFrame(kept.collect(), documents.schema)
        assert documents.count() > 0
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    result = corpus_pipeline.run(spark, data_root)
    assert result.count() == documents.count()
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_pipeline_keeps_unlabelled_texts_with_letters(spark, odd_documents):
    kept = corpus_pipeline.keep_identified_languages(spark, odd_documents, "").collect()
    lettered = [r.doc_id for r in odd_documents.collect() if any(map(str.isalpha, r.text or ""))]
    assert sorted(r.doc_id for r in kept) == sorted(lettered) and {r.lang for r in kept} == {None}


def test_pipeline_drops_rows_rather_than_ids(spark, tmp_path):
    """Made-up texts: rows that are there twice, two texts with one id, and rows without an id."""
    passage, schema = words(50, 30), "doc_id long, text string"
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(1, words(51, 60)), (2, words(52, 60)), (3, ""), (3, " "), (None, words(53, 60)), (2, words(54, 60))]
    copies = [(7, words(51, 60)), (None, words(52, 60))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame((clean + copies) * 2, schema), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)
    changed = " ".join("other" if i % 9 == 4 else word for i, word in enumerate(passage.split()))
    leaked = [(1, f"see {passage}"), (None, f"{passage} again"), (2, f"{words(55, 20)} {changed}")]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(leaked + clean, schema), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)


def test_longer_documents_of_a_class_are_taken_more_often(spark):
    """Made-up sizes within one class of lengths; the source's target is about half of its words."""
    sizes = spark.range(40_000).selectExpr("id AS doc_id", "CASE WHEN id % 4 = 0 THEN 'b' ELSE 'a' END AS source",
                                           "CASE WHEN id % 2 = 0 THEN 960L ELSE 1045L END AS size")
    rows = mix_sources(sizes).where("source = 'a'").groupBy("size").agg(F.avg("copies").alias("share")).orderBy("size").collect()
    assert rows[0].share < rows[1].share < rows[0].share + 0.1


def test_repeats_lie_apart_in_token_files(spark):
    """One made-up text that the mixture took three times, among others."""
    texts = spark.createDataFrame([(i // 3, words(i // 3, 5)) for i in range(300)], "doc_id long, text string").repartition(2)
    found = sorted(corpus_pipeline.write_tokens(spark, texts, "").collect(), key=lambda r: r.start)
    neighbours = sum(a.doc_id == b.doc_id for a, b in zip(found, found[1:]))
    assert len(found) == 300 and neighbours < 30
