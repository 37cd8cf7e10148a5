import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from proplens.llm import decontaminate, licenses, quality, queries, token_files, toxicity
from proplens.llm.chat import perspectives
from proplens.llm.decontaminate import benchmark_overlap, drop_contaminated
from proplens.llm.mixing import BLOCK, mixed, scheduled
from tests.llm.texts import LOWER, PLAIN, corpus, made_up


def test_benchmark_overlap_equals_a_plain_search(spark, tmp_path):
    texts = made_up(2)
    plain = lambda t: PLAIN.findall((t or "").translate(LOWER))
    items = [(1, texts[45]), (2, texts[101]), (10, "one"), (3, "TWO, words!"), (4, None), (5, ""), (2, texts[101]), (6, "nowhere to be found at all")]
    windows = {}
    for item, text in items:
        w = plain(text)
        for k in range(len(w) - min(len(w), 10) + 1) if w else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    docs, benchmark = corpus(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, str(tmp_path)).collect()}
    listed = {r.doc_id: r["items"] for r in benchmark_overlap(docs, benchmark).collect()}
    bad = set()
    for i, text in enumerate(texts):
        w, hit, found = plain(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        bad |= {i} if hit else set()
        assert got[i] == (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)), i
        assert listed[i] == sorted(found), i
    assert len(bad) > 50
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == set(range(len(texts))) - bad
    assert benchmark_overlap(corpus(spark, []), benchmark).count() == 0
    assert benchmark_overlap(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_overlap_keeps_texts_in_the_tasks_that_read_them(spark, tmp_path, monkeypatch):
    corpus(spark, made_up(2)[:50]).write.parquet(str(tmp_path / "documents"))
    plans, plan = [], lambda df: df._jdf.queryExecution().executedPlan().toString()
    store = decontaminate.stored
    monkeypatch.setattr(decontaminate, "stored", lambda df, name: plans.append(plan(df)) or store(df, name))
    benchmark = spark.createDataFrame([(1, "a few words")], "item_id long, text string")
    plans.append(plan(benchmark_overlap(spark.read.parquet(str(tmp_path / "documents")), benchmark)))
    reading = [p for p in plans if "FileScan" in p and "text:string" in p]
    assert reading and not any("Exchange hashpartitioning" in p for p in reading)


def test_benchmark_overlap_of_odd_rows(spark):
    # Invented texts: repeated rows and ids, nulls, and capitals outside A-Z, which are not folded.
    ten = "École ΟΔΟΣ' b C d E f G h I"
    rows = [(1, f"x {ten} y"), (1, f"x {ten} y"), (1, "other"), (None, ten.replace("C", "c")), (2, ten.replace("É", "é")), (3, None), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, ten), (None, ten), (8, None)], "item_id long, text string")
    got = sorted((tuple(r) for r in benchmark_overlap(docs, benchmark).collect()), key=str)
    hit, none = (10, ["7"], True), (0, [], False)
    expected = [(1, 12, *hit), (1, 12, *hit), (1, 1, *none), (None, 10, *hit), (2, 10, *none), (3, 0, *none), (4, 0, *none), (None, 0, *none)]
    assert got == sorted(expected, key=str)


def test_mix_stays_within_a_block_of_its_weights(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), BLOCK // 10 - 1).alias("text"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = scheduled(docs, weights).select("source", "_slot").distinct().orderBy("_slot").collect()
    assert [r._slot for r in rows[:240]] == list(range(240))
    for n in range(1, 240):  # while all sources last
        placed = [r.source for r in rows[:n]]
        assert all(abs(placed.count(s) - w * n) < 1 for s, w in weights.items())


def test_mix_keeps_the_weight_of_a_large_source_among_many_small_ones(spark):
    large, small = 1000, 2000
    source = F.when(F.col("id") < large, "large").otherwise(F.concat(F.lit("small "), F.col("id").cast("string")))
    docs = spark.range(large + small).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), BLOCK).alias("text"), source.alias("source"))
    weights = {"large": 1 / 3} | {f"small {i}": 2 / 3 / small for i in range(large, large + small)}
    rows = scheduled(docs, weights).select("source", "_slot").orderBy("_slot").collect()
    assert [r._slot for r in rows[:2900]] == list(range(2900))
    placed = np.cumsum([r.source == "large" for r in rows[:2900]])
    assert np.abs(placed - np.arange(1, 2901) / 3).max() < 2


def test_mix_keeps_every_row(spark):
    docs = corpus(spark, made_up(3))
    docs = docs.unionByName(docs.limit(5))
    for weights in (None, {"x": 1.0}):
        got = mixed(docs, weights)
        assert got.columns == docs.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, docs.collect()))
    assert mixed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 10_001, dtype=np.uint64).astype(np.uint32)
    data = np.frombuffer(token_files.pack(ids, bits), dtype=np.uint8)
    assert len(data) == -(-len(ids) * bits // 8)
    for first, last in ((0, len(ids)), (0, 0), (5000, 9001), (4096, 4097)):
        assert (token_files.unpack(data, bits, first, last) == ids[first:last]).all()


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = made_up(4) + ["It's  THE idiots' naïve, x's.", "<|endoftext|> a<|endoftext|>b", "ΟΔΟΣ İx é", "日本語, 4.5%%", "don 't !'s"]
    definition = queries.tokenizer_json(spark)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(corpus(spark, texts), definition, path)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, found in enumerate(Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = np.array([*found.ids, token_files.END], dtype="<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes())), texts[i]
        start += len(ids)


@pytest.mark.parametrize(("query", "label", "least"), [("toxic_documents", "toxic", 0.94), ("good_documents", "quality", 0.94)])
def test_classifiers_on_held_out_labels(spark, sf001, query, label, least):
    scores = getattr(queries, query)(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least


def test_classifiers_on_odd_rows(spark):
    docs = corpus(spark, made_up(5))
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(30)] + [(1, 0, 0), (None, 1, 1), (2, None, None)], "doc_id long, toxic int, quality int")
    for known in (labels, labels.where("toxic = 0"), labels.limit(0)):
        toxic = toxicity.fit_toxicity(docs, known)
        assert toxicity.toxicity_scores(docs, toxic).where("score between 0 and 1").count() == docs.count()
        assert toxicity.drop_toxic(docs, toxic).columns == docs.columns
        good = quality.fit_quality(docs, known)
        assert quality.quality_scores(docs, good).where("score between 0 and 1").count() == docs.count()


def test_licenses(spark):
    texts = ["Under the MIT-license! under the mit license", "Apache License, Version 2.0", None, "", "under the mit licenses", "x\n# SPDX-License-Identifier: (GPL-2.0 OR BSD-3-Clause) AND CC-BY-NC-4.0\ny", "cc by-nc 4.0"]
    got = [tuple(r)[1:] for r in licenses.scan_licenses(corpus(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == (8, 2, 0, 4, "mit", "mit", 1.0)
    assert got[1] == (5, 1, 0, 0, "apache-2", "apache-2", 1.0)
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.5)
    assert got[4][1:] == (0, None, None, "", "", 0.5)
    assert got[5][1:] == (1, 12, 12, "cc-by-nc", "bsd,cc-by-nc,gpl", 0.2)
    assert got[6][1:] == (1, 0, 0, "cc-by-nc", "cc-by-nc", 0.2)


@pytest.mark.parametrize(("expression", "value"), [("MIT OR GPL-3.0 AND Foo", 1.0), ("(MIT OR GPL-3.0) AND Foo", 0.5), ("GPL-2.0 WITH Classpath-exception-2.0", 0.4), ("MIT OR", 1.0), ("((", None), ("", None)])
def test_license_expressions(expression, value):
    assert licenses.evaluate(expression)[1] == value


def test_chat_from_every_side(spark):
    # A made-up dialogue of three people.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé"), (1, 70, "ann", None), (1, 1, "ann", "Hi"), (1, 71, None, "who"), (2, 0, "system", "alone")]
    rows = perspectives(spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string")).orderBy("speaker", "part").collect()
    assert [(r.speaker, r.part) for r in rows] == [(s, p) for s in ("ann", "bob", "unknown") for p in (0, 1)]
    assert rows[0].text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user:bob|>\nHé<|end|>\n"
    assert [[r.text[s.start : s.end] for s in r.trained] for r in rows] == [["Hi<|end|>"], ["<|end|>"], ["Hé<|end|>"], [], [], ["who<|end|>"]]
