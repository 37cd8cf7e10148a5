import random

import pyarrow as pa
from pyspark.sql import functions as F

from proplens.llm import fingerprints as f
from tests.llm.texts import corpus, made_up


def plain_fingerprint(text):
    """The rightmost least gram of every window, one window at a time."""
    body = text.encode()
    if not body:
        return []
    hashes = []
    for i in range(max(1, len(body) - f.GRAM + 1)):
        gram, x = [b + 1 for b in body[i : i + f.GRAM]], 0
        for value in gram + [0] * (f.GRAM - len(gram)):
            x = (x * f._BASE + value) % (1 << 64)
        hashes.append((x ^ x >> 32) * 0xD6E8FEB86659FD93 % (1 << 64) >> 24)
    marked = set()
    for i in range(max(1, len(hashes) - f.WINDOW + 1)):
        window = hashes[i : i + f.WINDOW]
        marked.add(i + max(k for k, x in enumerate(window) if x == min(window)))
    return [{"hash": hashes[i], "position": i} for i in sorted(marked)]


def test_fingerprints_equal_plain_ones(monkeypatch):
    texts = [t if t is None or len(t) < 4000 else t[:4000] for t in made_up(9)] + ["x" * 1000, "ab" * 300, "é" * 7]
    want = [plain_fingerprint(t or "") for t in texts]
    assert f.winnow(pa.array(texts)).to_pylist() == want
    monkeypatch.setattr(f, "_SLICE", 300)  # texts then come in pieces
    assert f.winnow(pa.array(texts)).to_pylist() == want
    assert f.winnow(pa.array([], pa.string())).to_pylist() == []


def test_shared_runs_share_a_mark():
    rng = random.Random(10)
    text = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    for _ in range(200):
        shared = text(f.GRAM + f.WINDOW - 1)
        a, b = f.winnow(pa.array([text(rng.randint(0, 200)) + shared + text(rng.randint(0, 200)) for _ in range(2)])).to_pylist()
        assert {m["hash"] for m in a} & {m["hash"] for m in b}


def test_likeness(spark):
    texts = corpus(spark, ["", None, "short", "short", "x" * 500, "y" * 500]).withColumn("marks", f.fingerprint(F.col("text")))
    pairs = texts.alias("a").join(texts.alias("b"), F.col("b.doc_id") == F.col("a.doc_id") + 1)
    rows = pairs.select("a.doc_id", f.likeness(F.col("a.marks"), F.col("b.marks")).alias("x"), f.as_text(F.col("b.marks")).alias("t")).orderBy("doc_id").collect()
    assert [r.x for r in rows] == [1.0, 0.0, 1.0, 0.0, 0.0]
    assert rows[0].t == "" and rows[1].t.endswith("@0")
