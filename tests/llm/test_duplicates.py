import hashlib
import math
import random

import numpy as np

from proplens.llm.embeddings import linked_vectors
from proplens.llm.graph import connected_components
from proplens.llm.minhash import BITS, LEAST_ESTIMATE, drop_near_duplicates, near_duplicates
from proplens.llm.queries import repeated_passages
from proplens.llm.substrings import without_repeats
from tests.llm.texts import LOWER, SPACED, components, corpus, made_up


def _shingles(text):
    w = SPACED.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(159, 200), (7, 7), (300, 301), (301, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {x for link in links for x in link}
    assert got == components(ids, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    texts = made_up()
    sets = [_shingles(t) for t in texts]
    links = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    want = components(range(len(texts)), links)
    docs = corpus(spark, texts)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(links) > 300 and len(got) == len(texts)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_near_duplicates_among_many_texts_on_one_template(spark):
    rng = random.Random(8)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, texts = new(112), []
    for _ in range(300):
        own = new(22)
        texts.append(template + own)
        texts.append(template + own[:4] + new(18))
    sets = [_shingles(" ".join(t)) for t in texts]
    links = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if 100 * len(x & y) >= 75 * len(x | y)]
    assert len(links) == 300
    got = {r.doc_id: r.component_id for r in near_duplicates(corpus(spark, [" ".join(t) for t in texts]), run=16).collect()}
    assert got == components(range(len(texts)), links)


def test_sketches_lose_no_pair_in_a_million():
    # Two sketches agree in a bit with probability (1 + similarity) / 2, which is 7/8 at 0.75.
    lost = sum(math.comb(BITS, n) * 7**n for n in range(BITS + 1) if 2 * n / BITS - 1 < LEAST_ESTIMATE)
    assert lost * 1_000_000 < 8**BITS


def test_near_duplicates_of_repeated_null_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [(-1, -1, True), (2, 2, True), (3, 2, False), (3, 2, False)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_repeated_passages_equal_a_plain_count(spark, tmp_path):
    texts = made_up(1)
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages(spark, str(tmp_path)).collect()}
    left = {r.doc_id: r.kept_text for r in without_repeats(corpus(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        w, gone = SPACED.findall(text or ""), set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[i] == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()), i
        assert left[i] == kept, i
    assert sum(n for _, n, _ in got.values()) > 1000
    assert without_repeats(corpus(spark, [])).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 16))
    x = np.concatenate([c + width * rng.standard_normal((60, 16)) for c, width in zip(centres, (0.0, 0.1, 0.25, 0.4))])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 0.0], [2.0, 0.0], [float("inf"), 1.0]]
    rows = [(i, v, 5, 1.0) for i, v in enumerate([[float(a) for a in v] for v in x] + odd)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, ball long, size double")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(int(a), int(b)) for a, b in np.argwhere(np.triu(near, 1))] + [(245, 246)]
    want = components(range(len(rows)), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (degree[i], want[i], want[i] == i) for i in want}
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
