import math
import re
from collections import Counter

from proplens.llm import search as s
from proplens.llm.search import search
from tests.llm.texts import LOWER, corpus, made_up

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_search(texts, items, best):
    docs = [(i, Counter(terms(t))) for i, t in enumerate(texts)]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n_docs, n_terms = len(docs), sum(n for _, _, n in docs)
    held = Counter(t for _, c, _ in docs for t in c)
    found = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, c, n in docs:
            bulk = 10 + 90 * n * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in asked if t in c}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * bulk)) for t, w in weight.items()), i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0])[:best], 1)]
    return found


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_search_equals_a_plain_one(spark, monkeypatch):
    texts = made_up(6)
    items = [(i, texts[i]) for i in range(0, 110, 3)] + [(None, "é one"), (None, "TWO"), (900, None), (901, "?"), (902, texts[45]), (902, texts[45]), (903, "nowhere")]
    asked = spark.createDataFrame([(*x, 5) for x in items], "item_id long, text string, page long")
    want = sorted(plain_search(texts, items, 10), key=repr)
    assert len(want) > 200
    assert _rows(search(corpus(spark, texts), asked)) == want
    # Several bundles and pages, and owners that all have terms.
    monkeypatch.setattr(s, "BUNDLE", 4)
    monkeypatch.setattr(s, "PAGE_DOCS", 7)
    monkeypatch.setattr(s, "OWNERS", (20, 4))
    assert _rows(search(corpus(spark, texts), asked, 3)) == sorted(plain_search(texts, items, 3), key=repr)


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    docs = corpus(spark, ["one", None, "", "two one"])
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert search(corpus(spark, [None, ""]), items).count() == 0


def test_repeated_documents_are_ranked_one_after_another(spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    docs = corpus(spark, ["one two", "x", "y", "z"])
    assert [r[:3] for r in _rows(search(docs.unionByName(docs.limit(1)), items))] == [(1, 1, 0), (1, 2, 0)]
