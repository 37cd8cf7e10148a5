"""The exact language models against a plain version with all counts in dictionaries."""

import math
import random
import re
from collections import Counter

import numpy as np

from proplens.llm import toxicity

from .texts import LOWER, corpus


def spelled(word):
    """Every byte of a word and its end mark, each with the seven before it."""
    line = bytes(7) + word.encode() + b"\x01"
    return [line[i : i + 8] for i in range(len(line) - 7)]


def plain_ratios(texts, label):
    sides = [Counter(), Counter()]
    every = set()
    for i, text in enumerate(texts):
        for word in re.findall(r"[a-z0-9]+", (text or "").translate(LOWER)):
            every.update(spelled(word))
            if i in label:
                sides[label[i]].update(spelled(word))
    middle = Counter(gram[4:] for gram in every)
    low = Counter(gram[2:] for gram in middle)

    def discounted(counts, gram, discount, lower):
        after = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not after:
            return lower
        return (max(counts[gram] - discount, 0) + sum(min(n, discount) for n in after) * lower) / sum(after)

    def ratio(gram):
        first = sum(n for pair, n in low.items() if pair[0] == gram[6])
        shared = discounted(middle, gram[4:], 0.75, (low[gram[6:]] + 0.01) / (first + 2.56))
        return math.log(discounted(sides[1], gram, 3, shared) / discounted(sides[0], gram, 3, shared))

    return {gram: ratio(gram) for gram in every}


def test_ratios_equal_a_plain_version(spark):
    rng = random.Random(3)
    # Made-up words; those of odd texts overlap with those of even ones.
    known = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts = [" ".join(rng.choice(known[:40] if i % 2 else known[20:]) for _ in range(rng.randint(0, 40))) for i in range(60)] + [None, "", "Zz zz"]
    label = {i: i % 2 for i in range(40)}
    want = plain_ratios(texts, label)
    labels = spark.createDataFrame([*label.items()], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(corpus(spark, texts), labels).spelling.value
    got = model.ratios(np.array([int.from_bytes(gram, "big") for gram in want], dtype=np.uint64))
    assert np.allclose(got, [*want.values()], atol=1e-9)
    assert np.count_nonzero(got) > 50 and not model.ratios(np.array([2**63 + 7], dtype=np.uint64)).any()
