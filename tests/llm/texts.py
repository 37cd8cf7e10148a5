"""Small made-up corpora with odd rows, and plain versions of what operators compute."""

import random
import re

LOWER = {i: i + 32 for i in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: doc_id, text, and columns whose names operators also use for themselves.
SCHEMA = "doc_id long, text string, source string, node long, score double, key long, a long, root long"


def corpus(spark, texts, first=0):
    rows = [(first + i, t, ("x", "y", None)[i % 3], i, 0.5, 1, None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up(seed=0, copies=60):
    """Random texts, copies of one with more and more words changed, exact copies, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgXé") for _ in range(rng.randint(1, 6)))
    text = lambda n: [word() for _ in range(n)]
    base, passage = text(90), text(25)
    texts = [" ".join(text(rng.randint(1, 60))) for _ in range(40)]
    for i in range(copies):
        copy = list(base)
        for at in rng.sample(range(90), i // 12):
            copy[at] = word()
        texts.append("  ".join(copy))
    texts += [" ".join(text(10) + passage + text(10)) for _ in range(10)]
    texts += [" ".join(base)] * 5 + [None, "", " \t\n", "one", "One", "two words", None, "\x00 \x0b É é", " ".join(text(3000)), "a " * 500]
    return texts


def components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label
