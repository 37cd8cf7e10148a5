"""Licences that documents name, and what they allow.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass over a
text's words.  What follows an identifier tag is a licence expression: identifiers
joined by OR, AND and WITH, with brackets.  A shunting-yard parser puts it into
postfix order, and its value is the freedom it leaves: of alternatives the best, of
licences that hold together the strictest; an exception (WITH) changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.llm.words import ALPHANUMERIC, LOWER, slices

#: Notices that make the base labels.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further notices.
NOTICES = {
    "licensed under the apache license": "apache-2",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under cc by 4": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}

#: What an identifier begins with, longest match first, and its label.
IDENTIFIERS = {
    "mit": "mit",
    "apache-2": "apache-2",
    "bsd-": "bsd",
    "isc": "isc",
    "unlicense": "public-domain",
    "cc0": "public-domain",
    "gpl-": "gpl",
    "lgpl-": "lgpl",
    "agpl-": "agpl",
    "mpl-": "mpl",
    "epl-": "epl",
    "cc-by-nc": "cc-by-nc",
    "cc-by-sa": "cc-by-sa",
    "cc-by-nd": "cc-by-nd",
    "cc-by-": "cc-by",
}

#: How freely a text under a licence can be used; other identifiers count as UNKNOWN.
FREEDOM = {
    "public-domain": 1.0,
    "mit": 1.0,
    "isc": 1.0,
    "bsd": 1.0,
    "apache-2": 1.0,
    "cc-by": 0.9,
    "mpl": 0.7,
    "epl": 0.7,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "reserved": 0.0,
}
UNKNOWN = 0.5

_TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"SPDX-License-Identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_STRENGTH = {"OR": 1, "AND": 2, "WITH": 3}


def postfix(expression: str) -> list[str]:
    """The longest well-formed beginning of a licence expression, in postfix order."""
    done, waiting, operand = [], [], False
    for token in _TOKEN.findall(expression):
        name = token.upper()
        if name in _STRENGTH and operand:
            while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[name]:
                done.append(waiting.pop())
            waiting.append(name)
            operand = False
        elif token == "(" and not operand:
            waiting.append(token)
        elif token == ")" and operand and "(" in waiting:
            while waiting[-1] != "(":
                done.append(waiting.pop())
            waiting.pop()
        elif token not in "()" and name not in _STRENGTH and not operand:
            done.append(token)
            operand = True
        else:
            break
    if not operand and waiting:  # an operator at the end has nothing to join
        waiting = waiting[: -1 if waiting[-1] != "(" else None]
    return done + [t for t in reversed(waiting) if t != "("]


def identified(name: str) -> str | None:
    return next((IDENTIFIERS[k] for k in sorted(IDENTIFIERS, key=len, reverse=True) if name.lower().startswith(k)), None)


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels that an expression names, and its freedom; None if it has no identifier."""
    labels, values = set(), []
    for token in postfix(expression):
        if token in _STRENGTH and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"OR": max(left, right), "AND": min(left, right), "WITH": left}[token])
        elif token not in _STRENGTH:
            label = identified(token)
            labels |= {label} - {None}
            values.append(FREEDOM.get(label, UNKNOWN))
    return labels, values[-1] if values else None


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {*BASE, *NOTICES, _TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    plain = bytes(np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8))
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for row, data, offsets in slices(batch.column(1)):
            body, rows = data.tobytes(), []
            for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                found = body[a:b].translate(plain).split(b" ")
                found = [w for w in found if w]
                text = f" {b' '.join(found).decode('utf-8', 'replace')} "
                places, base, labels, freedom = [], set(), set(), []
                for end, phrase in automaton.iter(text):
                    if phrase in BASE:
                        places.append(text.count(" ", 0, end - len(phrase) - 1))
                        base.add(BASE[phrase])
                    elif phrase in NOTICES:
                        labels.add(NOTICES[phrase])
                    elif not freedom:
                        for expression in _EXPRESSION.findall(body[a:b].decode("utf-8", "replace")):
                            named, value = evaluate(expression)
                            labels |= named
                            freedom += [value] if value is not None else []
                noticed = [FREEDOM[x] for x in base] + [FREEDOM[x] for x in labels] if not freedom else [FREEDOM[x] for x in base] + freedom
                ends = (min(places), max(places)) if places else (None, None)
                rows.append((ids[row + i], len(found), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | labels)), min(noticed, default=UNKNOWN)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts the places where a base notice stands, ``first_word`` and
    ``last_word`` are the first and the last one's word, from 0.  ``labels`` adds what
    other notices and identifier tags name; both lists are sorted and comma-joined.
    ``score`` is the freedom that the strictest notice leaves, 0 to 1; a text that names
    no licence has 0.5, as nothing is known.

    Null and empty texts have no words and no labels.  Repeated rows get equal results;
    other columns are ignored.
    """
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, schema)
