import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from proplens.llm import alignment
from tests.llm.texts import corpus, made_up


@pytest.fixture(scope="module")
def files():
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _ends(pieces):
    ends = [0]
    for piece in pieces:
        ends.append(ends[-1] + len(piece))
    return ends


def plain_alignment(texts, definition, model):
    """All that the operator returns, from every token's bytes."""
    a, b = Tokenizer.from_str(definition.decode()), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    own = alignment.byte_level(definition.decode()).pieces.to_pylist()
    assert decoders.ByteLevel().decode([a.id_to_token(i) for i in range(2000, 2100)]) == b"".join(own[2000:2100]).decode()
    spell = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, links = [], []
    for text in texts:
        found.append((0, 0, 0, ""))
        links.append([])
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a, bytes_b = [own[i] for i in ids_a], [spell(i) for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        ends_a, ends_b = _ends(bytes_a), _ends(bytes_b)
        j = 0
        for i, x in enumerate(ids_a):
            while ends_b[j + 1] <= ends_a[i]:
                j += 1
            k = j
            while k < len(ids_b) and ends_b[k] < ends_a[i + 1]:
                links[-1].append((x, ids_b[k]))
                k += 1
        shared, groups = sorted({*ends_a} & {*ends_b}), []
        for low, high in zip(shared, shared[1:]):
            sides = (",".join(str(x) for x, end in zip(ids, ends[1:]) if low < end <= high) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
            groups.append("|".join(sides))
        found[-1] = len(ids_a), len(ids_b), len(groups), ";".join(groups)
    counts = Counter(x for own in links for x in own)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*f[:3], len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), f[3]) for f, x in zip(found, links)]


ODD = ["<|endoftext|> </s> <s>x", "a▁b", "  two  spaces ", "日本語 テスト", "\n\n\ttabs", "I'll don't 4.5%%", " ", "x" * 7000, " " * 12000 + "end", "<0x41>", "é́ ﬁ"]


def test_alignment_equals_a_plain_one(spark, files, monkeypatch):
    texts = [t if t is None or len(t) < 5000 else t[:5000] for t in made_up(7)] + ODD + ["It's here", "It's here"]
    want = plain_alignment(texts, *files)
    for remembered in (alignment.REMEMBERED, 10):
        monkeypatch.setattr(alignment, "REMEMBERED", remembered)
        got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(corpus(spark, texts), *files).collect()}
        for i, text in enumerate(texts):
            assert got[i] == want[i], (text or "")[:50]
    assert want[len(texts) - 1][0] > 0 and want[len(made_up(7)) + 1] == (0, 0, 0, 0, 0, 0, "")


def test_fast_ids_equal_the_tokenizers(files):
    whole = Tokenizer.from_str(files[0].decode())
    whole.encode_special_tokens = True
    texts = [t for t in made_up(8) if t] + ODD
    for text, ids in zip(texts, alignment.byte_level(files[0].decode()).encode(texts)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_alignment_of_nothing(spark, files):
    docs = corpus(spark, [None, ""])
    assert sorted(map(tuple, alignment.align_tokens(docs, *files).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (0, 1)]
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
