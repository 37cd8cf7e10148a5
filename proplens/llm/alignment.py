"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers read whole texts.  Where a token of each ends at the same byte and the
next ones begin with a space, the token ids are cut into windows, each about a word.  A
window's alignment depends on its ids alone, so it is worked out once and remembered;
a corpus has far fewer different windows than words.

Documents are kept in pages of about a megabyte, as the numbers of their windows.
What a pair of ids counts in the corpus is summed and given back once for each page and
different pair, not for each place where it stands.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplens.llm.tables import stored
from proplens.llm.words import slices

PAGE_BYTES = 1 << 20
REMEMBERED = 60_000  # windows; a worker forgets them all when it has more

PAGES = "page long, pairs array<long>, times array<long>, body binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
SIGNS = ",|;"  # between ids, between the sides of a group, and after it
_NULL = np.iinfo(np.int64).min
# How byte-level vocabularies cut a text before merging, and white space too long for the faster library.
_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Their letter for each byte: itself if it is a visible Latin-1 character, else the next one from 256 on.
_VISIBLE = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
_LONG_SPACE = re.compile(r"\s{5000}")


class Tokenizer:
    """Ids of whole texts, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], pieces: list[bytes]):
        self.encode = encode
        self.pieces = pa.array(pieces, pa.large_binary())
        self.spaced = np.array([p.startswith(b" ") for p in pieces], dtype=bool)

    def spelled(self, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
        """Where each of the ids ends, and the bytes of all."""
        _, ends, body = self.pieces.take(pa.array(ids)).buffers()
        return np.frombuffer(ends, np.int64)[1 : len(ids) + 1], memoryview(body or b"").cast("B")


def _whole_tokenizer(definition: str):
    from tokenizers import Tokenizer as Whole

    whole = Whole.from_str(definition)
    whole.encode_special_tokens = True
    return whole


def byte_level(definition: str) -> Tokenizer:
    """A byte-level BPE tokenizer from its JSON definition; special tokens in texts are plain text.

    Where ids follow the order of merges, tiktoken gives the same ids several times faster.
    """
    import tiktoken

    known = json.loads(definition)
    vocabulary, merges = known["model"]["vocab"], known["model"]["merges"]
    special = {t["id"]: t["content"].encode() for t in known["added_tokens"]}
    pieces = [b""] * (max([*vocabulary.values(), *special]) + 1)
    for number, text in special.items():
        pieces[number] = text
    for text, number in vocabulary.items():
        pieces[number] = bytes(map(_BYTE_OF.get, text))
    built = []  # only for texts that need it, as it takes much memory

    def slow(text: str) -> np.ndarray:
        if not built:
            built.append(_whole_tokenizer(definition))
        return np.array(built[0].encode(text, add_special_tokens=False).ids, dtype=np.int32)

    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if merged != list(range(len(vocabulary) - len(merged), len(vocabulary))):
        return Tokenizer(lambda texts: [slow(t) for t in texts], pieces)
    fast = tiktoken.Encoding("byte-level", pat_str=_CUTS, mergeable_ranks={pieces[i]: i for i in vocabulary.values()}, special_tokens={})
    quick = lambda text: fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
    return Tokenizer(lambda texts: [slow(t) if len(t) > 5000 and _LONG_SPACE.search(t) else quick(t) for t in texts], pieces)


def sentence_pieces(model: bytes) -> Tokenizer:
    """A SentencePiece tokenizer from its model file; it puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_proto=model)
    names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    pieces = [bytes([int(name[3:-1], 16)]) if own.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Tokenizer(lambda texts: [np.array(ids, dtype=np.int32) for ids in own.encode(texts, num_threads=1)], pieces)


@dataclass
class Windows:
    """Alignments of windows, one after another.

    ``ids`` has each group's ids of A, then those of B, in the order in which they are
    written.  Each is three times the id plus 0, 1 or 2: which of ``SIGNS`` follows it.
    ``links`` has pairs of ids, that of A in the upper half.
    """

    n_ids: np.ndarray
    ids: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray

    def __add__(self, other: Windows) -> Windows:
        return Windows(*(np.concatenate([getattr(x, f.name) for x in (self, other)]) for f in fields(self)))

    def take(self, at: np.ndarray) -> Windows:
        ids, links = self.ids[_runs(self.n_ids, at)], self.links[_runs(self.n_links, at)]
        return Windows(self.n_ids[at], ids, self.n_groups[at], self.n_links[at], links)


def _runs(counts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places of the elements of runs ``at``, where run i has ``counts[i]`` of all elements."""
    first, size = (np.cumsum(counts) - counts)[at], counts[at]
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def align(a: Tokenizer, b: Tokenizer, ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray) -> Windows:
    """Align windows that have ``n_a`` ids of A each; both sides of a window have the same bytes."""
    (end_a, _), (end_b, _) = a.spelled(ids_a), b.spelled(ids_b)
    size = int(end_a[-1]) + 1 if len(end_a) else 1
    ends = np.zeros((2, size), dtype=bool)
    ends[0, end_a], ends[1, end_b] = True, True
    shared_a, shared_b = ends[1, end_a], ends[0, end_b]
    # Every stretch of bytes without an end inside is where one id of each overlap.
    stretch = np.flatnonzero(ends[0] | ends[1])
    links = ids_a[np.searchsorted(end_a, stretch)].astype(np.int64) << 32 | ids_b[np.searchsorted(end_b, stretch)]
    # An id stands after all of its own side before it, and those of the other side's finished groups.
    group_a, group_b = np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b
    before_b = np.concatenate([[0], np.flatnonzero(shared_b) + 1])
    after_a = np.flatnonzero(shared_a) + 1
    written = np.zeros(len(ids_a) + len(ids_b), dtype=np.int32)
    written[np.arange(len(ids_a)) + before_b[group_a]] = 3 * ids_a + shared_a
    written[np.arange(len(ids_b)) + after_a[group_b]] = 3 * ids_b + 2 * shared_b
    last = end_a[np.cumsum(n_a) - 1]
    per_window = lambda places: np.diff(np.searchsorted(places, last, side="right"), prepend=0)
    n_b = per_window(end_b)
    return Windows(n_a + n_b, written, per_window(end_a[shared_a]), per_window(stretch), links)


class Aligner:
    """Windows of texts, with what the worker remembers of them."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.a, self.b = a, b
        self._forget()

    def _forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        none = np.zeros(0, dtype=np.int64)
        self.found = Windows(none, none.astype(np.int32), none, none, none)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each text by both tokenizers, its number of windows, and the places of all windows in ``found``.

        A text that the tokens of either don't spell out has none.
        """
        if len(self.known) > REMEMBERED:
            self._forget()
        counts = np.zeros((3, len(texts)), dtype=np.int64)
        held = [i for i, t in enumerate(texts) if t]
        spaced = [" " + texts[i] for i in held]
        each = self.a.encode(spaced), self.b.encode([texts[i] for i in held])
        whole = np.ones(len(held), dtype=bool)
        for tokenizer, ids in zip((self.a, self.b), each):
            ends, body = tokenizer.spelled(np.concatenate([np.zeros(0, np.int32), *ids]))
            stops = np.concatenate([[0], ends])[np.cumsum([0, *map(len, ids)])].tolist()
            whole &= np.array([bytes(body[i:j]) == t.encode() for i, j, t in zip(stops, stops[1:], spaced)], dtype=bool)
        held = np.array(held, dtype=np.int64)[whole]
        if not len(held):
            return *counts, np.zeros(0, dtype=np.int64)
        for side, ids in enumerate(each):
            counts[side, held] = [len(x) for x, w in zip(ids, whole) if w]
        a, b = (np.concatenate([x for x, w in zip(ids, whole) if w]) for ids in each)
        (end_a, _), (end_b, _) = self.a.spelled(a), self.b.spelled(b)
        # Shared ends before tokens that both begin with a space, and the ends of texts.
        shared = np.zeros(end_a[-1] + 1, dtype=bool)
        shared[end_b[np.append(self.b.spaced[b[1:]], True)]] = True
        last = np.cumsum(counts[0, held]) - 1
        cut = shared[end_a] & np.append(self.a.spaced[a[1:]], True)
        cut[last] = True
        cut_a = np.flatnonzero(cut)
        cut_b = np.searchsorted(end_b, end_a[cut_a])
        counts[2, held] = np.diff(np.searchsorted(cut_a, last, side="right"), prepend=0)
        return *counts, self._places(a.tobytes(), b.tobytes(), ((cut_a + 1) * 4).tolist(), ((cut_b + 1) * 4).tolist())

    def _places(self, a: bytes, b: bytes, cuts_a: list[int], cuts_b: list[int]) -> np.ndarray:
        """Look windows up by their ids, and align those not seen before."""
        known, new, places, from_a, from_b = self.known, [], [], 0, 0
        for to_a, to_b in zip(cuts_a, cuts_b):
            key = a[from_a:to_a], b[from_b:to_b]
            place = known.get(key)
            if place is None:
                place = known[key] = len(known)
                new.append(key)
            places.append(place)
            from_a, from_b = to_a, to_b
        if new:
            ids = [np.frombuffer(b"".join([key[side] for key in new]), dtype=np.int32) for side in (0, 1)]
            self.found += align(self.a, self.b, *ids, np.array([len(key[0]) // 4 for key in new]))
        return np.array(places, dtype=np.int64)


def _one(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _packed(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays of integers as a compressed Arrow stream, small ones in 32 bits."""
    narrow = lambda x: x if x.dtype == np.int64 and len(x) and max(x.max(), -x.min()) >= 1 << 31 else x.astype(np.int32)
    batch = pa.RecordBatch.from_arrays([_one(narrow(x)) for x in arrays.values()], list(arrays))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(body: pa.Buffer) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(body).read_next_batch()
    return {name: column.values.to_numpy().astype(np.int64) for name, column in zip(batch.schema.names, batch.columns)}


def _pager(files):
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built for each task, a second's work, so that idle workers hold no memory for them.
        definition, model = files.value
        aligner, numbers = Aligner(byte_level(definition), sentence_pieces(model)), count(TaskContext.get().partitionId() << 32)

        def paged(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids = batch.column(0).fill_null(_NULL)
            for row, _, offsets in slices(batch.column(1), PAGE_BYTES):
                texts = batch.column(1).slice(row, len(offsets) - 1).to_pylist()
                n_a, n_b, n_windows, places = aligner(texts)
                used, windows = np.unique(places, return_inverse=True)
                forms = aligner.found.take(used)
                pairs, link = np.unique(forms.links, return_inverse=True)
                often = np.repeat(np.bincount(windows, minlength=len(used)), forms.n_links)
                times = np.bincount(link, often, len(pairs)).astype(np.int64)
                body = {"doc_ids": ids.slice(row, len(texts)).to_numpy(), "n_a": n_a, "n_b": n_b, "n_windows": n_windows, "windows": windows, "link": link}
                body |= {field.name: getattr(forms, field.name) for field in fields(forms) if field.name != "links"}
                columns = [pa.array([next(numbers)]), _one(pairs), _one(times), pa.array([_packed(body)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["page", "pairs", "times", "body"])

        yield from chain.from_iterable(map(paged, batches))
        # Else the worker, idle or at later steps, would hold on to what the texts took.
        pa.default_memory_pool().release_unused()

    return pages


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of ``counts`` values, 0 for empty ones."""
    ends = np.cumsum(counts)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - counts]


def _groups(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The groups of texts with ``counts`` ids each, as text."""
    _, ends, body = _spellings(int(ids.max(initial=0)) // 3 + 1).take(pa.array(ids)).buffers()
    ends = np.frombuffer(ends, np.int64)[np.cumsum([0, *counts])]
    body = np.delete(np.frombuffer(body or b"", np.uint8), ends[1:][counts > 0] - 1)  # no sign after the last group
    ends -= np.cumsum([0, *(counts > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(body)])


@lru_cache(maxsize=1)
def _spellings(n: int) -> pa.Array:
    return pa.array([f"{i}{sign}" for i in range(n) for sign in SIGNS], pa.large_string())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of the pages, whose pairs come with what they count."""
    for batch in batches:
        for page in range(batch.num_rows):
            counts, best = (x.values.to_numpy(zero_copy_only=False).astype(np.int64) if x.is_valid else np.zeros(0, np.int64) for x in (batch["counts"][page], batch["best"][page]))
            own = _unpacked(batch["body"][page].as_buffer())
            link, n_links, windows, n_windows = (own[c] for c in ("link", "n_links", "windows", "n_windows"))
            of_form = own["n_groups"], n_links, _sums(best[link], n_links), _sums(counts[link], n_links)
            of_doc = [pa.array(_sums(x[windows], n_windows)) for x in of_form]
            groups = _groups(own["ids"][_runs(own["n_ids"], windows)], own["n_a"] + own["n_b"]).cast(pa.string())
            ids = pa.array(own["doc_ids"], mask=own["doc_ids"] == _NULL)
            yield pa.RecordBatch.from_arrays([ids, pa.array(own["n_a"]), pa.array(own["n_b"]), *of_doc, groups], [c.split()[0] for c in ALIGNED.split(", ")])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A file's content, from any store Spark can read or a folder of the driver."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def align_tokens(docs: DataFrame, byte_level_json: bytes, sentence_piece_model: bytes) -> DataFrame:
    """One row per row of ``docs``: how the tokens of a byte-level BPE (A) and a SentencePiece tokenizer (B) line up.

    Both read the text with a space before it.  A link is a pair of tokens, one of each,
    whose bytes overlap; an id pair counts as often as it is linked in all of ``docs``.
    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links that count as
    much as any of their B id), count_sum (over all links), and groups: the ids between
    shared ends, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that the tokens of either don't spell out byte for
    byte, have no tokens: zeros and an empty text.  Repeated rows count each time.  Other
    columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level_json.decode(), sentence_piece_model))
    pages = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pager(files), PAGES), "aligned-pages")
    each = pages.select("page", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x")).select("page", "place", "x.pairs", "x.times")
    counts = stored(each.groupBy("pairs").agg(F.sum("times").alias("n")), "pair-counts")
    token = F.expr("pairs & 4294967295")
    most = counts.groupBy(token.alias("b")).agg(F.max("n").alias("most"))
    counts = counts.join(most, token == F.col("b")).select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    known = each.select("page", "place", "pairs").join(counts, "pairs").groupBy("page")
    known = known.agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("x")).select(F.col("page").alias("_page"), F.col("x.n").alias("counts"), F.col("x.best").alias("best"))
    whole = pages.join(known, pages["page"] == known["_page"], "left")
    return whole.select("body", "counts", "best").mapInArrow(_report, ALIGNED)
