"""Token ids of a corpus in bit-packed files.

A token file is a Parquet file whose rows are shards of consecutive documents.  A
shard holds its documents' ids one after another, each in as few bits as the
vocabulary needs, high bit first.  ``BLOCK`` ids fill whole bytes at any width, so
numpy can unpack every block on its own; ``blocks`` has the byte at which each
begins, and ``bounds`` where each document begins and the last one ends, in ids.

    shard      long            its place among all shards
    bits       int             of an id
    doc_ids    array<long>     its documents, in order
    bounds     array<long>     one more than it has documents
    blocks     array<long>     byte offsets into ids
    ids        binary          the packed ids
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proplens.llm.words import AS_IS, NOT_SPACE, words

END = 2
BLOCK = 4096
SHARD_IDS = 1 << 20
REMEMBERED = 120_000  # words whose ids a worker keeps; frequent ones come early and stay

SHARDS = "shard long, bits int, doc_ids array<long>, bounds array<long>, blocks array<long>, ids binary"


def _overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Which of eight neighbouring ids and which of their bytes overlap, and how far the id's bits lie above the byte's."""
    for i in range(8):
        for k in range(i * bits // 8, ((i + 1) * bits - 1) // 8 + 1):
            yield i, k, (i + 1) * bits - 8 * (k + 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    eights = np.zeros((8, -(-len(ids) // 8)), dtype=np.uint32)
    eights.T.flat[: len(ids)] = ids
    packed = np.zeros((bits, eights.shape[1]), dtype=np.uint8)
    for i, k, above in _overlaps(bits):
        packed[k] |= (eights[i] >> np.uint32(above) if above >= 0 else eights[i] << np.uint32(-above)).astype(np.uint8)
    return packed.T.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: np.ndarray, bits: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of packed bytes, reading only the blocks that hold them."""
    start = first // BLOCK * BLOCK
    groups = -(-(last - start) // 8)
    packed = np.zeros(groups * bits, dtype=np.uint8)
    own = data[start * bits // 8 :][: len(packed)]
    packed[: len(own)] = own
    packed = np.ascontiguousarray(packed.reshape(groups, bits).T).astype(np.uint64)
    eights = np.zeros((8, groups), dtype=np.uint64)
    for i, k, above in _overlaps(bits):
        eights[i] |= packed[k] << np.uint64(above) if above >= 0 else packed[k] >> np.uint64(-above)
    ids = (eights & np.uint64((1 << bits) - 1)).T.astype(np.uint32).ravel()
    return ids[first - start : last - start]


class WordEncoder:
    """Encodes texts by their distinct words, with the same ids as the tokenizer gives for the whole texts.

    For byte-level BPE tokenizers that lower-case, drop white space and keep runs of
    letters and runs of punctuation apart.  Letters, with or without punctuation
    after them, go straight to the tokenizer's merges; any other word takes its
    whole path.
    """

    # Not '\'', which begins contractions, nor the characters of special tokens.
    AFTER = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.bits = max(1, (max(self.tokenizer.get_vocab_size(), END + 1) - 1).bit_length())
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {}  # how byte-level vocabularies write the bytes of UTF-8
        for first, last in ((0x80, 0x7FF), (0x800, 0xFFFF)):
            for code in range(first, last + 1, 64 if first > 0x80 else 1):
                if not 0xD800 <= code <= 0xDFFF:
                    self.letters.update(zip(chr(code).encode(), spell.pre_tokenize_str(chr(code))[0][0]))
        self.known: dict[int, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _run(self, text: str) -> bytes:
        found = self.runs.get(text)
        if found is None:
            spelled = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
            found = np.array([t.id for t in self.model.tokenize(spelled)], dtype=np.uint32).tobytes()
            if len(self.runs) < REMEMBERED:
                self.runs[text] = found
        return found

    def _word(self, text: str) -> bytes:
        letters = text.rstrip(self.AFTER)
        if letters.isalpha() and (letters.isascii() or (is_normalized("NFC", letters) and "Σ" not in letters and "İ" not in letters)):
            after = text[len(letters) :]
            return self._run(letters.lower()) + (self._run(after) if after else b"")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids of all its texts, number of ids of each text) for runs of rows."""
        for part in words(column, NOT_SPACE, AS_IS):
            forms, first, form = np.unique(part.hash, return_index=True, return_inverse=True)
            known, body, own = self.known, part.data.tobytes(), []
            for key, a, b in zip(forms.tolist(), part.start[first].tolist(), part.end[first].tolist()):
                ids = known.get(key)
                if ids is None:
                    ids = self._word(body[a:b].decode("utf-8", "replace"))
                    if len(known) < REMEMBERED:
                        known[key] = ids
                own.append(ids)
            length = np.fromiter(map(len, own), dtype=np.int64, count=len(own)) // 4
            start = np.cumsum(length) - length
            each = length[form]
            ends = np.concatenate([[0], np.cumsum(each)])
            ids = np.frombuffer(b"".join(own), dtype=np.uint32)[np.repeat(start[form] - ends[:-1], each) + np.arange(ends[-1])]
            yield part.row, ids, np.diff(ends[part.first])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One for each Python worker, so that its later tasks still know the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def _with_ends(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), END)


def _sharder(tokenizer):
    def shard_row(number: int, bits: int, docs: list, ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(ids)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        blocks = np.arange(0, len(every), BLOCK) * bits // 8
        columns = [[(TaskContext.get().partitionId() << 32) + number], [bits], [docs], [bounds.tolist()], [blocks.tolist()], [pack(every, bits)]]
        kinds = [pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "bits", "doc_ids", "bounds", "blocks", "ids"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        docs, ids, counts, held, number = [], [], [], 0, 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, found, n in encoder(batch.column(1)):
                docs += doc_ids[row : row + len(n)]
                ids.append(_with_ends(found, n))
                counts.append(n + 1)
                held += len(ids[-1])
                if held >= SHARD_IDS:
                    yield shard_row(number, encoder.bits, docs, ids, counts)
                    docs, ids, counts, held, number = [], [], [], 0, number + 1
        if docs:
            yield shard_row(number, encoder.bits, docs, ids, counts)

    return shards


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer's definition, from any store Spark can read or a folder of the driver."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode all texts and write token files to ``path``, documents sorted by the columns ``order``.

    Each document ends with id 2.  Null and empty texts have that id alone.
    Repeated rows are written each time; other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(*dict.fromkeys(("doc_id", "text", *order))).repartitionByRange(*order).sortWithinPartitions(*order, "text")
    rows = rows.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(_sharder(tokenizer), SHARDS).write.parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, bits, docs, bounds, packed in zip(*batch.columns):
            bounds = bounds.values.to_numpy()
            ids = unpack(np.frombuffer(packed.as_buffer(), dtype=np.uint8), bits.as_py(), 0, int(bounds[-1])).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
            columns = [pa.array(np.full(len(sums), shard.as_py())), docs.values, pa.array(bounds[:-1]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "inside", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    files = spark.read.schema(SHARDS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("shard", F.element_at("bounds", -1).alias("n"))
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    docs = files.select("shard", "bits", "doc_ids", "bounds", "ids").mapInArrow(_digests, "shard long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return docs.join(starts, "shard").select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
