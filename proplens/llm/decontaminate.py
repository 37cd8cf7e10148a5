"""Finding benchmark passages in training documents by winnowing.

Of every run of ``WINDOW`` words, a text's fingerprints hold the smallest hash of
the ``GRAM``-word phrases inside it.  Two texts that share such a run therefore
share a fingerprint, though only about two phrases in seven are kept.  Runs whose
fingerprint the benchmark has are cut out of the text where it is read, and only
they are compared word by word.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proplens.llm.tables import stored

WINDOW = 10
GRAM = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPELLED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _spelled_words(text: Column) -> Column:
    """As ``words``, with capitals left as they are."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SPELLED_WORD), F.lit(0))


def _folded_words(list_: Column) -> Column:
    """The words of an array with all letters in lower case: equal words stay equal, and it is faster than ``translate``.

    For finding candidates only, as it also equates some different words.
    """
    return F.transform(list_, lambda word: F.replace(F.lower(word), F.lit("ς"), F.lit("σ")))


def _phrases(list_: str, length: int, each) -> str:
    """SQL for ``each`` slice of ``length`` neighbours in an array column; none if it is shorter."""
    return f"if(size({list_}) < {length}, array(), transform(sequence(1, greatest(size({list_}) - {length - 1}, 1)), i -> {each(f'slice({list_}, i, {length})')}))"


def _fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``prints`` for the column ``words``: the fingerprint of every window in order, by length of window.

    Windows of ``WINDOW`` words have their winnowed phrase, those of the given shorter lengths a hash of all words.
    """
    grams = df.withColumn("hashes", F.expr("transform(words, word -> xxhash64(word))")).withColumn("grams", F.expr(_phrases("hashes", GRAM, lambda x: f"xxhash64({x})")))
    prints = {WINDOW: _phrases("grams", WINDOW - GRAM + 1, lambda x: f"array_min({x})")}
    prints |= {n: _phrases("hashes", n, lambda x: f"xxhash64({n}, {x})") for n in lengths}
    parts = [f"named_struct('length', {n}, 'prints', cast({each} as array<bigint>))" for n, each in prints.items()]
    return grams.withColumn("prints", F.expr(f"array({', '.join(parts)})")).drop("hashes", "grams")


def _items(benchmark: DataFrame) -> DataFrame:
    """item_id, its words, and the length of its windows: ``WINDOW``, or all words of a shorter item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"), _folded_words(_spelled_words(F.col("text"))).alias("folded"))
    return items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how much of it is inside passages of the benchmark.

    A window is any ``WINDOW`` consecutive words of an item, or all words of an item
    that has fewer.  Returns doc_id, n_words, n_hit (words inside any occurrence of
    a window), items (the ids of the items with occurring windows, sorted as strings)
    and contaminated (n_hit > 0).

    Null and empty texts have no words.  Items without words match nothing; items
    with a null id count as hits but aren't listed.  Repeated rows get equal results.
    Other columns are ignored.
    """
    items = stored(_items(benchmark), "items")
    shorter = sorted(r[0] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())
    # A plain explode would let Spark filter by the size of the arrays first, which computes them anew for each word.
    own = _fingerprints(items.select("length", F.col("folded").alias("words")), shorter).select("length", F.explode_outer("prints").alias("of"))
    prints = stored(own.where("of.length = length").select(F.explode_outer("of.prints").alias("print")).distinct(), "benchmark-prints")

    # Texts are large and stay in the task that reads them.  The benchmark's fingerprints go
    # there instead: they are single numbers, and no more of them come with more documents.
    key = F.xxhash64(F.col("doc_id"), F.col("text")).alias("key")
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    read = texts.select("doc_id", key, _spelled_words(F.col("text")).alias("spelled")).withColumn("words", _folded_words(F.col("spelled")))
    each = _fingerprints(read, shorter).select("doc_id", "key", "spelled", F.explode_outer("prints").alias("of"))
    each = each.select("doc_id", "key", "spelled", "of.length", F.posexplode_outer("of.prints").alias("start", "print"))
    seen = each.join(F.broadcast(prints.withColumn("shared", F.lit(True))), "print", "left")
    # Each document keeps the row of its first window, even if it has none, and those of shared fingerprints.
    first = (F.col("length") == WINDOW) & (F.coalesce("start", F.lit(0)) == 0)
    run = F.translate(F.array_join(F.slice("spelled", F.col("start") + 1, F.col("length")), " "), _UPPER, _LOWER)
    seen = seen.where(F.col("shared") | first).select(
        "doc_id", "key", F.size("spelled").cast("long").alias("n_words"), first.alias("first"), "start", "length", F.when(F.col("shared"), run).alias("run")
    )
    seen = stored(seen, "suspects")

    lengths = sorted({WINDOW, *shorter})
    places = seen.where(F.col("run").isNotNull()).select("key", "length", "start", "run")
    windows = items.select("item_id", "length", F.explode(F.expr(f"case {' '.join(f'when length = {n} then {_phrases("words", n, lambda x: f"array_join({x}, ' ')")}' for n in lengths)} end")).alias("run")).distinct()
    windows = stored(windows, "windows")
    hits = stored(places.join(windows.select("run", "length").distinct(), ["run", "length"]), "hits")
    covered = hits.select("key", "start", "length").distinct().groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("at"))
    covered = covered.select("key", F.expr("size(array_distinct(flatten(transform(at, x -> sequence(x.start, x.start + x.length - 1)))))").cast("long").alias("n_hit"))
    found = hits.select("key", "run", "length").distinct().join(windows, ["run", "length"]).groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    result = stored(covered.join(found, "key"), "overlap")

    rows = seen.where("first").select("doc_id", "key", "n_words").join(result, "key", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        items.alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    bad = benchmark_overlap(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, docs["doc_id"] == F.col("_bad"), "left_anti")
