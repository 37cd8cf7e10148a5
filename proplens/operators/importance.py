"""How much a model's accuracy depends on each of its features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.functions.columns import col
from proplens.operators.ranks import index_rows
from proplens.session import cut_lineage

SHUFFLE_SEED = 310_009


def shuffled_pairs(df: DataFrame, columns: Sequence[str], seed: int = SHUFFLE_SEED) -> DataFrame:
    """Every row with the ``columns`` of another one as struct ``other``, in random order over all rows.

    Each row is the other one of exactly one row, so all values stay as frequent.  The
    order comes from a seeded hash of the rows' content: it doesn't change with
    partitioning or between runs.  No task sorts or holds more than its share.
    """
    content = [F.coalesce(col(c).cast("string"), F.lit("null")) for c in df.columns]
    place = lambda s, rows: index_rows(rows.withColumn("__hash", F.xxhash64(F.lit(s), *content)), "__hash").drop("__hash")
    rows = place(seed, df)
    others = place(seed + 1, df).select("index", F.struct(*map(col, columns)).alias("other"))
    return rows.join(others, "index").drop("index")


def permutation_importance(model: PipelineModel, df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per feature, the mean squared error on ``df`` as it is, and with that feature's values in random order.

    One shuffle of the rows serves all features, as each is exchanged on its own.  All
    variants of a row are scored in one pass.  Without rows the result is empty.
    """
    rows = cut_lineage(shuffled_pairs(df.select(*map(col, features), col(label)), features), "shuffled_rows")
    variant = lambda name: F.struct(F.lit(name).alias("feature"), *((F.col("other")[c] if c == name else col(c)).alias(c) for c in features))
    each = rows.select(col(label), F.explode(F.array(*map(variant, ["", *features]))).alias("v")).select(col(label), "v.*")
    error = F.avg((col(label) - F.col("prediction")) ** 2)
    errors = model.transform(each).groupBy("feature").agg(error.alias("mse")).collect()  # one row per feature
    found = {r["feature"]: r["mse"] for r in errors}
    table = [(f, found[""], found[f], found[f] - found[""]) for f in features] if found else []
    return df.sparkSession.createDataFrame(table, "feature string, test_mse double, shuffled_mse double, mse_increase double")
