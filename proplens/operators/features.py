"""Feature transforms with separate fit and apply steps.

Fitting reads the rows once and returns a small state: column minima and
maxima of the logs, and the mean scaled log price per state.  Applying the
state is a projection plus a broadcast join to the per-state means, so new
rows (a later batch, a stream, a test split) are encoded exactly as the rows
the state was fitted on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.functions.columns import col, positive_log
from proplens.schema import (
    BHK_OR_RK_LEVELS,
    FEATURE_TABLE_COLUMNS,
    KEY,
    POSTED_BY_LEVELS,
    PRICE,
    SCALED_COLUMNS,
)
from proplens.session import bounded_broadcast

STATE_SCHEMA = "step string, column_name string, level string, value double"


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Natural log of each listed column in place, as double; a value that is
    zero, negative, NaN or null becomes null."""
    return df.withColumns({c: positive_log(c) for c in columns})


def minmax_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Least and greatest non-null value of each column, from one aggregate."""
    row = df.agg(*[x for c in columns for x in (F.min(col(c)).alias(f"lo_{c}"), F.max(col(c)).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def scale_expr(c, lo: float | None, hi: float | None):
    """(v - lo) / (hi - lo); 0 for every non-null value when hi equals lo."""
    v = col(c) if isinstance(c, str) else c
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(lo)) / F.lit(hi - lo)


def minmax_scale(df: DataFrame, columns: Sequence[str], bounds: Mapping[str, tuple] | None = None) -> DataFrame:
    """Scale each column to [0, 1] with bounds fitted on ``df`` unless given.
    A constant column gives 0 and null stays null."""
    b = dict(bounds) if bounds is not None else minmax_bounds(df, columns)
    return df.withColumns({c: scale_expr(c, *b[c]) for c in columns})


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level.strip().lower().replace(' ', '_')}"


def one_hot(
    df: DataFrame,
    column: str,
    levels: Sequence[str],
    drop: bool = True,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One 0/1 integer column per level, comparing exact text; any other value
    and null give 0 in every indicator.  Levels are given, not collected, so
    the output schema does not depend on the data."""
    names = list(names or [indicator_name(column, lv) for lv in levels])
    ind = {n: F.when(col(column) == F.lit(lv), 1).otherwise(0) for n, lv in zip(names, levels)}
    out = df.withColumns(ind)
    return out.drop(column) if drop else out


def group_target_mean(df: DataFrame, category: str, label: str) -> DataFrame:
    """Per category value: rows with a non-null label and their mean label."""
    return df.groupBy(col(category).alias(category)).agg(
        F.count(col(label)).cast("bigint").alias("n"), F.avg(col(label)).alias("mean_label")
    )


def target_mean_encode(
    df: DataFrame,
    means: DataFrame,
    category: str,
    out: str | None = None,
    default: float | None = None,
    drop: bool = True,
) -> DataFrame:
    """Replace a category with its mean label from ``means`` (category,
    mean_label).  A category absent from ``means`` gets ``default``."""
    out = out or f"{category}_mean_encoding"
    m = bounded_broadcast(means.select(col(category).alias("__cat"), F.col("mean_label").alias("__mean"), F.lit(True).alias("__seen")))
    j = df.join(m, col(category).eqNullSafe(m["__cat"]), "left")
    enc = F.when(F.col("__seen"), F.col("__mean")).otherwise(F.lit(default).cast("double"))
    j = j.withColumn(out, enc).drop("__cat", "__mean", "__seen")
    return j.drop(category) if drop else j


# ---------------------------------------------------------------------------
# The stored preprocessing state of the listing model.


def fit_preprocessing_state(enriched: DataFrame, state_col: str = "state") -> DataFrame:
    """Fit the listing preprocessing state on enriched rows in one pass.

    Rows: ('log_min'|'log_max', column, null, value) for the logged numeric
    columns; ('state_mean', 'state', state, mean scaled log price) per state;
    ('state_mean_default', 'state', null, mean over all rows).  The per-state
    aggregate carries the per-state extremes, so the global extremes come from
    that small table and the rows are read once.
    """
    spark = enriched.sparkSession
    logs = enriched.select(
        col(state_col).alias("state"), *[positive_log(c).alias(c) for c in SCALED_COLUMNS]
    )
    per_state = logs.groupBy("state").agg(
        *[F.min(c).alias(f"lo_{c}") for c in SCALED_COLUMNS],
        *[F.max(c).alias(f"hi_{c}") for c in SCALED_COLUMNS],
        F.sum(PRICE).alias("sum_p"),
        F.count(PRICE).alias("n_p"),
    )
    per_state = per_state.cache()
    try:
        g = per_state.agg(
            *[F.min(f"lo_{c}").alias(f"lo_{c}") for c in SCALED_COLUMNS],
            *[F.max(f"hi_{c}").alias(f"hi_{c}") for c in SCALED_COLUMNS],
            F.sum("sum_p").alias("sum_p"),
            F.sum("n_p").alias("n_p"),
        ).first()
        lo_p, hi_p = g[f"lo_{PRICE}"], g[f"hi_{PRICE}"]
        rows = []
        for c in SCALED_COLUMNS:
            rows.append(("log_min", c, None, g[f"lo_{c}"]))
            rows.append(("log_max", c, None, g[f"hi_{c}"]))
        mean_all = None
        if g["n_p"]:
            mean_all = _scaled(g["sum_p"] / g["n_p"], lo_p, hi_p)
        rows.append(("state_mean_default", "state", None, mean_all))
        fixed = spark.createDataFrame(rows, STATE_SCHEMA)
        mean_log = F.col("sum_p") / F.col("n_p")
        if lo_p is None:
            scaled = F.lit(None).cast("double")
        elif hi_p == lo_p:
            scaled = F.lit(0.0)
        else:
            scaled = (mean_log - F.lit(lo_p)) / F.lit(hi_p - lo_p)
        means = per_state.select(
            F.lit("state_mean").alias("step"),
            F.lit("state").alias("column_name"),
            F.col("state").alias("level"),
            F.when(F.col("n_p") > 0, scaled).cast("double").alias("value"),
        )
        # The state has one row per state and column: small and bounded by
        # the city lists, so it is held as a local table.
        local_rows = fixed.unionByName(means).collect()
    finally:
        per_state.unpersist()
    return spark.createDataFrame(local_rows, STATE_SCHEMA)


def _scaled(v: float, lo: float | None, hi: float | None) -> float | None:
    if lo is None or hi is None:
        return None
    if hi == lo:
        return 0.0
    return (v - lo) / (hi - lo)


def finalize_features(
    df: DataFrame,
    key: str,
    label: str,
    drop: Sequence[str] = (),
    dtype: str = "float",
) -> DataFrame:
    """Drop baseline indicators, put the label last and cast every column but
    the key to ``dtype`` in one projection."""
    cols = [c for c in df.columns if c not in (key, label, *drop)] + [label]
    return df.select(col(key), *[col(c).cast(dtype).alias(c) for c in cols])


# The indicator that the others of its attribute imply.
BASELINE_INDICATOR = indicator_name("bhk_or_rk", BHK_OR_RK_LEVELS[1])


def encode_listings(enriched: DataFrame, state: DataFrame, state_col: str = "state", keep: Sequence[str] = ()) -> DataFrame:
    """Enriched listing rows as numbers, with a fitted state: listing_id, the
    columns to ``keep``, the baseline indicator and the feature-table columns.

    Logs are scaled with the stored extremes (values beyond them fall outside
    [0, 1]); indicators compare exact text; the state becomes its stored mean,
    or the stored default for a state the state table lacks.
    """
    st = state.filter(F.col("step") != "state_mean").collect()  # a few numbers, however many states there are
    bounds = {c: [None, None] for c in SCALED_COLUMNS}
    default = None
    for r in st:
        if r["step"] == "log_min":
            bounds[r["column_name"]][0] = r["value"]
        elif r["step"] == "log_max":
            bounds[r["column_name"]][1] = r["value"]
        elif r["step"] == "state_mean_default":
            default = r["value"]
    means = state.filter(F.col("step") == "state_mean").select(
        F.col("level").alias(state_col), F.col("value").alias("mean_label")
    )
    df = enriched.withColumns({c: scale_expr(positive_log(c), *bounds[c]) for c in SCALED_COLUMNS})
    df = one_hot(df, "posted_by", POSTED_BY_LEVELS)
    df = one_hot(df, "bhk_or_rk", BHK_OR_RK_LEVELS)
    df = target_mean_encode(df, means, state_col, "state_mean_encoding", default=default)
    return df.select(KEY, *map(col, keep), BASELINE_INDICATOR, *FEATURE_TABLE_COLUMNS)


def apply_preprocessing_state(enriched: DataFrame, state: DataFrame, dtype: str = "double", state_col: str = "state") -> DataFrame:
    """Turn enriched listing rows into the feature table with a fitted state;
    every column but listing_id is cast to ``dtype``."""
    return finalize_features(encode_listings(enriched, state, state_col), KEY, PRICE, [BASELINE_INDICATOR], dtype)
