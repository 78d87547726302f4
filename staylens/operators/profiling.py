"""Data-quality profiles: missing values, pairwise correlation, quartiles.

Missing values and correlations take one aggregate pass over the table (all
columns at once); quartiles take a few, which only count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.numeric import nan_to_null
from staylens.operators.quantiles import exact_quantiles


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage per column (NaN counts as missing for floats)."""
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count(F.when(missing, 1)).alias(f.name))
    row = df.agg(*exprs)
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("missing")) for n in df.columns])
    return row.select(F.col("__rows"), F.explode(entries).alias("e")).select(
        "e.column_name",
        "e.missing",
        F.try_divide(F.lit(100.0) * F.col("e.missing"), F.col("__rows")).alias("percent"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` on pairwise-complete rows.

    Each row is unpivoted into one (pair, x, y) row per unordered pair, and a
    small aggregate of regr_sxy / sqrt(regr_sxx · regr_syy) runs per pair.
    The regr_* functions skip rows where either value is null and give null
    (not an error) for a constant column or fewer than two rows.  Map-side
    partial aggregation leaves one row per pair and task to shuffle, and the
    narrow aggregate keeps whole-stage code generation small.
    """
    cols = list(columns)
    vals = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    pairs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), vals[a].alias("x"), vals[b].alias("y"))
        for i, a in enumerate(cols)
        for b in cols[i:]
    ]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.col_a", "p.col_b", "p.x", "p.y")
    sums = long.groupBy("col_a", "col_b").agg(
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_count("y", "x").alias("n"),
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when((F.col("n") >= 2) & (denom > 0), F.col("sxy") / denom)
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    both = F.array(
        F.struct(F.col("col_a"), F.col("col_b"), r.alias("r")),
        F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), r.alias("r")),
    )
    # Self-pairs would appear twice; keep the first orientation only.
    oriented = F.when(F.col("col_a") == F.col("col_b"), F.slice(both, 1, 1)).otherwise(both)
    return sums.select(F.explode(oriented).alias("e")).select("e.col_a", "e.col_b", "e.r")


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact Q1, Q3 (linear interpolation at p·(n-1)) and IQR of each column."""
    found = exact_quantiles(df, columns, [0.25, 0.75])
    rows = [(c, q1, q3, None if q1 is None else q3 - q1) for c, (q1, q3) in found.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, q1 double, q3 double, iqr double")
