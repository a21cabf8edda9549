"""Profiles of feature tables and URL lists: the tables behind the study's plots.

Wide per-column statistics are computed on an unpivoted (column, value) view,
so one aggregation serves every column and map-side partial aggregation folds
the many repeated feature values before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tokens too common in URLs to say anything about a class.
STOP_TOKENS = ["http", "https", "www", "com"]

CLASS_NAMES = {0: "phishing", 1: "legitimate"}


def unpivot(df: DataFrame, columns: list[str], value_type: str = "double") -> DataFrame:
    """Long view: one row per (input row, column) with the value cast to ``value_type``."""
    casted = df.select(*[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot([], columns, "column", "value")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null count and exact distinct count of non-null values."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = list(types)
    long = unpivot(df, cols, "string")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("non_null"),
        F.count("value").cast("long").alias("distinct"),
    )
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return per_col.select("column", type_map[F.col("column")].alias("spark_type"), "non_null", "distinct")


def describe(df: DataFrame, columns: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column.

    Exact quartiles interpolate linearly at q(n-1); with ``approx_accuracy`` the
    quartiles come from a mergeable sketch with rank error about n / accuracy.
    """
    long = unpivot(df, columns).filter(F.col("value").isNotNull())
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if approx_accuracy:
        quart = F.percentile_approx("value", qs, approx_accuracy)
    else:
        quart = F.percentile(F.col("value"), qs)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        quart.alias("q"),
        F.max("value").alias("max"),
    )
    names = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    out = stats.select(
        "column",
        F.col("count").cast("long"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
        "max",
    )
    return out.withColumn("__i", names[F.col("column")]).orderBy("__i").drop("__i")


def class_balance(labeled: DataFrame) -> DataFrame:
    """Rows and percentage (two decimals, halves up, exact) per class, with class names."""
    per = labeled.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    hundredths = F.floor((F.col("rows") * 20000 + total) / (total * 2))
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return per.select(
        F.col("label").cast("int"),
        names[F.col("label")].alias("class_name"),
        F.col("rows").cast("long"),
        (hundredths.cast("double") / 100.0).alias("percent"),
    )


def histograms(df: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """Equal-width bins per column, all bins present; the last bin also holds the maximum.

    Rows are read once: repeated (column, value) pairs fold into counts map-side,
    and both the bounds and the bins come from that folded table, whose shuffle
    the plan reuses. The bounds side has one row per column.
    """
    long = unpivot(df, columns).filter(F.col("value").isNotNull())
    values = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    bounds = values.groupBy("column").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    bounds = bounds.select(
        "column",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    bounds = F.broadcast(bounds)
    x, lo, w = F.col("value"), F.col("lo"), F.col("w")
    guess = F.floor((x - lo) / w).cast("int") + 1
    # Settle edge cases of the float division against the bin edges lo + b * w.
    b = F.when(x < lo + (guess - 1) * w, guess - 1).when(x >= lo + guess * w, guess + 1).otherwise(guess)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counted = values.join(bounds, "column").groupBy("column", b.alias("bin")).agg(F.sum("n").alias("count"))
    grid = bounds.select("column", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        "column",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
    )
    return grid.join(counted, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("int"), "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns; null when either column is constant."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = [F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(columns)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    aggs += [F.covar_samp(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    wide = casted.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            den = F.col(f"s_{i}") * F.col(f"s_{j}")
            val = F.when(den > 0, F.col(f"c_{lo}_{hi}") / den)
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), val.alias("pearson")))
    return wide.select(F.inline(F.array(*entries)))


def url_tokens(labeled: DataFrame, top: int = 200) -> DataFrame:
    """Per label, the ``top`` most frequent lower-cased letter tokens (2+ letters) of the URLs."""
    tokens = labeled.select("label", F.explode(F.regexp_extract_all(F.col("url"), F.lit(r"\p{L}{2,}"), 0)).alias("t"))
    tokens = tokens.select("label", F.lower("t").alias("token")).filter(~F.col("token").isin(STOP_TOKENS))
    counts = tokens.groupBy("label", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("label").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    # A partial group limit keeps at most ``top`` tokens per label and map task before the shuffle.
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select(F.col("label").cast("int"), "token", F.col("occurrences").cast("long"), F.col("rank").cast("int"))


def length_quantiles(labeled: DataFrame, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate URL length quantiles per label from a mergeable sketch."""
    arr = F.array(*[F.lit(q) for q in qs])
    agg = labeled.groupBy("label").agg(F.percentile_approx(F.length("url"), arr, accuracy).alias("v"))
    return agg.select(
        F.col("label").cast("int"),
        F.inline(F.arrays_zip(arr.alias("q"), F.col("v").alias("length"))),
    ).select("label", F.col("q").cast("double"), F.col("length").cast("int"))
