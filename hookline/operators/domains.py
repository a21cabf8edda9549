"""Split hosts into subdomain, registrable domain and public suffix.

The public-suffix rules are a small fixed table. It is prepared once (ICANN
section only, lower-cased, punycode spellings added) and joined by broadcast
once per label depth, so splitting millions of URLs needs no shuffle and works
unchanged on streams. Matching is longest-rule-wins with ``*.`` wildcards and
``!`` exceptions, which take priority.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hookline.functions.text import strip
from hookline.functions.urls import IPV4_LENIENT, IPV6, suffix_host
from hookline.operators.common import bounded_broadcast

_DOTS = "[.。．｡]"

# Ceiling on rules shipped to executors; a full public-suffix list has about 10,000.
MAX_RULES = 1_000_000


def _ascii_label(label: str) -> str:
    if label.isascii():
        return label
    return "xn--" + label.encode("punycode").decode("ascii")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _spellings(keys: pd.Series) -> pd.Series:
    """The rule key plus every spelling with non-ASCII labels written as punycode."""

    def variants(key: str) -> list[str]:
        labels = key.split(".")
        options = [sorted({lab, _ascii_label(lab)}) for lab in labels]
        return [".".join(p) for p in itertools.product(*options)]

    return keys.map(variants)


def prepare_suffix_rules(rules: DataFrame) -> DataFrame:
    """Rules table keyed by suffix text, with flags for plain, wildcard-base and exception rules."""
    r = rules.filter(F.col("section") == "icann").select(F.lower(strip("rule")).alias("rule"))
    r = r.filter(F.col("rule") != "")
    kind = (
        F.when(F.col("rule").startswith("!"), F.lit("exception"))
        .when(F.col("rule").startswith("*."), F.lit("wildcard"))
        .otherwise(F.lit("plain"))
    )
    key = (
        F.when(kind == "exception", F.expr("substring(rule, 2)"))
        .when(kind == "wildcard", F.expr("substring(rule, 3)"))
        .otherwise(F.col("rule"))
    )
    r = r.select(kind.alias("kind"), key.alias("key"))
    r = r.select("kind", F.explode(_spellings(F.col("key"))).alias("key"))
    return r.groupBy("key").agg(
        F.max((F.col("kind") == "plain").cast("int")).alias("is_rule"),
        F.max((F.col("kind") == "wildcard").cast("int")).alias("has_wildcard"),
        F.max((F.col("kind") == "exception").cast("int")).alias("is_exception"),
        F.max(F.size(F.split("key", r"\."))).alias("depth"),
    )


_PREPARED: dict[tuple[str, int], tuple[DataFrame, int]] = {}


def prepared_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Prepared rules (materialized once per session and rules plan) and their deepest key."""
    key = (rules.sparkSession.sparkContext.applicationId, rules.semanticHash())
    if key not in _PREPARED:
        # Materialized once, so URL plans read plain rows and run no Python.
        prepared = prepare_suffix_rules(rules).checkpoint()
        depth = int(prepared.agg(F.max("depth")).collect()[0][0] or 0)
        _PREPARED[key] = (bounded_broadcast(prepared.select("key", "is_rule", "has_wildcard", "is_exception"), MAX_RULES), depth)
    return _PREPARED[key]


def _candidate(lower_labels: Column, n: Column, d: int) -> Column:
    return F.when(n >= d, F.array_join(F.slice(lower_labels, -d, d), "."))


def url_host(url: Column) -> Column:
    """The host whose suffix is split, with every kind of label dot written as '.'."""
    return F.regexp_replace(suffix_host(url), _DOTS, ".")


def split_domains(df: DataFrame, url_col: str, rules: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``subdomain``, ``domain`` and ``suffix`` columns for the URL column.

    ``rules`` is a suffix-rules table (``rule``, ``section``). Output case follows
    the input; matching ignores case.
    """
    side, max_key_depth = prepared_rules(rules)
    depth = max_key_depth + 1

    tmp = "__sd_"
    out = df.withColumn(f"{tmp}host", url_host(F.col(url_col)))
    labels = F.split(F.col(f"{tmp}host"), r"\.", -1)
    out = out.withColumn(f"{tmp}labels", labels)
    out = out.withColumn(f"{tmp}lower", F.transform(F.col(f"{tmp}labels"), lambda x: F.lower(x)))
    out = out.withColumn(f"{tmp}n", F.size(F.col(f"{tmp}labels")))
    n = F.col(f"{tmp}n")
    for d in range(1, depth + 1):
        cand = f"{tmp}c{d}"
        out = out.withColumn(cand, _candidate(F.col(f"{tmp}lower"), n, d))
        joined = side.select(
            F.col("key").alias(f"{tmp}k{d}"),
            F.col("is_rule").alias(f"{tmp}r{d}"),
            F.col("has_wildcard").alias(f"{tmp}w{d}"),
            F.col("is_exception").alias(f"{tmp}e{d}"),
        )
        out = out.join(joined, out[cand] == joined[f"{tmp}k{d}"], "left").drop(f"{tmp}k{d}", cand)

    def flag(name: str, d: int) -> Column:
        return F.coalesce(F.col(f"{tmp}{name}{d}"), F.lit(0)) == 1

    plain = [F.when(flag("r", d), F.lit(d)) for d in range(1, depth + 1)]
    wild = [F.when(flag("w", d - 1) & (n >= d), F.lit(d)) for d in range(2, depth + 1)]
    exc = [F.when(flag("e", d), F.lit(d - 1)) for d in range(1, depth + 1)]
    best = F.greatest(F.lit(0), *plain, *wild)
    exception_depth = F.coalesce(*exc) if exc else F.lit(None)
    sdepth = F.coalesce(exception_depth, best)
    out = out.withColumn(f"{tmp}s", sdepth)
    s = F.col(f"{tmp}s")
    lab = F.col(f"{tmp}labels")
    suffix = F.when(s > 0, F.array_join(F.slice(lab, n - s + 1, s), ".")).otherwise(F.lit(""))
    domain = F.when(n - s >= 1, F.element_at(lab, n - s)).otherwise(F.lit(""))
    subdomain = F.when(n - s - 1 >= 1, F.array_join(F.slice(lab, F.lit(1), n - s - 1), ".")).otherwise(F.lit(""))
    h = F.col(f"{tmp}host")
    inner = F.regexp_extract(h, r"^\[(.*)\]\z", 1)
    is_v6 = (F.length(h) >= 4) & h.startswith("[") & h.endswith("]") & inner.rlike(rf"^{IPV6}\z")
    is_v4 = (s == 0) & (n == 4) & h.rlike(rf"^{IPV4_LENIENT}\z")
    whole = is_v6 | is_v4
    out = out.withColumn(f"{prefix}subdomain", F.when(whole, F.lit("")).otherwise(subdomain))
    out = out.withColumn(f"{prefix}domain", F.when(whole, h).otherwise(domain))
    out = out.withColumn(f"{prefix}suffix", F.when(whole, F.lit("")).otherwise(suffix))
    return out.drop(*[c for c in out.columns if c.startswith(tmp)])
