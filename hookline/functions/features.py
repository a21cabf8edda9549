"""The 27 lexical URL features as native column expressions.

Every feature is a function of the decoded URL ``u``, its parts (``scheme``,
``netloc``, ``path``, ``query``, ``fragment``) and its suffix split
(``subdomain``, ``domain``, ``suffix``). ``FEATURE_BUILDERS`` maps each output
name to its expression builder in the fixed output order; callers may choose a
subset or add their own entries, and all of them land in one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hookline.functions.text import DIGIT_CLASS, NON_ALNUM_CLASS, count_literal, count_matches, longest_run, strip
from hookline.functions.urls import is_ip_netloc

# Credential words that, followed by "=", mark a query as carrying credentials.
CREDENTIAL_WORDS = ["user", "username", "uid", "password", "pwd", "secret", "key", "token", "cred"]

# Case-sensitive words whose presence anywhere in the URL marks it as suspicious.
SUSPICIOUS_WORDS = [
    "login", "signin", "log-in", "sign-in", "account", "verify", "secure", "update", "confirm",
    "webscr", "safe", "ssl", "security", "admin", "protection", "bank", "credit", "payment",
    "invoice", "bill", "checkout", "transfer", "support",
]

# Hosts of well-known URL shortening services, matched against the exact netloc.
SHORTENER_HOSTS = [
    "bit.ly", "tinyurl.com", "goo.gl", "t.co", "t.ly", "ow.ly", "cutt.ly", "is.gd", "v.gd",
    "buff.ly", "rebrand.ly", "shorturl.at", "shrtco.de", "rb.g", "tiny.cc", "youtu.be",
    "lnkd.in", "wp.me", "amzn.to", "g.co",
]


@dataclass(frozen=True)
class UrlContext:
    """Columns a feature may read: decoded URL, parts and suffix split."""

    u: Column
    scheme: Column
    netloc: Column
    path: Column
    query: Column
    fragment: Column
    subdomain: Column
    domain: Column
    suffix: Column


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _ratio(count: Column, ctx: UrlContext) -> Column:
    n = F.length(ctx.u)
    return F.when(n > 0, count.cast("double") / n.cast("double")).otherwise(F.lit(0.0))


def _alternation(words: list[str]) -> str:
    import re

    return "(?:" + "|".join(re.escape(w) for w in words) + ")"


def number_of_special_chars(ctx: UrlContext) -> Column:
    return count_matches(ctx.u, NON_ALNUM_CLASS)


def char_continuation_rate(ctx: UrlContext) -> Column:
    total = longest_run(ctx.u, "[a-zA-Z]+") + longest_run(ctx.u, "[0-9]+") + longest_run(ctx.u, "[^a-zA-Z0-9]+")
    return _ratio(total, ctx)


def number_of_subdirectories(ctx: UrlContext) -> Column:
    p = F.btrim(ctx.path, F.lit("/"))
    return F.when(p == "", F.lit(0)).otherwise(F.size(F.split(p, "/", -1)))


def number_of_query_params(ctx: UrlContext) -> Column:
    parts = F.split(ctx.query, "&", -1)
    return F.size(F.filter(parts, lambda x: strip(x) != ""))


def has_credentials(ctx: UrlContext) -> Column:
    in_netloc = ctx.netloc.rlike("^[^@]*:[^@]*@")
    in_query = F.lower(ctx.query).rlike(_alternation(CREDENTIAL_WORDS) + "=")
    return _flag(in_netloc | in_query)


def number_of_subdomains(ctx: UrlContext) -> Column:
    return F.when(ctx.subdomain == "", F.lit(0)).otherwise(count_literal(ctx.subdomain, ".") + 1)


FeatureBuilder = Callable[[UrlContext], Column]

# Output name -> expression builder, in the fixed feature-table order.
FEATURE_BUILDERS: dict[str, FeatureBuilder] = {
    "url_length": lambda c: F.length(c.u),
    "number_of_slashes": lambda c: count_literal(c.u, "/"),
    "is_https": lambda c: _flag(c.scheme == "https"),
    "number_of_http_occurrences": lambda c: count_literal(F.lower(c.u), "http://"),
    "number_of_https_occurrences": lambda c: count_literal(F.lower(c.u), "https://"),
    "number_of_dots": lambda c: count_literal(c.u, "."),
    "is_ip": lambda c: _flag(is_ip_netloc(c.netloc)),
    "number_of_digits": lambda c: count_matches(c.u, "[0-9]"),
    "number_of_dashes": lambda c: count_literal(c.u, "-"),
    "has_at_symbol": lambda c: _flag(c.u.contains("@")),
    "number_of_double_slashes": lambda c: count_literal(c.u, "//"),
    "number_of_subdomains": number_of_subdomains,
    "number_of_dashes_in_domain": lambda c: count_literal(F.concat(c.subdomain, c.domain, c.suffix), "-"),
    "contains_query": lambda c: _flag(c.query != ""),
    "ratio_of_digits": lambda c: _ratio(count_matches(c.u, DIGIT_CLASS), c),
    "rare_top_level_domain": lambda c: _flag(c.suffix == ""),
    "number_of_special_chars": number_of_special_chars,
    "ratio_of_special_chars": lambda c: _ratio(number_of_special_chars(c), c),
    "number_of_subdirectories": number_of_subdirectories,
    "number_of_query_params": number_of_query_params,
    "tld_length": lambda c: F.length(c.suffix),
    "has_fragment_identifier": lambda c: _flag(c.fragment != ""),
    "has_credentials": has_credentials,
    "is_known_shortening_service": lambda c: _flag(c.netloc.isin(SHORTENER_HOSTS)),
    "domain_length": lambda c: F.length(strip(c.netloc)),
    "char_continuation_rate": char_continuation_rate,
    "suspicious_keywords": lambda c: _flag(c.u.rlike(_alternation(SUSPICIOUS_WORDS))),
}

FEATURE_NAMES: list[str] = list(FEATURE_BUILDERS)

DOUBLE_FEATURES = {"ratio_of_digits", "ratio_of_special_chars", "char_continuation_rate"}

COUNT_FEATURES = [
    "url_length", "number_of_slashes", "number_of_http_occurrences", "number_of_https_occurrences",
    "number_of_dots", "number_of_digits", "number_of_dashes", "number_of_double_slashes",
    "ratio_of_digits", "number_of_special_chars", "ratio_of_special_chars", "char_continuation_rate",
]
PART_FEATURES = [
    "is_https", "is_ip", "has_at_symbol", "contains_query", "number_of_subdirectories",
    "number_of_query_params", "has_fragment_identifier", "domain_length",
]
KEYWORD_FEATURES = ["has_credentials", "is_known_shortening_service", "suspicious_keywords"]
DOMAIN_FEATURES = ["number_of_subdomains", "number_of_dashes_in_domain", "rare_top_level_domain", "tld_length"]


def feature_columns(ctx: UrlContext, builders: Mapping[str, FeatureBuilder] | None = None) -> list[Column]:
    """The selected feature expressions, typed (INT, or DOUBLE for ratios) and named."""
    chosen = FEATURE_BUILDERS if builders is None else builders
    cols = []
    for name, build in chosen.items():
        kind = "double" if name in DOUBLE_FEATURES else "int"
        cols.append(build(ctx).cast(kind).alias(name))
    return cols
