"""URL decoding and splitting as native column expressions.

Spark's ``parse_url`` rejects or nulls exactly the URLs a phishing study cares
about (spaces, underscores, non-ASCII hosts, user info), so the split here is a
single anchored regex that follows the generic URL grammar of Python's
``urllib.parse.urlparse``. Decoding reuses ``url_decode`` behind three rewrites
that make it behave like ``urllib.parse.unquote`` (``+`` kept, bad escapes
kept, invalid UTF-8 replaced by U+FFFD per invalid byte sequence).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hookline.functions.text import strip

# Schemes for which urlparse cuts ";params" off the last path segment
# (urllib.parse.uses_params).
PARAM_SCHEMES = [
    "", "ftp", "hdl", "prospero", "http", "imap", "https", "shttp", "rtsp", "rtsps",
    "rtspu", "sip", "sips", "mms", "sftp", "tel",
]

_URL_GRAMMAR = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?\z"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_STRICT = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
# Dotted quad as the suffix splitter reads it: leading zeros allowed.
IPV4_LENIENT = r"(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)\.){3}(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"


def _ipv6_pattern() -> str:
    """Regex for an unbracketed IPv6 address as Python's ipaddress accepts it.

    Eight hextets, or fewer with one ``::`` standing for at least one zero
    hextet; the last two hextets may be written as a dotted quad; an optional
    ``%scope`` suffix.
    """
    h = "[0-9A-Fa-f]{1,4}"
    forms = [f"(?:{h}:){{7}}{h}", f"(?:{h}:){{6}}{IPV4_STRICT}"]
    for hi in range(0, 8):
        left = "" if hi == 0 else f"(?:{h}:){{{hi - 1}}}{h}"
        right = "" if hi == 7 else f"(?:{h}(?::{h}){{0,{6 - hi}}})?"
        forms.append(f"{left}::{right}")
    for hi in range(0, 6):
        left = "" if hi == 0 else f"(?:{h}:){{{hi - 1}}}{h}"
        forms.append(f"{left}::(?:{h}:){{0,{5 - hi}}}{IPV4_STRICT}")
    return "(?:" + "|".join(forms) + ")(?:%[^%]+)?"


IPV6 = _ipv6_pattern()
IP_NETLOC = rf"^(?:{IPV4_STRICT}|{IPV6})\z"


def decode_url(col: Column | str) -> Column:
    """Strip, then percent-decode once, as ``urllib.parse.unquote(url.strip())`` does."""
    s = strip(col)
    s = F.regexp_replace(s, r"\+", "%2B")
    s = F.regexp_replace(s, r"%(?![0-9A-Fa-f]{2})", "%25")
    # An encoded surrogate lead byte: rewrite to a byte that is invalid on its own, so each
    # byte of the sequence yields one U+FFFD as Python's "replace" handler does.
    s = F.regexp_replace(s, r"(?i)%ED(?=%[AB][0-9A-F])", "%FF")
    return F.url_decode(s)


def _pre_split(col: Column) -> Column:
    """Drop leading C0 controls and spaces, and every tab, CR and LF."""
    c = F.regexp_replace(col, r"[\t\r\n]", "")
    return F.regexp_replace(c, r"^[\x00-\x20]+", "")


def url_parts(col: Column | str) -> Column:
    """Struct of scheme, netloc, path, query and fragment of a (decoded) URL."""
    c = F.col(col) if isinstance(col, str) else col
    u = _pre_split(c)
    scheme = F.lower(F.regexp_extract(u, _URL_GRAMMAR, 1))
    netloc = F.regexp_extract(u, _URL_GRAMMAR, 2)
    raw_path = F.regexp_extract(u, _URL_GRAMMAR, 3)
    path = F.when(scheme.isin(PARAM_SCHEMES), F.regexp_replace(raw_path, r";[^/]*\z", "")).otherwise(raw_path)
    query = F.regexp_extract(u, _URL_GRAMMAR, 4)
    fragment = F.regexp_extract(u, _URL_GRAMMAR, 5)
    return F.struct(
        scheme.alias("scheme"),
        netloc.alias("netloc"),
        path.alias("path"),
        query.alias("query"),
        fragment.alias("fragment"),
    )


def is_ip_netloc(netloc: Column) -> Column:
    """The whole netloc is an IPv4 or bare IPv6 address (a port, user info or brackets fail)."""
    return netloc.rlike(IP_NETLOC)


def suffix_host(col: Column | str) -> Column:
    """The host the suffix splitter works on.

    Drop an optional ``scheme://`` (or a leading ``//``), cut at the first ``/``,
    ``?`` or ``#``, drop user info up to the last ``@``; a bracketed IPv6 host is
    kept with its brackets, otherwise drop a ``:port``, surrounding white space
    and trailing dots (ASCII or ideographic).
    """
    c = F.col(col) if isinstance(col, str) else col
    rest = F.regexp_replace(c, r"^(?:[A-Za-z0-9+.-]+:)?//", "")
    rest = F.regexp_extract(rest, r"^[^/?#]*", 0)
    after_user = F.regexp_extract(rest, r"(?s)([^@]*)\z", 1)
    bracketed = F.regexp_extract(after_user, r"^(\[[^\]]*\])", 1)
    host = strip(F.regexp_extract(after_user, r"^([^:]*)", 1))
    host = F.regexp_replace(host, "[.。．｡]+\\z", "")
    return F.when(bracketed != "", bracketed).otherwise(host)
