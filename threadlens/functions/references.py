"""Reference patterns: user, community and URL mentions in comment text.

Patterns are case-sensitive and unanchored; kinds are independent, so a URL whose
path holds ``/r/x`` also yields a community reference. Names stop at the first
character outside ASCII letters, digits and underscore (``/u/renée`` gives
``/u/ren``), and URLs run to the next ASCII white-space character, keeping any
trailing punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_PATTERN = r"/u/[A-Za-z0-9_]+"
COMMUNITY_PATTERN = r"/r/[A-Za-z0-9_]+"
URL_PATTERN = r"https://[^ \t\n\x0B\f\r]+"

# Kind names in output order, with the pattern each one matches.
REFERENCE_KINDS = (("user", USER_PATTERN), ("community", COMMUNITY_PATTERN), ("url", URL_PATTERN))

# A user mention with the name as group 1.
USER_NAME_PATTERN = r"/u/([A-Za-z0-9_]+)"

# Host part of a URL reference: after the scheme, up to '/', '?', '#' or ')'.
URL_HOST_PATTERN = r"^https://([^/?#)]*)"


def first_references(text: Column) -> Column:
    """``array<struct<kind, reference>>``: the first match of each kind, 0 to 3 items.

    One scan of the text yields all kinds, instead of a union of three scans.
    """
    found = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.regexp_extract(text, pattern, 0).alias("reference"))
            for kind, pattern in REFERENCE_KINDS
        ]
    )
    return F.filter(found, lambda r: r["reference"] != F.lit(""))


def all_references(text: Column) -> Column:
    """``array<struct<kind, occurrence, reference>>``: every match of each kind.

    Each kind is scanned left to right; a match resumes the search right after the
    previous one. ``occurrence`` counts from 1 within a kind.
    """
    per_kind = [F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), _numbered(kind)) for kind, pattern in REFERENCE_KINDS]
    return F.coalesce(F.concat(*per_kind), F.array().cast("array<struct<kind:string,occurrence:int,reference:string>>"))


def _numbered(kind: str):
    def make(ref: Column, i: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (i + 1).alias("occurrence"), ref.alias("reference"))

    return make


def mentioned_users(text: Column) -> Column:
    """Every mentioned user name, without the ``/u/`` prefix, in order."""
    return F.regexp_extract_all(text, F.lit(USER_NAME_PATTERN), 1)


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, URL_HOST_PATTERN, 1))
