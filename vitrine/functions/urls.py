"""Extract components from logged URLs, which may be malformed or lack a scheme.

These are plain string operations: they preserve case, do no URL decoding and never fail on invalid input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.expressions import Expr, to_column

# Schemes stripped before a URL is parsed, in order of removal.
APP_SCHEMES = ("android-app://",)
WEB_SCHEMES = ("http://", "https://")


def url_host(url: Expr) -> Column:
    """Extract the host and any port: the text between the scheme and the first ``/`` or ``?``."""
    before_query = F.substring_index(
        _strip_schemes(url, APP_SCHEMES + WEB_SCHEMES), "?", 1
    )
    return F.substring_index(before_query, "/", 1)


def url_path(url: Expr) -> Column:
    """Extract the path: the text between the first ``/`` after the scheme and the query string.

    A URL with a query string but no slash has an empty path; one with neither is treated as a bare path.
    """
    return F.regexp_extract(
        _strip_schemes(url, WEB_SCHEMES), r"\A(?:[^/]*+/|(?![^?]*+\?))([^?]*)", 1
    )


def url_parameter(url: Expr, name: str) -> Column:
    """Extract the value after the first ``name=`` (even within a longer name) up to ``&``. Null if absent or empty."""
    prefix = re.escape(f"{name}=")
    return F.nullif(
        F.regexp_extract(to_column(url), rf"{prefix}([^&]*?)(?:&|{prefix}|\z)", 1),
        F.lit(""),
    )


def _strip_schemes(url: Expr, schemes: tuple[str, ...]) -> Column:
    text = to_column(url)
    for scheme in schemes:
        text = F.replace(text, F.lit(scheme))
    return text
