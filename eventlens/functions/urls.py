"""Reading values out of request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_part(url: Column) -> Column:
    """The text between the first ``?`` and any ``#``; empty when there is none."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def query_param(url: Column, key: str) -> Column:
    """First value of parameter ``key`` in the query part, percent-decoded; null if absent.

    Done with regular expressions rather than a URI parser, so a URL that is not
    a strictly valid URI (a raw space, for instance) still yields its parameters.
    """
    values = F.regexp_extract_all(query_part(url), F.lit(f"(?:^|&){key}=([^&]*)"), 1)
    return F.try_url_decode(F.try_element_at(values, F.lit(1)))
