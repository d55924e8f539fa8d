"""Signed video-server links: ``prefix/call?query&checksum=sha1(call + query + secret)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import form_encode

STAGE_MEETING_ID = "stage"


def meeting_id(projectid: Column) -> Column:
    """'stage' for the main stage, else '0' followed by the project id."""
    return F.when(projectid.isNull(), F.lit(STAGE_MEETING_ID)) \
        .otherwise(F.concat(F.lit("0"), projectid.cast("string")))


def query(*pairs: tuple[str, Column]) -> Column:
    """Form-encoded ``k1=v1&k2=v2`` in the given order."""
    parts: list[Column] = []
    for i, (key, value) in enumerate(pairs):
        parts.append(F.lit(("&" if i else "") + key + "="))
        parts.append(form_encode(value.cast("string")))
    return F.concat(*parts)


def as_column(value: str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def signed_url(prefix: str | Column, call: str | Column, query_col: Column,
               secret: str | Column) -> Column:
    call_col = as_column(call)
    checksum = F.sha1(F.concat(call_col, query_col, as_column(secret)))
    return F.concat(as_column(prefix), F.lit("/"), call_col, F.lit("?"), query_col,
                    F.lit("&checksum="), checksum)
