"""String expressions: UTF-16 lengths, form encoding, display names, e-mail checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail addresses accepted at registration and login: one '@', no blanks, a domain
# of two or more non-empty labels whose last label is one of these.
EMAIL_TLDS = ("com", "net", "org", "edu")
EMAIL_PATTERN = r"^[^@\s]+@([^@\s.]+\.)+(" + "|".join(EMAIL_TLDS) + r")\z"


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units, as browsers and JSON tooling count it."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def length_between(s: Column, low: int, high: int) -> Column:
    n = utf16_length(s)
    return F.coalesce((n >= low) & (n <= high), F.lit(False))


def is_email(s: Column) -> Column:
    return F.coalesce(s.rlike(EMAIL_PATTERN), F.lit(False))


def form_encode(s: Column) -> Column:
    """application/x-www-form-urlencoded value: space as '+', letters, digits and *-._ kept."""
    return F.url_encode(s)


def full_name(first: Column, last: Column) -> Column:
    """first + ' ' + last, NULL parts taken as empty."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def person(email: Column) -> Column:
    """The address that identifies a person: no outer spaces, lower case; NULL when blank."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))
