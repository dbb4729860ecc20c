"""Text expressions over names and emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """first || ' ' || last; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def email_domain(email: str = "email") -> Column:
    """Second '@'-separated field, '' without an '@', NULL for a NULL email."""
    return F.split_part(F.col(email), F.lit("@"), F.lit(2))


def normalized_email(email: str = "email") -> Column:
    """Trimmed, lower-cased email when it has exactly one '@' with text on both sides."""
    e = F.lower(F.regexp_replace(F.col(email), r"^\s+|\s+$", ""))
    return F.when(e.rlike("^[^@]+@[^@]+$"), e)
