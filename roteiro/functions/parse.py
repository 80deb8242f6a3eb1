"""Typed readings of the feeds' text values: money, day-first dates, times, codes, yes/no.

Every reader returns null for text that does not fit, and ``*_ok`` tells a value that
fits apart from one that fails. All are built-in expressions, so they stay in codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = r"\A-?[0-9]+(,[0-9]{1,2})?\z"
UNSIGNED_DECIMAL = r"\A[0-9]+(,[0-9]{1,2})?\z"
DAY_FIRST_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
TIME_OF_DAY = r"\A([0-9]:[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)\z"
STRICT_TIME_OF_DAY = r"\A([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"
DIGITS = r"\A[0-9]+\z"
MONEY_TYPE = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_ok(c) -> Column:
    """True when the text is money: optional '-', digits, optional ',' and 1-2 digits."""
    return _col(c).rlike(MONEY)


def money(c) -> Column:
    """Money text with a decimal comma as decimal(18,2); anything else is null."""
    col = _col(c)
    return F.when(money_ok(col), F.regexp_replace(col, ",", ".").try_cast(MONEY_TYPE))


def date_ok(c) -> Column:
    """True when the text is exactly dd/MM/yyyy and names a real calendar day."""
    return date(c).isNotNull()


def date(c) -> Column:
    """Parse exactly two-digit day, two-digit month and four-digit year into a date."""
    col = _col(c)
    return F.when(col.rlike(DAY_FIRST_DATE), F.try_to_date(col, "dd/MM/yyyy"))


def time_ok(c, strict: bool = False) -> Column:
    """True for H:mm or HH:mm[:ss] with hours 0-23 (only HH:mm[:ss] when ``strict``)."""
    return _col(c).rlike(STRICT_TIME_OF_DAY if strict else TIME_OF_DAY)


def time_text(c, strict: bool = False) -> Column:
    """Normalise a time of day to 'HH:mm:ss'; text that is not a time gives null."""
    col = _col(c)
    parts = F.split(col, ":")
    hh = F.lpad(F.get(parts, 0), 2, "0")
    ss = F.coalesce(F.get(parts, 2), F.lit("00"))
    return F.when(time_ok(col, strict), F.concat_ws(":", hh, F.get(parts, 1), ss))


def digits_ok(c) -> Column:
    return _col(c).rlike(DIGITS)


def code(c, type_: str = "int") -> Column:
    """All-digit text as a number (leading zeros dropped); other text, or overflow, null."""
    col = _col(c)
    return F.when(digits_ok(col), col.try_cast(type_))


def yes_no(c) -> Column:
    """'SIM' as true and 'NÃO' as false, ignoring case and surrounding blanks."""
    flag = F.upper(F.trim(_col(c)))
    return F.when(flag == "SIM", F.lit(True)).when(flag == "NÃO", F.lit(False))
