"""Lenient readers for text extract columns.

Every extract column arrives as text.  These helpers turn it into typed
values without ever failing a row: anything that does not read cleanly
becomes NULL, so the cleaning operators can count and reject it.  All of
them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text: Unicode white space as
# Python's str.isspace() sees it (ASCII tab to carriage return, the
# information separators 0x1C-0x1F, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

# Text flags that mean true; compared lower-cased.
TRUE_TOKENS = ("true", "1", "yes")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove all leading and trailing white space, Unicode included.

    A character-set trim rather than a regular expression: it stays a
    simple scan inside generated code."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalise_sku(c: str | Column) -> Column:
    """One spelling per SKU: surrounding white space removed, then upper case.

    Idempotent, and blind to case and surrounding white space.  NULL stays
    NULL (it is never turned into text).
    """
    return F.upper(strip_space(c))


def parse_mixed_dates(c: str | Column) -> Column:
    """Read ``yyyy-M-d`` (four-digit year), else ``d/M/yyyy``, else NULL.

    Impossible dates (``2026-13-45``, ``2026-02-30``) are NULL.  White space
    is not removed, so padded text does not read.
    """
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-M-d")),
        F.when(c.rlike(_DAY_FIRST_DATE), F.try_to_date(c, "d/M/yyyy")),
    )


def read_int(c: str | Column, allow_point_zero: bool = False) -> Column:
    """Trimmed text that is an optionally signed integer, else NULL.

    With ``allow_point_zero`` a trailing ``.0`` is accepted (``1.0`` -> 1).
    Values outside the INT range are NULL.
    """
    t = strip_space(_col(c))
    pattern = r"^[+-]?[0-9]+(\.0)?$" if allow_point_zero else r"^[+-]?[0-9]+$"
    digits = F.regexp_replace(t, r"\.0$", "") if allow_point_zero else t
    return F.when(t.rlike(pattern), digits.try_cast("int"))


def read_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places, else NULL.

    Accepts an optional sign, digits and one decimal point; exponents and
    words (``n/a``) do not read.  A value too wide for the target is NULL.
    """
    t = strip_space(_col(c))
    wide = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("decimal(38,18)"))
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def read_timestamp(c: str | Column) -> Column:
    """Read exactly ``YYYY-MM-DD HH:MM:SS`` as TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    parts = [F.regexp_extract(c, _TIMESTAMP, i).try_cast("int") for i in range(1, 7)]
    return F.when(
        c.rlike(_TIMESTAMP),
        F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")),
    )


def read_flag(c: str | Column, true_tokens: tuple[str, ...] = TRUE_TOKENS) -> Column:
    """True when the lower-cased text is one of ``true_tokens``, else false (NULL too)."""
    return F.coalesce(F.lower(_col(c)).isin(*true_tokens), F.lit(False))


def date_key(c: str | Column) -> Column:
    """``YYYYMMDD`` integer key of a date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
