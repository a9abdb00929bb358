"""Column expressions that read text fields as typed values.

Every parser returns NULL for a value that does not parse, so a single bad
field never fails a load; the strict checks in ``tallylake.functions.schemas``
report such fields instead.  All parsing is built from Spark SQL functions and
stays inside whole-stage code generation.

Regular expressions end with ``\\z`` rather than ``$``: in Java's engine ``$``
also matches before a final line break, which would accept ``"12\\n"``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An optional minus, digits, and optionally a point followed by digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# The same, and the digits before the point may carry commas as thousands separators.
GROUPED_DECIMAL_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal text with an optional sign; digits may sit on either side of the point.
SIGNED_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Calendar date as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
# Calendar date as DD/MM/YYYY.
DAY_FIRST_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
# Invoice time as 'YYYY-MM-DD HH:MM:SS'.
ISO_TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
# Invoice time as 'MM/DD/YYYY HH:MM'.
US_TIMESTAMP_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number (no blanks, signs other than
    a leading minus, or thousands separators); False for anything else or NULL."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def fitting(value: Column, kind: str, what: str) -> Column:
    """``value`` as the given type; a value too large for it is an error, not a NULL."""
    cast = value.try_cast(kind)
    too_large = F.raise_error(F.concat(F.lit(f"{what} does not fit {kind}: "), value.cast("string")))
    return F.when(value.isNotNull() & cast.isNull(), too_large.cast(kind)).otherwise(cast)


def plain_decimal(c: Column | str, precision: int = 38, scale: int = 16) -> Column:
    """Read plain decimal text as ``decimal(precision, scale)``; NULL otherwise.

    A readable number too large for the type is an error, so no sum can miss it."""
    c = _col(c)
    return F.when(is_plain_decimal(c), fitting(c, f"decimal({precision},{scale})", "amount"))


def readable_money(c: Column | str) -> Column:
    """The sum of all plain decimals, rounded to the cent once at the end; NULL if there are none."""
    return fitting(F.sum(plain_decimal(c)), "decimal(22,2)", "total")


def plain_double(c: Column | str) -> Column:
    """Read plain decimal text as a double; NULL otherwise."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def trimmed_integer(c: Column | str) -> Column:
    """Read integer text, ignoring surrounding blanks, as an int.

    Leading zeros are allowed; anything else, or a value outside the int
    range, gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def trimmed_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Read decimal text, ignoring surrounding blanks, as ``decimal(p, s)``.

    A value that does not fit the declared precision gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def grouped_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Read decimal text such as '1,234.50', ignoring surrounding blanks, as ``decimal(p, s)``.

    Further decimals are rounded, halves away from zero.  Anything else, or a
    value too large for the type, gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(GROUPED_DECIMAL_PATTERN), F.translate(t, ",", "").try_cast(f"decimal({precision},{scale})"))


def iso_date(c: Column | str) -> Column:
    """Read 'YYYY-MM-DD' text as a date; impossible dates and other shapes give NULL."""
    c = _col(c)
    return F.when(
        c.rlike(ISO_DATE_PATTERN),
        F.try_to_date(c, "yyyy-MM-dd"),
    )


def day_first_date(c: Column | str) -> Column:
    """Read 'DD/MM/YYYY' text as a date; NULL otherwise."""
    c = _col(c)
    return F.when(
        c.rlike(DAY_FIRST_DATE_PATTERN),
        F.try_to_date(
            F.concat_ws(
                "-",
                F.regexp_extract(c, DAY_FIRST_DATE_PATTERN, 3),
                F.lpad(F.regexp_extract(c, DAY_FIRST_DATE_PATTERN, 2), 2, "0"),
                F.lpad(F.regexp_extract(c, DAY_FIRST_DATE_PATTERN, 1), 2, "0"),
            ),
            "yyyy-MM-dd",
        ),
    )


def iso_or_day_first_date(c: Column | str) -> Column:
    """Read a date written either as 'YYYY-MM-DD' or as 'DD/MM/YYYY'."""
    return F.coalesce(iso_date(c), day_first_date(c))


def invoice_timestamp(c: Column | str) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' or 'MM/DD/YYYY HH:MM' as a zone-less timestamp.

    One pattern test picks the format; the parts are then cut out by position
    (fixed-width form) or by splitting on the separators, and assembled with
    ``try_make_timestamp_ntz``, so the result does not depend on the session
    time zone and impossible values give NULL."""
    c = _col(c)

    def num(part: Column) -> Column:
        return part.cast("int")

    iso = F.try_make_timestamp_ntz(
        years=num(F.substring(c, 1, 4)),
        months=num(F.substring(c, 6, 2)),
        days=num(F.substring(c, 9, 2)),
        hours=num(F.substring(c, 12, 2)),
        mins=num(F.substring(c, 15, 2)),
        secs=num(F.substring(c, 18, 2)),
    )
    parts = F.split(c, "[/ :]")
    us = F.try_make_timestamp_ntz(
        years=num(parts[2]), months=num(parts[0]), days=num(parts[1]), hours=num(parts[3]), mins=num(parts[4]),
        secs=F.lit(0),
    )
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), iso).when(c.rlike(US_TIMESTAMP_PATTERN), us)


def cut(c: Column | str, length: int) -> Column:
    """Keep at most ``length`` characters, as a ``VARCHAR(length)`` column stores them."""
    return F.substring(_col(c), 1, length)


def normalize_label_text(value: str | None) -> str | None:
    """Fold a label's spelling: Unicode NFC, surrounding white space removed,
    Unicode upper case.  Applying it twice changes nothing."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).strip().upper()
    return unicodedata.normalize("NFC", folded)


def normalize_label(c: Column | str) -> Column:
    """Vectorised ``normalize_label_text`` over a string column (a pandas UDF).

    Spark has no Unicode normalisation function, so this runs in Python; callers
    apply it to distinct values after aggregating, never to every input row.
    The function is built here, as a closure, so it is shipped to the Python
    workers by value and they need nothing but the standard library."""

    def fold(values: pd.Series) -> pd.Series:
        def one(value: str) -> str:
            folded = unicodedata.normalize("NFC", value).strip().upper()
            return unicodedata.normalize("NFC", folded)

        return values.map(one, na_action="ignore")

    return F.pandas_udf(fold, StringType())(_col(c))
