"""Declared table schemas and the conformance of text fields to them.

The staging files hold text.  ``typed_purchase_lines`` turns purchase lines
into the declared types: integers and decimals that do not parse or fit become
NULL, invoice times are read from the two formats the sources use, and text is
cut to its declared length.  ``purchase_field_failures`` reports, instead of
hiding, every field that does not conform; ``strict`` loading raises on the
first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parse import (
    fitting,
    cut,
    invoice_timestamp,
    iso_date,
    trimmed_decimal,
    trimmed_integer,
)

# Declared column lists of the served tables (catalog DDL).
TRACKER_COLUMNS_DDL = "loan_category STRING, count BIGINT, insert_date STRING"
PURCHASE_RAW_COLUMNS_DDL = (
    "InvoiceNo STRING, StockCode STRING, detail STRING, Quantity STRING, InvoiceDate STRING, "
    "UnitPrice STRING, customerid STRING, Country STRING, insert_date DATE"
)
PURCHASE_TYPED_COLUMNS_DDL = (
    "InvoiceNo STRING, StockCode STRING, detail STRING, Quantity INT, InvoiceDate TIMESTAMP_NTZ, "
    "UnitPrice DECIMAL(8,3), customerid INT, Country STRING, insert_date DATE"
)
REVIEW_COLUMNS_DDL = "cid STRING, positive_review BOOLEAN, insert_date STRING"
METRIC_COLUMNS_DDL = (
    "customerid INT, amount_spent DECIMAL(18,5), review_score INT, review_count INT, insert_date DATE"
)

# Declared text lengths (VARCHAR(n)) of purchase staging and review columns.
PURCHASE_TEXT_LENGTHS = {"InvoiceNo": 10, "StockCode": 20, "detail": 1000, "Country": 20}
REVIEW_TEXT_LENGTHS = {"cid": 100, "insert_date": 12}

UNIT_PRICE_TYPE = (8, 3)
AMOUNT_SPENT_TYPE = "decimal(18,5)"


class ConformanceError(ValueError):
    """A field does not parse or fit its declared type (strict loading)."""


def typed_purchase_lines(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Purchase lines with the declared types; one output row per input row.

    With ``keep_raw`` the uncut identifiers are kept beside the typed columns as
    ``invoice_raw``, ``stock_raw`` and ``country_raw``, for reports that group by
    the text exactly as sent."""
    p, s = UNIT_PRICE_TYPE
    extra = (
        [F.col("InvoiceNo").alias("invoice_raw"), F.col("StockCode").alias("stock_raw"), F.col("Country").alias("country_raw")]
        if keep_raw
        else []
    )
    return raw.select(
        cut("InvoiceNo", PURCHASE_TEXT_LENGTHS["InvoiceNo"]).alias("InvoiceNo"),
        cut("StockCode", PURCHASE_TEXT_LENGTHS["StockCode"]).alias("StockCode"),
        cut("detail", PURCHASE_TEXT_LENGTHS["detail"]).alias("detail"),
        trimmed_integer("Quantity").alias("Quantity"),
        invoice_timestamp("InvoiceDate").alias("InvoiceDate"),
        trimmed_decimal("UnitPrice", p, s).alias("UnitPrice"),
        trimmed_integer("customerid").alias("customerid"),
        cut("Country", PURCHASE_TEXT_LENGTHS["Country"]).alias("Country"),
        F.col("insert_date").cast("date").alias("insert_date"),
        *extra,
    )


def line_value(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Quantity x UnitPrice; NULL when either factor is NULL (returns are negative)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    u = F.col(price) if isinstance(price, str) else price
    return q * u


def money(total: Column) -> Column:
    """A money total in the declared ``decimal(18,5)``; an error if it does not fit."""
    return fitting(total, AMOUNT_SPENT_TYPE, "money total")


def purchase_field_failures(raw: DataFrame) -> DataFrame:
    """One row per non-NULL field that does not parse or fit its declared type.

    Columns ``InvoiceNo``, ``StockCode``, ``insert_date`` (raw), ``column`` and
    ``raw_value``.  Repeated rows give one row per copy."""
    p, s = UNIT_PRICE_TYPE
    checks = [
        ("Quantity", trimmed_integer("Quantity").isNull()),
        ("customerid", trimmed_integer("customerid").isNull()),
        ("UnitPrice", trimmed_decimal("UnitPrice", p, s).isNull()),
        ("InvoiceDate", invoice_timestamp("InvoiceDate").isNull()),
    ] + [(name, F.length(name) > n) for name, n in PURCHASE_TEXT_LENGTHS.items()]
    failures = F.array_compact(
        F.array(
            *[
                F.when(F.col(name).isNotNull() & bad, F.struct(F.lit(name).alias("column"), F.col(name).alias("raw_value")))
                for name, bad in checks
            ]
        )
    )
    return raw.select(
        "InvoiceNo", "StockCode", F.col("insert_date").cast("date").alias("insert_date"),
        F.explode(failures).alias("failure"),
    ).select("InvoiceNo", "StockCode", "insert_date", "failure.column", "failure.raw_value")


def refused_load_dates(raw: DataFrame) -> DataFrame:
    """The first failing field of every load date that has one, and the error it gives.

    First by invoice, stock code, the column's place in the table and value, NULL
    before text."""
    place = F.array_position(F.array(*[F.lit(c) for c in raw.columns]), F.col("column"))
    field = F.struct("InvoiceNo", "StockCode", place.alias("place"), "raw_value", "column")
    first = purchase_field_failures(raw).groupBy("insert_date").agg(F.min(field).alias("field"))
    message = F.format_string(
        "load date %s is refused: %s value '%s' does not fit its declared type",
        F.col("insert_date").cast("string"), "field.column", "field.raw_value",
    )
    return first.select(
        "insert_date", "field.InvoiceNo", "field.StockCode", "field.column", "field.raw_value", message.alias("message")
    )


def strict_typed_purchase_lines(raw: DataFrame) -> DataFrame:
    """Typed lines, raising ``ConformanceError`` if any field does not conform."""
    first = refused_load_dates(raw).orderBy("insert_date").first()
    if first:
        raise ConformanceError(first["message"])
    return typed_purchase_lines(raw)


def review_customer_id(c: Column | str = "cid") -> Column:
    """A reviewer id read as an integer customer id (blanks ignored, leading zeros
    allowed); NULL for NULL or non-numeric ids, which match no customer."""
    return trimmed_integer(c)


def review_date(c: Column | str = "insert_date") -> Column:
    """A review's load date, valid only when written YYYY-MM-DD."""
    return iso_date(c)


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with the declared columns: ids and dates as text cut to their lengths."""
    return reviews.select(
        cut("cid", REVIEW_TEXT_LENGTHS["cid"]).alias("cid"),
        F.col("positive_review").cast("boolean").alias("positive_review"),
        cut("insert_date", REVIEW_TEXT_LENGTHS["insert_date"]).alias("insert_date"),
    )

