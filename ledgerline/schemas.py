"""Schemas of the landed report tables and of the three report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed marketplace report: one row per CSV line, file id and line number added.
MARKET_REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("batch_id", T.LongType()),
    ("line_no", T.LongType()),
    ("order_id", T.StringType()),
    ("order_date", T.StringType()),
    ("status", T.StringType()),
    ("fulfilment", T.StringType()),
    ("sales_channel", T.StringType()),
    ("ship_service_level", T.StringType()),
    ("style", T.StringType()),
    ("sku", T.StringType()),
    ("category", T.StringType()),
    ("size", T.StringType()),
    ("asin", T.StringType()),
    ("courier_status", T.StringType()),
    ("qty", T.DoubleType()),
    ("currency", T.StringType()),
    ("amount", T.DoubleType()),
    ("ship_city", T.StringType()),
    ("ship_state", T.StringType()),
    ("ship_postal_code", T.StringType()),
    ("ship_country", T.StringType()),
    ("promotion_ids", T.StringType()),
    ("b2b", T.BooleanType()),
    ("fulfilled_by", T.StringType()),
]
MARKET_REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MARKET_REPORT_COLUMNS])
# Columns the cleaning steps cannot do without.
MARKET_REQUIRED = ("order_id", "order_date", "status", "fulfilment", "sku",
                   "category", "size", "qty", "amount", "b2b")

# Landed international report: nine text fields plus the text of any extra fields.
INTL_REPORT_FIELDS = ("sale_date", "months", "customer", "style", "sku", "size",
                      "pcs", "rate", "gross_amt")
INTL_REPORT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in INTL_REPORT_FIELDS]
    + [T.StructField("overflow", T.StringType())]
)
INTL_REQUIRED = ("sale_date", "customer", "sku", "pcs", "rate", "gross_amt")

REPORT_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("checksum", T.StringType()),
])

DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_quantity", T.DoubleType()),
    T.StructField("order_count", T.LongType()),
])

SALES_DETAIL_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("fulfilment", T.StringType()),
    T.StructField("b2b", T.BooleanType()),
])

INTERNATIONAL_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("customer", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
])

REPORT_TABLE_SCHEMAS = {
    "daily_sales": DAILY_SALES_SCHEMA,
    "sales_detail": SALES_DETAIL_SCHEMA,
    "international_sales": INTERNATIONAL_SALES_SCHEMA,
}
