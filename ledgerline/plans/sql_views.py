"""Reference SQL of the cleaning stages, written for DuckDB.

These common table expressions restate, in plain SQL over the landed tables
``market_report``, ``intl_report`` and ``report_batches``, what the DataFrame
steps compute.  The tests run them in DuckDB and compare results; the query
modules build their own reference SQL on top of them.
"""

from __future__ import annotations

from ledgerline.functions.nulls import NULL_TOKENS
from ledgerline.schemas import MARKET_REPORT_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _mdy(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') THEN "
            f"try(make_date(CASE WHEN split_part({c}, '-', 3)::INT >= 69 THEN 1900 ELSE 2000 END "
            f"+ split_part({c}, '-', 3)::INT, split_part({c}, '-', 1)::INT, "
            f"split_part({c}, '-', 2)::INT)) END")


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({c} AS DOUBLE) END")



def _scanned_market_column(name: str, dtype: str) -> str:
    if name in ("batch_id", "line_no", "b2b"):
        return name
    if dtype == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return f"{_tok(name)} AS {name}"


# Marketplace report with null tokens and NaN read as NULL.
SCANNED_MARKETPLACE_SQL = (
    "SELECT " + ", ".join(_scanned_market_column(n, t.typeName()) for n, t in MARKET_REPORT_COLUMNS)
    + " FROM market_report"
)

# Shipped marketplace lines, dated, with filled dimensions and measures.
CLEAN_MARKETPLACE_SQL = f"""
SELECT batch_id, line_no, order_id, {_mdy('order_date')} AS date, status, fulfilment, sku, asin,
       coalesce(category, 'Unknown') AS category, coalesce(size, 'Unknown') AS size,
       qty, amount, b2b, coalesce(amount, 0.0) AS total_revenue, coalesce(qty, 0.0) AS quantity
FROM ({SCANNED_MARKETPLACE_SQL}) s
WHERE status IN ('Shipped', 'Shipped - Delivered to Buyer')
"""

# daily_sales over the cleaned marketplace lines.
DAILY_SALES_SQL = f"""
SELECT date, category, sum(total_revenue) AS total_revenue, sum(quantity) AS total_quantity,
       count(order_id) AS order_count
FROM ({CLEAN_MARKETPLACE_SQL}) c WHERE date IS NOT NULL GROUP BY date, category
"""

# sales_detail over the cleaned marketplace lines.
SALES_DETAIL_SQL = f"""
SELECT order_id, date, sku, category, size, qty AS quantity, amount, status, fulfilment, b2b
FROM ({CLEAN_MARKETPLACE_SQL}) c
"""

_INTL_TEXT = ("sale_date", "months", "customer", "style", "sku", "size", "pcs", "rate", "gross_amt")

# International report without over-long lines, null tokens read as NULL.
SCANNED_INTERNATIONAL_SQL = (
    "SELECT batch_id, line_no, " + ", ".join(f"{_tok(c)} AS {c}" for c in _INTL_TEXT)
    + " FROM intl_report WHERE overflow IS NULL"
)

# International lines with numbers and dates parsed; failing lines dropped.
CLEAN_INTERNATIONAL_SQL = f"""
SELECT * FROM (
  SELECT batch_id, line_no, {_mdy('sale_date')} AS date, months, customer, style, sku, size,
         {_num('pcs')} AS pcs, {_num('rate')} AS rate, {_num('gross_amt')} AS gross_amt
  FROM ({SCANNED_INTERNATIONAL_SQL}) s
) p
WHERE pcs IS NOT NULL AND rate IS NOT NULL AND gross_amt IS NOT NULL AND date IS NOT NULL
"""

# international_sales: first line in report order per (date, customer, sku).
INTERNATIONAL_SALES_SQL = f"""
SELECT date, customer, sku, quantity, revenue FROM (
  SELECT date, customer, sku, pcs AS quantity, gross_amt AS revenue,
         row_number() OVER (PARTITION BY date, customer, sku ORDER BY batch_id, line_no) AS rn
  FROM ({CLEAN_INTERNATIONAL_SQL}) c
) r WHERE rn = 1
"""


def mdy_sql(c: str) -> str:
    """The M-D-YY date rule as a DuckDB expression over column ``c``."""
    return _mdy(c)


def number_sql(c: str) -> str:
    """The plain-number rule as a DuckDB expression over column ``c``."""
    return _num(c)


def null_token_sql(c: str) -> str:
    """The null-token rule as a DuckDB expression over column ``c``."""
    return _tok(c)
