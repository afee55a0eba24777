"""ledgerline: retail sales ETL, reports and revenue models on PySpark.

The package cleans landed marketplace and international sales reports into
three report tables (daily_sales, sales_detail, international_sales), answers
dashboard questions over them, keeps them current as report files arrive or
stream in, and trains revenue models with MLlib.  Every step is a DataFrame
transformation that Spark plans and runs distributed; nothing row-level is
collected to the driver.

Layout:
    functions/  column expressions (null tokens, dates, numbers, codes, display text)
    sources/    readers for landed report tables and raw report CSV files
    operators/  DataFrame -> DataFrame steps (cleaning, loads, reports, checks, sketches)
    sinks/      table, CSV and JSON writers
    models/     features, split, model fitting and scoring
    plans/      end-to-end jobs taking (spark, source_dir)
    streaming/  Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
