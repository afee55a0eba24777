"""End-to-end jobs.  Each public job takes ``(spark, source_dir)``, where
``source_dir`` holds the landed report tables as ``{name}.parquet``, and returns
a DataFrame.  Jobs that write take their output folder as an optional argument
and otherwise write below the session's shared folder (see ``ledgerline.workspace``)."""
