"""DataFrame -> DataFrame steps: cleaning, report-table loads, reports, checks, sketches."""
