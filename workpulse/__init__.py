"""workpulse: reports and data-quality checks over product-usage event tables, on Spark.

Every report is a function from DataFrame to DataFrame built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
aggregates partially before each shuffle. Data-quality rules are Spark aggregates
whose results are rows of one result table.

Layout:
    functions/  column expressions (UTC calendar parts, tolerant text parsing)
    sources/    Parquet scans, SQL views, versioned tables, the suite store
    operators/  relational building blocks, the stock reports, rules, sketches
    plans/      stock suites, jobs that read and write tables, the legacy export
    streaming/  ingestion and continuously updated reports
"""

__version__ = "0.3.0"
