"""Retail sell-out and gross-margin analytics on Apache Spark.

The package turns monthly sales workbooks (already decoded to one row per sheet
row) and a three-sheet gross-margin workbook into typed tables and a set of
reports: monthly trends, descriptive statistics of period totals, brand and
product scorecards with period-over-period growth, sales shares, margin outlier
screening, product drill-downs and delivery quality checks.

Every operator is a plain function from DataFrames (or Columns) to a DataFrame
(or Column). Nothing is collected to the driver: plans stay lazy until the
caller writes or collects the result, so Catalyst prunes columns, pushes
filters into the Parquet scan and picks join strategies with adaptive query
execution.
"""

__version__ = "0.1.0"
