"""civicflow: service-request analytics on Spark.

Lands raw service-request records (a wide CSV export and a paged JSON feed),
types them into a requests table, builds daily marts by area and complaint
type, keeps the marts current one day at a time or as a stream, and forecasts
daily demand with interval bounds and holdout backtests.

Layout:
    functions/  column expressions (parsing, cleaning, formatting)
    operators/  DataFrame -> DataFrame transforms
    sources/    readers for the CSV export and the JSON feed pages
    plans/      jobs over stored tables: backfill, daily runs, forecasting
    streaming/  Structured Streaming versions of the landing and daily jobs
"""

__version__ = "0.1.0"
