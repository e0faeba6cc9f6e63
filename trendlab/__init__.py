"""trendlab: Spark jobs that ask whether two dated datasets move together.

The package loads raw liquor-sales and road-crash tables, cleans their text
dates and codes, aggregates them by month, day, year, county or category,
compares the series side by side, fits linear regressions, exports results as
JSON documents and maintains keyed tables (a configuration store, a user table
and its cache) from command and request logs, in batch or as streams.

Every job is a DataFrame plan: the library never collects input rows to the
driver and never creates a session; callers bring one.
"""

__version__ = "0.1.0"
