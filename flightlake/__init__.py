"""flightlake: load, check and publish flight operations data with Spark.

The package turns landed departure-board payloads into airline, airport and
flight tables; audits the operational tables against their declared rules;
applies status updates with audit stamps and a status history; and copies
whole table catalogs between storage zones.  Every job is a DataFrame plan:
the caller owns the SparkSession, the paths and the batch clock.

Layout:
    spec        table schemas and declared rules of the airport model
    session     checkpoint folder, batch clock and run folders
    store       tables made of a read-only base plus appended batches
    sources/    payload scan, JDBC and Parquet sources, zone listing, sinks
    functions/  column expressions (code truncation, padding, ISO 8601)
    operators/  normalisation, keys, joins, validation, changes, lookups
    plans/      whole jobs: feed load, status updates, refresh
    streaming/  the same jobs as restartable Structured Streaming queries
"""

__version__ = "0.1.0"
