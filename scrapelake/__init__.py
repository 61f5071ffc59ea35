"""scrapelake: monitoring time series on Spark.

Selects scraped metric series by time range and job, aligns many metrics into
one wide table and exports it as CSV, cuts samples into periodic snapshots, and
encodes, publishes and decodes those snapshots as JSON message streams.  Every
operator is a DataFrame -> DataFrame function (or a Structured Streaming
pipeline) so the work runs on Spark executors.
"""

__version__ = "0.1.0"
