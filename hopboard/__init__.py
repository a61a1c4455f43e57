"""hopboard: event-time leaderboards over click-stream tables and topics, on Spark.

The library joins page views to user records within a time band, aggregates the
joined rows over hopping windows, keeps each key's newest window and publishes
the top pages of every gender. Each stage is a plain DataFrame -> DataFrame
function, so the same code runs on landed tables and on Structured Streaming.
"""

__version__ = "0.1.0"
