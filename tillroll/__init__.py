"""tillroll: retail event ingestion and analytics on Apache Spark.

Messages land from a bus as raw bytes. The library decodes and parses them,
assigns event time, routes them by event type, checks them against a schema
contract and business rules, models fact tables, archives valid events and
dead letters, and answers analytic questions over the facts. Every step is a
DataFrame -> DataFrame function built from native Spark expressions, so the
same code serves batch backfills and Structured Streaming jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
