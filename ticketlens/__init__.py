"""ticketlens: help-desk ticket analytics on Apache Spark.

Ingests CSV ticket exports, parses, cleans, deduplicates and validates them, derives SLA and
rating features, stores the ticket table, and answers volume, backlog, response-time,
resolution-time, rating, per-agent and anomaly questions, all as DataFrame jobs.
"""

__version__ = "0.1.0"
