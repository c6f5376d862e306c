"""cartpulse: an online shop's business and operations metrics on Spark.

Batch reports read the day-partitioned landing tables (order headers and
lines, registration and login logs, the price list); live jobs read the
message feeds (order lines, application logs, host metrics) with Structured
Streaming.  Every job is a DataFrame plan: Catalyst chooses the physical
strategy, and nothing is collected to the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
