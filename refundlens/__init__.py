"""refundlens: refund-abuse analytics for food-delivery orders on Apache Spark.

Load and clean order tables, compute behavioural refund signals per customer,
combine them into an explainable 0-100 risk score, and publish review queues,
SQL-style business reports, refund-workflow analytics and streaming jobs.
Every operator is a DataFrame-in, DataFrame-out transformation.
"""

__version__ = "0.1.0"
