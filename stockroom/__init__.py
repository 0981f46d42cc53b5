"""stockroom: sales and inventory analytics for a parts distributor, written for Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions.  Money stays in exact decimals; shares and rates round once, half
away from zero, from exact quotients.  ``stockroom.jobs`` wraps each operator as
a job of ``(spark, root)`` that reads the tables under ``root``.
"""

__version__ = "0.1.0"
