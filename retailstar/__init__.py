"""Retail star warehouse analytics on Apache Spark.

Builds and audits a dimensional warehouse of sales and web-traffic facts with
calendar, customer, product, store and promotion dimensions, and answers the
business reports over it with DataFrame transformations and exact decimal
arithmetic.
"""

__all__ = ["model"]
