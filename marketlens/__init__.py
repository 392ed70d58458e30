"""Marketplace analytics on Spark.

Raw marketplace exports (orders, order lines, payments, reviews, customer
aliases, sellers, products, a category translation, zip geolocation and a
seller location change log) are staged, rolled up into marts (order facts,
delivery lanes, seller scorecards, RFM segments, customer lifetime value and a
type-2 seller dimension), queried through BI-style metrics that stay correct
across joined tables, and checked by column assertions after every refresh.

Everything is DataFrame code on built-in Spark functions; see ``jobs`` for the
runnable entry points that take a SparkSession and a source folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
