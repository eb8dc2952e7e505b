"""larder: retail sales and customer-conversation analytics on Spark.

The library conforms messy till and online sales exports into one purchases
fact, reports revenue, margin and return on ad spend, forecasts demand, matches
customer requests against the catalogue and FAQ, and labels chat messages.

Every operator is a plain function from DataFrames to a DataFrame; the
``plans`` package holds whole jobs that read a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
