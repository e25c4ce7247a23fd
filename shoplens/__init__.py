"""shoplens: marketplace sales and marketing analytics on Spark.

Prepares a star schema from raw orders, payments, customers, products, session
events and ad spend, and computes funnels, acquisition cost, return on ad
spend, order-value trends, category leaderboards, cohort retention, churn and
early customer value as plain DataFrame functions.
"""

__version__ = "0.1.0"
