"""lakeledger: a Spark-native retail ETL, star-schema warehouse and reporting engine.

Raw deliveries of customers, products, orders, payments and clickstream
events are cleaned into staging tables with data-quality rejects, loaded into
a star schema with stable surrogate keys (full refresh or day-by-day
upserts), and answered by reports and analytics, all as DataFrame jobs.
"""

__version__ = "0.1.0"
