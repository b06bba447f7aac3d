"""dimsmith: dimensional warehousing on Spark.

Cleanse operational tables, assemble star schemas with surrogate keys and a
calendar, build marts, load incrementally in batches or streams, keep type-2
history and check data quality. Every operator is a function from DataFrames
to a DataFrame, so Catalyst plans a whole job as one query.
"""

__version__ = "0.1.0"
