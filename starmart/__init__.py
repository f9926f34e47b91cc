"""starmart: a Spark-native arrivals warehouse.

Turns traveler arrival extracts, a SAS ``PROC FORMAT`` label catalog and city
demographics into a validated Parquet star schema, and answers questions over
it.  Every job is a DataFrame plan: sources are read with declared schemas,
builders are pure ``DataFrame -> DataFrame`` functions, and only the warehouse
build and the quality gate write or raise.
"""

__all__ = ["schemas"]
