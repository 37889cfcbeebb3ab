"""Contact-centre analytics on Spark.

Batch and streaming jobs that turn raw call documents and dimension extract
files into validated, type-2 dimensions, surrogate-keyed facts and KPI tables.
Every job is a composition of DataFrame operations; nothing is collected to
the driver.
"""

__version__ = "0.1.0"
