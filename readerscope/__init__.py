"""readerscope: reader analytics and segmentation for digital publishers, on Spark.

The package turns a publisher's source systems (web analytics, billing, email,
push, comments, affiliate clicks and demographic matches) into one feature row
per user, and builds reports, data-quality checks, cohort samples, persona
clusters and propensity scores on top of it. Every operator is a function from
DataFrames to a DataFrame; only ``sources`` and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
