"""Reports, daily jobs and analyses.

Each module holds frame-level functions (cleaned input in, report out) and
entry points of the form ``fn(spark, data_dir, ...)`` that read the tables
from a folder of Parquet files and return the report DataFrame.
"""

DEFAULT_RUN_DATE = "2024-02-15"
