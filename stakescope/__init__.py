"""stakescope: transaction-anomaly analytics for a gaming wallet on PySpark.

``stakescope.operators`` holds DataFrame-to-DataFrame building blocks,
``stakescope.plans`` the ready-made analyses and writing jobs,
``stakescope.sources`` Parquet and JDBC input and output, and
``stakescope.streaming`` the Structured Streaming queries.
"""

__version__ = "0.1.0"
