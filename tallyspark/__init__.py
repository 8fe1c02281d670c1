"""tallyspark: Spark-native analytics for subscriber panels, order workbooks,
marketplace impressions, customer orders and labelled news posts.

Every operator takes DataFrames plus parameters and returns a DataFrame built
from Spark SQL / DataFrame plans (or Spark ML stages), so the work is planned by
Catalyst and runs on the executors.  ``tallyspark.jobs`` wraps the operators
into ready-to-run jobs that take ``(spark, data_dir)``.
"""

#: Tables that the library builds once and reads again are built anew for each version.
__version__ = "0.3.0"
__all__ = ["session", "sources", "functions", "plans", "operators", "streaming", "jobs"]
