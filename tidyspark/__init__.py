"""tidyspark: business data cleaning, auditing, loading and metrics on Spark.

Column helpers live in :mod:`tidyspark.functions`, table operators in
:mod:`tidyspark.operators`, readers and writers in :mod:`tidyspark.sources`,
the ready-made jobs for each kind of business data in :mod:`tidyspark.plans`
and their continuous forms in :mod:`tidyspark.streaming`.
"""

__version__ = "0.1.0"
