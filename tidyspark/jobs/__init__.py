"""Jobs over a folder of named Parquet tables: each function takes
``(spark, folder)``, reads the tables it needs and returns its result as a
DataFrame. Jobs that persist stages or publish versions write under the
shared folder named by ``spark.checkpoint.dir``."""
