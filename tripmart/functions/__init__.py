"""Column expressions: casts, date helpers and text parsing.

Every function here builds a ``pyspark.sql.Column`` from built-in Spark
functions, so it runs inside whole-stage code generation on the executors.
"""
