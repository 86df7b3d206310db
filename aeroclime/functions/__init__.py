"""Scalar and aggregate SQL expression builders.

Each function takes a Spark SQL expression string, usually a column name, and returns one for use in `selectExpr`,
`where` or `pyspark.sql.functions.expr`. The expressions compose as strings and run in the JVM, without Python UDFs.
"""
