"""Column-level expression helpers.

The helpers take and return Spark SQL expression strings. They compose like functions and run in the
JVM, and each complete expression is sent to Spark in one call instead of one call per operator.
"""
