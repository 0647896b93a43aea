"""Spark SQL expression builders for use in `selectExpr`, `where` and `expr`."""
