"""Scalar and aggregate expressions composed of Spark built-in functions.

Each function takes SQL expressions (usually column names) and returns a SQL string, so the same definition works in
`selectExpr`, `where`, `F.expr` and ad hoc SQL queries.
"""
