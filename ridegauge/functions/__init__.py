"""Builders for scalar SQL expressions.

Each function takes Spark SQL expression strings (such as column names) and returns an expression string
for use in ``selectExpr``, ``where`` or ``expr``. All expressions are evaluated in the JVM.
"""
