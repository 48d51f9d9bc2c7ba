"""Spark SQL expression builders for census data.

Each function takes column names or other expressions and returns a SQL string for ``selectExpr``,
``where``, ``F.expr`` or ``aliased_columns``. A string reaches the JVM in a single Py4J call, whereas
summing the 26 pupil counts as ``Column`` objects takes more than a thousand.
"""
