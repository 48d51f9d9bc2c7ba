"""School census analytics on PySpark.

Package layers, from lowest to highest:

- ``functions``: SQL expressions for codes, counts, ratios and statistics.
- ``sources``: census tables, CSV exports, stored tables and the shared staging folder.
- ``operators``: skew-tolerant joins, rankings and other reusable transformations.
- ``plans``: census tables and analyses, expressed as DataFrame transformations.
- ``jobs`` and ``streaming``: batch and file-streaming jobs that write or maintain tables.
- ``queries``: named queries that run against a data folder.
"""
