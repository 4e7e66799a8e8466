"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a read-only data folder. Jobs that write run against a copy in scratch space and
return the written output, so these functions act as dry runs.

Each function has a ``.sql`` file of the same name with the equivalent DuckDB query, and the tests
compare the two results.
"""
