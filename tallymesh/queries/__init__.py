"""Ready-made queries: functions of a session and a folder that holds the standard tables.

Each one binds an operator, job, stream or model to its tables and usual parameters. Whatever it
writes goes to a new folder below the shared checkpoint folder, or to a new table of the session's
database. The ``*_sql`` modules state the exact results independently, in DuckDB's SQL.
"""
