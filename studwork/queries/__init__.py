"""Built-in queries: each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries that run a job write its output to a scratch folder that lasts until the application exits.
To persist the output, call the job in ``plans`` or ``streaming`` with your own store.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching query module, using
a different approach where possible. The tests compare their results.
"""
