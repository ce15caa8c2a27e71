"""Jobs: each takes a session and the folder holding the input tables.

A job loads its tables, applies the operators and returns a DataFrame (and,
where the job delivers files or tables, writes them first).  The SQL text
constants beside a job state the same result in plain SQL over the input
tables; the test suite runs them on DuckDB and compares.
"""
