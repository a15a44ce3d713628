"""Complete batch jobs.  Each takes a session and the folder holding the
landed tables (plus its own parameters) and returns the result DataFrame.

Beside each job, where its result can be stated in SQL, a DuckDB statement
over the same tables (views named after them) states what it returns.
"""


def utc_wall_clock(sql: str, columns: list[str]) -> str:
    """Wrap a DuckDB statement so the named time-zone-aware columns come out as UTC wall-clock timestamps.

    Spark returns timestamps as naive UTC values in the jobs' UTC sessions;
    this makes the statement's values compare equal to them directly.
    """
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"
