"""DataFrame transformations that define each table and report.

Nothing here reads the landing zone or writes a table; the jobs and streams handle that I/O.
"""
