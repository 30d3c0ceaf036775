"""Column functions that take and return Spark SQL expression strings.

The tables are wide and nearly every column is cleaned, so passing projections as SQL strings
takes one JVM call per column instead of one per operator. All functions compile to built-in
expressions, return null instead of raising on invalid input, and ignore the session time zone.
"""
