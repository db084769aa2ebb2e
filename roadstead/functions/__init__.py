"""Column expressions that use only built-in Spark functions.

Column arguments are passed as column names or SQL expression strings.
"""
