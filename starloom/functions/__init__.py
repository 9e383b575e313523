"""Native column expressions.

Each function takes a column name, or any SQL expression, and returns a Column. Those ending in
`_sql` return the same expression as a SQL string, for composing wide projections. None depends on
the session time zone or on ANSI mode.
"""
