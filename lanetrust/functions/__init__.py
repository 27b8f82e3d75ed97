"""Column expressions that are independent of the session time zone.

Arguments typed ``str`` are column names or SQL expressions. Long formulas are written as SQL
strings, which need a single JVM call instead of one per operator.
"""
