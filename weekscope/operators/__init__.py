"""DataFrame -> DataFrame operators of the analytics engine.

Every operator is a pure function of its input DataFrames, built from Spark's built-in expressions, so
Catalyst can prune columns, push filters into the scan and plan partial aggregation. None of them
collects data to the driver or loops over weeks: the week is a column.
"""
