"""Column-level building blocks: array, interpolation, band and time helpers.

All helpers return native Spark ``Column`` expressions (higher-order array
functions and arithmetic), never Python UDFs.
"""
