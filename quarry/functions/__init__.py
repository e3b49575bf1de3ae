"""Column-level functions: dates, text, math and special functions, nested types.

Everything here builds Catalyst expressions (whole-stage code generation); no
Python runs per row.
"""
