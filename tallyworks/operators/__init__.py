"""Transformations that take DataFrames and return a DataFrame.

Operators are lazy, except for the few that reuse an intermediate result, such as ranking. Those
checkpoint that result eagerly when called.
"""
