"""Batch transformations, grouped by topic. Every function takes DataFrames and returns DataFrames.

Parameters named after an input table (``readings``, ``buses``, ``file_lines``) expect the raw table.
Some plans eagerly stage an intermediate result in the shared folder when called.
"""
