"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler calls; each builds its plan from the
library operators and returns a DataFrame (writing jobs also write their
output and return what they wrote).
"""
