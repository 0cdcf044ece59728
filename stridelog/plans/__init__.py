"""Whole jobs: each reads the input tables of a data folder and returns (or
writes) its result.  Every function takes ``(spark, root)`` plus options."""
