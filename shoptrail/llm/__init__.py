"""Operators that turn raw web text into training data for language models.

Each operator takes and returns DataFrames. `plans` applies them to a corpus folder, and `kernels`
contains the array routines that they run on bounded batches inside Spark tasks.
"""
