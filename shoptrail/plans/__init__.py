"""Ready-to-run jobs that each take a SparkSession and the location of a shop's tables.

A plan runs one report, model, load or streaming job on those tables with default parameters and
returns the result as a DataFrame. Plans that write use a scratch directory unless given a target.
"""
