"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job is a function of ``(spark, folder)`` plus keyword parameters with
the documented defaults.
"""
