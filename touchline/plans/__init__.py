"""Runnable jobs: each reads the stored tables under a data folder and returns
the DataFrame of one analysis. Each takes ``(spark, data_dir)`` plus keyword
parameters with defaults suited to the stored snapshot.
"""
