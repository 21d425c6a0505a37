"""Table operators: functions from DataFrames to a DataFrame.

Operators only build logical plans. They never collect, cache or loop over
groups; the caller's action runs the plan.
"""
