"""touchline: club-soccer results and forecasts as lazy Spark DataFrame jobs.

The library turns fixture downloads into dated Parquet snapshots, reshapes each
fixture into one row per team, labels seasons, rebuilds league tables and title
margins, and compares forecast with actual results. Every operator is a function
from DataFrames to a DataFrame; nothing collects data to the driver.
"""

__version__ = "0.1.0"
