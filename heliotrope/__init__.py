"""heliotrope: Spark-native preparation and forecasting of sensor time series.

The library turns raw 5-minute logger readings of solar installations into
repaired, gap-filled series, derives model features, cuts history windows,
trains and evaluates forecasters with MLlib, and monitors live forecasts
with Structured Streaming.  Every step is a DataFrame transform that works
on many series (installations) at once.
"""

__version__ = "0.1.0"
