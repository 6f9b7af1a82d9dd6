"""loggerlab: stream-temperature logger analytics on Spark.

Every operator is a plain function from DataFrames to a DataFrame. Operators
answer for all stations and seasons at once; choosing one station is an
ordinary filter that Spark pushes down to the scan.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
