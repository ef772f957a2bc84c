"""ohlcspark: market time-series features, labels, splits and model evaluation on Spark.

Every public operator takes and returns a Spark DataFrame with explicit series keys
(usually ``symbol``) and a time column (``date``), so one plan covers every pair at once.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
