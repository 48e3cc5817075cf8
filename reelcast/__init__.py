"""reelcast: ad-inventory measurement and forecasting on Spark.

The library measures how many ad seconds and distinct viewers live video delivered per
audience cohort, forecasts future inventory, splits forecasts over cohorts, classifies cohort
density, and builds targeting indexes over sampled ad opportunities. Every job is a
DataFrame-in, DataFrame-out transformation that runs on Spark executors.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
