"""Machine learning models.

Each model has an evaluation report, usually comparing it with a simple baseline on held-out data. Predictive
models have a third function that trains on all the data and forecasts beyond the end of the period.
"""
