"""Modelling jobs: churn risk, volume forecasts, probability of meeting guidance, unit profiles.

Features are built with Spark and models are fitted with MLlib. Forecasts use no data after their
cutoff. Fitted values are rounded well above floating-point summation error, so results are
deterministic regardless of partitioning.
"""
