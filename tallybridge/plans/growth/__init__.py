"""Subscription business analytics: growth, segment mix, unit economics and forecasts."""
