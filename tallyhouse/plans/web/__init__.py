"""Logged web hits: activity date lists, monthly arrays, engagement metrics and forecasts."""
