"""Analytical reports. Each function transforms a DataFrame of orders into a report DataFrame."""
