"""Serving layer for the dashboard: alerts, chart series, map layers and the serving table."""
