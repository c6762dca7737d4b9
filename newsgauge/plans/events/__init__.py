"""The event pipeline: silver tables, the daily country index, forecasts and exploratory analysis."""
