"""Default parameters shared across jobs. Each can be overridden with a job argument."""

from datetime import date

# Rows dated on or before these cutoffs are excluded from the event and article pipelines.
EVENTS_AFTER = date(2023, 8, 13)
ARTICLES_AFTER = date(2023, 8, 1)

# Reference date separating past from future in alerts and maps. Never read from the system clock.
AS_OF = date(2024, 8, 25)

HORIZON_DAYS = 30
SEED = 42

THEME_LABELS = ("SOCIAL", "POLITICAL", "ECONOMIC")
