"""DuckDB reference queries for the streaming jobs' final results, over views named after the input tables."""

from newsgauge.functions.sql import day, threshold
from newsgauge.plans.articles.sql import (
    LOW_POLARITY_LABEL_LISTS,
    PARSED_ARTICLES,
    THEMED_ARTICLES,
)
from newsgauge.plans.events.sql import (
    EVENT_VERSIONS,
    EVENTS_GOLD_INDEX,
    INDEX_VALUES,
    QUALIFYING_EVENTS,
)
from newsgauge.plans.serving.sql import STABILITY_PREDICTIONS

STREAM_DAILY_INDEX = f"""
SELECT event_date, country, count(*) AS event_count, {INDEX_VALUES} FROM ({QUALIFYING_EVENTS}) GROUP BY 1, 2
"""

STREAM_CLOSED_DAYS = f"""
WITH events AS (SELECT *, (event_date + 3)::TIMESTAMP AS closes FROM ({QUALIFYING_EVENTS}))
SELECT event_date, country, count(*) AS event_count, {INDEX_VALUES}
FROM events WHERE landed_at < closes AND closes <= (SELECT max(landed_at) FROM events) GROUP BY 1, 2
"""

STREAM_INDEX_ALERTS = f"""
SELECT country, event_date, goldstein_wa, threshold
FROM ({EVENTS_GOLD_INDEX})
JOIN (SELECT country, {threshold("y_real", 0.7)} AS threshold FROM ({STABILITY_PREDICTIONS}) GROUP BY 1) USING (country)
WHERE goldstein_wa < threshold - 1e-9
"""

STREAM_EVENT_DEDUP = f"""
SELECT globaleventid, landed_at, event_date, country, mentions FROM ({EVENT_VERSIONS})
QUALIFY row_number() OVER (
    PARTITION BY globaleventid ORDER BY landed_at, mentions NULLS LAST, event_date NULLS LAST, country NULLS LAST) = 1
"""

STREAM_EVENT_COVERAGE = f"""
SELECT globaleventid, file_date, count(*) AS articles, max(article_date) AS last_date
FROM (SELECT DISTINCT globaleventid, {day("dateadded")} AS file_date FROM news_events)
JOIN (SELECT article_date, unnest(list_distinct(event_ids)) AS globaleventid FROM ({PARSED_ARTICLES}))
    USING (globaleventid)
WHERE article_date BETWEEN file_date AND file_date + 7 GROUP BY 1, 2
"""

STREAM_THEME_COUNTS = f"""
SELECT theme, count(*) AS occurrences, min(article_date) AS first_date, max(article_date) AS last_date
FROM (SELECT article_date, unnest(theme_list) AS theme FROM ({THEMED_ARTICLES})) GROUP BY theme
"""

STREAM_ECONOMIC_TONE = f"""
SELECT country, article_date, count(*) AS articles,
       avg(tone_avg * len([name FOR name IN label_names IF name = 'ECONOMIC']) / nullif(len(label_names), 0))
           AS economic_tone
FROM ({LOW_POLARITY_LABEL_LISTS}) WHERE country IN (SELECT countrycode FROM watched_countries) GROUP BY 1, 2
"""
