"""DuckDB SQL versions of the cross-feed queries, run against views named after the input tables."""

from newsgauge.functions.sql import day, threshold, weighted_mean
from newsgauge.plans.articles.sql import (
    ECONOMIC_TONE_DAILY,
    PARSED_ARTICLES,
    RECENT_ARTICLES,
    TOP_COUNTRIES,
)
from newsgauge.plans.events.sql import EVENTS_GOLD_INDEX, EVENTS_UPSERT
from newsgauge.plans.serving.sql import CURRENT_COUNTRIES

ARTICLE_EVENT_LINKS = f"""
WITH cited AS (
    SELECT globaleventid, count(*) AS articles, min(article_date) AS first_date, max(article_date) AS last_date,
           avg(tone_avg) AS article_tone
    FROM (SELECT *, unnest(list_distinct(event_ids)) AS globaleventid FROM ({RECENT_ARTICLES})) GROUP BY 1)
SELECT cited.*, landed_at IS NOT NULL AS is_known, country, tone AS event_tone
FROM cited LEFT JOIN ({EVENTS_UPSERT}) USING (globaleventid)
"""

LABEL_EVENT_IMPACT = f"""
WITH members AS (
    SELECT DISTINCT unnest(event_ids) AS globaleventid, cluster_name
    FROM (SELECT event_ids, unnest(theme_list) AS theme FROM ({RECENT_ARTICLES})) JOIN theme_labels USING (theme))
SELECT country, date_trunc('month', event_date)::DATE AS month_start, cluster_name, count(*) AS event_count,
       {weighted_mean("goldstein", "mentions")} AS goldstein_wa
FROM ({EVENTS_UPSERT}) JOIN members USING (globaleventid)
WHERE event_date IS NOT NULL AND mentions IS NOT NULL AND goldstein IS NOT NULL AND country <> ''
GROUP BY 1, 2, 3
"""

COUNTRY_INDICATOR_PANEL = f"""
WITH sides AS (
    SELECT country, event_date AS series_date, 'events' AS side, goldstein_wa, tone_wa FROM ({EVENTS_GOLD_INDEX})
    UNION ALL BY NAME
    SELECT country, article_date AS series_date, 'articles' AS side, economic_tone FROM ({ECONOMIC_TONE_DAILY}))
SELECT country, series_date, coalesce(max(country_name), 'Unknown Country') AS country_name,
       IF(count(*) = 2, 'both', max(side)) AS found_in, max(goldstein_wa) AS goldstein_wa, max(tone_wa) AS tone_wa,
       max(economic_tone) AS economic_tone
FROM sides LEFT JOIN ({CURRENT_COUNTRIES}) USING (country) GROUP BY 1, 2
"""

ALERT_DAY_THEMES = f"""
WITH alert_days AS (
    SELECT * FROM ({EVENTS_GOLD_INDEX})
    QUALIFY goldstein_wa < {threshold("goldstein_wa", 0.7, "OVER (PARTITION BY country)")} - 1e-9),
named AS (
    SELECT country, article_date AS event_date, unnest(list_distinct(theme_list)) AS theme FROM ({PARSED_ARTICLES}))
SELECT country, event_date,
       (row_number() OVER (PARTITION BY country, event_date ORDER BY count(*) DESC, theme))::INTEGER AS theme_rank,
       theme, any_value(cluster_name) AS cluster_name, count(*) AS articles, any_value(goldstein_wa) AS goldstein_wa
FROM alert_days JOIN named USING (country, event_date) LEFT JOIN theme_labels USING (theme)
GROUP BY country, event_date, theme QUALIFY theme_rank <= 5
"""

WATCHED_LIST_REFRESH = f"""
WITH new_list AS (SELECT country, articles FROM ({TOP_COUNTRIES}) WHERE country IS NOT NULL),
old_list AS (SELECT DISTINCT countrycode AS country, true AS listed FROM watched_countries WHERE countrycode NOT NULL),
silver AS (
    SELECT actiongeo_countrycode AS country, count(*) AS n_rows, count(DISTINCT sqldate) AS n_days FROM news_events
    WHERE actiongeo_countrycode IN (SELECT country FROM new_list) AND {day("sqldate")} > DATE '2023-08-13' GROUP BY 1)
SELECT country, CASE WHEN articles IS NULL THEN 'dropped' WHEN listed THEN 'kept' ELSE 'added' END AS status, articles,
       coalesce(n_rows, 0) AS silver_rows, coalesce(n_days, 0) AS silver_days
FROM new_list FULL JOIN old_list USING (country) LEFT JOIN silver USING (country)
"""
