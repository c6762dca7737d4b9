"""DuckDB SQL reference implementations of the exact article queries, over views named after the input tables."""

from newsgauge.functions.sql import day, number, cyclic_calendar_features, whole_number

PARSED_ARTICLES = f"""
SELECT {day("article_date")} AS article_date, string_split(locations, '#')[3] AS country,
       {number("parts[1]")} AS tone_avg, {number("parts[2]")} AS tone_positive,
       {number("parts[3]")} AS tone_negative, {number("parts[4]")} AS polarity,
       [theme FOR theme IN string_split(coalesce(themes, ''), ';') IF theme <> ''] AS theme_list,
       [id FOR id IN [{whole_number("cited", "BIGINT")} FOR cited IN string_split(coalesce(cameoeventids, ''), ',')]
        IF id IS NOT NULL] AS event_ids,
       themes, locations, tone, cameoeventids, row_number() OVER () AS article
FROM (SELECT *, string_split(tone, ',') AS parts FROM news_articles)
"""

ARTICLES_PARSED = f"SELECT * EXCLUDE (themes, locations, tone, cameoeventids, article) FROM ({PARSED_ARTICLES})"

RECENT_ARTICLES = (
    f"SELECT * FROM ({PARSED_ARTICLES}) WHERE article_date > DATE '2023-08-01'"
)

THEMED_ARTICLES = f"SELECT * FROM ({RECENT_ARTICLES}) WHERE themes <> '' AND tone <> ''"

ARTICLES_NULL_AUDIT = f"WITH recent AS MATERIALIZED ({RECENT_ARTICLES}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) FILTER (coalesce({name}, '') = '') AS null_rows,
           100 * avg((coalesce({name}, '') = '')::INTEGER) AS null_percent
    FROM recent
    """ for name in ("themes", "locations", "tone", "cameoeventids", "country")
)

THEME_FREQUENCY = f"""
SELECT theme, count(*) AS occurrences,
       CASE WHEN theme <> '' THEN row_number() OVER (PARTITION BY theme = '' ORDER BY count(*) DESC, theme) END
           AS theme_rank
FROM (SELECT unnest(string_split(themes, ';')) AS theme FROM ({THEMED_ARTICLES})) GROUP BY theme
"""

THEME_COUNTS_DATABASE = f"SELECT theme, occurrences FROM ({THEME_FREQUENCY}) WHERE theme <> '' AND occurrences > 100"

APPROX_FREQUENT_THEMES = f"""
SELECT theme, occurrences AS estimated_occurrences, (sum(occurrences) OVER ())::BIGINT AS total_occurrences
FROM ({THEME_FREQUENCY}) WHERE theme <> '' QUALIFY occurrences * 1000 >= total_occurrences
"""

ARTICLES_THEME_SILVER = f"""
SELECT any_value(article_date) AS article_date, any_value(tone) AS tone,
       list_sort(list_distinct(list(theme_rank::INTEGER))) AS flag_ranks
FROM (SELECT *, unnest(string_split(themes, ';')) AS theme FROM ({THEMED_ARTICLES}))
LEFT JOIN (SELECT * FROM ({THEME_FREQUENCY}) WHERE theme_rank <= 1000) USING (theme)
GROUP BY article
"""

THEME_FLAGS_SCHEMA_MERGE = f"""
WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS article, themes, landed_at FROM news_articles
    WHERE {day("article_date")} > DATE '2023-08-01' AND themes <> '' AND tone <> ''),
mentions AS (SELECT * FROM (SELECT *, unnest(string_split(themes, ';')) AS theme FROM used) WHERE theme <> ''),
first_load AS (
    SELECT theme, true AS early FROM mentions WHERE landed_at < TIMESTAMP '2024-01-01'
    GROUP BY theme ORDER BY count(*) DESC, theme LIMIT 1000),
second_load AS (
    SELECT theme, count(DISTINCT article) AS ones FROM mentions GROUP BY theme ORDER BY count(*) DESC, theme LIMIT 1000)
SELECT theme, CASE WHEN ones IS NULL THEN 'retired' WHEN early THEN 'kept' ELSE 'added' END AS status,
       coalesce(ones, 0) AS one_rows, coalesce((SELECT count(*) FROM used) - ones, 0) AS zero_rows,
       IF(ones IS NULL, (SELECT count(*) FROM used), 0) AS null_rows
FROM first_load FULL JOIN second_load USING (theme)
"""

THEME_TOKENS = f"""
WITH themes AS (
    SELECT theme, [word FOR word IN string_split(theme, '_') IF word <> ''] AS words,
           list_concat((SELECT list(word) FROM stop_words),
                       ['tax', 'general', 'wb', 'epu', 'uspec', 'crisislex']) AS stops
    FROM ({THEME_FREQUENCY}) WHERE theme <> '')
SELECT theme, [word FOR word IN words IF NOT list_contains(stops, lower(word))] AS tokens,
       len([word FOR word IN words IF list_contains(stops, lower(word))])::INTEGER AS removed
FROM themes
"""

LABEL_TOP_WORDS = f"""
SELECT cluster_name, word, count(*) AS word_count,
       (row_number() OVER (PARTITION BY cluster_name ORDER BY count(*) DESC, word))::INTEGER AS word_rank
FROM (SELECT cluster_name, unnest(tokens) AS word FROM ({THEME_TOKENS}) JOIN theme_labels USING (theme))
GROUP BY 1, 2 QUALIFY word_rank <= 10
"""

THEME_TFIDF = rf"""
WITH documents AS MATERIALIZED (SELECT theme FROM ({THEME_FREQUENCY}) WHERE theme <> ''),
counts AS (
    SELECT theme, term, count(*) AS n
    FROM (SELECT theme, unnest(regexp_split_to_array(lower(theme), '[^\pL\pN]+')) AS term FROM documents)
    WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2),
kept AS (SELECT term, count(*) AS df FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 5000),
weights AS (
    SELECT theme, term, n * (ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1) AS raw
    FROM counts JOIN kept USING (term))
SELECT theme, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY theme)) AS weight FROM weights
"""

TOP_COUNTRIES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST))::INTEGER AS country_rank, country,
       count(*) AS articles
FROM ({RECENT_ARTICLES}) WHERE polarity < 50 GROUP BY country QUALIFY country_rank <= 50
"""

LOW_POLARITY_LABEL_LISTS = f"""
SELECT article_date, country, tone_avg,
       coalesce(list(theme ORDER BY place) FILTER (cluster_name IS NOT NULL), []) AS matched_themes,
       coalesce(list(cluster_name ORDER BY place) FILTER (cluster_name IS NOT NULL), []) AS label_names
FROM (
    SELECT *, unnest(string_split(themes, ';')) AS theme, generate_subscripts(string_split(themes, ';'), 1) AS place
    FROM ({RECENT_ARTICLES}) WHERE polarity < 50 AND themes <> '')
LEFT JOIN (SELECT * FROM theme_labels WHERE theme <> '') USING (theme)
GROUP BY article, article_date, country, tone_avg
"""

LABELLED_ARTICLES_WITHOUT_IDS = f"""
SELECT * FROM ({LOW_POLARITY_LABEL_LISTS}) WHERE country IN (SELECT country FROM ({TOP_COUNTRIES}))
"""


def _share(label: str) -> str:
    return f"100 * len([name FOR name IN label_names IF name = '{label}']) / nullif(len(label_names), 0)"


ARTICLE_LABEL_SHARES = f"""
SELECT article_date, country, tone_avg, len(label_names)::INTEGER AS label_count, {_share("SOCIAL")} AS social_pct,
       {_share("POLITICAL")} AS political_pct, {_share("ECONOMIC")} AS economic_pct,
       {_share("ECONOMIC")} * tone_avg / 100 AS economic_tone
FROM ({LABELLED_ARTICLES_WITHOUT_IDS})
"""

FREQUENT_COUNTRY_ARTICLES = f"""
SELECT * FROM ({ARTICLE_LABEL_SHARES}) QUALIFY count(*) OVER (PARTITION BY country) >= 1000
"""

FREQUENT_COUNTRY_SHARES = f"""
SELECT coverage, list_sort(list(DISTINCT country)) AS country_list, count(*) AS articles,
       avg(social_pct) AS social_pct, avg(political_pct) AS political_pct, avg(economic_pct) AS economic_pct
FROM (
    SELECT *, IF(count(*) OVER (PARTITION BY country) >= 1000, 'frequent', 'thin') AS coverage
    FROM ({ARTICLE_LABEL_SHARES}))
GROUP BY coverage
"""

ECONOMIC_TONE_DAILY = f"""
SELECT country, article_date, count(*) AS articles, count(economic_tone) AS scored_articles,
       avg(economic_tone) AS economic_tone
FROM ({ARTICLE_LABEL_SHARES}) GROUP BY 1, 2
"""

TONE_FEATURES = f"""
SELECT country, article_date, economic_tone, {cyclic_calendar_features("article_date", "dayofweek(article_date) + 1")},
       lag(economic_tone, 1) OVER series AS tone_lag1, lag(economic_tone, 7) OVER series AS tone_lag7,
       lag(economic_tone, 30) OVER series AS tone_lag30, avg(economic_tone) OVER (series ROWS 6 PRECEDING) AS tone_roll7
FROM ({ECONOMIC_TONE_DAILY}) WINDOW series AS (PARTITION BY country ORDER BY article_date)
QUALIFY count(*) OVER (PARTITION BY country) > 100 AND economic_tone + tone_lag1 + tone_lag7 + tone_lag30 IS NOT NULL
"""
