"""DuckDB SQL equivalents of the event queries with exact results, over views named after the input tables."""

from newsgauge.functions.sql import (
    day,
    number,
    cyclic_calendar_features,
    weighted_mean,
    whole_number,
)
from newsgauge.sources.schemas import COORDINATE_COLUMNS, EVENT_COLUMNS, PLACES

_WATCHED = f"""
SELECT *, {day("sqldate")} AS event_date FROM news_events
WHERE actiongeo_countrycode IN (SELECT countrycode FROM watched_countries) AND {day("sqldate")} > DATE '2023-08-13'
"""

EVENTS_SILVER = f"""
SELECT globaleventid, event_date, actor1countrycode, actiongeo_countrycode, eventcode,
       nummentions, goldsteinscale, avgtone
FROM ({_WATCHED})
"""

QUALIFYING_EVENTS = f"""
SELECT * FROM (
    SELECT event_date, actiongeo_countrycode AS country, landed_at, {whole_number("nummentions")} AS weight,
           {number("goldsteinscale")} AS goldstein, {number("avgtone")} AS tone
    FROM ({_WATCHED}))
WHERE weight IS NOT NULL AND goldstein IS NOT NULL AND tone IS NOT NULL
"""

INDEX_VALUES = f"{weighted_mean('goldstein', 'weight')} AS goldstein_wa, {weighted_mean('tone', 'weight')} AS tone_wa"

EVENTS_GOLD_INDEX = f"SELECT event_date, country, {INDEX_VALUES} FROM ({QUALIFYING_EVENTS}) GROUP BY 1, 2"

GOLD_INDEX_INCREMENTAL = f"""
SELECT event_date, country, {INDEX_VALUES}, sum(weight)::BIGINT AS mentions,
       count(DISTINCT date_trunc('month', landed_at))::INTEGER AS batches,
       max(date_trunc('month', landed_at))::DATE AS last_batch
FROM ({QUALIFYING_EVENTS}) GROUP BY 1, 2
"""

_HISTORY = """
lag(goldstein_wa, 1) OVER series AS goldstein_lag1, lag(goldstein_wa, 7) OVER series AS goldstein_lag7,
lag(goldstein_wa, 30) OVER series AS goldstein_lag30, lag(tone_wa, 1) OVER series AS tone_lag1,
CASE WHEN count(goldstein_wa) OVER seven = 7 THEN avg(goldstein_wa) OVER seven END AS goldstein_roll7,
CASE WHEN count(tone_wa) OVER seven = 7 THEN avg(tone_wa) OVER seven END AS tone_roll7
"""
_HISTORY_NAMES = (
    "goldstein_lag1",
    "goldstein_lag7",
    "goldstein_lag30",
    "tone_lag1",
    "goldstein_roll7",
    "tone_roll7",
)
_WINDOWS = """
WINDOW series AS (PARTITION BY country ORDER BY event_date),
       seven AS (PARTITION BY country ORDER BY event_date ROWS 6 PRECEDING),
       whole AS (PARTITION BY country ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

GOLDSTEIN_FEATURES = f"""
SELECT country, event_date, goldstein_wa, tone_wa, {cyclic_calendar_features("event_date", "isodow(event_date) - 1")},
       {", ".join(_HISTORY_NAMES)},
       CASE WHEN row_number() OVER series > count(*) OVER whole - ceil(count(*) OVER whole / 5)
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, {_HISTORY} FROM ({EVENTS_GOLD_INDEX}) {_WINDOWS})
WHERE goldstein_wa + tone_wa + {" + ".join(_HISTORY_NAMES)} IS NOT NULL
{_WINDOWS}
"""

FORECAST_INPUTS_TAIL = f"""
WITH afresh AS (
    SELECT country, event_date, {_HISTORY}, count(*) OVER whole AS n, max(event_date) OVER whole AS last_date,
           (row_number() OVER series - count(*) OVER whole + 30)::INTEGER AS step_no
    FROM (SELECT country, event_date, goldstein_wa, tone_wa FROM ({GOLDSTEIN_FEATURES})) {_WINDOWS}),
filled AS (
    SELECT country, n, step_no, last_date + step_no AS forecast_date,
           {", ".join(f"coalesce({name}, first_value({name} IGNORE NULLS) OVER whole) AS {name}" for name in _HISTORY_NAMES)}
    FROM afresh {_WINDOWS})
SELECT country, step_no, forecast_date, day(forecast_date)::INTEGER AS day_of_month,
       weekofyear(forecast_date)::INTEGER AS iso_week, month(forecast_date)::INTEGER AS month_no,
       year(forecast_date)::INTEGER AS year_no, (isodow(forecast_date) - 1)::INTEGER AS weekday_no,
       {", ".join(_HISTORY_NAMES)}
FROM filled WHERE n >= 31 AND step_no >= 1
"""

INDEX_LOG_DIFFERENCES = f"""
WITH logs AS (
    SELECT *, CASE WHEN goldstein_wa > 1e-9 THEN ln(goldstein_wa) END AS log_value FROM ({EVENTS_GOLD_INDEX})),
changes AS (SELECT *, log_value - lag(log_value) OVER series AS log_diff FROM logs {_WINDOWS}),
sums AS (
    SELECT *, coalesce(sum(log_diff) OVER series, 0) AS running_sum,
           first_value(log_value IGNORE NULLS) OVER whole AS first_log
    FROM changes {_WINDOWS})
SELECT country, event_date, log_value, log_diff, running_sum,
       CASE WHEN log_value IS NOT NULL THEN exp(running_sum + first_log) END AS rebuilt
FROM sums
"""

INDEX_AUTOCORRELATION = f"""
WITH points AS (
    SELECT country, row_number() OVER series AS place, log_diff - avg(log_diff) OVER whole AS deviation
    FROM ({INDEX_LOG_DIFFERENCES}) WHERE log_diff IS NOT NULL {_WINDOWS}),
usable AS (
    SELECT country, count(*) AS point_count, sum(deviation * deviation) AS squares
    FROM points GROUP BY 1 HAVING count(*) > 20 AND max(deviation) - min(deviation) > 1e-9)
SELECT a.country, (b.place - a.place)::INTEGER AS lag_no, point_count,
       sum(a.deviation * b.deviation) / any_value(squares) AS autocorrelation, 1.96 / sqrt(point_count) AS bound
FROM points a
JOIN points b ON a.country = b.country AND b.place - a.place BETWEEN 1 AND 20
JOIN usable ON usable.country = a.country
GROUP BY 1, 2, 3
"""

_STUDY_TEXTS = (
    "actor1name",
    "actor1countrycode",
    "eventcode",
    "eventbasecode",
    "eventrootcode",
)
_COUNTS = ("quadclass", "isrootevent", "nummentions", "numsources", "numarticles")
_NUMBERS = ("goldsteinscale", "avgtone", *COORDINATE_COLUMNS)

EVENTS_COMPLETE = f"""
SELECT * FROM (
    SELECT globaleventid, {day("sqldate")} AS event_date, {day("(monthyear || '01')")} AS month_start,
           {", ".join(_STUDY_TEXTS)},
           {", ".join(f"{whole_number(name)} AS {name}" for name in _COUNTS)},
           {", ".join(f"{number(name)} AS {name}" for name in _NUMBERS)}
    FROM news_events WHERE {" AND ".join(f"{name} <> ''" for name in (*_STUDY_TEXTS, "monthyear"))})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in ("event_date", *_COUNTS, *_NUMBERS))}
"""

_MEASURES = {
    "goldsteinscale": number,
    "nummentions": whole_number,
    "numsources": whole_number,
    "numarticles": whole_number,
    "avgtone": number,
}

EVENT_NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT ({parse(name)})::DOUBLE AS x FROM news_events)
    """ for name, parse in _MEASURES.items())

EVENT_CORRELATIONS = f"WITH complete AS MATERIALIZED ({EVENTS_COMPLETE}) " + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation,
           count(*) AS row_count
    FROM complete
    """ for a in _MEASURES for b in _MEASURES
)

EVENT_HISTOGRAMS = f"""
WITH complete AS ({EVENTS_COMPLETE}),
points AS (
    SELECT 'goldsteinscale' AS column_name, 20 AS bins, goldsteinscale AS x FROM complete
    UNION ALL SELECT 'eventrootcode', 40, {whole_number("eventrootcode")} FROM complete
    UNION ALL SELECT 'avgtone', 20, {number("avgtone")} FROM news_events),
scales AS (
    SELECT column_name, bins, min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM points WHERE x IS NOT NULL GROUP BY 1, 2),
filled AS (
    SELECT column_name, least(floor((x - lo) * bins / (hi - lo)), bins - 1) AS bin_no, count(*) AS n
    FROM points JOIN scales USING (column_name, bins) WHERE x IS NOT NULL GROUP BY 1, 2)
SELECT column_name, bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / bins AS upper_edge, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM scales) LEFT JOIN filled USING (column_name, bin_no)
"""

EVENT_VALUE_COUNTS = f"""
SELECT column_name, code, count(*) AS event_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code))::INTEGER AS code_rank
FROM ({EVENTS_COMPLETE}) UNPIVOT (code FOR column_name IN (actor1countrycode, eventcode, eventrootcode))
GROUP BY 1, 2 QUALIFY code_rank <= 20 OR column_name = 'eventrootcode'
"""

TOP_ACTOR_COUNTRIES_BY_GOLDSTEIN = f"""
SELECT actor1countrycode, avg(goldsteinscale) AS mean_goldstein, count(*) AS event_count,
       (row_number() OVER (ORDER BY round(avg(goldsteinscale), 9) DESC, actor1countrycode))::INTEGER AS country_rank
FROM ({EVENTS_COMPLETE}) GROUP BY 1 QUALIFY country_rank <= 20
"""

EVENTS_IN_TOP_CODES = f"""
SELECT globaleventid, sqldate, eventcode, code_rank
FROM news_events JOIN ({EVENT_VALUE_COUNTS}) ON column_name = 'eventcode' AND code = eventcode
"""

INSTABILITY_INDEX = f"""
SELECT actor1countrycode, event_date, count(*) AS event_count, sum(numarticles)::BIGINT AS articles,
       {weighted_mean("goldsteinscale", "numarticles")} AS instability
FROM ({EVENTS_COMPLETE}) GROUP BY 1, 2
"""

EVENT_DESCRIPTIONS = rf"""
SELECT globaleventid, eventcode, event_text,
       trim(regexp_replace(regexp_replace(regexp_replace(lower(event_text),
           '[\t-\r\x85\pZ]', ' ', 'g'), '[^a-z ]', '', 'g'), ' +', ' ', 'g')) AS clean_text
FROM ({EVENTS_COMPLETE}) LEFT JOIN event_codes USING (eventcode)
"""

EVENT_DESCRIPTION_COUNTS = f"""
SELECT event_text, count(DISTINCT eventcode) AS code_count, count(*) AS event_count
FROM ({EVENT_DESCRIPTIONS}) GROUP BY 1
"""

EVENT_DESCRIPTION_TFIDF = f"""
WITH documents AS MATERIALIZED (
    SELECT row_number() OVER () AS id, eventcode, clean_text FROM ({EVENT_DESCRIPTIONS}) WHERE clean_text IS NOT NULL),
counts AS (
    SELECT id, eventcode, term, count(*) AS n
    FROM (SELECT *, unnest(string_split(clean_text, ' ')) AS term FROM documents)
    WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2, 3),
kept AS (SELECT term, count(*) AS document_count FROM counts GROUP BY 1 ORDER BY sum(n) DESC, term LIMIT 50000),
weights AS (
    SELECT DISTINCT eventcode, term, document_count,
           n * (ln((1 + (SELECT count(*) FROM documents)) / (1 + document_count)) + 1) AS raw
    FROM counts JOIN kept USING (term))
SELECT eventcode, term, document_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY eventcode)) AS weight FROM weights
"""

EVENT_ROW_FEATURES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY event_date, globaleventid, nummentions, goldsteinscale, avgtone, quadclass, eventcode) - 31 AS row_no
    FROM ({EVENTS_COMPLETE}))
SELECT row_no, globaleventid, event_date, quadclass, eventcode, goldsteinscale,
       lag(goldsteinscale, 1) OVER run AS goldstein_lag1, lag(goldsteinscale, 7) OVER run AS goldstein_lag7,
       lag(goldsteinscale, 30) OVER run AS goldstein_lag30, lag(avgtone) OVER run AS tone_lag1,
       lag(nummentions) OVER run AS mentions_lag1, avg(goldsteinscale) OVER seven AS goldstein_roll7,
       avg(avgtone) OVER seven AS tone_roll7, avg(nummentions) OVER seven AS mentions_roll7
FROM numbered WINDOW run AS (ORDER BY row_no), seven AS (ORDER BY row_no ROWS 6 PRECEDING)
QUALIFY row_no >= 0
"""

EVENT_TIME_SPLIT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY event_date, globaleventid, goldsteinscale) - 1 AS row_no,
           count(*) OVER () - ceil(count(*) OVER () / 5) AS train_rows
    FROM ({EVENTS_COMPLETE}))
SELECT row_no, globaleventid, event_date, goldsteinscale, IF(row_no < train_rows, 'train', 'test') AS split,
       row_no < train_rows AND row_no BETWEEN 30000 AND 39999 AS in_zoom
FROM numbered
"""

_CONVERSIONS = {
    "sqldate": day("sqldate"),
    "dateadded": day("dateadded"),
    "monthyear": day("(monthyear || '01')"),
    **{
        name: whole_number(name)
        for name in (
            "event_year",
            *_COUNTS,
            *(f"{geo_prefix}_type" for geo_prefix in PLACES),
        )
    },
    **{name: number(name) for name in ("fractiondate", *_NUMBERS)},
}

EVENTS_TYPED_VALIDATION = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER (coalesce({name}, '') = '') AS empty_rows,
           count(*) FILTER ({name} <> '' AND {cast_expr} IS NULL) AS unreadable_rows, count({cast_expr}) AS good_rows
    FROM news_events
    """ for name, cast_expr in _CONVERSIONS.items())

EVENT_NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(x) AS null_rows,
           100 * (count(*) - count(x)) / nullif(count(*), 0) AS null_percent,
           count(DISTINCT x) + (count(x) < count(*))::BIGINT AS distinct_values
    FROM (SELECT nullif({name}::VARCHAR, '') AS x FROM news_events)
    """ for name in EVENT_COLUMNS)

FEED_DELIVERY_REPORT = f"""
WITH dated AS (SELECT *, {day("dateadded")} AS file_date, {day("sqldate")} AS event_date FROM news_events),
calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM dated)
SELECT file_date, count(landed_at) AS row_count, count(DISTINCT globaleventid) AS event_count,
       count(DISTINCT landed_at) AS deliveries, (min(landed_at)::DATE - file_date - 1)::INTEGER AS delay_days,
       count(*) FILTER (event_date < file_date) AS late_rows,
       coalesce(max(file_date - event_date) FILTER (event_date < file_date), 0)::INTEGER AS max_days_late
FROM calendar LEFT JOIN dated USING (file_date) GROUP BY file_date
"""

EVENTS_FILE_OVERWRITE = f"""
WITH marked AS (SELECT *, landed_at = max(landed_at) OVER (PARTITION BY dateadded) AS kept FROM news_events)
SELECT dateadded, max(landed_at) AS landed_at, count(DISTINCT landed_at) AS deliveries,
       count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS replaced_rows,
       count(DISTINCT globaleventid) - count(DISTINCT globaleventid) FILTER (kept) AS withdrawn_ids,
       coalesce(sum({whole_number("nummentions")}) FILTER (kept), 0)::BIGINT AS mentions
FROM marked GROUP BY dateadded
"""

EVENT_VERSIONS = f"""
SELECT globaleventid, landed_at, {day("sqldate")} AS event_date, actiongeo_countrycode AS country,
       {whole_number("nummentions")} AS mentions, {number("goldsteinscale")} AS goldstein, {number("avgtone")} AS tone
FROM news_events
"""

EVENTS_UPSERT = f"""
SELECT * FROM ({EVENT_VERSIONS})
QUALIFY row_number() OVER (
    PARTITION BY globaleventid
    ORDER BY landed_at DESC, mentions DESC NULLS LAST, event_date DESC NULLS LAST, country DESC NULLS LAST,
             goldstein DESC NULLS LAST, tone DESC NULLS LAST) = 1
"""
