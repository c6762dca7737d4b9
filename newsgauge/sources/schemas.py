"""Schemas for the event feed, the article feed and the prediction store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

_ACTOR_FIELDS = (
    "code",
    "name",
    "countrycode",
    "knowngroupcode",
    "ethniccode",
    "religion1code",
    "religion2code",
    "type1code",
    "type2code",
    "type3code",
)
_PLACE_FIELDS = (
    "type",
    "fullname",
    "countrycode",
    "adm1code",
    "lat",
    "long",
    "featureid",
)
PLACES = ("actor1geo", "actor2geo", "actiongeo")

# The 58 fields of an event record, in file order.
EVENT_COLUMNS = (
    "globaleventid",
    "sqldate",
    "monthyear",
    "event_year",
    "fractiondate",
    *(f"{actor}{field}" for actor in ("actor1", "actor2") for field in _ACTOR_FIELDS),
    "isrootevent",
    "eventcode",
    "eventbasecode",
    "eventrootcode",
    "quadclass",
    "goldsteinscale",
    "nummentions",
    "numsources",
    "numarticles",
    "avgtone",
    *(f"{place}_{field}" for place in PLACES for field in _PLACE_FIELDS),
    "dateadded",
    "sourceurl",
)
EVENT_SCHEMA = StructType(
    [StructField(EVENT_COLUMNS[0], LongType())]
    + [StructField(name, StringType()) for name in EVENT_COLUMNS[1:]]
)
COORDINATE_COLUMNS = tuple(
    f"{place}_{axis}" for place in PLACES for axis in ("lat", "long")
)

# Article columns used by the jobs, mapped to their header names in the feed files.
ARTICLE_HEADERS = {
    "article_date": "DATE",
    "themes": "THEMES",
    "locations": "LOCATIONS",
    "tone": "TONE",
    "cameoeventids": "CAMEOEVENTIDS",
}

PREDICTION_SCHEMA = (
    "run_id bigint, indicator_name string, country string, pred_date date, "
    "y_pred double, y_real double"
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``, ignoring case."""
    df_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in df_columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns: {', '.join(missing)}")
