"""Text expressions: splitting, normalisation and tokenisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)


def piece(text: Column | str, separator: str, index: int) -> Column:
    """Return the delimited field at zero-based ``index``, or null if absent. The remaining text is not split."""
    return get(split(text, separator, index + 2), index)


def pieces(text: Column | str, separator: str) -> Column:
    """Split text into its non-empty fields, unmodified and in order. Null input yields an empty array."""
    return coalesce(array_remove(split(text, separator), ""), array())


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text, remove everything but a-z and whitespace, then collapse and trim the whitespace."""
    cleaned = regexp_replace(lower(text), r"[^a-z\p{IsWhite_Space}]+", "")
    return trim(regexp_replace(cleaned, r"\p{IsWhite_Space}+", " "))


def terms(text: Column | str) -> Column:
    """Tokenise text into lowercase terms of two or more Unicode letters or digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]{2,}"), 0)
