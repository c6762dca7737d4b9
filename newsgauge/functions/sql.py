"""DuckDB SQL fragments for parsing feed text, shared by the reference queries used in tests."""


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND isfinite({value}) THEN {value} END"


def whole_number(text: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses ``text`` as an integer of ``data_type``, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({text}) AS {data_type}) END"


def day(text: str) -> str:
    """Return SQL that parses ``text`` as a yyyyMMdd date, or null if invalid."""
    is_date = f"regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_date} THEN try_strptime({text}, '%Y%m%d')::DATE END"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def weighted_mean(value: str, weight: str) -> str:
    """Return a SQL aggregate for the weighted mean, which is null if the weights sum to 0."""
    return f"sum({value} * {weight}) / nullif(sum({weight}), 0)"


def threshold(value: str, depth: float, over_clause: str = "") -> str:
    """Return a SQL aggregate for the alert threshold between mean and minimum, windowed if given ``over_clause``."""
    return f"avg({value}) {over_clause} - {depth} * (avg({value}) {over_clause} - min({value}) {over_clause})"


def cyclic_calendar_features(date: str, weekday: str) -> str:
    """Return a SQL select list with the ten sine and cosine features of a date."""
    phases = {
        "day": f"day({date}) / 31",
        "week": f"weekofyear({date}) / 52",
        "month": f"month({date}) / 12",
        "year": f"year({date}) / 10",
        "weekday": f"({weekday}) / 7",
    }
    exprs = (
        f"{fn}(2 * pi() * {phase}) AS {name}_{fn}"
        for name, phase in phases.items()
        for fn in ("sin", "cos")
    )
    return ", ".join(exprs)
