"""Small synthetic test tables with many malformed values, ties, duplicates and boundary values."""

import math
import random
from datetime import date, datetime, time, timedelta

from tests.support import make_article, format_feed_date, make_event

COUNTRIES = ["AA", "AA", "AA", "AA", "NA", "NA", "BB", "aa", " AA", 'Q,"', "", None]
EDGE_CASE_FLOATS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "-1,75",
    "1f",
    "0x1p3",
    "2\n",
    " 2.5 ",
    "+.5",
    "5.",
    "1E-2",
    None,
]
EDGE_CASE_INTEGERS = [
    "",
    "many",
    "2.0",
    "1e2",
    "2147483648",
    "\t3",
    " 4 ",
    "+7",
    "007",
    "0",
    "-1",
    "2147483647",
    None,
]
EDGE_CASE_DATES = [
    "",
    "20240231",
    "2024-03-05",
    "202403",
    "00000101",
    " 20240110",
    "20240110\n",
    "20230813",
    "20230801",
    None,
]
THEMES = [
    "TAX_TRADE",
    "tax_trade",
    " TAX_TRADE",
    "WB_12_TRADE_OF_SALT_SALT",
    "STRIKE",
    "ÉLAN_ÑU",
    "V2.1_VOTE",
    "TAX",
    "__",
    " ",
    "a`b",
    "\U0001f600_X",
    "～_X",
    "GENERAL_Of_THE",
]
START_DATE = date(2023, 11, 20)


def _maybe_corrupt(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_landed_at(rng: random.Random, day: date) -> datetime:
    return datetime.combine(
        day + timedelta(rng.choice([-1, 1, 1, 1, 1, 2, 3, 40])),
        rng.choice([time(0), time(9, 30)]),
    )


def _random_event(rng: random.Random) -> dict:
    day = START_DATE + timedelta(rng.randrange(90))
    return make_event(
        rng.choice(
            [rng.randrange(400), rng.randrange(400), -5, 2**62 + rng.randrange(3)]
        ),
        sqldate=_maybe_corrupt(
            rng,
            format_feed_date(day - timedelta(rng.choice([0, 0, 0, 0, 1, 500]))),
            EDGE_CASE_DATES,
        ),
        monthyear=_maybe_corrupt(
            rng, format_feed_date(day)[:6], ["2024", "202413", "", None]
        ),
        actor1countrycode=_maybe_corrupt(rng, f"X{rng.randrange(25)}", ["", " ", None]),
        eventcode=_maybe_corrupt(
            rng,
            rng.choice(["010", "10", "020", "030", str(rng.randrange(30))]),
            ["---", "", None],
        ),
        eventrootcode=_maybe_corrupt(rng, f"{rng.randrange(1, 21):02d}", ["--", ""]),
        goldsteinscale=_maybe_corrupt(
            rng, str(rng.randrange(-4, 21) / 2), EDGE_CASE_FLOATS
        ),
        avgtone=_maybe_corrupt(rng, f"{rng.gauss(0, 3):.3f}", EDGE_CASE_FLOATS),
        nummentions=_maybe_corrupt(rng, str(rng.randrange(5)), EDGE_CASE_INTEGERS),
        numarticles=_maybe_corrupt(rng, str(rng.randrange(3)), EDGE_CASE_INTEGERS),
        actor2geo_lat=_maybe_corrupt(rng, "1.5", EDGE_CASE_FLOATS),
        actiongeo_countrycode=rng.choice(COUNTRIES),
        dateadded=_maybe_corrupt(
            rng, format_feed_date(day), ["", "2024/01", "20240231", "20230601"], 0.02
        ),
        landed_at=_random_landed_at(rng, day),
    )


def _random_article(rng: random.Random) -> dict:
    day = START_DATE + timedelta(rng.randrange(140))
    themes = ";".join(rng.choices(THEMES, k=rng.randrange(1, 7))) + rng.choice(
        [";", ";", ";;", ""]
    )
    tone = [
        _maybe_corrupt(rng, f"{rng.gauss(0, 3):.2f}", EDGE_CASE_FLOATS[:-1])
        for _ in range(3)
    ]
    event_ids = [
        _maybe_corrupt(
            rng, str(rng.randrange(450)), ["", "none", " 7 ", "-5", "9" * 20], 0.3
        )
        for _ in range(4)
    ]
    row = make_article(
        _maybe_corrupt(
            rng, rng.choice(COUNTRIES[:-1]), [f"C{i}" for i in range(70)], 0.15
        ),
        article_date=_maybe_corrupt(rng, format_feed_date(day), EDGE_CASE_DATES),
        themes=_maybe_corrupt(rng, themes, ["", ";", None]),
        tone=_maybe_corrupt(
            rng,
            ",".join([*tone, _maybe_corrupt(rng, "3", ["50", "49.99", "x"])]),
            ["", "1,2,3", None],
        ),
        cameoeventids=rng.choice(
            [None, "", ",".join(event_ids), ",".join(event_ids[:2] * 2)]
        ),
        landed_at=_random_landed_at(rng, day),
    )
    return {
        **row,
        "locations": _maybe_corrupt(
            rng, row["locations"], ["", "1#Nowhere", "1#A;2#B#C", "##", None]
        ),
    }


def _random_predictions(rng: random.Random) -> list[tuple]:
    def random_value(country: str) -> float | None:
        base_value = {"NA": 0.1, "ZZ": None}.get(country, rng.gauss(3, 2))
        return _maybe_corrupt(
            rng, base_value, [None, math.nan, math.inf, -math.inf], 0.15
        )

    return [
        (
            run_id,
            indicator,
            country,
            date(2024, 7, 28) + timedelta(offset),
            random_value(country),
            random_value(country),
        )
        for run_id in (1, 2, 2**60, 2**60 + 1)
        for indicator in ("goldstein", "tone")
        for country in ("AA", "NA", "BB", "ZZ", "", " AA", 'Q,"', "L\nF")
        for offset in range(58)
        if rng.random() < 0.5
    ]


def _add_skewed_duplicates(rows: list) -> list:
    """Duplicate every ninth row, and repeat the first row until it makes up about a third of the table."""
    return rows + rows[::9] + rows[:1] * (len(rows) // 2)


def make_edge_case_tables() -> dict[str, list]:
    """Generate deterministic test rows, keyed by table name."""
    rng = random.Random(7)
    return {
        "news_events": _add_skewed_duplicates(
            [make_event(), *(_random_event(rng) for _ in range(2000))]
        ),
        "news_articles": _add_skewed_duplicates(
            [make_article(), *(_random_article(rng) for _ in range(2500))]
        ),
        "stored_predictions": _add_skewed_duplicates(_random_predictions(rng)),
        "theme_labels": [
            ("TAX_TRADE", "ECONOMIC"),
            ("WB_12_TRADE_OF_SALT_SALT", "ECONOMIC"),
            ("STRIKE", "SOCIAL"),
            ("V2.1_VOTE", "POLITICAL"),
            ("ÉLAN_ÑU", "OTHER"),
            ("UNUSED", "SOCIAL"),
            ("", "SOCIAL"),
        ],
        "watched_countries": [
            ("AA",),
            ("AA",),
            ("NA",),
            (" AA",),
            ('Q,"',),
            ("",),
            ("ZZ",),
            (None,),
        ],
        "country_codes": [
            (1, "AA", "XAA", "Old Name"),
            (2, "NA", "-", "Île Nord"),
            (3, "AA", "XAB", "ÎLE NORD"),
            (4, "-", "XXX", "Nowhere, Upper"),
        ],
        "event_codes": [
            ("010", " Co-sign a\tjoint  COMMUNIQUÉ, town by town "),
            ("10", "Demand 2nd-tier tolls in town"),
            ("020", "42 ?"),
            ("030", "of the"),
        ],
        "stop_words": [("of",), ("the",), ("by",), ("in",)],
    }
