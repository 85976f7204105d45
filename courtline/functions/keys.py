"""Column expressions for seeds, matchup identifiers and team pairs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Venue codes of the winner: home, away, neutral.
VENUES = ("H", "A", "N")

# League letter by the sixth digit from the right of a team ID.
LEAGUE_DIGITS = {"M": 1, "W": 3}

_ID_TEXT = r"^[ \t\n\x0B\f\r]*(-?[0-9]+)_(-?[0-9]+)_(-?[0-9]+)[ \t\n\x0B\f\r]*\z"
_SIGNED_INT_TEXT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_venue(wloc) -> Column:
    """WLoc trimmed and upper-cased; NULL unless H, A or N."""
    v = F.upper(F.trim(_col(wloc)))
    return F.when(v.isin(*VENUES), v)


def loser_venue(venue) -> Column:
    """The loser's view of a cleaned winner venue: H and A swap, N stays."""
    v = _col(venue)
    return F.when(v == "H", F.lit("A")).when(v == "A", F.lit("H")).otherwise(v)


def seed_number(seed) -> Column:
    """Characters 2-3 of a seed, spaces removed, as a signed integer, else NULL.

    ``W01`` -> 1, ``X16a`` -> 16, ``Y1`` -> 1, ``W123`` -> 12, ``Z1a`` -> NULL.
    """
    part = F.trim(F.substring(_col(seed), 2, 2))
    return F.when(part.rlike(_SIGNED_INT_TEXT), part.try_cast("int"))


def encoded_seed(seed) -> Column:
    """The first run of digits anywhere in a seed as an integer, else NULL.

    ``Z1a`` -> 1, ``W123`` -> 123.  A run too long for an integer is NULL.
    """
    digits = F.regexp_extract(_col(seed), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_matchup_id(id_col) -> Column:
    """The numbers of ``Season_Team1_Team2`` as a struct (Season, Team1ID, Team2ID).

    White space around the ID is ignored.  All are NULL unless there are exactly
    three parts, each an optionally negative run of decimal digits; a number
    that does not fit its type is NULL.
    """
    number = lambda i: F.regexp_extract(_col(id_col), _ID_TEXT, i)
    return F.struct(number(1).try_cast("int").alias("Season"), number(2).try_cast("bigint").alias("Team1ID"),
                    number(3).try_cast("bigint").alias("Team2ID"))


def format_matchup_id(season, team1, team2) -> Column:
    """``Season_Team1_Team2`` as plain decimal text; NULL if any part is NULL."""
    return F.concat(_col(season).cast("string"), F.lit("_"),
                    _col(team1).cast("string"), F.lit("_"),
                    _col(team2).cast("string"))


def league_digit(team_id) -> Column:
    """The league digit of a team ID: floor(TeamID / 100000) mod 10."""
    return F.pmod(F.floor(_col(team_id) / F.lit(100000)), F.lit(10))


def league_of_team(team_id) -> Column:
    """League letter implied by a team ID, NULL for an unknown digit."""
    d = league_digit(team_id)
    expr = None
    for letter, digit in LEAGUE_DIGITS.items():
        expr = (F.when(d == digit, F.lit(letter)) if expr is None
                else expr.when(d == digit, F.lit(letter)))
    return expr


def pair_low(a, b) -> Column:
    return F.least(_col(a), _col(b))


def pair_high(a, b) -> Column:
    return F.greatest(_col(a), _col(b))


def canonical_pair_id(season, a, b) -> Column:
    """Order-free pair key ``Season_low_high``."""
    return format_matchup_id(season, pair_low(a, b), pair_high(a, b))


def fallback_label(season, team1, team2) -> Column:
    """Repeatable stand-in 0/1 label for a pair that never met.

    1 when the first hex digit of md5 of the decimal text of
    Season + Team1ID + Team2ID is 0-7, else 0.
    """
    total = (_col(season).cast("bigint") + _col(team1) + _col(team2)).cast("string")
    first = F.substring(F.md5(total), 1, 1)
    return F.when(first.isin(*"01234567"), F.lit(1)).otherwise(F.lit(0))


def orient_to_low(team1, team2, value, complement) -> Column:
    """Restate a Team1-side value from the lower ID's side.

    ``complement`` maps the value to the other side (``1 - x`` for a
    probability or a 0/1 label).  NULL stays NULL.
    """
    return F.when(_col(team1) < _col(team2), _col(value)).otherwise(complement(_col(value)))


def sigmoid(x) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(x)))
