"""Pairs of teams: outcomes of meetings, request parsing, matchup features.

A meeting is keyed by the order-free pair (League, Season, LowID, HighID), so
"either orientation" lookups become one equi-join on that key instead of an
OR of two joins (which Spark would run as a nested loop).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.keys import (
    canonical_pair_id,
    format_matchup_id,
    pair_high,
    pair_low,
    parse_matchup_id,
)
from courtline.operators.games import stage_rank
from courtline.sources.sinks import kept_table

PAIR = ["League", "Season", "LowID", "HighID"]
# Teams of a field that are kept in one list while its pairs are formed.
LIST_TEAMS = 512
DIFF_FEATURES = ["WinPctDiff", "PointDiffDiff", "AvgPointsScoredDiff",
                 "AvgPointsAllowedDiff", "GamesPlayedDiff", "SeedNumberDiff"]
_DIFF_SOURCES = [("WinPctDiff", "WinPct"), ("PointDiffDiff", "PointDiff"),
                 ("AvgPointsScoredDiff", "AvgPointsScored"),
                 ("AvgPointsAllowedDiff", "AvgPointsAllowed"),
                 ("GamesPlayedDiff", "GamesPlayed"), ("SeedNumberDiff", "SeedNumber")]


def _meeting_order() -> Column:
    """Chronological order of meetings: tournament after regular, then day, then GameSeq."""
    return F.struct(stage_rank("Stage").alias("r"), F.col("DayNum").alias("d"),
                    F.col("GameSeq").alias("g"))


def with_pair(games: DataFrame) -> DataFrame:
    """Add LowID, HighID and LowWon (1 when the lower ID won) to each game."""
    return games.withColumns({
        "LowID": pair_low("WTeamID", "LTeamID"),
        "HighID": pair_high("WTeamID", "LTeamID"),
        "LowWon": F.when(F.col("WTeamID") < F.col("LTeamID"), F.lit(1)).otherwise(F.lit(0)),
    })


def canonical_pairs(games: DataFrame) -> DataFrame:
    """Per game: the order-free pair ID Season_low_high and whether the low ID won."""
    return with_pair(games).select(
        "GameSeq", "League", "Season", "LowID", "HighID",
        canonical_pair_id("Season", "WTeamID", "LTeamID").alias("PairID"), "LowWon")


def matchup_ids(games: DataFrame) -> DataFrame:
    """Per game: ``Season_WTeamID_LTeamID`` in winner-first order."""
    return games.select("GameSeq", format_matchup_id("Season", "WTeamID", "LTeamID").alias("ID"))


def game_outcomes(games: DataFrame) -> DataFrame:
    """Per pair that met in a season: 1 if the lower ID won the last meeting.

    ``max_by`` over the chronological order is a per-pair aggregate, so repeat
    meetings collapse map-side and no window sorts a whole pair group.
    """
    return with_pair(games).groupBy(*PAIR).agg(
        F.max_by("LowWon", _meeting_order()).alias("LowWon"))


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Season series per pair: meetings, wins per side, margin, who won last."""
    g = with_pair(games).withColumn(
        "_low_margin",
        F.when(F.col("LowWon") == 1, F.col("WScore") - F.col("LScore"))
        .otherwise(F.col("LScore") - F.col("WScore")))
    return g.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("Meetings"),
        F.sum("LowWon").cast("bigint").alias("LowWins"),
        F.sum(1 - F.col("LowWon")).cast("bigint").alias("HighWins"),
        F.sum("_low_margin").cast("bigint").alias("LowMargin"),
        F.max_by("LowWon", _meeting_order()).alias("LastLowWon"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Every request line with Valid, Season, Team1ID, Team2ID (NULL when invalid).

    The numbers are generated as a row of their own, so an ID is parsed once
    however often later steps use them.
    """
    parsed = requests.select("*", F.inline(F.array(parse_matchup_id("ID"))))
    valid = F.col("Season").isNotNull() & F.col("Team1ID").isNotNull() & F.col("Team2ID").isNotNull()
    return parsed.select(*requests.columns, valid.alias("Valid"),
                         *[F.when(valid, F.col(c)).alias(c) for c in ("Season", "Team1ID", "Team2ID")])


def league_requests(requests: DataFrame, league_digit: int) -> DataFrame:
    """Parsed request lines whose first team belongs to the league with that digit."""
    from courtline.functions.keys import league_digit as digit_of
    parsed = parse_requests(requests).filter("Valid")
    return parsed.filter(digit_of("Team1ID") == league_digit).select(
        "ID", "Season", "Team1ID", "Team2ID")


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct valid (Season, Team1ID, Team2ID) triples, team order as given."""
    return parse_requests(requests).filter("Valid").select(
        "Season", "Team1ID", "Team2ID").distinct()


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Request lines that do not parse, for the quarantine."""
    return parse_requests(requests).filter(~F.col("Valid")).select(
        "ID", F.lit("unparsable_id").alias("Reason"))


def _team_side(table: DataFrame, prefix: str) -> DataFrame:
    cols = ["League", "Season", "TeamID", "WinPct", "PointDiff", "AvgPointsScored",
            "AvgPointsAllowed", "GamesPlayed", "SeedNumber"]
    return table.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def diff_features(pairs: DataFrame, table: DataFrame, t1: str = "Team1ID",
                  t2: str = "Team2ID") -> DataFrame:
    """Team1-minus-Team2 differences of the six team-season statistics.

    ``pairs`` carries Season, ``t1`` and ``t2`` (and League if known).  A pair
    is kept only when both teams have a team-season row in one League and
    Season; SeedNumberDiff is NULL unless both teams are seeded.  Both joins
    are equi-joins on the team-season key; adaptive execution turns them into
    broadcast joins when the team-season table is measured small.  The table is
    written once, or every game would be read for each of the two sides.
    """
    table = kept_table(table, "team-seasons")
    a = _team_side(table, "a_")
    b = _team_side(table, "b_")
    cond = (F.col("Season") == F.col("a_Season")) & (F.col(t1) == F.col("a_TeamID"))
    if "League" in pairs.columns:
        cond = cond & (F.col("League") == F.col("a_League"))
    first = pairs.join(a, cond, "inner")
    if "League" not in pairs.columns:
        first = first.withColumn("League", F.col("a_League"))
    both = first.join(b, (F.col("League") == F.col("b_League")) & (F.col("Season") == F.col("b_Season"))
                      & (F.col(t2) == F.col("b_TeamID")), "inner")
    diffs = {out: F.col(f"a_{src}") - F.col(f"b_{src}") for out, src in _DIFF_SOURCES}
    keep = [c for c in pairs.columns if c not in diffs]
    if "League" not in keep:
        keep = ["League"] + keep
    return both.select(*keep, *[expr.alias(name) for name, expr in diffs.items()])


def submission_features(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Feature differences for every distinct valid requested matchup."""
    pairs = requested_pairs(requests)
    feats = diff_features(pairs, table)
    return feats.select("League", "Season", "Team1ID", "Team2ID", *DIFF_FEATURES,
                        format_matchup_id("Season", "Team1ID", "Team2ID").alias("ID"))


def matchup_features(tourney_games: DataFrame, table: DataFrame) -> DataFrame:
    """Feature differences for each tournament game, winner as Team1."""
    pairs = tourney_games.select("GameSeq", "League", "Season",
                                 F.col("WTeamID").alias("Team1ID"),
                                 F.col("LTeamID").alias("Team2ID"))
    return diff_features(pairs, table).select(
        "GameSeq", "League", "Season", "Team1ID", "Team2ID", *DIFF_FEATURES)


def matchup_basic_diffs(tourney_games: DataFrame, career: DataFrame) -> DataFrame:
    """Career win rate and scoring differences for each tournament game.

    A team without career rows leaves its diffs NULL (left joins).
    """
    g = tourney_games.select("GameSeq", "League", F.col("WTeamID").alias("Team1ID"),
                             F.col("LTeamID").alias("Team2ID"))
    stats = ["win_pct", "avg_points_scored", "avg_points_allowed"]
    a = career.select("League", F.col("TeamID").alias("Team1ID"),
                      *[F.col(s).alias(f"a_{s}") for s in stats])
    b = career.select("League", F.col("TeamID").alias("Team2ID"),
                      *[F.col(s).alias(f"b_{s}") for s in stats])
    j = g.join(a, ["League", "Team1ID"], "left").join(b, ["League", "Team2ID"], "left")
    return j.select("GameSeq", "League", "Team1ID", "Team2ID",
                    *[(F.col(f"a_{s}") - F.col(f"b_{s}")).alias(f"{s}_diff") for s in stats])


def attach_labels(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Label each feature row with its pair's last meeting, oriented to Team1.

    Result is 1 when Team1ID won that meeting, 0 when Team2ID did, NULL when
    the teams never met that season; LabelSource is 'game' for known labels.
    """
    keyed = features.withColumns({"LowID": pair_low("Team1ID", "Team2ID"),
                                  "HighID": pair_high("Team1ID", "Team2ID")})
    j = keyed.join(outcomes, PAIR, "left")
    result = F.when(F.col("Team1ID") < F.col("Team2ID"), F.col("LowWon")).otherwise(1 - F.col("LowWon"))
    return j.withColumns({
        "Result": result.cast("int"),
        "LabelSource": F.when(F.col("LowWon").isNotNull(), F.lit("game")),
    }).drop("LowID", "HighID", "LowWon")


def field_teams(seeds: DataFrame) -> DataFrame:
    """Distinct teams of each (League, Season) field, whatever their seed."""
    return seeds.select("League", "Season", "TeamID").distinct()


def _list_number(team: str) -> Column:
    """Which of its field's ``_lists`` lists holds a team."""
    return F.pmod(F.xxhash64(team), F.col("_lists")).alias("_list")


def all_pairs(field: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every unordered pair of distinct teams in each league-season field, without the pairs in ``known``.

    The output is quadratic in the field by definition, the shuffled rows are
    not: a field is split into lists of about ``LIST_TEAMS`` teams, and each
    team meets whole lists.  The number of tasks is fixed beforehand, as the
    size of the input says little about the size of the output.
    """
    by = ["League", "Season"]
    sized = field.join(field.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / LIST_TEAMS).alias("_lists")), by)
    lists = sized.select(*by, "TeamID", _list_number("TeamID")).groupBy(*by, "_list").agg(F.collect_list("TeamID").alias("_others"))
    low = sized.select(*by, F.col("TeamID").alias("LowID"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_lists") - 1)).alias("_list"))
    others = F.col("_others")
    if known is not None:
        taken = known.join(sized.select(*by, "_lists").distinct(), by).select(*by, "LowID", "HighID", _list_number("HighID"))
        low = low.join(taken.groupBy(*by, "LowID", "_list").agg(F.collect_list("HighID").alias("_taken")), [*by, "LowID", "_list"], "left")
        others = F.when(F.col("_taken").isNull(), others).otherwise(F.array_except("_others", "_taken"))
    tasks = 8 * field.sparkSession.sparkContext.defaultParallelism
    pairs = low.repartition(tasks, *by, "_list").join(lists.hint("shuffle_merge"), [*by, "_list"])
    return pairs.select(*by, "LowID", F.explode(others).alias("HighID")).filter("LowID < HighID")


def field_features(field: DataFrame, features: DataFrame) -> DataFrame:
    """One feature row, with LowID and HighID, per pair of field teams that has any.

    Of a pair requested in both orders, the row that names the lower ID first is taken.
    """
    keyed = features.withColumns({"LowID": pair_low("Team1ID", "Team2ID"),
                                  "HighID": pair_high("Team1ID", "Team2ID")}).filter("LowID < HighID")
    for side in ("LowID", "HighID"):
        keyed = keyed.join(field.withColumnRenamed("TeamID", side), ["League", "Season", side], "left_semi")
    row = F.struct(*[c for c in keyed.columns if c not in PAIR])
    first = F.struct(F.col("Team1ID") > F.col("Team2ID"), F.col("ID"))
    return keyed.groupBy(*PAIR).agg(F.min_by(row, first).alias("_row")).select(*PAIR, "_row.*")


def pair_feature_lookup(field: DataFrame, found: DataFrame) -> DataFrame:
    """For each pair of field teams, its row in ``found`` (see :func:`field_features`), if any.

    Flipped is true when that row has Team1ID = HighID; MatchedID and Flipped
    are NULL when no row exists.  Pairs without a row are formed apart, so that
    they need not be joined with the features.
    """
    matched = found.select(*PAIR, F.col("ID").alias("MatchedID"), (F.col("Team1ID") > F.col("Team2ID")).alias("Flipped"))
    return matched.unionByName(all_pairs(field, found.select(*PAIR)), allowMissingColumns=True)
