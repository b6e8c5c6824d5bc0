"""Squad and player reports built from the current squads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.casts import calendar_date
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join
from touchline.operators.latest import latest_row
from touchline.operators.lineage import materialize
from touchline.schemas import LEAGUE_KEY, TEAM_KEY

# Maps each position in the feed to its report column.
POSITIONS = {
    "Goalkeeper": "goalkeepers",
    "Defender": "defenders",
    "Midfielder": "midfielders",
    "Forward": "forwards",
}
HAS_POSITION = f"position IN ({comma_separated(map(repr, POSITIONS))})"


def build_squad_profiles(squads: DataFrame) -> DataFrame:
    """Return each squad's size, position and nationality counts, mean age and median plausible height.

    The median keeps a count per distinct height, so its memory use does not grow with squad size.
    """
    players = latest_row(squads.filter(current.IS_MEMBER), [*TEAM_KEY, "player_id"])
    return players.groupBy(*TEAM_KEY).agg(
        *aliased_columns(
            players="count(*)",
            **{
                column: f"count_if(position = '{position}')"
                for position, column in POSITIONS.items()
            },
            other_positions=f"count(*) - count_if({HAS_POSITION})",
            nationalities="count(DISTINCT nationality)",
            mean_age=f"avg(season_id - year({calendar_date('birth_date')}))",
            median_height_cm="median(IF(height_cm BETWEEN 100 AND 250, height_cm, NULL))",
        )
    )


def build_player_careers(squads: DataFrame) -> DataFrame:
    """Return each player's season and team counts, longest continuous spell and ordered team history.

    Rows are pre-aggregated by player and team, so the team history collects only one entry per team.
    """
    spell_id_expr = "season_id - row_number() OVER (PARTITION BY player_id, team_id ORDER BY season_id)"
    spells = (
        current.get_memberships(squads)
        .selectExpr("*", f"{spell_id_expr} AS spell")
        .groupBy("player_id", "team_id", "spell")
        .agg(*aliased_columns(since="min(season_id)", until="max(season_id)"))
    )
    player_teams = spells.groupBy("player_id", "team_id").agg(
        *aliased_columns(
            since="min(since)",
            until="max(until)",
            stay="max(until - since + 1)",
            there="flatten(collect_list(sequence(since, until)))",
        )
    )
    return player_teams.groupBy("player_id").agg(
        *aliased_columns(
            first_season="min(since)",
            last_season="max(until)",
            seasons="bigint(size(array_distinct(flatten(collect_set(there)))))",
            teams="count(*)",
            longest_stay="max(stay)",
            team_path="array_join(sort_array(collect_list(struct(since, team_id))).team_id, '>')",
        )
    )


def find_arrivals_and_departures(squads: DataFrame) -> DataFrame:
    """Return arrivals and departures by player, season and team, with ``arrived`` and ``on_loan`` flags."""
    presence = squads.filter(current.IS_MEMBER).selectExpr(
        "player_id",
        "team_id",
        "is_loan",
        "stack(2, season_id, true, season_id + 1, false) AS (season_id, present)",
    )
    membership_flags = presence.groupBy("player_id", "season_id", "team_id").agg(
        *aliased_columns(
            arrived="bool_and(present)",
            present="bool_or(present)",
            on_loan="bool_or(present AND is_loan <=> 1)",
        )
    )
    return membership_flags.filter("arrived OR NOT present").drop("present")


def infer_player_moves(changes: DataFrame, moves_per_task: int = 100_000) -> DataFrame:
    """Pair each team a player left with each team they joined that season, from ``find_arrivals_and_departures``.

    A placeholder player id can have very many of both, so the join is salted to handle skew: departures are
    hashed into shards and arrivals are replicated to every shard.
    """
    changes = materialize(changes)
    join_keys = ["player_id", "season_id"]
    shard_count_expr = f"least(count_if(NOT arrived), ceil(count_if(arrived) * count_if(NOT arrived) / {moves_per_task}))"
    with_shard_count = null_safe_join(
        changes,
        changes.groupBy(*join_keys)
        .agg(*aliased_columns(shards=shard_count_expr))
        .filter("shards > 0"),
        join_keys,
    )
    departures = with_shard_count.filter("NOT arrived").selectExpr(
        *join_keys,
        "pmod(xxhash64(team_id), shards) AS shard",
        "team_id AS from_team_id",
    )
    arrivals = with_shard_count.filter("arrived").selectExpr(
        *join_keys,
        "explode(sequence(0L, shards - 1)) AS shard",
        "team_id AS to_team_id",
        "on_loan",
    )
    # Fix the partition count, because AQE would coalesce shards by input size rather than by join output size.
    num_partitions = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    departures, arrivals = (
        df.repartition(num_partitions, *join_keys, "shard")
        for df in (departures, arrivals)
    )
    return departures.join(arrivals.hint("merge"), [*join_keys, "shard"]).drop("shard")


def rank_top_nationalities(squads: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most common nationalities per competition and season, including ties."""
    players = (
        squads.filter("player_id IS NOT NULL AND nationality IS NOT NULL")
        .selectExpr(*LEAGUE_KEY, "nationality", "player_id")
        .distinct()
    )
    league_totals = players.groupBy(*LEAGUE_KEY).agg(
        *aliased_columns(everyone="count(DISTINCT player_id)")
    )
    top_nationalities = (
        players.groupBy(*LEAGUE_KEY, "nationality")
        .agg(*aliased_columns(players="count(*)"))
        .selectExpr(
            "*",
            f"rank() OVER (PARTITION BY {comma_separated(LEAGUE_KEY)} ORDER BY players DESC) AS place",
        )
        .filter(f"place <= {top_n}")
    )
    return top_nationalities.join(league_totals, list(LEAGUE_KEY)).selectExpr(
        *LEAGUE_KEY, "nationality", "players", "players / everyone AS share", "place"
    )
