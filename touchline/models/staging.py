"""Staging models: the current rows of each raw table, with typed columns and a hashed surrogate key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions import casts
from touchline.functions.columns import comma_separated
from touchline.functions.keys import surrogate_key
from touchline.operators import latest
from touchline.schemas import MATCH_KEY, RAW_TABLES, TEAM_KEY


@dataclass(frozen=True)
class TypedColumn:
    """A raw column that staging casts, and renames if ``name`` is given."""

    source: str
    convert: Callable[[str], str]
    name: str | None = None

    @property
    def value(self) -> str:
        """The SQL cast expression, which is null when the raw value cannot be parsed."""
        return self.convert(self.source)

    def select(self, strict: bool) -> str:
        """Return the aliased expression for use in a select list."""
        return f"{casts.cast_or_raise(self.source, self.value) if strict else self.value} AS {self.name or self.source}"


@dataclass(frozen=True)
class StagingModel:
    """A staging model that can be applied to a DataFrame or published as a view.

    It keeps the latest row per ``grain`` or, with ``whole_loads``, every row of the latest load per ``grain``.
    In ``strict`` mode, an unparseable value in a retained row raises an error instead of becoming null.
    """

    name: str
    raw_table: str
    grain: tuple[str, ...]
    key: str
    key_parts: tuple[str, ...]
    columns: tuple[str | TypedColumn, ...]
    whole_loads: bool = False

    @property
    def typed_columns(self) -> list[TypedColumn]:
        """The columns that are cast rather than passed through."""
        return [column for column in self.columns if isinstance(column, TypedColumn)]

    def kept(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest raw rows, from which the model is built."""
        select_latest = (
            latest.latest_snapshot if self.whole_loads else latest.latest_row
        )
        return select_latest(raw_df.selectExpr(*RAW_TABLES[self.raw_table]), self.grain)

    def apply(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Apply the model to a raw DataFrame."""
        return self.kept(raw_df).selectExpr(*self._select_list(strict))

    def keys(self, raw_df: DataFrame) -> DataFrame:
        """Return the surrogate key and its source columns for each model row, without reading the other columns."""
        if self.whole_loads:
            latest_df = latest.latest_snapshot(raw_df, self.grain)
        else:
            latest_df = latest.latest_row(raw_df, self.grain, wanted=self.key_parts)
        return latest_df.selectExpr(
            f"{surrogate_key(*self.key_parts)} AS {self.key}", *self.key_parts
        )

    def query(self, source: str, strict: bool = False) -> str:
        """Return the model as a SQL query over the ``source`` relation."""
        build_latest_sql = (
            latest.latest_snapshot_sql if self.whole_loads else latest.latest_row_sql
        )
        latest_sql = build_latest_sql(
            "loads", list(RAW_TABLES[self.raw_table]), self.grain
        )
        return f"WITH loads AS (SELECT * FROM {source}) SELECT {comma_separated(self._select_list(strict))} FROM ({latest_sql})"

    def _select_list(self, strict: bool) -> list[str]:
        return [
            f"{surrogate_key(*self.key_parts)} AS {self.key}",
            *(
                column.select(strict) if isinstance(column, TypedColumn) else column
                for column in self.columns
            ),
            "loaded_at",
            "current_timestamp() AS created_at",
        ]


_SEASON_ID_EXPR = "CAST(season_id AS string) AS season_id"


def _side(venue: str) -> tuple[str | TypedColumn, ...]:
    return (
        f"{venue}_team",
        f"{venue}_team_id",
        TypedColumn(f"{venue}_score_ht", casts.narrow_int, f"{venue}_score_halftime"),
        TypedColumn(f"{venue}_score", casts.narrow_int, f"{venue}_score_final"),
        TypedColumn(f"{venue}_redcard", casts.narrow_int, f"{venue}_redcards"),
    )


TEAMS = StagingModel(
    name="stg_teams",
    raw_table="raw_teams",
    grain=TEAM_KEY,
    key="team_season_id",
    key_parts=TEAM_KEY,
    columns=(
        "team_id",
        _SEASON_ID_EXPR,
        "team_name",
        "short_name",
        "abbreviation",
        "stadium_name",
        "city",
        TypedColumn("capacity", casts.narrow_int),
        "country",
    ),
)

SQUADS = StagingModel(
    name="stg_team_squad",
    raw_table="raw_players",
    grain=TEAM_KEY,
    whole_loads=True,
    key="player_season_team_id",
    key_parts=("player_id", "season_id", "team_id"),
    columns=(
        _SEASON_ID_EXPR,
        "team_id",
        "player_id",
        "display_name",
        "first_name",
        "last_name",
        "position",
        TypedColumn("shirt_num", casts.narrow_int),
        TypedColumn("birth_date", casts.calendar_date),
        TypedColumn("joined_club", casts.calendar_date),
        "nationality",
        "height_cm",
        "weight_kg",
        "preferred_foot",
        TypedColumn("is_loan", casts.narrow_int),
    ),
)

MATCHES = StagingModel(
    name="stg_matches",
    raw_table="raw_matches",
    grain=MATCH_KEY,
    key="match_season_id",
    key_parts=MATCH_KEY,
    columns=(
        "match_id",
        _SEASON_ID_EXPR,
        TypedColumn("matchweek", casts.narrow_int),
        TypedColumn("kickoff", casts.wall_clock, "kickoff_at"),
        "status",
        "result_type",
        "ground",
        *_side("home"),
        *_side("away"),
        TypedColumn("attendance", casts.narrow_int),
    ),
)

MODELS = (TEAMS, SQUADS, MATCHES)
