"""Schemas of the feed's three page types, and the mapping from their records to raw table columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from touchline.feed.responses import with_failure_reason
from touchline.functions import casts, scoring
from touchline.functions.columns import comma_separated
from touchline.functions.payloads import get_page_field, parse_typed_page
from touchline.schemas import RAW_TABLES

_CASTS_BY_TYPE = {
    "string": str,
    "bigint": casts.whole_number,
    "double": casts.real_number,
}


def _build_struct_fields(paths: Iterable[str]) -> dict[str, str]:
    """Build a mapping of top-level field names to DDL types from dotted paths.

    Every leaf is read as a string, because the feed sometimes quotes numbers and a numeric type would lose them.
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).extend([subpath] if subpath else [])
    return {
        name: (
            f"struct<{_fields_to_ddl(_build_struct_fields(subpaths))}>"
            if subpaths
            else "string"
        )
        for name, subpaths in subpaths_by_field.items()
    }


def _fields_to_ddl(fields: Mapping[str, str]) -> str:
    return comma_separated(
        f"`{name}`: {data_type}" for name, data_type in fields.items()
    )


@dataclass(frozen=True)
class PageSpec:
    """Specification of a page type: its ``records`` array and the record-level or page-level path of each raw column.

    Raw columns without a path come from the response row. Columns in ``flags`` may arrive as booleans, and
    a column in ``shown_if`` is null unless its condition is true.
    """

    endpoint: str
    raw_table: str
    records: str
    record_paths: Mapping[str, str]
    page_paths: Mapping[str, str] = field(default_factory=dict)
    flags: tuple[str, ...] = ()
    shown_if: Mapping[str, str] = field(default_factory=dict)

    def opened(self, responses_df: DataFrame) -> DataFrame:
        """Parse each body and replace it with the page's top-level fields, which are null for failed responses.

        Failed bodies are set to null rather than filtered out: Spark would push the filter below the projection
        and parse each body again.
        """
        fields = {
            self.records: f"array<struct<{_fields_to_ddl(_build_struct_fields(self.record_paths.values()))}>>",
            **_build_struct_fields(self.page_paths.values()),
        }
        masked_df = with_failure_reason(responses_df).selectExpr(
            "* EXCEPT (body)", "IF(reason IS NULL, body, NULL) AS body"
        )
        parsed_df = masked_df.selectExpr(
            "*", f"{parse_typed_page('body', _fields_to_ddl(fields))} AS page"
        )
        field_exprs = (
            f"{get_page_field('page', 'body', name, data_type)} AS {name}"
            for name, data_type in fields.items()
        )
        return parsed_df.selectExpr("* EXCEPT (body, page)", *field_exprs)

    def each_record(self, responses_df: DataFrame) -> DataFrame:
        """Explode successful pages into one row per ``record``. Exploding a bare column would make Spark infer a filter."""
        return self.opened(responses_df).selectExpr(
            "*", f"explode(coalesce({self.records}, array())) AS record"
        )

    def flatten(self, responses_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Flatten successful pages into one raw row per record, keeping the response's ``passthrough_columns``."""
        column_exprs = (
            f"{self.value(name)} AS {name}" for name in RAW_TABLES[self.raw_table]
        )
        return self.each_record(responses_df).selectExpr(
            *column_exprs, *passthrough_columns
        )

    def value(self, column: str) -> str:
        """Return the SQL expression that derives a raw column from the output of ``each_record``."""
        if column not in self.record_paths:
            return self.page_paths.get(column, column)
        cast_fn = (
            casts.flag
            if column in self.flags
            else _CASTS_BY_TYPE[RAW_TABLES[self.raw_table][column]]
        )
        return cast_fn(self.text(column))

    def text(self, column: str) -> str:
        """Return the SQL expression for a raw column's string value, applying any ``shown_if`` condition."""
        field_expr = f"record.{self.record_paths[column]}"
        return (
            f"IF({self.shown_if[column]}, {field_expr}, NULL)"
            if column in self.shown_if
            else field_expr
        )


# The specs below map each raw column to its source field in the feed.
TEAMS_PAGE = PageSpec(
    endpoint="teams",
    raw_table="raw_teams",
    records="data",
    record_paths={
        "team_id": "id",
        "team_name": "name",
        "short_name": "shortName",
        "abbreviation": "abbr",
        "stadium_name": "stadium.name",
        "city": "stadium.city",
        "capacity": "stadium.capacity",
        "country": "stadium.country",
    },
)

SQUADS_PAGE = PageSpec(
    endpoint="squads",
    raw_table="raw_players",
    records="players",
    page_paths={"team_name": "team.name"},
    record_paths={
        "player_id": "id",
        "display_name": "name.display",
        "first_name": "name.first",
        "last_name": "name.last",
        "position": "position",
        "shirt_num": "shirtNum",
        "birth_date": "dates.birth",
        "joined_club": "dates.joinedClub",
        "nationality": "country.country",
        "height_cm": "height",
        "weight_kg": "weight",
        "preferred_foot": "preferredFoot",
        "is_loan": "loan",
    },
    flags=("is_loan",),
)

MATCHES_PAGE = PageSpec(
    endpoint="matches",
    raw_table="raw_matches",
    records="data",
    record_paths={
        "match_id": "matchId",
        "matchweek": "matchWeek",
        "kickoff": "kickoff",
        "status": "period",
        "result_type": "resultType",
        "ground": "ground",
        "home_team": "homeTeam.name",
        "home_team_id": "homeTeam.id",
        "home_abbr": "homeTeam.abbr",
        "home_score_ht": "homeTeam.halfTimeScore",
        "home_score": "homeTeam.score",
        "home_redcard": "homeTeam.redCards",
        "away_team": "awayTeam.name",
        "away_team_id": "awayTeam.id",
        "away_abbr": "awayTeam.abbr",
        "away_score_ht": "awayTeam.halfTimeScore",
        "away_score": "awayTeam.score",
        "away_redcard": "awayTeam.redCards",
        "attendance": "attendance",
    },
    # The feed also sends live scores, so keep scores only for finished matches.
    shown_if=dict.fromkeys(
        ("home_score", "away_score"), scoring.is_finished("record.period")
    ),
)

PAGE_SPECS = (TEAMS_PAGE, SQUADS_PAGE, MATCHES_PAGE)
