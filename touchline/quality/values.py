"""Row-level value validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.casts import is_failed_cast
from touchline.functions.columns import comma_separated
from touchline.functions.scoring import FINISHED_STATUS, is_finished
from touchline.models.staging import StagingModel

# Maps each rule name to its violation predicate. A predicate that evaluates to null is not a violation.
MATCH_RULES = {
    "missing_id": "match_id IS NULL OR home_team_id IS NULL OR away_team_id IS NULL",
    "same_team": "home_team_id = away_team_id",
    "missing_score": f"{is_finished()} AND (home_score IS NULL OR away_score IS NULL)",
    "negative_value": "least(home_score, away_score, attendance) < 0",
    "halftime_above_final": "home_score_ht > home_score OR away_score_ht > away_score",
    "status_spelling": rf"NOT {is_finished()} AND status RLIKE r'(?i)^ *{FINISHED_STATUS} *\z'",
}


def with_rule_violations(matches_df: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array naming the ``MATCH_RULES`` that each match violates."""
    violation_exprs = comma_separated(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in MATCH_RULES.items()
    )
    return matches_df.selectExpr(
        "*", f"array_compact(array({violation_exprs})) AS broken_rules"
    )


def find_cast_failures(model: StagingModel, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that would fail casting in the model's strict mode, with their ``bad_values``."""
    predicates = {
        column.source: is_failed_cast(column.source, column.value)
        for column in model.typed_columns
    }
    failure_exprs = comma_separated(
        f"IF({predicate}, named_struct('column_name', '{name}', 'bad_value', string({name})), NULL)"
        for name, predicate in predicates.items()
    )
    invalid_df = model.kept(raw_df).filter(" OR ".join(predicates.values()))
    return invalid_df.selectExpr(
        "*", f"array_compact(array({failure_exprs})) AS bad_values"
    )
