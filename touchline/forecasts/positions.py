"""Predict player positions from shirt number, physique and preferred foot."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame

from touchline.analytics.players import POSITIONS
from touchline.functions.columns import comma_separated
from touchline.operators.joins import union_by_name
from touchline.operators.lineage import materialize_with_metrics

_POSITIONS_ARRAY_EXPR = f"array({comma_separated(map(repr, POSITIONS))})"
_HEIGHT_CM_EXPR = "IF(height_cm BETWEEN 1 AND 2.5, height_cm * 100, height_cm)"

# Each feature's expression and valid values; other values are treated as unknown. Weight correlates strongly
# with height, so it is encoded as body mass index and only used directly when height is missing.
_FEATURES = {
    "shirt": ("shirt_num", range(100)),
    "height": (f"try_cast({_HEIGHT_CM_EXPR} / 3 AS int)", range(50, 72)),
    "build": (
        f"try_cast(try_divide(weight_kg, pow({_HEIGHT_CM_EXPR} / 100, 2)) AS int)",
        range(17, 31),
    ),
    "weight": (
        f"IF({_HEIGHT_CM_EXPR} >= 100, NULL, try_cast(weight_kg / 4 AS int))",
        range(12, 29),
    ),
    "foot": ("lower(trim(preferred_foot))", ("left", "right", "both")),
}


def predict_positions(squads: DataFrame) -> DataFrame:
    """Predict a position for each squad row in the latest season using naive Bayes.

    The metric is the misclassification rate. The model is count-based, so training takes a single pass
    and is independent of row order.
    """
    feature_exprs = comma_separated(
        f"concat('{name}=', string({expr}))" for name, (expr, _) in _FEATURES.items()
    )
    players, metrics = materialize_with_metrics(
        squads.selectExpr(
            "season_id",
            "team_id",
            "player_id",
            "position",
            f"nullifzero(array_position({_POSITIONS_ARRAY_EXPR}, position)) - 1 AS label",
            f"array_compact(array({feature_exprs})) AS traits",
        ),
        season="max(season_id)",
    )
    latest_season = metrics["season"] or 0
    vocabulary = [
        f"{name}={value}" for name, (_, values) in _FEATURES.items() for value in values
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="traits", outputCol="features"
    )
    class_placeholders = squads.sparkSession.range(0, len(POSITIONS), 1, 1).selectExpr(
        "id AS label", "array('') AS traits"
    )
    training_df = union_by_name(
        [
            players.filter(f"season_id < {latest_season} AND label IS NOT NULL"),
            class_placeholders,
        ]
    )
    model = NaiveBayes(smoothing=0.5).fit(vectorizer.transform(training_df))
    return model.transform(
        vectorizer.transform(players.filter(f"season_id = {latest_season}"))
    ).selectExpr(
        "season_id",
        "team_id",
        "player_id",
        "position",
        f"{_POSITIONS_ARRAY_EXPR}[int(prediction)] AS predicted_position",
        "int(label <> prediction) AS _error",
        f"int(label <> {model.pi.toArray().argmax()}) AS _baseline_error",
    )
