"""Entity resolution for player ids that refer to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.casts import calendar_date
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.operators.components import connected_components
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import materialize

_BLOCKING_KEY = ["born", "nationality"]


def resolve_identities(squads_df: DataFrame) -> DataFrame:
    """Map each player id to a ``person_id``, with that person's number of ids in ``id_count``.

    Two ids match if they have the same birth date and nationality and their names are within edit distance 1.
    """
    profiles_df = materialize(
        squads_df.filter("player_id IS NOT NULL")
        .selectExpr(
            "player_id AS node",
            f"{calendar_date('birth_date')} AS born",
            "nationality",
            "regexp_replace(trim(lower(display_name)), ' +', ' ') AS name",
        )
        .distinct()
    )
    components_df = connected_components(profiles_df, _links(profiles_df))
    return components_df.selectExpr(
        "node AS player_id", "smallest AS person_id", "size AS id_count"
    )


def _links(profiles_df: DataFrame) -> DataFrame:
    """Build enough edges to connect all matching ids, without pairwise name comparisons.

    Each name is expanded into patterns with a wildcard replacing each character or inserted at each position.
    Two names are within edit distance 1 if and only if they share a pattern, so each is linked to one id per pattern.
    Patterns are shuffled as SHA-256 digests, which keeps shuffle size linear in name length. They are generated
    only for ids that pass a much cheaper prefilter with no false negatives.
    """
    valid_df = profiles_df.filter(
        "born IS NOT NULL AND nationality <> '' AND name <> ''"
    )
    candidates_df = materialize(
        null_safe_join(valid_df, _find_match_candidates(valid_df), ["node"], "semi")
    )
    distinct_names_df = candidates_df.groupBy(*_BLOCKING_KEY, "name").agg(
        *aliased_columns(node="min(node)")
    )
    positions_df = distinct_names_df.selectExpr(
        "*", "sha2(concat(born, nationality), 256) AS block"
    ).selectExpr("*", "explode(sequence(0, 2 * length(name))) AS gap")
    pattern_expr = "concat(block, gap DIV 2, ':', left(name, gap DIV 2), substr(name, (gap + 1) DIV 2 + 1))"
    patterns_df = materialize(
        positions_df.selectExpr("node", f"unhex(sha2({pattern_expr}, 256)) AS pattern")
    )
    return union_by_name(
        [
            _build_star_edges(candidates_df, [*_BLOCKING_KEY, "name"]),
            _build_star_edges(patterns_df, ["pattern"]),
        ]
    )


def _find_match_candidates(profiles_df: DataFrame) -> DataFrame:
    """Return the ids whose profile shares its birth date, nationality and half of its name with another profile.

    A single edit leaves either half of the shorter name intact as a prefix or suffix of the other name. Both
    halves are therefore hashed for the name's own length and for one less. Hash collisions only add false positives.
    """
    lengths_df = profiles_df.selectExpr(
        "*", "explode(array(length(name), length(name) - 1)) AS shorter"
    )
    half_exprs = ("left(name, shorter DIV 2)", "right(name, shorter - shorter DIV 2)")
    hash_exprs = comma_separated(
        f"xxhash64({comma_separated(_BLOCKING_KEY)}, shorter, {side}, {expr})"
        for side, expr in enumerate(half_exprs)
    )
    halves_df = lengths_df.selectExpr("node", f"explode(array({hash_exprs})) AS half")
    return (
        null_safe_join(
            halves_df,
            halves_df.groupBy("half").count().filter("count > 1"),
            ["half"],
            "semi",
        )
        .select("node")
        .distinct()
    )


def _find_shared_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys shared by more than one id, with the smallest id as ``hub``."""
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(hub="min(node)", last="max(node)"))
        .filter("hub < last")
    )


def _build_star_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return null_safe_join(df, _find_shared_keys(df, keys), keys).selectExpr(
        "hub AS a", "node AS b"
    )
