"""NumPy kernels that run within a single task on a bin of independent team groups.

This module is pickled by value and sent to executors, so it must not import the rest of the package.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elo parameters: initial rating, maximum rating change per result, and the rating gap that gives 10:1 odds.
ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 20.0
ELO_SCALE = 400.0

# Convergence threshold. The error of each margin rating is bounded by the largest absolute residual.
RESIDUAL_TOLERANCE = 1e-7


def play_elo(fixtures: pa.Table) -> pa.Table:
    """Compute end-of-season Elo ratings.

    Each input row holds the ``games`` and ``score`` of home team ``a`` against away team ``b`` in one matchweek.
    """
    fixtures = _sort_table(fixtures, "season_id", "matchweek", "a", "b")
    teams, home, away = _factorize(fixtures["a"], fixtures["b"])
    season, week, games, score = (
        fixtures[name].to_numpy()
        for name in ("season_id", "matchweek", "games", "score")
    )
    ratings = np.full(len(teams), ELO_INITIAL_RATING)
    season_tables = []
    for season_idx in _split_indices_on_change(np.arange(len(fixtures)), season):
        for week_idx in _split_indices_on_change(season_idx, week):
            with np.errstate(over="ignore"):
                expected = 1 / (
                    1
                    + 10
                    ** ((ratings[away[week_idx]] - ratings[home[week_idx]]) / ELO_SCALE)
                )
            delta = ELO_K_FACTOR * (score[week_idx] - games[week_idx] * expected)
            np.add.at(
                ratings, np.r_[home[week_idx], away[week_idx]], np.r_[delta, -delta]
            )
        game_counts = np.bincount(
            np.r_[home[season_idx], away[season_idx]], np.tile(games[season_idx], 2)
        ).astype("int64")
        active = np.flatnonzero(game_counts)
        columns = [
            np.full(len(active), season[season_idx[0]]),
            teams.take(active),
            game_counts[active],
            ratings[active],
        ]
        season_tables.append(
            pa.table(columns, ["season_id", "team_id", "games", "rating"])
        )
    return pa.concat_tables(season_tables)


def solve_margins(meetings: pa.Table) -> pa.Table:
    """Solve for ridge regression ratings with the conjugate gradient method.

    Each input row holds the ``games`` and ``margin`` for one league season, team and opponent.
    """
    meetings = _sort_table(
        meetings, "competition_id", "season_id", "team_id", "opponent_id"
    )
    league_cols = [
        meetings[name].cast(pa.string()) for name in ("competition_id", "season_id")
    ]
    team_keys = (
        pc.binary_join_element_wise(*league_cols, meetings[side], "/")
        for side in ("team_id", "opponent_id")
    )
    _, team_idx, opponent_idx = _factorize(*team_keys)
    pair_games = meetings["games"].to_numpy()
    games = np.bincount(team_idx, pair_games)

    def sum_over_opponents(values: np.ndarray) -> np.ndarray:
        return np.bincount(team_idx, pair_games * values[opponent_idx])

    ratings = np.zeros(len(games))
    residual = np.bincount(team_idx, meetings["margin"].to_numpy())
    direction = residual / (games + 1)
    while np.abs(residual).max() > RESIDUAL_TOLERANCE:
        matvec = (games + 1) * direction - sum_over_opponents(direction)
        sq_norm = np.sum(residual**2 / (games + 1))
        step_size = sq_norm / np.sum(direction * matvec)
        ratings = ratings + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / (games + 1)
            + np.sum(residual**2 / (games + 1)) / sq_norm * direction
        )

    teams = meetings.select(["competition_id", "season_id", "team_id"]).take(
        np.unique(team_idx, return_index=True)[1]
    )
    result_cols = {
        "games": games.astype("int64"),
        "rating": ratings,
        "schedule_strength": sum_over_opponents(ratings) / games,
    }
    return pa.table(
        [*teams.columns, *result_cols.values()], [*teams.column_names, *result_cols]
    )


def _sort_table(rows: pa.Table, *sort_cols: str) -> pa.Table:
    """Sort ascending by the given columns so that floating-point sums are deterministic."""
    return rows.sort_by([(name, "ascending") for name in sort_cols])


def _factorize(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct values across two columns, and each column encoded as indices into those values."""
    uniques = pc.unique(pa.chunked_array(left.chunks + right.chunks))
    return (
        uniques,
        pc.index_in(left, uniques).to_numpy(),
        pc.index_in(right, uniques).to_numpy(),
    )


def _split_indices_on_change(rows: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Split row indices into consecutive runs of equal values."""
    return np.split(rows, np.flatnonzero(np.diff(values[rows])) + 1)
