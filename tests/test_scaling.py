"""Tests for physical plan properties that matter on large and skewed data."""

import random
import re
import string
from statistics import median

import pytest

from tests.support import (
    assert_matches_crosscheck,
    to_multiset,
    make_df,
    make_match,
    get_physical_plan,
    make_player,
    settings,
    track_shuffle_reads,
    stop_before_commit,
)
from touchline import Dataset, Warehouse
from touchline.analytics import players, tables, teams
from touchline.explore import jobs as explore
from touchline.feed import extract
from touchline.history import changes, known
from touchline.models import staging, standings
from touchline.networks import identities
from touchline.networks import jobs as networks
from touchline.operators.joins import null_safe_join
from touchline.operators.latest import latest_snapshot
from touchline.plans import ingest, transform
from touchline.quality import jobs as quality
from touchline.quality import keys
from touchline.schemas import RAW_MATCHES, RAW_PLAYERS, RAW_TEAMS

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: latest_snapshot(df, ["team"]),
        lambda df: null_safe_join(df, df.groupBy("team").count(), ["team"]),
    ],
    ids=["latest_snapshot", "lookup"],
)
def test_skewed_join_key_is_split_across_tasks(spark, operator):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS team", "id % 1 AS loaded_at", "id"
    )
    with settings(spark, SKEW_JOIN_CONF):
        result_df = operator(skewed_df)
        assert result_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "table, hot_rows", [(tables.league_table, 9), (tables.table_by_matchweek, 20)]
)
def test_oversized_league_rankings_match_crosscheck(
    spark, awkward_dir, table, hot_rows
):
    ranked_df = table(Dataset(spark, awkward_dir).results(), hot_rows)
    assert "_tied" in get_physical_plan(ranked_df)
    assert_matches_crosscheck(ranked_df, awkward_dir, table.__name__)


def make_skewed_match_history(spark, hot_column, interval):
    """Generate 90,000 finished matches spaced ``interval`` apart, a third sharing one ``hot_column`` value."""
    timestamp_expr = f"TIMESTAMP_NTZ '2025-01-01' + INTERVAL {interval} * id"
    columns = {
        "match_id": "string(id)",
        "home_team_id": "string(id % 9973)",
        "away_team_id": "string(-1 - id % 9001)",
    }
    columns[hot_column] = f"IF(id % 3 = 0, 'hot', {columns[hot_column]})"
    columns |= {
        "season_id": 2025,
        "status": "'FullTime'",
        "home_score": "id % 5",
        "away_score": "id % 4",
    }
    columns |= {"kickoff": timestamp_expr, "loaded_at": timestamp_expr}
    cast_exprs = (
        f"CAST({columns.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in RAW_MATCHES.items()
    )
    return spark.range(0, 90_000, 1, 4).selectExpr(*cast_exprs)


def at_kickoff(matches):
    """Run the as-of join with one home team load per match, so the hot team also has a third of the versions."""
    loads_df = matches.selectExpr("home_team_id AS team_id", "season_id", "loaded_at")
    squads_df = loads_df.selectExpr("*", "'p' AS player_id", "0 AS is_loan")
    return known.join_teams_as_of_kickoff(
        matches,
        squads_df,
        loads_df.selectExpr("*", "'Park' AS stadium_name", "1 AS capacity"),
    )


@pytest.mark.parametrize(
    "walk, hot_column, apart",
    [
        (teams.form, "home_team_id", "1 MINUTE"),
        (teams.form, "home_team_id", "0 MINUTES"),
        (teams.streaks, "home_team_id", "1 MINUTE"),
        (teams.streaks, "home_team_id", "0 MINUTES"),
        (at_kickoff, "home_team_id", "1 MINUTE"),
        (changes.match_changes, "match_id", "1 MICROSECOND"),
    ],
)
def test_hot_key_keeps_task_size_within_three_times_median(
    spark, walk, hot_column, apart
):
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, fixed_partitions_conf), track_shuffle_reads(spark) as stages:
        walk(make_skewed_match_history(spark, hot_column, apart)).write.format(
            "noop"
        ).mode("append").save()
    large_stages = [
        [rows for rows, _ in tasks]
        for tasks in stages
        if sum(rows for rows, _ in tasks) > 10_000
    ]
    assert len(large_stages) >= 3 and all(
        max(row_counts) <= 3 * median(row_counts) for row_counts in large_stages
    )


@pytest.mark.parametrize(
    "name, walk", [("team_form", teams.form), ("team_streaks", teams.streaks)]
)
def test_chunked_hot_teams_match_crosscheck(spark, awkward_dir, name, walk):
    assert_matches_crosscheck(
        walk(Dataset(spark, awkward_dir).results(), hot_rows=4), awkward_dir, name
    )


def test_moves_for_placeholder_id_are_distributed_across_tasks(spark):
    squad_changes_df = spark.range(800).selectExpr(
        "'0' AS player_id",
        "2025 AS season_id",
        "id AS team_id",
        "id < 400 AS arrived",
        "true AS on_loan",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        partition_counts = to_multiset(
            players.infer_player_moves(squad_changes_df, moves_per_task=1000),
            "spark_partition_id()",
        )
    assert (
        partition_counts.total() == 400 * 400
        and max(partition_counts.values()) < partition_counts.total() / 8
    )


def test_identity_resolution_shuffle_size_is_linear_in_name_length(spark):
    def measure_shuffle_bytes(name_length):
        name = "".join(random.Random(1).choices(string.ascii_lowercase, k=name_length))
        near_duplicates = [
            make_player(
                suffix,
                "1",
                display_name=name + suffix,
                birth_date="2000-01-01",
                nationality="A",
            )
            for suffix in "ab"
        ]
        with track_shuffle_reads(spark) as stages:
            assert to_multiset(
                identities.resolve_identities(
                    make_df(spark, RAW_PLAYERS, near_duplicates)
                ),
                "person_id",
            ) == {("a",): 2}
        return sum(size for tasks in stages for _, size in tasks)

    assert measure_shuffle_bytes(4000) < 4.5 * measure_shuffle_bytes(1000)


def test_match_key_check_prunes_to_three_columns_for_files_and_views(
    spark, warehouse, small_dir
):
    ingest.import_raw(warehouse, Dataset(spark, small_dir).raw_tables())
    transform.transform(warehouse)
    view_checks_df = keys.report(
        {model.name: warehouse.read(model.name) for model in staging.MODELS}
    )
    view_counts_df = transform.list_relations(warehouse).where("kind = 'view'")
    for df in (
        quality.find_duplicate_keys(spark, small_dir),
        view_checks_df,
        view_counts_df,
    ):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            scans = re.findall(
                r"ReadSchema: struct<(match_id.*?)>", get_physical_plan(df)
            )
        assert scans and all(columns.count(":") <= 3 for columns in scans)


def test_mart_scans_once_and_applies_window_group_limit_before_shuffle(
    spark, small_dir
):
    mart_df = standings.fact_standings(
        staging.MATCHES.apply(Dataset(spark, small_dir).read("raw_matches"))
    )
    mart_df.collect()
    assert get_physical_plan(mart_df).count("FileScan") == 1
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(mart_df))


def test_mart_scans_published_view_once(spark, warehouse, awkward_dir):
    ingest.import_raw(warehouse, Dataset(spark, awkward_dir).raw_tables())
    transform.publish_staging(warehouse)
    mart_df = standings.fact_standings(warehouse.read("stg_matches"))
    assert get_physical_plan(mart_df).count("FileScan") == 1
    assert_matches_crosscheck(mart_df, awkward_dir, "fact_standings")


def test_bucketed_history_is_staged_without_shuffle_and_appends_are_atomic(
    spark, warehouse, awkward_dir
):
    raw_tables = Dataset(spark, awkward_dir).raw_tables()
    bucketed_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix, buckets=3)
    ingest.import_raw(
        bucketed_warehouse,
        {name: df.where("hash(loaded_at) % 2 = 0") for name, df in raw_tables.items()},
    )
    transform.publish_staging(bucketed_warehouse)
    with stop_before_commit("raw_matches"):
        bucketed_warehouse.raw("raw_matches").append(
            make_df(spark, RAW_MATCHES, [make_match("lost", "a", "b")])
        )

    reopened = Warehouse(spark, warehouse.root, f"later_{warehouse.prefix}").reopen()
    for model in (staging.TEAMS, staging.MATCHES):
        reopened.raw(model.raw_table).append(
            raw_tables[model.raw_table].where("hash(loaded_at) % 2 <> 0")
        )
        assert "Exchange" not in get_physical_plan(reopened.read(model.name))
        assert_matches_crosscheck(reopened.read(model.name), awkward_dir, model.name)
    assert len(spark.catalog.listTables(f"{reopened.prefix}raw")) == 3


def test_squad_key_checks_read_only_key_columns(spark, small_dir):
    keys_df = staging.SQUADS.apply(
        Dataset(spark, small_dir).read("raw_players")
    ).select(staging.SQUADS.key)
    assert "display_name" not in get_physical_plan(keys_df)


def test_team_filter_is_pushed_down_to_scan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = re.findall(
            r"FileScan.*", get_physical_plan(explore.loan_players(spark, small_dir))
        )
    assert scans and all("EqualTo(team_id,3)" in scan for scan in scans)


def test_season_filter_on_staging_view_prunes_partitions(spark, warehouse, small_dir):
    ingest.import_raw(warehouse, Dataset(spark, small_dir).raw_tables())
    transform.publish_staging(warehouse)
    for model in staging.MODELS:
        scans = re.findall(
            r"FileScan.*",
            get_physical_plan(warehouse.read(model.name).where("season_id = '2024'")),
        )
        assert scans and all(
            re.search(r"PartitionFilters: \[[^\]]*2024", scan) for scan in scans
        )


@pytest.mark.parametrize("table", extract.EXTRACTORS)
def test_extraction_uses_no_python_udfs(spark, small_dir, table):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(
            extract.EXTRACTORS[table](Dataset(spark, small_dir).responses())
        ),
    )


def test_incremental_ingest_skips_older_files_and_parses_only_new_pages(
    spark, warehouse, small_dir
):
    responses_df = Dataset(spark, small_dir).responses("matches")
    ingest.ingest(warehouse, responses_df.where("matchweek = 1"), ["raw_matches"])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            extract.matches(
                responses_df,
                ingest.get_loaded_requests(warehouse.raw("raw_matches"), responses_df),
            )
        )
    assert plan.rindex("from_json(") < plan.index("LeftAnti")
    assert re.search(r"DataFilters: \[[^\]]*loaded_at#\d+ >= Subquery", plan)


def test_page_bodies_are_shuffled_once_and_never_broadcast(spark, small_dir):
    plan = get_physical_plan(extract.squads(Dataset(spark, small_dir).responses()))
    plan_above_squad_scan = plan[: plan.index("FileScan")]
    assert (
        plan_above_squad_scan.count("Exchange") == 1
        and "Broadcast" not in plan_above_squad_scan
    )


def test_iterative_result_survives_loss_of_shuffle_output_and_cache(spark, small_dir):
    systems_df = networks.league_systems(spark, small_dir)
    expected = sorted(systems_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(systems_df.collect()) == expected


def test_global_row_numbering_avoids_single_partition(spark, small_dir):
    assert "SinglePartition" not in get_physical_plan(
        explore.teams_by_name(spark, small_dir)
    )


def test_orphan_check_aggregates_per_squad_load_before_shuffle(spark, tmp_path):
    player_rows = [
        make_player("p", "lost", number=1),
        make_player("p", "lost", number=2),
        make_player(None, "lost", number=2),
    ]
    history_df = (
        make_df(spark, RAW_PLAYERS, player_rows)
        .crossJoin(spark.range(10_000))
        .drop("id")
    )
    history_df.write.parquet(str(tmp_path / "raw_players.parquet"))
    make_df(spark, RAW_TEAMS, []).write.parquet(str(tmp_path / "raw_teams.parquet"))
    make_df(spark, RAW_MATCHES, []).write.parquet(str(tmp_path / "raw_matches.parquet"))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffle_reads(spark) as stages:
        assert to_multiset(quality.orphan_teams(spark, str(tmp_path))) == {
            ("squad", 2025, "lost", 20_000): 1
        }
    assert sum(rows for tasks in stages for rows, _ in tasks) < 100
