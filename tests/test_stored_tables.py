"""Tests for stored tables and the jobs that maintain them, including replays and crash recovery."""

import json
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, pmod, raise_error

from tests.building import (
    DAY,
    get_parquet_mtimes,
    line,
    make_order_lines_df,
    payment,
    make_payments_df,
    get_total_input_rows,
    count_scanned_rows,
    count_shuffled_rows,
    settings,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.stopping import Stopped, stop_at_commit
from tillsift import declined_legitimate_report
from tillsift.operators.hot_keys import HOT_KEY_ROWS
from tillsift.plain_sql import load_sql
from tillsift.plans.history import OrderHistory
from tillsift.plans.incremental import IncrementalReport, LatestPayments
from tillsift.plans.publishing import PublishedReport, YearlyReports
from tillsift.plans.star import DIMENSIONS, SalesStarSchema
from tillsift.schemas import INTEGER, TEXT, build_schema
from tillsift.sources.filesystem import Location
from tillsift.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    checkpoint_root,
    temporary_table,
)
from tillsift.sources.stored import KeyedTable, LoadId, StoredTable
from tillsift.sources.tables import read_feeds, read_table

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INTEGER)
SINGLE_STATE_SQL = "SELECT 'SP' AS uf, 'Sudeste' AS regiao"


def test_loads_are_idempotent_across_restarts(spark, tmp_path):
    for load_number in (0, 1, 1, 0):
        StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).add(
            spark.createDataFrame([("a", load_number)], KEY_VALUE_SCHEMA),
            LoadId("feed", load_number),
        )
    assert_same_rows(
        collect_rows(StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read()),
        [("a", 0), ("a", 1)],
    )


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.most_folders = 3
    expected = {str(n): [n] for n in range(3000)}
    table.add(
        spark.range(3000).select(
            col("id").cast("string").alias("key"), col("id").alias("value")
        )
    )
    (base_dir,) = table.live_folders()
    for step, key in enumerate(["1", None, "new", "1", None, "2"]):
        expected[key] = [step] * (step % 3 + 1)
        table.add(
            spark.createDataFrame(
                [(key, value) for value in expected[key]], KEY_VALUE_SCHEMA
            )
        )
        assert_same_rows(
            collect_rows(table.read()),
            [(key, value) for key, values in expected.items() for value in values],
        )
    assert len(table.live_folders()) <= 3 and table.live_folders()[0] == base_dir
    assert (
        collect_rows(
            table.read_keys(spark.createDataFrame([(None, 0)], KEY_VALUE_SCHEMA))
        )
        == [(None, 4)] * 2
    )


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    many_files_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_files_conf):
        table.add(
            spark.range(200_000).select(
                col("id").cast("string").alias("key"), col("id").alias("value")
            )
        )
    result_df = table.read_keys(
        spark.sql("FROM VALUES ('7'), ('123456'), ('absent') AS wanted(key)")
    )
    assert 0 < count_scanned_rows(result_df) < 20_000
    assert sorted(collect_rows(result_df)) == [("123456", 123456), ("7", 7)]


def test_unchanged_rows_are_not_shuffled_when_broadcast_is_disabled(spark, tmp_path):
    def make_key_value_df(step: int, value: int):
        key = nullif(col("id"), lit(0)).cast("string").alias("key")
        return spark.range(0, 200_000, step, 2).select(
            key, lit(value).cast("long").alias("value")
        )

    table, expected = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]), {}
    for value, step in enumerate([1, 40, 50]):
        table.add(make_key_value_df(step, value))
        expected |= dict(collect_rows(make_key_value_df(step, value)))
    lookup_df = make_key_value_df(25, 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert Counter(collect_rows(table.read())) == Counter(expected.items())
        assert_same_rows(
            collect_rows(table.read_keys(lookup_df)),
            [(key, expected[key]) for key, _ in collect_rows(lookup_df)],
        )
        assert count_shuffled_rows(table.read()) < 100_000
        assert count_shuffled_rows(table.read_keys(lookup_df)) < 100_000


def test_read_planning_scans_only_directories_without_manifest_row_counts(
    spark, tmp_path
):
    def upsert_rows(num_rows: int) -> None:
        df = spark.range(num_rows).select(
            col("id").cast("string").alias("key"), col("id").alias("value")
        )
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).add(df)

    def count_rows_read_during_planning() -> int:
        input_rows_before = get_total_input_rows(spark)
        df = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).read()
        rows_read = get_total_input_rows(spark) - input_rows_before
        assert df.count() == 20_000
        return rows_read

    for num_rows in (20_000, 0, 5_000):
        upsert_rows(num_rows)
    assert count_rows_read_during_planning() == 0

    manifest = json.loads(max(tmp_path.glob("_manifests/*.json")).read_text())
    manifest_without_counts = {
        "version": 4,
        "folders": manifest["folders"][:1],
        "loads": {},
        "notes": {},
    }
    (tmp_path / f"_manifests/{4:012d}.json").write_text(
        json.dumps(manifest_without_counts)
    )
    upsert_rows(5_000)
    assert count_rows_read_during_planning() == 20_000


def test_writer_expires_only_its_own_superseded_directories(spark, tmp_path):
    input_df = spark.sql("SELECT 'a' AS key, 1L AS value")
    StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(input_df)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    previous_run_dirs = table.live_folders()
    for _ in range(2):
        table.replace(input_df)
    assert len(list(tmp_path.glob("write=*"))) == 3
    table.retention_seconds = 0
    table.replace(input_df)
    assert set(map(str, tmp_path.glob("write=*"))) == {
        *previous_run_dirs,
        *table.live_folders(),
    }


def test_incremental_report_rejects_mismatched_year(spark, tmp_path):
    feeds = make_order_lines_df(spark, line("a")), make_payments_df(spark, payment("a"))
    IncrementalReport(spark, str(tmp_path), 2025).merge(*feeds, LoadId("first"))
    with pytest.raises(ValueError, match="kept for 2025"):
        IncrementalReport(spark, str(tmp_path), 2024).merge(*feeds, LoadId("second"))


def test_surrogate_keys_are_stable_across_loads_crashes_and_replays(
    unfriendly_spark, mistimed_shop, tmp_path
):
    source_dfs = *read_feeds(unfriendly_spark, mistimed_shop), read_table(
        unfriendly_spark, mistimed_shop, "estados"
    )
    star = SalesStarSchema(unfriendly_spark, str(tmp_path))
    star.catch_up(*source_dfs, date(2024, 2, 29))
    initial_dimensions = {
        name: set(collect_rows(star.dimension(name))) for name in DIMENSIONS
    }
    with stop_at_commit(5), pytest.raises(Stopped):
        star.catch_up(*source_dfs, date.max)
    for _ in range(2):
        star.catch_up(*source_dfs, date.max)

    facts_df = star.read().drop(*(f"{name}_key" for name in DIMENSIONS))
    assert_matches_sql(facts_df, load_sql("plans", "sales_facts"), mistimed_shop)
    for name, initial_rows in initial_dimensions.items():
        rows = set(collect_rows(star.dimension(name)))
        assert initial_rows <= rows and len({row[0] for row in rows}) == len(
            {row[1] for row in rows}
        ) == len(rows)
        assert all(key == 0 if value is None else key > 0 for key, value, *_ in rows)
        assert all(
            key == 0 or key > max(initial_rows)[0] for key, *_ in rows - initial_rows
        )


def test_star_schema_aggregates_lines_and_adds_outcomes_in_one_shuffle(spark, tmp_path):
    lines = [line(str(n // 10), product=str(n % 10)) for n in range(5000)]
    feeds = make_order_lines_df(spark, *lines), make_payments_df(
        spark, *(payment(str(n)) for n in range(500))
    )
    original_stage = StoredTable.stage
    shuffled_row_counts = []

    def count_and_stage(table: StoredTable, df) -> str:
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_stage(table, df)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(StoredTable, "stage", count_and_stage):
            SalesStarSchema(spark, str(tmp_path)).load(
                *feeds, spark.sql(SINGLE_STATE_SQL), LoadId("first")
            )
    # With broadcast joins disabled, each dimension join adds a shuffle.
    assert shuffled_row_counts[-1] < (len(DIMENSIONS) + 1.5) * len(lines)


def test_load_scans_payments_once_and_builds_facts_in_one_pass(spark, tmp_path):
    num_rows = 5_000
    star = SalesStarSchema(spark, str(tmp_path))
    lines_df = materialize(
        make_order_lines_df(spark, *[line("a"), line(None)] * (num_rows // 2))
    )
    payments_df = materialize(make_payments_df(spark, *[payment("a")] * num_rows))
    scan_counts = []
    for load_name in ("first", "second"):
        input_rows_before = get_total_input_rows(spark)
        star.load(lines_df, payments_df, spark.sql(SINGLE_STATE_SQL), LoadId(load_name))
        scan_counts.append(
            (get_total_input_rows(spark) - input_rows_before) // num_rows
        )
    # One scan per dimension, plus one each for payments, hot key detection and facts.
    # Subsequent loads need one more scan to list their order IDs.
    assert scan_counts == [len(DIMENSIONS) + 3, len(DIMENSIONS) + 4]


@pytest.mark.parametrize("hot_key_rows", ["3", "20000"])
def test_null_order_ids_do_not_collide_with_real_orders(spark, tmp_path, hot_key_rows):
    null_line = line(None, None, None, None, None, None, None)
    lines_df = make_order_lines_df(
        spark,
        *[line(None), null_line] * 3,
        line(str(DAY)),
        null_line | {"id_pedido": ""},
    )
    declines_df = make_payments_df(spark, payment(None), payment(""), payment(str(DAY)))
    approvals_df = make_payments_df(spark, payment(None, True), payment(str(DAY), True))
    star = SalesStarSchema(spark, str(tmp_path))
    empty_feeds = (make_order_lines_df(spark), make_payments_df(spark))
    with settings(spark, {HOT_KEY_ROWS: hot_key_rows}):
        for load_number, feeds in enumerate(
            [(lines_df, declines_df), empty_feeds, (lines_df, approvals_df)]
        ):
            star.load(*feeds, spark.sql(SINGLE_STATE_SQL), LoadId("feed", load_number))
    facts_df = star.read().select(
        "id_pedido", "order_day", "line_count", "ordered_value", "outcome"
    )
    assert_same_rows(
        collect_rows(facts_df),
        [
            (None, DAY, 6, 60.0, "other"),
            (None, None, 6, 0.0, "other"),
            (str(DAY), DAY, 2, 20.0, "paid"),
            ("", None, 2, 0.0, "lost"),
        ],
    )


def test_initial_load_recovers_from_crash_between_outcome_and_fact_commits(
    spark, tmp_path
):
    source_dfs = (
        make_order_lines_df(spark, line("a"), line("a")),
        make_payments_df(spark, payment("a")),
        spark.sql(SINGLE_STATE_SQL),
    )
    with stop_at_commit(len(DIMENSIONS) + 2), pytest.raises(Stopped):
        SalesStarSchema(spark, str(tmp_path)).load(*source_dfs, LoadId("first"))
    star = SalesStarSchema(spark, str(tmp_path))
    star.load(*source_dfs, LoadId("first"))
    assert collect_rows(star.facts().select("id_pedido", "line_count", "outcome")) == [
        ("a", 2, "lost")
    ]


def test_large_late_arriving_load_updates_fact_table(spark, tmp_path):
    order_ids = [None, *map(str, range(1, 60_000))]
    star = SalesStarSchema(spark, str(tmp_path))
    states_df = spark.sql(SINGLE_STATE_SQL)
    star.load(
        make_order_lines_df(spark, *map(line, order_ids)),
        make_payments_df(spark, *map(payment, order_ids)),
        states_df,
        LoadId("a"),
    )
    approvals_df = make_payments_df(
        spark, *(payment(order_id, status=True) for order_id in order_ids[::9])
    )
    star.load(
        make_order_lines_df(
            spark, *(line(order_id, 5.0) for order_id in order_ids[::10])
        ),
        approvals_df,
        states_df,
        LoadId("b"),
    )
    expected = [
        (
            order_id,
            *((1, 10.0) if n % 10 else (2, 15.0)),
            "other" if order_id is None else "lost" if n % 9 else "paid",
        )
        for n, order_id in enumerate(order_ids)
    ]
    facts_df = star.read().select("id_pedido", "line_count", "ordered_value", "outcome")
    assert Counter(collect_rows(facts_df)) == Counter(expected)


def test_manifest_is_never_overwritten(spark, tmp_path):
    manifest = Location(spark, f"{tmp_path}/1.json")
    manifest.create("first")
    with pytest.raises(FileExistsError):
        manifest.create("second")
    assert manifest.read_text() == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_table_is_deleted_on_exit_and_existing_directory_is_rejected(
    spark, tmp_path
):
    with temporary_table(spark, spark.range(3)) as temp_df:
        written_files = [Location(spark, path) for path in temp_df.inputFiles()]
        assert temp_df.count() == 3
    assert written_files and not any(file.exists() for file in written_files)
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).folder_for_a_block():
        pass
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert checkpoint_root(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        checkpoint_root(spark)


def test_publish_is_atomic_for_readers(spark, tmp_path):
    lines_df = make_order_lines_df(spark, line("old"), line("new"))
    old_payment = payment("old")
    new_payment = payment("new")
    PublishedReport(spark, str(tmp_path)).publish(
        lines_df, make_payments_df(spark, old_payment), 2025
    )
    reader = PublishedReport(spark, str(tmp_path))
    snapshot_df = reader.read()

    failing_df = snapshot_df.union(
        snapshot_df.withColumn("uf", raise_error("disk full").cast("string"))
    )
    with pytest.raises(Exception, match="disk full"):
        PublishedReport(spark, str(tmp_path)).replace(failing_df)
    with stop_at_commit(1), pytest.raises(Stopped):
        PublishedReport(spark, str(tmp_path)).publish(
            lines_df, make_payments_df(spark, new_payment, new_payment), 2025
        )
    assert [row[0] for row in collect_rows(reader.read())] == ["old"]

    PublishedReport(spark, str(tmp_path)).publish(
        lines_df, make_payments_df(spark, new_payment), 2025
    )
    assert [row[0] for row in collect_rows(reader.read())] == ["new"]
    assert [row[0] for row in collect_rows(snapshot_df)] == ["old"]


def test_backfilled_year_partitions_are_sorted_and_rebuilt_independently(
    unfriendly_spark, shop, tmp_path
):
    lines_df, payments_df = read_feeds(unfriendly_spark, shop)
    reports = YearlyReports(unfriendly_spark, str(tmp_path))
    reports.backfill(lines_df, payments_df)
    for partition_dir in tmp_path.glob("report_year=*"):
        rows = [
            row
            for path in sorted(get_parquet_mtimes(partition_dir))
            for row in collect_rows(pq.ParquetFile(path).read())
        ]
        sort_keys = [
            (state is not None, state or "", method is not None, method or "", ts)
            for _, state, method, _, ts in rows
        ]
        assert sort_keys and sort_keys == sorted(sort_keys)

    other_year_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(tmp_path).items()
        if path.parent.name != "report_year=2025"
    }
    reports.rebuild(lines_df, payments_df.filter("status"), 2025)
    assert other_year_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert {row[-1] for row in collect_rows(reports.read())} == {2024, 2026}


def test_incremental_report_matches_full_rebuild_after_each_load(
    spark, awkward_shop, tmp_path
):
    feeds = read_feeds(spark, awkward_shop)
    load_bucket = pmod(F.hash("data_arquivo"), lit(3))
    for load_number in range(3):
        report = IncrementalReport(spark, str(tmp_path), 2025)
        report.merge(
            *[feed_df.filter(load_bucket == load_number) for feed_df in feeds],
            LoadId(f"load-{load_number}"),
        )
        rebuilt_df = declined_legitimate_report(
            *[feed_df.filter(load_bucket <= load_number) for feed_df in feeds], 2025
        )
        assert_same_rows(collect_rows(report.read()), collect_rows(rebuilt_df))


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_merge_resumes_and_rewrites_only_affected_orders(
    spark, tmp_path, commit
):
    initial_feeds = make_order_lines_df(
        spark, line("a", 1.0), line("quiet")
    ), make_payments_df(spark, *map(payment, ["a", "quiet", "early"]))
    late_feeds = make_order_lines_df(
        spark, line("a", 2.0), line("early", 5.0)
    ), make_payments_df(spark)
    IncrementalReport(spark, str(tmp_path), 2025).merge(*initial_feeds, LoadId("first"))
    with stop_at_commit(commit), pytest.raises(Stopped):
        IncrementalReport(spark, str(tmp_path), 2025).merge(*late_feeds, LoadId("late"))

    mtimes_before = get_parquet_mtimes(tmp_path / "report")
    report = IncrementalReport(spark, str(tmp_path), 2025)
    for _ in range(2):
        report.merge(*late_feeds, LoadId("late"))
    assert sorted((row[0], row[3]) for row in collect_rows(report.read())) == [
        ("a", 3.0),
        ("early", 5.0),
        ("quiet", 10.0),
    ]
    new_files = get_parquet_mtimes(tmp_path / "report").keys() - mtimes_before.keys()
    rewritten_order_ids = [
        row[0]
        for path in new_files
        for row in collect_rows(pq.ParquetFile(path).read())
    ]
    assert sorted(rewritten_order_ids) == ["a", "early"]


def test_interrupted_merge_can_resume_after_another_load(spark, tmp_path):
    report = IncrementalReport(spark, str(tmp_path), 2025)
    interrupted_feeds = make_order_lines_df(spark, line("a", 1.0)), make_payments_df(
        spark, payment("a")
    )
    with stop_at_commit(2), pytest.raises(Stopped):
        report.merge(*interrupted_feeds, LoadId("stopped"))
    report.merge(
        make_order_lines_df(spark, line("a", 2.0)),
        make_payments_df(spark, payment("a")),
        LoadId("other"),
    )
    report.merge(*interrupted_feeds, LoadId("stopped"))
    assert [row[3] for row in collect_rows(report.read())] == [3.0, 3.0]


def test_latest_payments_upsert_handles_out_of_order_and_replayed_loads(
    spark, awkward_shop, tmp_path
):
    _, payments_df = read_feeds(spark, awkward_shop)
    latest_payments = LatestPayments(spark, str(tmp_path))
    for load_number in (2, 0, 1, 0):
        latest_payments.upsert(
            payments_df.filter(pmod(F.hash("data_arquivo"), lit(3)) == load_number)
        )
    assert_matches_sql(
        latest_payments.read(), load_sql("plans", "latest_payment_upsert"), awkward_shop
    )


def get_partition_mtimes(table_dir: Path, month: str) -> dict[Path, int]:
    return get_parquet_mtimes(table_dir / f"order_month={month}")


@pytest.mark.parametrize(("small_file_bytes", "march_files"), [(2**20, 1), (1, 2)])
def test_history_compacts_small_files_only_in_affected_partitions(
    spark, tmp_path, small_file_bytes, march_files
):
    history = OrderHistory(spark, f"{tmp_path}/history", small_file_bytes)
    initial_lines = [
        line("a"),
        line("a"),
        line("b", at="2024-05-01T00:00:00"),
        line("c", at="never"),
    ]
    late_lines = [line("a", delivered=date(2026, 1, 1))]
    history.load(make_order_lines_df(spark, *initial_lines).repartition(4))
    unaffected_mtimes = get_partition_mtimes(tmp_path / "history", "2024-05")

    history.load(make_order_lines_df(spark, *late_lines))
    assert len(get_partition_mtimes(tmp_path / "history", "2025-03")) == march_files
    history.load(make_order_lines_df(spark, *late_lines))
    assert get_partition_mtimes(tmp_path / "history", "2024-05") == unaffected_mtimes
    assert_same_rows(
        collect_rows(history.read().drop("order_month")),
        [tuple(row.values()) for row in initial_lines + late_lines],
    )
    assert [row[0] for row in collect_rows(history.read(2025))] == ["a"] * 3


def test_history_compacts_small_files_without_rewriting_large_files(spark, tmp_path):
    history = OrderHistory(spark, f"{tmp_path}/history", small_file_bytes=10_000)
    history.load(
        make_order_lines_df(spark, *(line(str(n**3), float(n)) for n in range(5000)))
    )
    large_file_mtimes = get_parquet_mtimes(tmp_path)
    for day in (2, 3, 4):
        history.load(
            make_order_lines_df(spark, line("late", delivered=date(2025, 3, day)))
        )
    file_mtimes = get_partition_mtimes(tmp_path / "history", "2025-03")
    assert (
        len(file_mtimes) == 2
        and large_file_mtimes.items() <= file_mtimes.items()
        and history.read().count() == 5003
    )


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_reloading_day_leaves_no_stale_rows_after_interrupted_swap(
    spark, tmp_path, moves
):
    history = OrderHistory(spark, f"{tmp_path}/history")
    history.load(
        make_order_lines_df(
            spark, line("moved"), line("other day", delivered=date(2025, 3, 2))
        )
    )
    original_move_to = Location.move_to
    remaining_moves = iter(range(moves))

    def move_or_fail(source: Location, target: Location) -> None:
        if next(remaining_moves, None) is None:
            raise Stopped
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_fail), pytest.raises(Stopped):
        history.load(
            make_order_lines_df(spark, line("moved", at="2025-02-01T00:00:00"))
        )
    stored_df = history.read().select("id_pedido", "order_month")
    assert sorted(collect_rows(stored_df)) == [
        ("moved", "2025-02"),
        ("other day", "2025-03"),
    ]
