"""Tests for table jobs. JDBC tests use a Derby database embedded in the test JVM."""

import datetime as dt
import random
from contextlib import closing
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from landfall.operators.profiling import compare_columns, compare_rows, profile_columns
from landfall.operators.snapshots import apply_changes, diff_snapshots
from landfall.plans.tables import (
    load_new_rows,
    load_table_increment,
    snapshot_database,
    snapshot_table,
    upsert_snapshots,
    write_history,
)
from landfall.runtime.reporting import JobFailed, MissingSetting
from landfall.sinks.files import JSON_LINES, PARQUET
from landfall.sinks.stored_table import StoredTable
from landfall.sources.slices import balanced_slices, even_slices
from landfall.sources.tables import ExportedDatabase, JdbcDatabase, open_database
from tests.building import (
    hours_after_start,
    export_table,
    inject_failure,
    json_lines,
    executed_plan,
    rows,
    table,
    values,
)

PEOPLE_SCHEMA = "id long, name string, joined_at timestamp"
PEOPLE = [
    (1, ' Ada "A" \\ 点\n', None),
    (2, "", hours_after_start(-1000)),
    (3, None, hours_after_start(1000)),
    *[
        (10 + hour, f"person {hour}", hours_after_start(hour + 0.5))
        for hour in range(8)
    ],
    *[(100 + i, "same time", hours_after_start(2.5)) for i in range(5)],
]
DAYS = [dt.date(2025, 2, day) for day in (1, 2, 5, 6, 20, 21)]


@pytest.fixture(scope="module")
def database(spark) -> JdbcDatabase:
    # Dummy credentials; the embedded database accepts any login.
    database = open_database(
        "jdbc:derby:memory:landing;create=true", "app", "made-up-password"
    )
    table(spark, PEOPLE_SCHEMA, PEOPLE).write.jdbc(
        database.url, "people", properties=database.connection_options()
    )
    return database


def test_table_snapshot_preserves_source_rows(spark, database, target):
    for _ in range(2):
        snapshot_df = snapshot_table(spark, database, "people", target, "20250308")
    assert rows(snapshot_df) == [(*person, "20250308") for person in PEOPLE]
    assert {"id": 1, "name": PEOPLE[0][1]} in json_lines(target)


@pytest.mark.parametrize("layout", [JSON_LINES, PARQUET], ids=["json", "parquet"])
def test_table_snapshot_preserves_sql_types(spark, database, target, layout):
    prices = [(1, "Fuse ", Decimal("99.90"), DAYS[0], True)]
    writer = table(
        spark,
        "id int, name string, price decimal(8,2), since date, listed boolean",
        prices,
    ).write
    writer.option("createTableColumnTypes", "name VARCHAR(100)")
    writer.jdbc(
        database.url,
        f"prices_{layout.format}",
        properties=database.connection_options(),
    )
    snapshot_df = snapshot_table(
        spark, database, f"prices_{layout.format}", target, "20250308", layout
    )
    assert rows(snapshot_df.drop("run_date")) == prices


def _execute_sql(spark, database, *statements: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, database.user, database.password
    )
    with closing(connection):
        for statement in statements:
            connection.createStatement().execute(statement)


@pytest.mark.parametrize(
    ("name", "key", "connections"),
    [
        ("by_number", "id, code", 8),
        ("by_decimal", "amount", 8),
        ("by_text", "code, id", 1),
    ],
)
def test_jdbc_read_partitions_by_primary_key_only_if_integral(
    spark, database, name, key, connections
):
    columns = "code VARCHAR(5) NOT NULL, id INT NOT NULL, amount DECIMAL(20) NOT NULL"
    _execute_sql(
        spark, database, f"CREATE TABLE {name} ({columns}, PRIMARY KEY ({key}))"
    )
    assert rows(database.read(spark, name)) == []
    _execute_sql(
        spark,
        database,
        f"INSERT INTO {name} VALUES ('a', -3, 1), ('b', 0, 2), ('c', 900, 5)",
    )
    df = database.read(spark, f"app.{name}")
    assert rows(df) == [("a", -3, 1), ("b", 0, 2), ("c", 900, 5)]
    assert f"numPartitions={connections}" in executed_plan(df)


def test_jdbc_read_accepts_subquery_as_table(spark, database):
    assert rows(
        database.read(spark, "(SELECT COUNT(*) AS total FROM people) counted")
    ) == [(len(PEOPLE),)]


def test_loads_database_table_incrementally(spark, database, target):
    _execute_sql(spark, database, "CREATE TABLE growing (id INT PRIMARY KEY)")
    statements = [
        "DELETE FROM growing",
        "INSERT INTO growing VALUES 1, 2",
        "INSERT INTO growing VALUES 3, 50",
    ]
    for day, statement in zip(DAYS, [*statements, "DELETE FROM growing WHERE id = 50"]):
        _execute_sql(spark, database, statement)
        dataset = load_table_increment(spark, database, "growing", "ID", target, day)
    assert rows(dataset.read(), "ID", "run_no") == [(1, 2), (2, 2), (3, 3), (50, 3)]


def test_slices_include_null_and_out_of_bounds_rows_for_jdbc_and_files(
    spark, database, tmp_path
):
    slices = even_slices("joined_at", 4, hours_after_start(0), hours_after_start(8))
    expected = [(1, 0), (2, 0), (3, 3)]
    expected += [(10 + hour, hour // 2) for hour in range(8)] + [
        (100 + i, 1) for i in range(5)
    ]
    exported_db = ExportedDatabase(
        export_table(tmp_path, "people", PEOPLE_SCHEMA, PEOPLE)
    )
    for source in (database, exported_db):
        assert (
            rows(source.read_labelled(spark, "people", slices), "id", "slice_no")
            == expected
        )
    assert "numPartitions=4" in executed_plan(database.read(spark, "people", slices))


@pytest.mark.parametrize(("column", "count"), [("id", 2), ("joined_at", 3), ("id", 1)])
def test_slice_bounds_can_be_queried_from_source(
    spark, database, tmp_path, column, count
):
    for source in (
        database,
        ExportedDatabase(export_table(tmp_path, "people", PEOPLE_SCHEMA, PEOPLE)),
    ):
        slices = even_slices(
            column, count, *source.value_range(spark, "people", column)
        )
        labelled_df = source.read_labelled(spark, "people", slices)
        assert rows(labelled_df.drop("slice_no")) == PEOPLE
        assert set(values(labelled_df, "slice_no")) == set(range(count))


def test_balanced_slices_distribute_skewed_values_evenly(spark, database):
    slices = balanced_slices("id", 4, table(spark, PEOPLE_SCHEMA, PEOPLE))
    labelled_df = database.read_labelled(spark, "people", slices)
    assert rows(labelled_df.drop("slice_no")) == PEOPLE
    assert values(labelled_df.groupBy("slice_no").count(), "count") == [3, 4, 4, 5]
    assert balanced_slices("id", 4, table(spark, PEOPLE_SCHEMA, [])).cuts == ()
    assert balanced_slices("id", 4, table(spark, PEOPLE_SCHEMA, [(7,)] * 9)).cuts == (
        7,
    )


def test_filter_applies_to_every_slice(spark, database):
    sliced_df = database.read(
        spark,
        "people",
        even_slices("joined_at", 3, hours_after_start(0), hours_after_start(8)),
    )
    assert values(sliced_df.filter(col("id") > 102), "id") == [103, 104]


def test_jdbc_read_pushes_down_filters_and_prunes_columns(spark, database):
    plan = executed_plan(
        database.read(spark, "people").filter(col("id") > 100).select("id")
    )
    assert "GreaterThan(id,100)" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_missing_settings_fail_before_connecting(spark, database, target):
    with pytest.raises(MissingSetting, match="user, password"):
        open_database("jdbc:mysql://db.example/crm", " ", None)
    with pytest.raises(MissingSetting, match="address"):
        open_database("")
    with pytest.raises(MissingSetting, match="table"):
        snapshot_table(spark, database, None, target, "20250308")


def test_mysql_uses_cursor_fetch():
    # Dummy credentials.
    options = JdbcDatabase(
        "jdbc:mysql://db.example/crm", "app", "made-up-password"
    ).connection_options()
    assert (options["useCursorFetch"], options["fetchsize"]) == ("true", "10000")


def test_database_snapshot_reports_every_column_of_every_table(spark, tmp_path, target):
    duplicate_rows = [(None, "", float("nan"), [])] * 2
    export_table(
        tmp_path,
        "odd",
        "never int, text string, ratio double, items array<float>",
        [*duplicate_rows, (None,)],
    )
    exported_db = ExportedDatabase(export_table(tmp_path, "empty", "id int", []))
    report_df = snapshot_database(
        spark, exported_db, ["odd", "empty"], target, "20250308"
    )
    assert rows(report_df.drop("run_date")) == [
        ("empty", "id", 0, 0),
        ("odd", "items", 3, 1),
        ("odd", "never", 3, 3),
        ("odd", "ratio", 3, 1),
        ("odd", "text", 3, 1),
    ]


def test_appends_only_ids_above_high_water_mark(spark, target):
    batches = [
        [],
        [(-5, "a"), (0, "b")],
        [(-5, "edited"), (-1, "below the mark"), (7, "c")],
        [(7, "c")],
    ]
    for day, batch in zip(DAYS, batches):
        dataset = load_new_rows(
            spark, table(spark, "id long, name string", batch), "id", target, day
        )
    assert rows(dataset.read().drop("run_no")) == [
        (-5, "a", "20250202"),
        (0, "b", "20250202"),
        (7, "c", "20250205"),
    ]
    assert dataset.mark == 7


@pytest.fixture(scope="module")
def pulls() -> dict[dt.date, dict[int, tuple]]:
    """Return snapshots by date with inserted, deleted, updated and reverted rows. One snapshot is empty."""
    rng = random.Random(1)
    names = ["ann"] * 5 + ["Ann", "ann ", "", None]
    phones = [None] * 6 + ["1"]
    snapshots = {
        day: {
            key: (rng.choice(names), rng.choice(phones))
            for key in range(60)
            if rng.random() < 0.8
        }
        for day in DAYS
    }
    return snapshots | {DAYS[3]: {}}


def _make_snapshot(spark, rows_by_id):
    return table(
        spark,
        "id long, name string, phone string",
        [(key, *row) for key, row in rows_by_id.items()],
    )


def test_snapshot_diff_is_exact_and_reproduces_next_snapshot(spark, pulls):
    old, new = pulls[DAYS[0]], pulls[DAYS[1]]
    expected = [(key, *new[key], "insert", None) for key in new.keys() - old.keys()]
    expected += [(key, *old[key], "delete", None) for key in old.keys() - new.keys()]
    for key in old.keys() & new.keys():
        if changed_columns := [
            name for name, a, b in zip(("name", "phone"), old[key], new[key]) if a != b
        ]:
            expected.append((key, *new[key], "update", ",".join(changed_columns)))

    changes_df = diff_snapshots(
        _make_snapshot(spark, old), _make_snapshot(spark, new), "id"
    )
    assert rows(changes_df) == sorted(expected)
    assert rows(apply_changes(_make_snapshot(spark, old), changes_df, "id")) == rows(
        _make_snapshot(spark, new)
    )


def test_snapshot_diff_treats_added_column_as_previously_null(spark):
    previous_df = table(spark, "id int, name string", [(1, "a"), (2, "b")])
    current_df = table(
        spark, "id int, name string, `fax.no` string", [(1, "a", None), (2, "b", "5")]
    )
    assert rows(diff_snapshots(previous_df, current_df, "id")) == [
        (2, "b", "5", "update", "fax.no")
    ]


def test_upsert_resumes_after_failure_and_skips_merged_snapshots(spark, pulls, target):
    snapshots = {
        day: _make_snapshot(spark, rows_by_id) for day, rows_by_id in pulls.items()
    }
    with pytest.raises(JobFailed):
        upsert_snapshots(
            spark,
            snapshots | {DAYS[2]: inject_failure(snapshots[DAYS[2]], col("id") > 9)},
            "id",
            target,
        )
    assert StoredTable(spark, target).mark == "2025-02-02"
    assert (
        set(values(StoredTable(spark, target).read(), "id"))
        == pulls[DAYS[0]].keys() | pulls[DAYS[1]].keys()
    )

    unreadable_snapshots = {DAYS[0]: inject_failure(snapshots[DAYS[0]], lit(True))}
    current_df = upsert_snapshots(
        spark, snapshots | unreadable_snapshots, "id", target
    ).read()
    days_by_key = {key: [day for day in DAYS if key in pulls[day]] for key in range(60)}
    assert rows(current_df) == [
        (key, *pulls[days[-1]][key], days[0], days[-1], days[-1] != DAYS[-1])
        for key, days in days_by_key.items()
        if days
    ]


def test_history_collapses_consecutive_equal_values_into_one_version(
    spark, pulls, target
):
    expected = []
    for key in range(60):
        runs = [
            (row, list(day_indices))
            for row, day_indices in groupby(
                range(len(DAYS)), lambda i: pulls[DAYS[i]].get(key)
            )
        ]
        for version, (row, day_indices) in enumerate(
            [run for run in runs if run[0]], 1
        ):
            expected.append(
                (
                    key,
                    *row,
                    version,
                    DAYS[day_indices[0]],
                    [*DAYS, None][day_indices[-1] + 1],
                )
            )

    snapshot_rows = [
        (key, day, *row)
        for day, rows_by_id in pulls.items()
        for key, row in rows_by_id.items()
    ]
    snapshots_df = table(
        spark, "id long, day date, name string, phone string", snapshot_rows
    )
    history = rows(write_history(spark, snapshots_df, "id", "day", DAYS, target))
    assert sorted(history, key=lambda row: (row[0], row[3])) == expected


def test_profile_columns_returns_exact_counts(spark):
    texts = ["a", "a", "A", "", "  ", "\t", "😀😀😀", None]
    source_df = table(
        spark,
        "pull int, text string, at timestamp",
        [(1, text, hours_after_start(0)) for text in texts] + [(2,)],
    )
    assert rows(profile_columns(source_df, by="pull")) == [
        (1, "at", 8, 0, 1, None, None),
        (1, "text", 8, 1, 6, 2, 3),
        (2, "at", 1, 1, 0, None, None),
        (2, "text", 1, 1, 0, 0, None),
    ]


def test_compare_columns_detects_missing_and_changed_values(spark):
    schema = "n int, ratio double, never string"
    source_df = table(spark, schema, [(1, float("nan")), (1, 0.1), (1, 0.1), (2, None)])
    landed_df = table(
        spark, schema, [(1, float("nan")), (2, 0.1), (2, 0.10000000000000002)]
    )
    assert rows(compare_columns(source_df, landed_df)) == [
        ("n", 4, 3, 2),
        ("never", 0, 0, 0),
        ("ratio", 3, 3, 1),
    ]


def test_compare_rows_counts_each_side_with_null_safe_equality(spark):
    source_df = table(spark, "id long", [(2**40,), (1,), (1,), (None,)])
    landed_df = table(spark, "id int", [(None,), (1,), (1,), (None,)])
    assert rows(compare_rows(source_df, landed_df)) == [
        (None, 1, 2),
        (1, 2, 2),
        (2**40, 1, 0),
    ]
