"""Tests for reading inputs and writing tables."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from attrsync.sources import csv_staging
from attrsync.sources.inputs import Inputs
from attrsync.sources.schemas import LONG, TEXT, SchemaMismatch, build_schema
from attrsync.sources.scratch import materialize_with_shuffle_cleanup, get_scratch_root
from attrsync.sources.statements import run_statement
from attrsync.sources.tables import MergedTable, Table, replace_tables_by_partition
from tests.support import to_multiset, make_df, utc, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), build_schema(id=LONG))


@pytest.fixture
def failing_rows(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('made-up failure'), id) AS id"
    )


def test_read_returns_latest_replacement_and_subsequent_appends(spark, table):
    assert table.read().schema == table.schema and table.read().isEmpty()
    table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(5, 6), "extra")
    assert values(table.read(), "id") == [5, 10, 11]
    assert values(table.read(version=1), "id") == [0, 1]
    assert values(table.read_labelled("extra"), "id") == [5]
    assert table.superseded_folders() == [table.versions()[0].folder]
    with pytest.raises(LookupError, match="no version 9"):
        table.read(version=9)


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_raises_and_leaves_table_unchanged(
    spark, table, failing_rows, write
):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="made-up failure"):
        write(table, failing_rows)
    table.append(spark.range(2, 3))
    assert values(table.read(), "id") == [0, 1, 2]


def test_adopted_table_reads_older_schema_and_preserves_source_files(spark, tmp_path):
    source_path = tmp_path / "original"
    spark.range(2).write.parquet(str(source_path))
    source_files = sorted(source_path.iterdir())
    table = Table(
        spark, str(tmp_path / "copy"), build_schema(id=LONG, note=TEXT)
    ).adopt(str(source_path))
    table.append(make_df(spark, "note string, id bigint, other int", [("new", 2, 0)]))
    assert to_multiset(table.adopt(str(source_path)).read()) == to_multiset(
        [(0, None), (1, None), (2, "new")]
    )
    table.replace(spark.range(0))
    assert table.read().isEmpty() and sorted(source_path.iterdir()) == source_files


def test_adopted_partitioned_table_supports_append_and_ignores_new_source_files(
    spark, tmp_path
):
    df = make_df(
        spark, "id bigint, note string, dt int", [(1, "a:[b] c", 5), (2, "d", 6)]
    )
    source_path = str(tmp_path / "original")
    df.write.partitionBy("dt", "note").parquet(source_path)
    table = Table(
        spark, str(tmp_path / "copy"), build_schema(id=LONG, note=TEXT)
    ).adopt(source_path)
    df.write.mode("append").partitionBy("dt", "note").parquet(source_path)
    table.append(spark.range(3, 4))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a:[b] c"), (2, "d"), (3, None)]
    )


def test_merge_writes_only_incoming_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("attrsync.sources.tables._MOST_MERGES", 2)
    schema = build_schema(key=TEXT, value=LONG)
    table = MergedTable(spark, str(tmp_path), schema, "key")
    table.merge(
        make_df(spark, schema, [("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)])
    )
    table.merge(make_df(spark, schema, [("a", 3), ("c", 3)]))
    assert spark.read.parquet(table.versions()[-1].folder).count() == 2
    table.merge(
        make_df(spark, schema, [("c", 4), ("c", 5)]),
        removed=make_df(spark, schema, [("b",), ("c",)]),
    )
    expected = to_multiset([("a", 3), ("c", 4), ("c", 5), (None, 1), (None, 1)])
    assert to_multiset(table.read()) == expected and len(table.live_versions()) == 3
    table.merge(make_df(spark, schema, []))
    assert to_multiset(table.read()) == expected and len(table.live_versions()) == 1


def test_replace_by_partition_overwrites_only_specified_tables(spark, tmp_path):
    df = make_df(spark, "day string, id int", [("a", 1), ("b", 2), ("c", 3)])
    tables = replace_tables_by_partition(
        df, "day", str(tmp_path), {name: name for name in "abc"}
    )
    replace_tables_by_partition(
        make_df(spark, df.schema, [("a", 9)]),
        "day",
        str(tmp_path),
        {"a": "a", "b": "b"},
    )
    assert [values(table.read(), "id") for table in tables] == [[9], [], [3]]


def test_csv_staging_round_trip_preserves_values(spark, tmp_path):
    # Edge cases for CSV parsers.
    strings = [
        None,
        "",
        " ",
        "\\N",
        "NULL",
        '"',
        '""',
        'a,"b"',
        "\\",
        "\r",
        "x\r\ny\n",
        "%0A",
        "%",
        "\0",
    ]
    strings += ["\ufeffa", "#", "text", "\t名\U0001f600 ", "long" * 100_000]
    timestamps = [
        None,
        utc("2024-11-03 04:30:00.000001"),
        utc("1850-01-01"),
        utc("9999-12-31 23:59:59.999999"),
    ]
    source_df = make_df(
        spark,
        "text string, at timestamp",
        [(text, ts) for text in strings for ts in timestamps],
    )
    for i, df in enumerate([source_df, source_df.select("text")]):
        target = Table(spark, str(tmp_path / f"target{i}"), df.schema)
        csv_staging.load_through_csv(df, target, "append", str(tmp_path / "staged"))
        assert to_multiset(target.read()) == to_multiset(df)


def test_csv_load_raises_on_invalid_mode_failed_write_or_malformed_record(
    spark, table, failing_rows, tmp_path
):
    with pytest.raises(ValueError, match="mode must be"):
        csv_staging.load_through_csv(spark.range(1), table, "overwrite", str(tmp_path))
    with pytest.raises(PySparkException):
        csv_staging.load_through_csv(failing_rows, table, "replace", str(tmp_path))
    assert table.versions() == []
    Path(tmp_path, "broken.csv").write_text("id\nnot a number\n")
    with pytest.raises(Exception, match="MALFORMED"):
        csv_staging.read_staged(
            spark, str(tmp_path / "broken.csv"), table.schema
        ).collect()


def test_inputs_read_catalog_tables_and_validate_schemas(spark):
    make_df(spark, "extra int, PlayerID string", [(1, "W1")]).createOrReplaceTempView(
        "crm_customers"
    )
    make_df(spark, "username int", []).createOrReplaceTempView("bad_reviews")
    inputs = Inputs(
        spark, {"known_customers": "crm_customers", "reviews": "bad_reviews"}
    )
    inputs.check("known_customers")
    assert to_multiset(inputs["known_customers"]) == to_multiset([("W1",)])
    with pytest.raises(
        SchemaMismatch, match="username is int, not string; group_type is missing"
    ):
        inputs.check("reviews")


def test_statement_parameter_binding_prevents_sql_injection(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    statement = "WITH n AS (SELECT * FROM IDENTIFIER(:t) WHERE id > (SELECT 1)) SELECT id, timestamp(:run_time) FROM n"
    # In the session time zone, this timestamp falls in the ambiguous hour at the end of DST.
    run_time = utc("2024-11-03 04:45")
    assert to_multiset(
        run_statement(spark, statement, {"t": "numbers"}, run_time)
    ) == to_multiset([(2, run_time)])
    with pytest.raises(AnalysisException):
        run_statement(spark, statement, {"t": "numbers UNION SELECT 5"}, run_time)


def test_scratch_root_has_no_local_fallback_on_cluster():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session({}))


def test_materialize_cleans_up_shuffle_files_and_preserves_config(spark, configured):
    def get_shuffle_files():
        blocks = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllBlocks()
        )
        return {
            name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")
        }

    cleanup_conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configured({cleanup_conf_key: "false"})
    initial_files = get_shuffle_files()
    materialized_df = materialize_with_shuffle_cleanup(
        spark.range(100).repartition(3), "numbers"
    )
    deadline = time.monotonic() + 10
    while (
        remaining_files := get_shuffle_files() - initial_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining_files
    assert (
        values(materialized_df, "id") == list(range(100))
        and spark.conf.get(cleanup_conf_key) == "false"
    )


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_table_path_allows_special_characters_but_rejects_glob_patterns(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "a b%2Fé"), build_schema(id=LONG))
    table.append(spark.range(1))
    assert values(table.read(), "id") == [0]
    with pytest.raises(ValueError, match="pattern"):
        Table(spark, str(tmp_path / "run[1]"), table.schema)
