"""Tests for shared operators and readers against window functions and Python on random data."""

import csv
import io
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, struct

from loanlake.functions.names import snake_name
from loanlake.operators import ordering
from loanlake.operators.columns import (
    cast_columns_to_string,
    flatten,
    rename_by_rule,
    require_non_null,
)
from loanlake.sinks.named_files import write_named_files
from loanlake.sources.csv_files import explode_csv_records, parse_valid_csv_tables
from loanlake.sources.envelopes import parse_envelopes
from loanlake.storage import path_segment
from loanlake.workspace import get_shared_folder
from tests.brute_force.reading import read_csv
from tests.support.compare import assert_rows, rows_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about half its rows on one key and AQE coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 11) AS key",
        "int(id * 37) AS position",
        "nullif(abs(hash(id)) % 3, 0) AS value",
    )


def test_global_row_number_splits_ties_across_partitions(skewed):
    df = skewed.select("key")
    numbered_df = ordering.with_global_row_number(df, ["key"], "place")
    assert_rows(numbered_df, [(i, *row) for i, row in enumerate(sorted(rows_of(df)))])
    assert (
        numbered_df.filter("key = 0").select(spark_partition_id()).distinct().count()
        > 2
    )


def test_group_row_number_matches_window_function(skewed):
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY position) - 1"
    expected_df = skewed.selectExpr("*", window_expr)
    assert_rows(
        ordering.with_group_row_number(skewed, "key", "position", "no"),
        rows_of(expected_df),
    )


def test_rank_descending_matches_window_function(skewed):
    df = skewed.dropna()
    expected_df = df.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY value DESC)"
    )
    assert_rows(
        ordering.rank_descending(df, "key", "value", "rank"), rows_of(expected_df)
    )


@pytest.mark.parametrize("kept", ["true", "position NOT BETWEEN 5000 AND 105000"])
@pytest.mark.parametrize("step", ["lag", "lead"])
def test_adjacent_value_matches_lag_and_lead(skewed, step, kept):
    window_expr = f"{step}(value) OVER (PARTITION BY key ORDER BY position) AS other"
    expected_df = skewed.filter(kept).selectExpr("*", window_expr)
    sorted_df = ordering.range_partition_and_sort(skewed, ["key", "position"]).filter(
        kept
    )
    actual_df = ordering.with_adjacent_value(
        sorted_df, "other", col("value"), ["key"], following=step == "lead"
    )
    assert_rows(actual_df.select(expected_df.columns), rows_of(expected_df))


def test_csv_parsing_matches_python_csv_module(spark):
    rng = random.Random(4)
    tokens = ["a", "é", " ", ",", ",", '"', "\n", "\r\n", "\\", "$1", "\x00", " "]

    def generate_text(max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    def generate_valid_csv():
        buffer = io.StringIO()
        rows = [[generate_text(4) for _ in range(rng.randint(1, 3))] for _ in range(4)]
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(rows)
        return buffer.getvalue()

    texts = [
        text
        for _ in range(500)
        for text in (generate_valid_csv(), "a,b,c\n" + generate_text(12))
    ]
    contents = [text.encode() for text in texts]
    files_df = spark.createDataFrame(
        pa.table({"id": range(len(contents)), "file_bytes": contents})
    )
    tables = {file_id: read_csv(content) for file_id, content in enumerate(contents)}
    assert_rows(
        explode_csv_records(parse_valid_csv_tables(files_df)).select(
            "id", "header.name", "cell_values"
        ),
        [
            row
            for file_id, table in tables.items()
            if table
            for row in table.rows(file_id)
        ],
    )


def test_flattens_renames_and_casts_columns_to_string(spark):
    struct_expr = "named_struct('Is.Open', true, 'Court', CAST(NULL AS struct<DocketNo: int>)) AS Matter"
    df = spark.range(1).selectExpr(
        struct_expr, "TIMESTAMP_NTZ '2024-01-02 03:04:05.5' AS `Seen At`"
    )
    result_df = rename_by_rule(cast_columns_to_string(flatten(df), "nan"), snake_name)
    assert result_df.first().asDict() == {
        "matter_is_open": "True",
        "matter_court_docket_no": "nan",
        "seen_at": "2024-01-02 03:04:05.500000",
    }


def test_null_in_required_column_raises_with_column_name(spark):
    df = spark.range(2).selectExpr("nullif(id, 1) AS label", "id")
    assert_rows(require_non_null(df, "id string"), [("0",), ("1",)])
    with pytest.raises(Exception, match="required column label is null"):
        require_non_null(df, "id int, label string").collect()


def test_file_names_are_sanitized_against_path_traversal(spark, tmp_path):
    unsafe_names = ["..", ".", "", "_a", "a/b", "a%2Fb", "a*", "é" * 300, "é" * 301]
    segments = [path_segment(name) for name in unsafe_names]
    assert len(set(segments)) == len(unsafe_names)
    assert all(
        s[0] not in "._" and not set(s) & set("/*") and len(s) < 255 for s in segments
    )

    chunks_df = spark.range(1).selectExpr(
        "'../a/../../b' AS path", "0 AS position", "'x' AS content"
    )
    assert write_named_files(chunks_df, f"{tmp_path}/deep/inside") == 1
    (output_file,) = (file for file in tmp_path.rglob("*") if file.is_file())
    assert output_file.is_relative_to(tmp_path / "deep/inside")


def test_parse_envelopes_flags_malformed_json(spark):
    valid = [
        '"1"',
        "1e3",
        "null",
        " {} ",
        "[]",
        '{"data": {"a": [] , "b" : [ {}, 1 ] } }',
    ]
    invalid = [
        "",
        "{} x",
        "{}}",
        "{}]",
        "1,2",
        "{'a': 1}",
        None,
        "NaN",
        "{1: 2}",
        '{"a": 1,}',
    ]
    invalid += [
        '{"data": {"a": [{},]}}',
        '{"data": {"a": [{} {}]}}',
        '{"data" {}}',
        "[" * 100_000,
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "x string")
    actual = [row.is_json for row in parse_envelopes(df, col("x")).collect()]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_column_names_are_unaffected_by_variable_substitution(spark):
    nested_df = spark.range(1).select(
        struct(col("id").alias("${USD}")).alias("Amt ${x}")
    )
    assert cast_columns_to_string(flatten(nested_df)).first().asDict() == {
        "Amt ${x}_${USD}": "0"
    }


def test_checkpoint_cleanup_is_enabled(spark):
    get_shared_folder(spark)
    config_key = "spark.cleaner.referenceTracking.cleanCheckpoints"
    assert spark.sparkContext._jsc.sc().conf().get(config_key) == "true"


def test_cluster_requires_checkpoint_dir(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
