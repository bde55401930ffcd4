"""Ingest daily JSON reports from the servicer Dogwood."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    struct,
    to_date,
    transform,
    when,
)

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import parse_date
from loanlake.functions.formats import replace_with_spaces
from loanlake.functions.json_values import (
    parse_json_object,
    extract_json_fields,
    get_json_type,
)
from loanlake.functions.paths import parent_name
from loanlake.operators.columns import computed_once
from loanlake.operators.gates import flag_rejected_rows
from loanlake.parallel import run_concurrently
from loanlake.plans.ingest.feed import Feed, with_target_table
from loanlake.plans.run import Run
from loanlake.sinks.bronze import Bronze, Delivery
from loanlake.sinks.tables import StoredTable, replace_csv_partitions
from loanlake.sources.envelopes import parse_envelopes
from loanlake.sources.files import decode_file_text
from loanlake.sources.tables import read_table
from loanlake.workspace import resolve_output_folder

# Maps each report that lists IDs to its (ID type, field name).
_ID_SOURCES = {
    "getLoanPortfolio": ("loan", "loanAccount"),
    "getInvoiceList": ("invoice", "numInvoice"),
}

# Values are stored as strings alongside their JSON types; a missing field has an empty type.
OBJECT_COLUMNS = {"data_date": "string", "_value_kinds": "string"}


def _extract_date() -> Column:
    """Parse the first three digit sequences in the file path as year, month and day."""
    date_text = expr(
        "array_join(slice(regexp_extract_all(file_path, '[0-9]+', 0), 1, 3), '/')"
    )
    return coalesce(parse_date(date_text, "yyyy/M/d"), parse_date(date_text, "yy/M/d"))


def _to_single_line(value: Column) -> Column:
    return replace_with_spaces(value.cast("string"), "\n\r\t")


def _parse_report_files(files: DataFrame) -> DataFrame:
    return parse_envelopes(files, decode_file_text(), drop="file_bytes")


def validate_envelopes(files: DataFrame) -> DataFrame:
    """Return each file's first API response, with a rejection ``reason`` if it is not loadable."""
    files = files.withColumns(
        {"folder": parent_name(), "ingestion_date": _extract_date()}
    )
    first_responses = _parse_report_files(files).selectExpr(
        "* EXCEPT (answers)", "inline(array(get(answers, 0)))"
    )
    return flag_rejected_rows(
        first_responses,
        bad_date="ingestion_date IS NULL",
        invalid_json="NOT is_json",
        version_only="api = 'getApiVersion'",
        no_data="is_list IS NOT TRUE",
        empty="size(objects) = 0",
    )


def build_json_delivery(tables: DataFrame) -> Delivery:
    """Build a delivery with one record per JSON string in ``objects`` and one column per field."""

    def extract_records(selected_tables: DataFrame) -> DataFrame:
        exploded = selected_tables.selectExpr(
            "* EXCEPT (objects)", "posexplode(objects) AS (record_no, object)"
        )
        parsed = computed_once(exploded, object=parse_json_object("object"))
        values = expr("transform(column_names, name -> object[name])")
        json_types = transform(
            "values", lambda value: when(value.isNotNull(), get_json_type(value))
        )
        return computed_once(parsed, values=values).withColumns(
            {
                "cell_values": transform("values", _to_single_line),
                "_value_kinds": array_join(json_types, ",", ""),
            }
        )

    field_names = transform(
        "objects", lambda json_text: map_keys(parse_json_object(json_text))
    )
    tables_with_metadata = computed_once(tables, names=field_names).selectExpr(
        "* EXCEPT (names)",
        "'' AS part",
        "date_format(ingestion_date, 'MM/dd/yyyy') AS data_date",
        "array_distinct(flatten(names)) AS column_names",
        "bigint(array_size(objects)) AS row_count",
        "aggregate(names, 0L, (fields, own) -> fields + size(own)) AS field_count",
    )
    flagged_tables = flag_rejected_rows(
        tables_with_metadata, unreadable_object="column_names IS NULL"
    )
    return Delivery(flagged_tables, extract_records, ("objects",))


def unpivot_stored_fields(bronze: Bronze, *extra_columns: str) -> DataFrame:
    """Unpivot stored objects to one row per field, with each value in a type-specific column."""
    fields_expr = "arrays_zip(column_names, split(_value_kinds, ','), cell_values)"
    return (
        bronze.records()
        .selectExpr("*", f"inline({fields_expr}) AS (field, value_kind, cell)")
        .filter("value_kind <> ''")
        .selectExpr(
            *(
                "file_id",
                "record_no AS entry_no",
                "field",
                *extra_columns,
                "value_kind",
            ),
            "if(value_kind IN ('string', 'boolean'), cell, NULL) AS text_value",
            "if(value_kind = 'number', try_cast(cell AS double), NULL) AS number_value",
            "if(value_kind IN ('object', 'array'), cell, NULL) AS nested_json",
        )
    )


def write_csv_copies(bronze: Bronze, run: Run) -> None:
    """Export everything loaded on the run date to CSV, so a rerun completes a partial export."""

    def export_table(source_name: str, table_name: str, df: DataFrame) -> None:
        folder = f"{run.output}/csv/{source_name}/{run.day.year}/{run.day.month}/{run.day.day}"
        export_df = df.drop(
            "_file_id", "_part", "_record_no", "_value_kinds", "ingestion_date"
        )
        replace_csv_partitions(
            export_df.withColumn("_report", lit(table_name)), folder, "_report"
        )

    tables = bronze.tables(bronze.standing().filter(to_date("loaded_at") == run.day))
    run_concurrently(
        run.spark,
        (partial(export_table, *table_key, df) for table_key, df in tables.items()),
    )


def _read(files: DataFrame, run: Run) -> Delivery:
    return build_json_delivery(
        with_target_table(validate_envelopes(files), "dogwood", col("folder"))
    )


JSON_REPORT_FEED = Feed(
    name="json_envelope_bronze",
    claims="contains(file_path, 'dogwood/daily_extracts/')",
    read=_read,
    after_load=write_csv_copies,
    columns=OBJECT_COLUMNS,
)


def count_reported_ids(files: DataFrame) -> DataFrame:
    """Count the occurrences of each loan and invoice ID per report date."""
    dated_files = files.select(_extract_date().alias("run_date"), "file_bytes").dropna()
    objects = (
        _parse_report_files(dated_files)
        .select("run_date", inline("answers"))
        .filter(col("is_list") & col("api").isin(*_ID_SOURCES))
        .withColumn("text", explode("objects"))
    )

    def extract_id(api: str) -> Column:
        id_kind, field_name = _ID_SOURCES[api]
        value = extract_json_fields("text", [field_name])[field_name].alias("value")
        return when(col("api") == api, struct(lit(id_kind).alias("kind"), value))

    return (
        computed_once(objects, id=coalesce(*map(extract_id, _ID_SOURCES)))
        .filter("schema_of_variant(id.value) = 'STRING'")
        .groupBy(
            "run_date", expr("id.kind AS id_kind"), expr("string(id.value) AS id_value")
        )
        .agg(count("*").alias("times_listed"))
    )


def json_envelope_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load JSON report envelopes with arbitrary fields into bronze tables and export them to CSV.

    The tables store one all-string row per object. The result lists every field with its JSON type.
    """
    bronze = JSON_REPORT_FEED.load(Run.start(spark, data_dir, output, run_time))
    return unpivot_stored_fields(bronze, "folder", "api", "ingestion_date")


def api_fanout_ids(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save each day's loan and invoice IDs as the work list for per-ID API requests.

    IDs come from the portfolio and invoice reports and remain strings to preserve leading zeros.
    A rerun overwrites the date's partition in ``work_lists/api_ids``, which holds both ID types.
    """
    id_counts = count_reported_ids(
        read_table(spark, data_dir, "stored_files").filter(JSON_REPORT_FEED.claims)
    )
    work_list_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output)}/work_lists/api_ids",
        ("run_date",),
    )
    work_list_table.replace_partitions(id_counts)
    return work_list_table.read(id_counts.schema)
