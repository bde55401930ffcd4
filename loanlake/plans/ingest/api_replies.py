"""Ingest raw replies from a servicer's per-loan and per-invoice API calls."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    url_encode,
)
from pyspark.sql.types import StructType

from loanlake import storage
from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import format_date_path, parse_date
from loanlake.functions.json_values import extract_json_fields
from loanlake.operators.columns import computed_once, union_by_name
from loanlake.operators.gates import flag_rejected_rows
from loanlake.parallel import run_concurrently
from loanlake.plans.ingest import json_reports
from loanlake.plans.ingest.feed import Feed, with_target_table
from loanlake.plans.run import Run
from loanlake.sinks.bronze import Delivery
from loanlake.sinks.editions import get_current_edition, new_edition
from loanlake.sinks.ledger import AllOrNothing
from loanlake.sinks.named_files import sanitize_path, write_named_files
from loanlake.sinks.tables import StoredTable
from loanlake.sources.envelopes import get_api_response, parse_envelopes
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize, resolve_output_folder

_GROUP_KEY = ["pull_id", "api"]

_INDEX_SCHEMA = "pull_id bigint, api string, fingerprint bigint, envelope string"

# Dates and amounts are declared as strings so that a malformed value does not affect other fields.
_CHARGE_SCHEMA = """struct<
    loanAccount: string, reference: string, date: string, totalDue: string,
    details: array<struct<date: string, payerName: string, amount: string>>>"""


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply into ``objects``, ``is_list``, ``is_readable`` and ``is_failed`` columns.

    Unparseable bodies and empty responses are not failures. A reply fails if it is valid JSON but
    has no response for the requested API. The body is retained only for failed replies.
    """
    parsed = parse_envelopes(replies, col("body")).withColumn(
        "answer", get_api_response(col("api"))
    )
    is_failed = "is_json AND answer IS NULL AND NOT is_blank"
    return parsed.selectExpr(
        *(name for name in replies.columns if name != "body"),
        "is_json AS is_readable",
        f"{is_failed} AS is_failed",
        f"if({is_failed}, body, NULL) AS body",
        "answer.is_list",
        "coalesce(answer.objects, array()) AS objects",
    )


def aggregate_reply_groups(judged: DataFrame) -> DataFrame:
    """Return one row per pull and API, with its lowest failed reply ID and a content fingerprint."""
    return judged.groupBy(_GROUP_KEY).agg(
        expr("min(if(is_failed, reply_id, NULL)) AS failed_reply_id"),
        expr("min(run_date) AS pull_date"),
        expr("bit_xor(xxhash64(reply_id, run_date, objects)) AS fingerprint"),
    )


def merge_reply_records(judged: DataFrame, groups: DataFrame) -> DataFrame:
    """Return all records from successful groups, plus one row for each failed group."""
    records = (
        judged.join(groups.filter("failed_reply_id IS NULL"), _GROUP_KEY, "left_semi")
        .selectExpr(
            "reply_id", *_GROUP_KEY, "posexplode(objects) AS (entry_no, record_json)"
        )
        .selectExpr("*", "from_json(record_json, 'map<string,string>') AS fields")
        .selectExpr(
            "reply_id",
            "entry_no",
            *_GROUP_KEY,
            "false AS is_failed",
            "coalesce(fields['loanAccount'], fields['account']) AS account",
            "size(fields) AS field_count",
            "record_json",
        )
    )
    failures = groups.filter("failed_reply_id IS NOT NULL").selectExpr(
        "failed_reply_id AS reply_id", "0 AS entry_no", *_GROUP_KEY, "true AS is_failed"
    )
    return union_by_name([records, failures])


def read_current_envelope_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of current envelopes. Each ``envelope`` is a path relative to ``folder``."""
    return StoredTable(
        spark, f"{get_current_edition(spark, folder) or folder}/index"
    ).read(_INDEX_SCHEMA)


def publish_envelopes(judged: DataFrame, groups: DataFrame, folder: str) -> None:
    """Write ``<year>/<month>/<day>/<api>/<api>_<pull>.json`` for each successful group that changed.

    Files are written to a new edition, whose index also references unchanged envelopes from
    earlier editions.
    """
    spark = judged.sparkSession
    api = url_encode("api")
    path = format_string(
        "%s/%s/%s_%d.json", format_date_path("pull_date"), api, api, "pull_id"
    )
    successful_groups = (
        groups.filter("failed_reply_id IS NULL")
        .join(
            read_current_envelope_index(spark, folder),
            [*_GROUP_KEY, "fingerprint"],
            "left",
        )
        .withColumn("path", sanitize_path(path))
    )
    fragments = judged.join(
        successful_groups.filter("envelope IS NULL"), _GROUP_KEY
    ).selectExpr(
        "path",
        "api",
        "reply_id AS position",
        "nullif(array_join(objects, ','), '') AS content",
    )
    json_prefix = expr("""'{"data":{' || btrim(to_json(array(api)), '[]') || ':['""")
    with new_edition(spark, folder) as edition:
        new_path = concat_ws("/", lit(edition.rpartition("/")[2]), "path")
        envelope = coalesce("envelope", new_path).alias("envelope")
        index = successful_groups.select(*_GROUP_KEY, "fingerprint", envelope)
        write_envelopes = partial(
            write_named_files, opening=json_prefix, separator=b",", closing=b"]}}"
        )
        write_index = partial(storage.create_writer(index).parquet, f"{edition}/index")
        run_concurrently(
            spark, [partial(write_envelopes, fragments, edition), write_index]
        )


def explode_charge_details(replies: DataFrame) -> DataFrame:
    """Return one row per charge payment, or one row with ``detail_no`` 0 if a charge has none."""
    charge_replies = replies.filter("api = 'getLoanCharges'").select(
        "reply_id", "api", "body"
    )
    list_replies = parse_replies(charge_replies).filter("is_list")
    raw_charges = list_replies.selectExpr(
        "reply_id", "posexplode(objects) AS (charge_no, text)"
    )
    charge = extract_json_fields(
        "text", StructType.fromDDL(_CHARGE_SCHEMA).names
    ).try_cast(_CHARGE_SCHEMA)
    return (
        computed_once(raw_charges, charge=charge)
        .selectExpr("reply_id", "charge_no", "charge.*")
        .selectExpr("*", "posexplode_outer(array_compact(details)) AS (place, detail)")
        .select(
            "reply_id",
            "charge_no",
            expr("coalesce(place + 1, 0) AS detail_no"),
            col("loanAccount").alias("loan_account"),
            "reference",
            parse_date("date", "yyyy-MM-dd").alias("charge_date"),
            _parse_amount("totalDue").alias("total_due"),
            parse_date("detail.date", "yyyy-MM-dd").alias("paid_date"),
            col("detail.payerName").alias("payer_name"),
            _parse_amount("detail.amount").alias("amount"),
        )
    )


def _parse_amount(column_name: str) -> Column:
    return expr(
        f"if({column_name} RLIKE '^[-+.0-9eE]+$', try_cast({column_name} AS double), NULL)"
    )


def _read_replies(replies: DataFrame, run: Run) -> Delivery:
    parsed = parse_replies(replies).selectExpr(
        "* EXCEPT (body)", "if(api = 'getLoanDetails', 'loan_details', api) AS folder"
    )
    validated = flag_rejected_rows(
        parsed, error_reply="is_failed", invalid_json="NOT is_readable"
    )
    return json_reports.build_json_delivery(
        with_target_table(validated, "dogwood-api", col("folder"))
    )


# The ledger tracks each reply as a file, named after the requested loan or invoice.
API_REPLIES = Feed(
    name="api_reply_bronze",
    claims="true",
    read=_read_replies,
    after_load=json_reports.write_csv_copies,
    policy=AllOrNothing(slot=tuple(_GROUP_KEY), fatal="error_reply"),
    columns=json_reports.OBJECT_COLUMNS,
)


def api_reply_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the per-ID API replies into bronze, one table per API, with CSV copies.

    An error reply excludes all replies for its pull and API, including those already loaded. The
    tables hold one all-string row per object; the result lists every field with its JSON type.
    """
    run = Run.start(spark, data_dir, output, run_time)
    replies = run.table("api_replies").selectExpr(
        "reply_id AS file_id",
        "request_key AS file_path",
        "run_date AS ingestion_date",
        *_GROUP_KEY,
        "body",
    )
    fields = json_reports.unpivot_stored_fields(
        API_REPLIES.load(run, replies),
        *_GROUP_KEY,
        "folder",
        "ingestion_date",
        "data_date",
    )
    return fields.withColumnRenamed("file_id", "reply_id")


def api_reply_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge per-loan API replies into one list per pull and API, and write them as envelopes.

    One error reply excludes its whole list, so partial results are not mistaken for complete ones.
    Only changed lists are rewritten; :func:`read_current_envelope_index` returns each list's path.
    """
    output = resolve_output_folder(spark, output)
    replies = read_table(spark, data_dir, "api_replies").drop(
        "request_key", "fetched_at"
    )
    parsed = materialize(parse_replies(replies))
    groups = materialize(aggregate_reply_groups(parsed))

    def quarantine_errors() -> None:
        errors = parsed.filter("is_failed").select(
            "reply_id", *_GROUP_KEY, "run_date", "body"
        )
        StoredTable(spark, f"{output}/quarantine/api_replies").append_missing(
            errors, ["reply_id"]
        )

    publish = partial(publish_envelopes, parsed, groups, f"{output}/api_envelopes")
    run_concurrently(spark, [publish, quarantine_errors])
    return merge_reply_records(parsed, groups)


def loan_charge_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten loan charges and their nested payments from raw API replies into a typed table.

    There is one row per payment, so the outstanding balance of each charge can be calculated. A
    value that cannot be parsed becomes null without affecting other fields.
    """
    return explode_charge_details(read_table(spark, data_dir, "api_replies"))
