"""Ingest the UK lender's weekly sheet: sales in GBP, followed by interest rates in the last rows."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, broadcast, coalesce, desc, expr, lit

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import (
    date_index,
    find_spelled_date,
    parse_date,
    week_start,
)
from loanlake.functions.expressions import typed_literal
from loanlake.functions.numbers import plain_number
from loanlake.functions.paths import file_name
from loanlake.operators.columns import computed_once, union_by_name
from loanlake.operators.gates import filter_accepted_rows, flag_rejected_rows
from loanlake.operators.ordering import with_group_row_number
from loanlake.operators.picks import top_n_per_key
from loanlake.plans.ingest.feed import Feed, require_header, with_target_table
from loanlake.plans.run import Run
from loanlake.sinks.bronze import Delivery
from loanlake.sinks.ledger import CURRENT_VERSION
from loanlake.sources.files import get_current_files, join_to_files
from loanlake.sources.headers import expand_cells_to_columns
from loanlake.sources.tables import read_table
from loanlake.sources.workbooks import (
    IS_NON_BLANK_ROW,
    SHEET_KEY,
    drop_empty_columns,
    extract_sheet_records,
    locate_sheet_tables,
)
from loanlake.workspace import materialize

# GBP-to-USD exchange rate for days with no published rate.
FALLBACK_RATE = 1.27

# Categories to load from each block of the sheet.
BLOCK_CATEGORIES = {
    "sales": (
        "Total",
        "Rehab",
        "Bridge",
        "Ground up",
        "Draws",
        "Payoffs",
        "Total Loans Purchased",
        "Total Acquisitions",
        "Total Pay Offs",
        "No. Current Loans",
        "Total AUM",
    ),
    "wac": ("Bridging", "Rehab", "Ground up"),
}

_IS_WEEKLY_SHEET = (
    "startswith(file_path, 'uk_weekly/') AND endswith(file_path, '.xlsx')"
)
_RATE_LINE_COUNT = 4
_ZERO_FILL_CATEGORY = "Ground up"
# Reporting periods in the sheet: week, month to date and end of month.
_PERIODS = ("week", "mtd", "eom")
_TEXT_COLUMNS = [f"{period}_text" for period in _PERIODS]
_WEEK_COLUMNS = {"file_date": "date", "date_index_date": "date", "date_index": "string"}


def parse_daily_rates(listing: DataFrame) -> DataFrame:
    """Parse the FX listing into one ``rate`` per ``rate_date``, without forward-filling gaps."""
    return (
        listing.select(
            parse_date("date_text", "dd-MMM-yy").alias("rate_date"),
            plain_number("rate_text").alias("rate"),
        )
        .dropna()
        .groupBy("rate_date")
        .agg(F.max("rate").alias("rate"))
    )


def get_current_workbooks(files: DataFrame) -> DataFrame:
    return materialize(
        get_current_files(files.drop("file_bytes").filter(_IS_WEEKLY_SHEET))
    )


def extract_weekly_tables(files: DataFrame, grid: DataFrame) -> DataFrame:
    """Locate each workbook's table, add its file date and keep the first four non-empty columns.

    ``rates_from`` is the row number where the interest rates (the last four non-blank rows) start.
    """
    non_blank_rows = grid.filter(IS_NON_BLANK_ROW).select(*SHEET_KEY, "row_no")
    rate_rows = top_n_per_key(
        non_blank_rows, SHEET_KEY, [desc("row_no")], _RATE_LINE_COUNT
    )
    rate_start_rows = rate_rows.groupBy(SHEET_KEY).agg(
        expr("min(row_no) AS rates_from")
    )
    dated_files = computed_once(
        files.drop("file_bytes"), file_date=find_spelled_date(file_name())
    )
    tables = require_header(
        locate_sheet_tables(
            flag_rejected_rows(dated_files, bad_date="file_date IS NULL"), grid
        )
    )
    return (
        flag_rejected_rows(
            drop_empty_columns(tables, grid), few_columns="size(header) < 4"
        )
        .join(rate_start_rows, SHEET_KEY, "left")
        .selectExpr(
            "* EXCEPT (header, header_cells, row_count)",
            "slice(header, 1, 4) AS header",
        )
    )


def extract_weekly_lines(tables: DataFrame, grid: DataFrame) -> DataFrame:
    """Extract rows from the accepted tables and label each with its block, ``sales`` or ``wac``."""
    return expand_cells_to_columns(
        extract_sheet_records(filter_accepted_rows(tables), grid),
        ["category", *_TEXT_COLUMNS],
    ).selectExpr(
        "file_id",
        "record_no",
        "file_date",
        "if(record_no >= rates_from, 'wac', 'sales') AS block",
        "category",
        *_TEXT_COLUMNS,
    )


def get_current_lines(stored_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Apply :func:`extract_weekly_lines` to the current version of each workbook."""
    files = get_current_workbooks(stored_files)
    grid = materialize(join_to_files(sheet_rows, files))
    return extract_weekly_lines(extract_weekly_tables(files, grid), grid)


def parse_block_values(lines: DataFrame, block: str) -> DataFrame:
    """Parse and deduplicate values for a block's known categories. Blanks and ``N/a`` become 0."""
    value_columns = (
        plain_number(expr(f"if({text_column} <> 'N/a', {text_column}, '0')")).alias(
            period
        )
        for period, text_column in zip(_PERIODS, _TEXT_COLUMNS)
    )
    return (
        lines.filter(f"block = '{block}' AND category IN {BLOCK_CATEGORIES[block]}")
        .groupBy("file_id", "category", *value_columns)
        .agg(expr("min(record_no) AS record_no"))
    )


def build_block_delivery(files: DataFrame, run: Run, block: str) -> Delivery:
    """Build a delivery from one block of each workbook, rejecting blocks with any non-numeric value.

    A missing Ground up row is added with zero values and the header's row number.
    """
    grid = run.grid_of(files)
    tables = materialize(extract_weekly_tables(files, grid))
    # Filter to rows containing one of the block's categories to reduce the join input.
    categories = typed_literal(list(BLOCK_CATEGORIES[block]), "array<string>")
    lines = extract_weekly_lines(
        tables, grid.filter(arrays_overlap("cells", categories))
    )
    block_values = materialize(parse_block_values(lines, block))
    file_stats = block_values.groupBy("file_id").agg(
        expr("count(*) AS listed"),
        expr(
            f"any({' OR '.join(f'{period} IS NULL' for period in _PERIODS)}) AS has_bad_amount"
        ),
        expr(f"any(category = '{_ZERO_FILL_CATEGORY}') AS is_complete"),
    )
    table_metadata = tables.join(file_stats, "file_id", "left").selectExpr(
        "* EXCEPT (listed)",
        "coalesce(listed, 0) + if(is_complete, 0, 1) AS row_count",
        "file_date AS ingestion_date",
        "CAST(array() AS array<string>) AS column_names",
    )
    zero_lines = tables.selectExpr(
        "file_id",
        f"'{_ZERO_FILL_CATEGORY}' AS category",
        *(f"0D AS {period}" for period in _PERIODS),
        "header_row AS record_no",
    )

    def build_records(selected_tables: DataFrame) -> DataFrame:
        sunday = week_start("file_date", "Sunday")
        return (
            union_by_name([block_values, zero_lines])
            .join(selected_tables, "file_id")
            .filter("record_no > header_row OR is_complete IS NOT TRUE")
            .withColumns({"date_index_date": sunday, "date_index": date_index(sunday)})
        )

    table_metadata = flag_rejected_rows(
        with_target_table(table_metadata, "uk_data", f"{block}_weekly"),
        bad_amount="has_bad_amount",
    )
    return Delivery(table_metadata, build_records)


def in_dollars(sales: DataFrame, listing: DataFrame, fallback_rate: float) -> DataFrame:
    """Convert sales to USD at the exchange rate for each file's date, keeping the GBP amounts."""
    # Safe to broadcast: two-digit years limit the table to a century of daily rates.
    rates = broadcast(parse_daily_rates(listing).toDF("file_date", "published_rate"))
    return (
        sales.join(rates, "file_date", "left")
        .withColumn("rate", coalesce("published_rate", lit(fallback_rate)))
        .selectExpr(
            f"* EXCEPT (published_rate, {', '.join(_PERIODS)})",
            "published_rate IS NULL AS is_fallback",
            *(f"{period} AS {period}_gbp" for period in _PERIODS),
            *(f"{period} * rate AS {period}_usd" for period in _PERIODS),
        )
    )


def get_current_sales(run: Run, fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """Return USD-converted sales from the current workbooks without writing them to bronze."""
    delivery = build_weekly_sales_feed(fallback_rate).read(
        get_current_workbooks(run.table("stored_files")), run
    )
    return delivery.records_of(materialize(filter_accepted_rows(delivery.tables)))


def build_weekly_sales_feed(fallback_rate: float = FALLBACK_RATE) -> Feed:
    """Build the feed that reads the sales block and converts it to USD."""

    def read_sales(files: DataFrame, run: Run) -> Delivery:
        convert_to_usd = partial(
            in_dollars, listing=run.table("fx_rates"), fallback_rate=fallback_rate
        )
        return build_block_delivery(files, run, "sales").with_records(convert_to_usd)

    return Feed(
        name="uk_weekly_sales_usd",
        claims=_IS_WEEKLY_SHEET,
        read=read_sales,
        policy=CURRENT_VERSION,
        columns={
            "category": "string",
            **{f"{period}_gbp": "double" for period in _PERIODS},
            **_WEEK_COLUMNS,
            "rate": "double",
            "is_fallback": "boolean",
            **{f"{period}_usd": "double" for period in _PERIODS},
        },
    )


def _read_interest_rates(files: DataFrame, run: Run) -> Delivery:
    return build_block_delivery(files, run, "wac").with_records(
        lambda records: records.withColumnsRenamed(
            {period: f"{period}_rate" for period in _PERIODS}
        )
    )


WEEKLY_RATE_FEED = Feed(
    name="uk_weekly_wac",
    claims=_IS_WEEKLY_SHEET,
    read=_read_interest_rates,
    policy=CURRENT_VERSION,
    columns={
        "category": "string",
        **{f"{period}_rate": "double" for period in _PERIODS},
        **_WEEK_COLUMNS,
    },
)


def fx_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published exchange-rate listing into a typed table of daily rates.

    Holidays have no numeric rate and are dropped, so conversions can distinguish a published rate
    from a fallback.
    """
    return parse_daily_rates(read_table(spark, data_dir, "fx_rates"))


def uk_weekly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the current UK weekly sheets and split each into its sales and interest-rate blocks.

    The table's position varies, so blank rows and empty columns are dropped first. The last four
    remaining rows are the rates. Cells are kept as strings to help diagnose rejected workbooks.
    """
    files, grid = (
        read_table(spark, data_dir, name) for name in ("stored_files", "sheet_rows")
    )
    lines = materialize(get_current_lines(files, grid))
    return with_group_row_number(lines, "file_id", "record_no", "line_no").selectExpr(
        "file_id", "line_no", "* EXCEPT (file_id, line_no, record_no)"
    )


def uk_weekly_sales_usd(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    fallback_rate: float = FALLBACK_RATE,
) -> DataFrame:
    """Load the UK lender's weekly purchases, draws and payoffs, converted to USD.

    Uses the exchange rate for the file's date. If none is published, uses ``fallback_rate`` and
    sets ``is_fallback``. A redelivered workbook replaces its earlier rows.
    """
    feed = build_weekly_sales_feed(fallback_rate)
    bronze = feed.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select("file_id", *feed.columns)


def uk_weekly_wac(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the weighted-average interest rates from the last rows of the UK lender's weekly sheets.

    Rates are validated independently of sales, so an invalid sales value does not block them.
    A redelivered workbook replaces its earlier rows.
    """
    bronze = WEEKLY_RATE_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select("file_id", *WEEKLY_RATE_FEED.columns)
