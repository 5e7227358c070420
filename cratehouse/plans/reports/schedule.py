"""Scheduled job that refreshes the dashboard data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cratehouse import periods
from cratehouse.functions.dates import order_day
from cratehouse.functions.money import MONEY_TOTAL, money_sum
from cratehouse.plans.reports.exports import order_line_extract, sales_daily
from cratehouse.plans.warehouse.refresh import refresh
from cratehouse.plans.warehouse.views import DATABASE, find_view, register_views
from cratehouse.session import run_in_parallel, job, enable_skew_join_optimization
from cratehouse.sources.store import TableStore, open_store, open_tables

EXPORTS = {"order_line_extract": order_line_extract, "sales_daily": sales_daily}
# Output name -> column summed as the control total for reconciliation.
CONTROL_COLUMNS = {
    "order_line_flat": "line_amount",
    "campaign_product": "cmp_discount",
    "order_line_extract": "line_amount",
    "sales_daily": "net_amount",
}
RUN_SUMMARY_SCHEMA = (
    f"run_day date, output_name string, row_count bigint, control_total {MONEY_TOTAL},"
    " first_day date, last_day date"
)


def get_export_paths(
    spark: SparkSession, exports: str, run_day: date
) -> dict[str, str]:
    """Return each export's JSON directory from the day's last completed run, or an empty dict."""
    published = _open_daily_store(spark, exports, run_day).folders
    return {name: folder for name, (folder,) in published.items()}


def _open_daily_store(spark: SparkSession, exports: str, run_day: date) -> TableStore:
    return open_store(spark, f"{exports}/{run_day.isoformat()}")


def _publish_exports(
    spark: SparkSession, warehouse: str, exports: str, run_day: date
) -> None:
    with _open_daily_store(spark, exports, run_day).update() as transaction:

        def write_export(name: str) -> None:
            folder = transaction.new_folder(name)
            EXPORTS[name](spark, warehouse, folder, as_of=run_day)
            transaction.folders[name] = [folder]

        run_in_parallel(spark, (partial(write_export, name) for name in EXPORTS))


def _read_published_outputs(
    spark: SparkSession, database: str, exports: str, run_day: date
) -> dict[str, DataFrame]:
    """Read the published outputs as a consumer would, each with an ``order_day`` column."""
    reader_session = spark.newSession()
    enable_skew_join_optimization(reader_session)
    day_exprs = {
        "order_line_flat": order_day(),
        "campaign_product": lit(None).cast("date"),
    }
    outputs = {
        name: find_view(reader_session, database, name).withColumn(
            "order_day", day_expr
        )
        for name, day_expr in day_exprs.items()
    }
    for name, folder in get_export_paths(spark, exports, run_day).items():
        amount_col = CONTROL_COLUMNS[name]
        schema = f"ORDER_DAY date, {amount_col.upper()} {MONEY_TOTAL}"
        outputs[name] = spark.read.json(folder, schema, mode="FAILFAST").toDF(
            "order_day", amount_col
        )
    return outputs


def _summarize_output(name: str, rows: DataFrame) -> Row:
    total = money_sum(CONTROL_COLUMNS[name])
    return rows.agg(count("*"), total, F.min("order_day"), F.max("order_day")).first()


@job
def reporting_run(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str,
    exports: str,
    run_day: date | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Refresh the warehouse, repoint both views to it, and write both daily exports.

    The views are ``order_line_flat`` and ``campaign_product`` in the catalog's ``database``; later
    applications without a metastore can get them from ``open_warehouse``. The exports look back
    from ``run_day`` (default: today) and are published together under ``exports/<run_day>``. A
    rerun replaces them, and ``get_export_paths`` returns the current directories. If the refresh
    fails, the error propagates and the views and exports are left unchanged.

    Reads each output back and returns its row count, control total, and first and last order day.
    """
    run_day, store = run_day or periods.today(), open_store(spark, warehouse)
    refresh(store, open_tables(spark, source))
    publish = partial(_publish_exports, spark, store.root, exports, run_day)
    run_in_parallel(spark, [partial(register_views, store, database), publish])

    outputs = _read_published_outputs(spark, database, exports, run_day)
    summaries = run_in_parallel(
        spark, (partial(_summarize_output, *output) for output in outputs.items())
    )
    rows = [(run_day, name, *summary) for name, summary in zip(outputs, summaries)]
    return spark.createDataFrame(rows, RUN_SUMMARY_SCHEMA)
