"""Export the standard profit reports to CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions import to_money
from salesmart.plans.shop import Shop
from salesmart.reports.profit import (
    REPORTS,
    ProfitReport,
    sum_profit_by_customer,
    union_reports,
)
from salesmart.session import run_concurrently
from salesmart.storage.csv_export import read_report, with_line_numbers, write_report
from salesmart.storage.scratch import materialize, new_scratch_path


def export_report(fact: DataFrame, folder: str, report: ProfitReport) -> DataFrame:
    """Overwrite the CSV files in ``folder/<report name>`` and return a DataFrame that reads them back.

    Amounts are written with two decimal places and never in scientific notation.
    """
    report_df = report.of(fact)
    path = f"{folder}/{report.name}"
    write_report(report_df.withColumn("total_profit", to_money("total_profit")), path)
    return read_report(fact.sparkSession, path, report_df.schema)


def export_reports(fact: DataFrame, folder: str) -> DataFrame:
    """Export all four reports and return the union of the exported files.

    ``fact`` is read once per report. It may be the order fact table or any aggregate of it with the reports' keys.
    """
    report_dfs = run_concurrently(
        fact.sparkSession,
        *[partial(export_report, fact, folder, report) for report in REPORTS],
    )
    numbered_df = with_line_numbers(
        union_reports({r.name: df for r, df in zip(REPORTS, report_dfs)}), "report"
    )
    return numbered_df.select("report", *numbered_df.drop("report").columns)


def export_profit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four profit reports as sorted CSV and return the records read back with their line numbers."""
    shop = Shop(spark, data_dir)
    totals_df = sum_profit_by_customer(
        shop.orders("category"), shop.customers, "year", "category"
    )
    return export_reports(materialize(totals_df), new_scratch_path(spark, "reports"))
