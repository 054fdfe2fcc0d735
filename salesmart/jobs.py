"""Registry of jobs. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.changes import customers as customer_changes
from salesmart.changes import erasure, history, impact
from salesmart.changes import orders as order_changes
from salesmart.changes import summary as summary_changes
from salesmart.models import categories, forecast, margins, recommendations
from salesmart.models import customers as customer_models
from salesmart.plans import dimensions, fact, landing, refresh, steps, summary
from salesmart.quality import (
    contacts,
    dates,
    deliveries,
    identity,
    keys,
    name_repair,
    profile,
    quarantine,
    reconciliation,
)
from salesmart.quality import orders as order_checks
from salesmart.reports import (
    breakdowns,
    customers,
    estimates,
    export,
    products,
    profit,
    shipping,
)
from salesmart.streaming import landing as live_landing
from salesmart.streaming import matches, totals, upserts, windows

Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Building the tables": (
        refresh.full_refresh,
        landing.land_raw_tables,
        landing.land_orders_json,
        landing.land_products_csv,
        landing.land_customer_workbooks,
        dimensions.refine_customers,
        dimensions.refine_products,
        fact.order_fact,
        fact.order_line_fact,
        fact.fact_year_slice,
        summary.profit_summary,
    ),
    "Profit": (
        profit.profit_by_year,
        profit.profit_by_year_category,
        profit.profit_by_customer,
        profit.profit_by_customer_year,
        export.export_profit_reports,
        breakdowns.profit_rollup,
        breakdowns.profit_by_country_segment,
        breakdowns.profit_by_discount,
        breakdowns.profit_missing_value_policies,
        breakdowns.monthly_profit_trend,
    ),
    "Customers, products and shipping": (
        customers.top_customers_per_year,
        customers.customer_profit_concentration,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.customer_profit_bridge,
        products.loss_making_products,
        products.products_bought_together,
        products.product_copurchase_rank,
        products.frequent_baskets,
        shipping.shipping_days_by_mode,
    ),
    "Quick estimates": (
        estimates.approx_distinct_customers,
        estimates.approx_profit_quantiles,
        estimates.approx_heavy_keys,
        estimates.stratified_order_sample,
    ),
    "Data quality": (
        deliveries.check_input_files,
        deliveries.duplicate_input_files,
        deliveries.normalize_headers,
        profile.raw_column_profile,
        profile.conflicting_duplicates,
        quarantine.dropped_row_quarantine,
        reconciliation.profit_reconciliation,
        contacts.clean_names,
        contacts.validate_emails,
        contacts.normalize_phones,
        contacts.contact_quality_by_country,
        name_repair.repair_customer_names,
        identity.similar_customer_names,
        identity.customer_identity_groups,
        dates.parse_order_dates,
        dates.repair_order_dates,
        keys.unmatched_order_keys,
        keys.repair_order_keys,
        order_checks.order_value_checks,
        order_checks.late_order_report,
        order_checks.profit_outliers,
    ),
    "Corrections and late data": (
        impact.correction_impact,
        order_changes.merge_order_corrections,
        summary_changes.update_profit_summary,
        customer_changes.upsert_customers,
        customer_changes.repair_late_customers,
        erasure.erase_inactive_customers,
        history.customer_history,
        history.profit_by_country_as_of,
    ),
    "Streams": (
        live_landing.stream_land_order_files,
        upserts.stream_order_fact,
        upserts.stream_customer_dimension,
        totals.stream_profit_by_year_category,
        totals.stream_corrected_customer_profit,
        windows.stream_weekly_profit_windows,
        matches.stream_quick_corrections,
    ),
    "Models": (
        margins.predict_loss_lines,
        margins.impute_missing_profit,
        margins.discount_break_even,
        categories.impute_product_category,
        customer_models.customer_segments,
        customer_models.predict_customer_lapse,
        recommendations.recommend_products,
        forecast.forecast_monthly_profit,
    ),
    "Single steps of the refresh": (
        steps.scan_json,
        steps.scan_csv,
        steps.scan_workbooks,
        steps.scan_table,
        steps.lowercase_headers,
        steps.require_columns,
        steps.dedup_by_key,
        steps.parse_order_date,
        steps.order_year,
        steps.round_profit,
        steps.join_customers,
        steps.join_products,
        steps.project_fact,
        steps.sink_table,
        steps.sink_partitioned,
        steps.sink_report_csv,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
