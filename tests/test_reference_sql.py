"""Each job against its reference SQL over the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from orderlake.plans import export_rows, gold_reports, live_view, mail
from tests.compare import assert_same_rows

CASES = [
    (gold_reports.revenue_by_day, gold_reports.REVENUE_BY_DAY_SQL),
    (gold_reports.revenue_by_category, gold_reports.REVENUE_BY_CATEGORY_SQL),
    (gold_reports.revenue_by_day_category, gold_reports.REVENUE_BY_DAY_CATEGORY_SQL),
    (gold_reports.revenue_by_customer, gold_reports.REVENUE_BY_CUSTOMER_SQL),
    (gold_reports.gold_duplicate_orders, gold_reports.GOLD_DUPLICATE_ORDERS_SQL),
    (gold_reports.orders_by_status, gold_reports.ORDERS_BY_STATUS_SQL),
    (gold_reports.customer_retention, gold_reports.CUSTOMER_RETENTION_SQL),
    (export_rows.parse_order_date, export_rows.PARSE_ORDER_DATE_SQL),
    (export_rows.fill_unknown, export_rows.FILL_UNKNOWN_SQL),
    (export_rows.drop_incomplete, export_rows.DROP_INCOMPLETE_SQL),
    (export_rows.rejected_rows, export_rows.REJECTED_ROWS_SQL),
    (export_rows.dedupe_orders, export_rows.DEDUPE_ORDERS_SQL),
    (export_rows.reconcile_rows, export_rows.RECONCILE_ROWS_SQL),
    (export_rows.reconcile_counts, export_rows.RECONCILE_COUNTS_SQL),
    (export_rows.date_format_profile, export_rows.DATE_FORMAT_PROFILE_SQL),
    (export_rows.order_ingest_lag, export_rows.ORDER_INGEST_LAG_SQL),
    (export_rows.cross_format_duplicates, export_rows.CROSS_FORMAT_DUPLICATES_SQL),
    (export_rows.revenue_by_day_rows, export_rows.REVENUE_BY_DAY_ROWS_SQL),
    (export_rows.revenue_by_category_rows, export_rows.REVENUE_BY_CATEGORY_ROWS_SQL),
    (export_rows.hot_cold_disagreement, export_rows.HOT_COLD_DISAGREEMENT_SQL),
    (gold_reports.live_gold_mismatch, gold_reports.LIVE_GOLD_MISMATCH_SQL),
    (live_view.live_require_key, live_view.LIVE_REQUIRE_KEY_SQL),
    (live_view.coerce_amounts, live_view.COERCE_AMOUNTS_SQL),
    (live_view.live_reject_malformed, live_view.LIVE_REJECT_MALFORMED_SQL),
    (live_view.live_projection, live_view.LIVE_PROJECTION_SQL),
    (live_view.high_value_orders, live_view.HIGH_VALUE_ORDERS_SQL),
    (live_view.alert_messages, live_view.ALERT_MESSAGES_SQL),
    (live_view.live_orders, live_view.LIVE_ORDERS_SQL),
    (live_view.update_live_view, live_view.UPDATE_LIVE_VIEW_SQL),
    (live_view.live_changes, live_view.LIVE_CHANGES_SQL),
    (live_view.alert_rate_by_day, live_view.ALERT_RATE_BY_DAY_SQL),
    (mail.ingest_incremental, mail.INGEST_INCREMENTAL_SQL),
    (mail.ingest_counts, mail.INGEST_COUNTS_SQL),
    (mail.high_water_mark, mail.HIGH_WATER_MARK_SQL),
    (mail.land_raw, mail.LAND_RAW_SQL),
    (mail.poll_mailbox, mail.POLL_MAILBOX_SQL),
    (mail.decode_arrival_events, mail.DECODE_ARRIVAL_EVENTS_SQL),
    (mail.unmatched_arrival_keys, mail.UNMATCHED_ARRIVAL_KEYS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
