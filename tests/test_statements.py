"""Every job with a DuckDB statement of what it returns gives exactly those rows,
on the smallest tables and on the copy with nulls, repeated rows and keys."""

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from sharewise.jobs import delivered, share_steps, typed_rows

TABLES = ["feature_table", "input_lines", "share_totals", "total_rules"]

JOBS = [
    (typed_rows.report, typed_rows.FEATURE_REPORT_SQL),
    (typed_rows.report_sql, typed_rows.FEATURE_REPORT_SQL),
    (typed_rows.shipped_totals, typed_rows.SHIPPED_TOTALS_SQL),
    (typed_rows.rule_totals, typed_rows.RULE_TOTALS_SQL),
    (typed_rows.rule_totals_sql, typed_rows.RULE_TOTALS_SQL),
    (typed_rows.sum_totals, typed_rows.SUM_TOTALS_SQL),
    (typed_rows.count_totals, typed_rows.COUNT_TOTALS_SQL),
    (typed_rows.view_rows, typed_rows.VIEW_ROWS_SQL),
    (typed_rows.feature_a_share, typed_rows.FEATURE_A_SHARE_SQL),
    (typed_rows.duplicate_ids, typed_rows.DUPLICATE_IDS_SQL),
    (typed_rows.report_preview, typed_rows.REPORT_PREVIEW_SQL),
    (typed_rows.null_profile, typed_rows.NULL_PROFILE_SQL),
    (typed_rows.id_like_report, typed_rows.ID_LIKE_REPORT_SQL),
    (typed_rows.feature_summary, typed_rows.FEATURE_SUMMARY_SQL),
    (typed_rows.report_checks, typed_rows.REPORT_CHECKS_SQL),
    (typed_rows.conditional_report, typed_rows.CONDITIONAL_REPORT_SQL),
    (typed_rows.pair_report, typed_rows.PAIR_REPORT_SQL),
    (typed_rows.top_values, typed_rows.TOP_VALUES_SQL),
    (typed_rows.stacked_reports, typed_rows.STACKED_REPORTS_SQL),
    (share_steps.apportion_shares, share_steps.APPORTIONED_SHARES_SQL),
    (share_steps.apportion_basis_points, share_steps.BASIS_POINT_SHARES_SQL),
    (share_steps.textbook_largest_remainder, share_steps.TEXTBOOK_SHARES_SQL),
    (share_steps.rounding_method_diff, share_steps.ROUNDING_METHOD_DIFF_SQL),
    (share_steps.rounding_steps_report, share_steps.ROUNDING_STEPS_SQL),
    (share_steps.cross_join_grand_total, share_steps.CROSS_JOIN_GRAND_TOTAL_SQL),
    (share_steps.share_of_total, share_steps.SHARE_OF_TOTAL_SQL),
    (share_steps.truncate_to_units, share_steps.TRUNCATED_UNITS_SQL),
    (share_steps.truncated_share, share_steps.TRUNCATED_SHARE_SQL),
    (share_steps.relative_truncation_error, share_steps.RELATIVE_ERROR_SQL),
    (share_steps.grand_total, share_steps.GRAND_TOTAL_SQL),
    (share_steps.rounding_deficit, share_steps.ROUNDING_DEFICIT_SQL),
    (share_steps.value_count, share_steps.VALUE_COUNT_SQL),
    (share_steps.ordered_row_index, share_steps.RANK_INDEX_SQL),
    (share_steps.sort_error_desc, share_steps.ERROR_ORDER_SQL),
    (share_steps.sort_error_asc, share_steps.REVERSE_ERROR_ORDER_SQL),
    (share_steps.top_k_dynamic, share_steps.SPARE_UNIT_WINNERS_SQL),
    (share_steps.bottom_k_complement, share_steps.SPARE_UNIT_LOSERS_SQL),
    (share_steps.award_spare_units, share_steps.AWARDED_UNITS_SQL),
    (share_steps.units_to_percentage, share_steps.UNITS_AS_PERCENTAGE_SQL),
    (delivered.latest_delivery_lines, delivered.LATEST_DELIVERY_LINES_SQL),
    (delivered.file_widths, delivered.FILE_WIDTHS_SQL),
    (delivered.refused_files, delivered.REFUSED_FILES_SQL),
    (delivered.redelivery_changes, delivered.REDELIVERY_CHANGES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, datetime):
        v = v if v.tzinfo else v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("job,statement", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_statement(spark, folder, job, statement):
    path, con = folder
    got = _rows(job(spark, path).collect())
    want = _rows(con.execute(statement).fetchall())
    assert got == want
