"""Test data quality checks with no SQL reference. All people and files are synthetic, many deliberately corrupted."""

import math
from collections import Counter, defaultdict
from datetime import date

from salesmart.plans.landing import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED
from salesmart.quality.dates import suggest_order_dates
from salesmart.quality.deliveries import (
    QUARANTINED_FILES,
    validate_files,
    check_input_files,
    normalize_headers,
)
from salesmart.quality.name_repair import repair_customer_names
from salesmart.quality.quarantine import dropped_row_quarantine
from tests.building import (
    make_customer,
    make_df,
    make_order_line,
    make_sheet_xml,
    make_workbook,
)
from tests.comparing import assert_same_rows, sql_rows


def test_validation_assigns_statuses_and_quarantines_unreadable_files(spark, warehouse):
    sheet = make_sheet_xml(["Customer ID"], ["C1"], [None], ["C1"])
    cases = {
        ORDER_FEED: [
            (b'[{"a": 1}, {}]', "ok", 2),
            (b' {"a": 1}\n', "ok", 1),
            (b"[]", "no_records", 0),
            (b"[null]", "malformed", 0),
            (b'[{"a": 1}] []', "malformed", 0),
            (b'[{"a": 1}]],"x":[1', "malformed", 0),
            (b'[{"a": NaN}]', "malformed", 0),
            (b'[{"a": 1},]', "malformed", 0),
            (b" ", "malformed", 0),
            (b"", "empty", 0),
            (None, "empty", 0),
        ],
        PRODUCT_FEED: [
            (b'a,b\r\n\r\n1,"x\ny"\r\n2', "ok", 2),
            (b"a,b\n\n", "no_records", 0),
            (b'a,b\n1,2\n3,"open\\"', "malformed", 0),
            (None, "empty", 0),
        ],
        CUSTOMER_FEED: [
            (make_workbook({"WorkSheet": sheet}), "ok", 2),
            (make_workbook({"WorkSheet": ""}), "no_records", 0),
            (make_workbook({"Sheet1": sheet}), "no_sheet", 0),
            (make_workbook({"WorkSheet": sheet + "<row>"}), "malformed", 0),
            (b"no workbook", "malformed", 0),
            (b"", "empty", 0),
        ],
    }
    files_by_feed = {
        feed: make_df(
            spark,
            "file_name string, content binary",
            [(str(n), case[0]) for n, case in enumerate(files)],
        )
        for feed, files in cases.items()
    }
    all_cases = [
        (feed.archive, str(n), *case)
        for feed, files in cases.items()
        for n, case in enumerate(files)
    ]
    assert_same_rows(
        validate_files(warehouse, files_by_feed).collect(),
        [(feed, name, status, n) for feed, name, _, status, n in all_cases],
    )
    assert_same_rows(
        warehouse.table(QUARANTINED_FILES)
        .select("source_table", "file_name", "content", "status")
        .collect(),
        [case[:4] for case in all_cases if case[3] not in ("ok", "no_records")],
    )


def test_valid_order_file_counts_match_ingested_records(spark, medium_shop):
    valid_files_df = check_input_files(spark, medium_shop).filter(
        "source_table = 'order_files' AND status = 'ok'"
    )
    expected = sql_rows(
        "SELECT file_name, n_records FROM order_file_totals", medium_shop
    )
    assert_same_rows(
        valid_files_df.select("file_name", "n_records").collect(), expected
    )


def test_header_variants_are_counted_once_per_readable_file(spark, shop_of):
    data_dir = shop_of(
        order_files=[
            ("a", '[{"Row ID": 1}, {"Row ID": 2, " X-y ": null}]'),
            ("b", '{"Row ID": 3}'),
            ("c", '{"Lost"'),
        ],
        product_files=[("a", '\ufeffRow ID,"Price (net)",Row ID\r\n')],
        customer_workbooks=[
            (
                "a",
                make_workbook(
                    {"WorkSheet": make_sheet_xml(["Opt  In", None], ["x", "y"])}
                ),
            )
        ],
    )
    expected = [
        ("order_files", "Row ID", "Row_ID", "row_id", 2),
        ("order_files", " X-y ", "X_y", "x_y", 1),
        ("product_files", "Row ID", "Row_ID", "row_id", 1),
        ("product_files", "Price (net)", "Price_net", "price_net", 1),
        ("customer_workbooks", "Opt  In", "Opt__In", "opt__in", 1),
    ]
    assert_same_rows(normalize_headers(spark, data_dir).collect(), expected)


def test_every_dropped_row_is_quarantined_with_its_reason(spark, awkward_shop):
    tables = {
        "raw_orders": ("order_id", "row_id", "true"),
        "raw_customers": ("customer_id", "NULL", "customer_name IS NOT NULL"),
        "raw_products": (
            "product_id",
            "NULL",
            "category IS NOT NULL AND sub_category IS NOT NULL",
        ),
    }
    expected = []
    for table, (key_column, row_id_column, completeness_check) in tables.items():
        first_rank_by_key = {}
        select_clause = f"SELECT {key_column}, {row_id_column}, {completeness_check}, dense_rank() OVER (ORDER BY t) AS place"
        for key, row_id, is_complete, rank in sql_rows(
            f"{select_clause} FROM {table} t ORDER BY place", awkward_shop
        ):
            if key is None or not is_complete:
                expected.append(
                    (
                        table,
                        key,
                        row_id,
                        "missing_key" if key is None else "missing_value",
                    )
                )
            elif key in first_rank_by_key:
                expected.append(
                    (
                        table,
                        key,
                        row_id,
                        "repeat" if first_rank_by_key[key] == rank else "superseded",
                    )
                )
            else:
                first_rank_by_key[key] = rank
    assert_same_rows(dropped_row_quarantine(spark, awkward_shop).collect(), expected)


def test_suspect_order_dates_use_first_plausible_candidate(spark):
    expected = {
        " 5/3/2023": (date(2023, 3, 5), "stripped"),
        "5/3/2023 00:00": (date(2023, 3, 5), "stripped"),
        "2023-03-04": (date(2023, 3, 4), "year_first"),
        "3/3/23": (date(2023, 3, 3), "short_year"),
        "2/13/2023": (date(2023, 2, 13), "month_first"),
        "2/11/2023": (date(2023, 2, 11), "month_first"),
        "1/1/1900": (date(2023, 3, 6), "entry_date"),
        None: (date(2023, 3, 6), "entry_date"),
    }
    lines = [
        make_order_line(n, "A", order_date=text)
        for n, text in enumerate([*expected, "1/2/2023", "7/3/2023"])
    ]
    repairs_df = suggest_order_dates(make_df(spark, "raw_orders", lines * 2)).select(
        "date_text", "repaired_date", "method"
    )
    assert_same_rows(
        repairs_df.collect(), [(text, *repair) for text, repair in expected.items()]
    )


def test_name_repair_uses_strongest_evidence(spark, shop_of):
    cases = [
        ("Maria Stone", None, "Maria Stone", "sound"),
        ("Anders McKay", "someone.else@example.com", "Anders McKay", "sound"),
        ("Ma ria St0 one", None, "Maria Stone", "vocabulary"),
        ("ANDERSMCKAY", None, "Anders McKay", "vocabulary"),
        ("Maria St0ne", None, "Maria Stone", "vocabulary"),
        ("T0ve Lindqv1st", "tove.lindqvist7@example.com", "Tove Lindqvist", "email"),
        ("123", "anders.stone@example.com", "Anders Stone", "email"),
        ("zoë brontë", None, "Zoe Bronte", "spelling"),
        ("Maria O'Stone", "maria.stone@example.com", "Maria O'Stone", "spelling"),
        ("Ivo Sone", "ivo.stone@example.com", "Ivo Stone", "typing_error"),
        ("Ivo Stonne", None, "Ivo Stone", "typing_error"),
        ("Ivo Stoner", "ivo.stoner@example.com", "Ivo Stoner", "sound"),
        ("Ivo Scone", None, "Ivo Scone", "sound"),
        (f"M{'u' * 40} L{'o' * 90}", None, f"M{'u' * 40} L{'o' * 90}", "sound"),
        (f"m{'u' * 40}l{'o' * 90}", None, f"M{'u' * 40} L{'o' * 90}", "vocabulary"),
        ("Una Beatrix Quill", None, "Una Beatrix Quill", "sound"),
        ("beatrixstone", None, "Beatrix Stone", "vocabulary"),
        ("piaroselund", "pia.rose.lund@example.com", "Pia Rose Lund", "email"),
        ("ottoberg", "dr.otto.berg@example.com", "Otto Berg", "email"),
        ("Naria Stone", None, "Maria Stone", "typing_error"),
        ("456", "no.reply@example.com", "", "none"),
    ]
    rows = [
        make_customer(f"C{n}", name, email=email)
        for n, (name, email, *_) in enumerate(cases)
    ]
    repaired_df = repair_customer_names(
        spark,
        shop_of(
            raw_customers=[*rows, *rows, make_customer(None), make_customer("X", None)]
        ),
    )
    expected = [(name, *outcome) for name, _, *outcome in cases]
    assert_same_rows(
        repaired_df.select("raw_name", "repaired_name", "evidence").collect(), expected
    )


def test_name_repairs_agree_with_held_out_emails(spark, shop_of, large_shop):
    query = r"""
        SELECT customer_id, raw_name, replace(regexp_extract(email, '^([a-z]+\.[a-z]+)\d+@', 1), '.', ' ') AS truth
        FROM chosen_customer_rows WHERE truth <> '' AND customer_name <> ''
    """
    labeled_rows = sql_rows(query, large_shop)
    ground_truth = {key: name for key, _, name in labeled_rows}
    outcomes = defaultdict(Counter)
    for row in repair_customer_names(
        spark, shop_of(raw_customers=[row[:2] for row in labeled_rows])
    ).collect():
        was_correct, is_correct = (
            name.lower() == ground_truth[row[0]]
            for name in (row.customer_name, row.repaired_name)
        )
        outcomes[was_correct][is_correct] += 1
    assert outcomes[False][True] >= 0.5 * outcomes[False].total()
    assert outcomes[True][False] <= math.ceil(0.001 * outcomes[True].total())
