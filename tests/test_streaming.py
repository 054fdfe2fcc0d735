"""Streaming tests with worst-case arrival order, a restart after every batch and a simulated crash after every write."""

from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmart.changes.customers import apply_updates
from salesmart.changes.orders import replace_orders
from salesmart.plans.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from salesmart.plans.orders import cast_order_columns
from salesmart.session import session_settings
from salesmart.sources import stream_table
from salesmart.sources.files import stream_files
from salesmart.storage import Warehouse
from salesmart.storage.scratch import materialize
from salesmart.streaming.landing import LIVE_ORDERS, land_arriving_orders
from salesmart.streaming.matches import QUICK_CORRECTIONS, match_quick_corrections
from salesmart.streaming.sinks import run_stream, state_folder
from salesmart.streaming.totals import (
    LIVE_PROFIT_BY_CUSTOMER_YEAR,
    LIVE_PROFIT_BY_YEAR_CATEGORY,
    maintain_corrected_customer_profit,
    maintain_profit_by_year_category,
    stream_corrected_customer_profit,
    stream_profit_by_year_category,
)
from salesmart.streaming.upserts import (
    LIVE_ORDER_FACT,
    maintain_customer_dimension,
    maintain_order_fact,
    upsert_customer_updates,
    upsert_order_lines,
)
from salesmart.streaming.windows import LIVE_WEEKLY_PROFIT, maintain_weekly_profit
from tests.building import (
    make_arrow_table,
    timestamp_at,
    make_correction,
    make_customer,
    make_df,
    make_order_line,
    make_product,
    update,
    write_files,
)
from tests.comparing import assert_same_rows


class FileStreamSource:
    """A streaming source backed by a raw table, where each ``add`` call appends one Parquet file."""

    def __init__(self, spark, data_dir, table):
        self._table = table
        self._folder = data_dir / f"{table}.parquet"
        self._numbers = count()
        self._folder.mkdir()
        self.stream = stream_table(spark, str(data_dir), table)

    def add(self, *rows):
        temp_file = self._folder / ".unfinished"
        pq.write_table(make_arrow_table(self._table, rows), temp_file)
        temp_file.rename(self._folder / f"{next(self._numbers)}.parquet")


@pytest.fixture
def lines(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "raw_orders")


@pytest.fixture
def corrections(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "order_corrections")


@pytest.fixture
def products(spark):
    return make_df(spark, "raw_products", [make_product("P1")])


def make_replaying_stream_runner(warehouse, table, start_query, *columns):
    """Return a function that replays the last micro-batch, processes new data and collects the output table.

    The replay simulates recovery from a crash between writing a batch and committing it to the checkpoint.
    """
    commits_dir = Path(
        state_folder(warehouse, table).removeprefix("file:"), "checkpoint", "commits"
    )

    def run_with_replay():
        if batch_ids := [int(path.name) for path in commits_dir.glob("[0-9]*")]:
            for path in (
                commits_dir / str(max(batch_ids)),
                commits_dir / f".{max(batch_ids)}.crc",
            ):
                path.unlink(missing_ok=True)
        run_stream(warehouse.spark, start_query)
        return warehouse.reload(table).select(*columns).collect()

    return run_with_replay


def test_each_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    file_stream = stream_files(
        spark,
        write_files(tmp_path, {"a": '{"Row ID": 1}', "cut off": '[{"Row ID": 2}, {'}),
    )
    run_with_replay = make_replaying_stream_runner(
        warehouse,
        LIVE_ORDERS,
        lambda: land_arriving_orders(file_stream, warehouse),
        "file_name",
        "row_id",
    )
    assert_same_rows(run_with_replay(), [("a", 1)])
    write_files(tmp_path, {"b": '{"Row ID": 1}'})
    assert_same_rows(run_with_replay(), [("a", 1), ("b", 1)])


def test_late_arriving_first_line_moves_order_to_another_year(
    spark, warehouse, lines, products
):
    warehouse.replace(
        CUSTOMER_DIMENSION, make_df(spark, "raw_customers", [make_customer("C1")])
    )
    warehouse.replace(PRODUCT_DIMENSION, products)
    run_with_replay = make_replaying_stream_runner(
        warehouse,
        LIVE_ORDER_FACT,
        lambda: maintain_order_fact(lines.stream, warehouse),
        "order_id",
        "year",
        "profit",
    )
    lines.add(make_order_line(5, "A", order_date="1/1/2022"), make_order_line(6, "B"))
    assert_same_rows(run_with_replay(), [("A", 2022, 1.0), ("B", 2023, 1.0)])
    lines.add(
        make_order_line(4, "A", order_date=None, profit=2.0),
        make_order_line(7, "B", profit=9.0),
        make_order_line(6, "B"),
    )
    assert_same_rows(run_with_replay(), [("A", None, 2.0), ("B", 2023, 1.0)])


@pytest.mark.usefixtures("without_broadcasts")
def test_order_lines_are_deduplicated_before_enrichment(
    spark, warehouse, products, shuffled_columns
):
    warehouse.replace(
        CUSTOMER_DIMENSION, make_df(spark, "raw_customers", [make_customer("C1")])
    )
    warehouse.replace(PRODUCT_DIMENSION, products)
    upsert_order_lines(
        warehouse,
        make_df(
            spark, "raw_orders", [make_order_line(5, "A"), make_order_line(6, "B")]
        ),
    )
    shuffled_columns.clear()
    upsert_order_lines(
        warehouse,
        make_df(
            spark, "raw_orders", [make_order_line(4, "A"), make_order_line(7, "B")]
        ),
    )
    assert (
        sum({"price", "customer_name"} <= columns for columns in shuffled_columns) <= 2
    )
    assert dict(
        warehouse.table(LIVE_ORDER_FACT).select("order_id", "row_id").collect()
    ) == {"A": 4, "B": 6}


@pytest.fixture
def upsert(spark, warehouse, products):
    """Provide a function that upserts lines into the live fact table and returns its order_id, row_id and month."""
    warehouse.replace(
        CUSTOMER_DIMENSION, make_df(spark, "raw_customers", [make_customer("C1")])
    )
    warehouse.replace(PRODUCT_DIMENSION, products)

    def upsert_batch(*batch):
        upsert_order_lines(warehouse, make_df(spark, "raw_orders", list(batch)))
        return warehouse.reload(LIVE_ORDER_FACT).select("order_id", "row_id", "month")

    return upsert_batch


@pytest.mark.usefixtures("without_broadcasts")
def test_upsert_scans_unchanged_partitions_only_once(warehouse, upsert, monkeypatch):
    upsert(
        make_order_line(5, "A", order_date="1/1/2022"),
        make_order_line(6, "B", order_date="1/2/2022"),
    )
    (february_file,) = Path(warehouse.location.removeprefix("file:")).rglob(
        "month=2/part-*"
    )
    content = february_file.read_bytes()

    def replace_orders_with_corrupt_partition(*args):
        # Corrupt the file once the rows to upsert are determined, so that reading it again would fail the batch.
        february_file.write_bytes(b"x" * len(content))
        replace_orders(*args)
        february_file.write_bytes(content)

    monkeypatch.setattr(
        "salesmart.streaming.upserts.replace_orders",
        replace_orders_with_corrupt_partition,
    )
    result_df = upsert(
        make_order_line(4, "A", order_date="1/3/2022"),
        make_order_line(7, "B"),
        make_order_line(8, "C", order_date="1/4/2022"),
    )
    assert_same_rows(result_df.collect(), [("A", 4, 3), ("B", 6, 2), ("C", 8, 4)])


def test_upsert_keeps_one_row_per_order_for_empty_duplicate_and_undated_batches(upsert):
    undated_line = make_order_line(
        5, "A", order_date=None, customer_id=None, product_id=None
    )
    upsert(undated_line, undated_line, make_order_line(6, "B", order_date="1/1/0001"))
    for batch in ([], [undated_line, make_order_line(1, None)]):
        assert_same_rows(upsert(*batch).collect(), [("A", 5, None), ("B", 6, 1)])
    earlier_lines = [
        make_order_line(3, "A", order_date="31/12/9999"),
        make_order_line(4, "B", order_date=""),
        make_order_line(7, "", order_date=""),
    ]
    assert_same_rows(
        upsert(*earlier_lines, *earlier_lines).collect(),
        [("A", 3, 12), ("B", 4, None), ("", 7, None)],
    )


def test_upsert_removes_cross_partition_duplicate_after_interrupted_write(
    warehouse, upsert
):
    upsert(make_order_line(5, "A", order_date="1/1/2022"))
    stale_df = materialize(warehouse.table(LIVE_ORDER_FACT))
    earlier_line = make_order_line(4, "A", order_date="1/2/2022")
    upsert(earlier_line)
    warehouse.append(LIVE_ORDER_FACT, stale_df)
    assert_same_rows(upsert(earlier_line).collect(), [("A", 4, 2)])


def test_superseded_order_is_retracted_after_restart_with_different_shuffle_partitions(
    spark, warehouse, lines, products
):
    warehouse.replace(PRODUCT_DIMENSION, products)
    run_with_replay = make_replaying_stream_runner(
        warehouse,
        LIVE_PROFIT_BY_YEAR_CATEGORY,
        lambda: maintain_profit_by_year_category(lines.stream, warehouse),
        *("year", "category", "n_orders", "total_profit"),
    )
    lines.add(make_order_line(5, "A", order_date="1/1/2022"), make_order_line(6, "B"))
    assert_same_rows(
        run_with_replay(), [(2022, "Office", 1, 1.0), (2023, "Office", 1, 1.0)]
    )
    lines.add(
        make_order_line(4, "A", product_id="P9", profit=2.0),
        make_order_line(3, "B", profit=None),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert_same_rows(
            run_with_replay(), [(2023, None, 1, 2.0), (2023, "Office", 1, None)]
        )


def test_stale_correction_does_not_restore_cancelled_order(
    spark, warehouse, corrections
):
    orders_df = cast_order_columns(
        make_df(spark, "raw_orders", [make_order_line(1, "A")])
    )
    run_with_replay = make_replaying_stream_runner(
        warehouse,
        LIVE_PROFIT_BY_CUSTOMER_YEAR,
        lambda: maintain_corrected_customer_profit(
            corrections.stream, orders_df, warehouse
        ),
        *("customer_id", "n_orders", "total_profit"),
    )
    corrections.add(make_correction(5, "A", is_cancelled=True))
    assert run_with_replay() == []
    corrections.add(
        make_correction(4, "A", profit=7.0), make_correction(6, "B", customer_id="C2")
    )
    assert_same_rows(run_with_replay(), [("C2", 1, 1.0)])
    corrections.add(make_correction(7, "A", customer_id="C2", profit=2.0))
    assert_same_rows(run_with_replay(), [("C2", 2, 3.0)])


def test_customer_dimension_keeps_latest_valid_update(spark, warehouse, tmp_path):
    updates = FileStreamSource(spark, tmp_path, "customer_updates")
    warehouse.replace(
        CUSTOMER_DIMENSION,
        make_df(spark, "raw_customers", [make_customer("C1"), make_customer("C2")]),
    )
    run_with_replay = make_replaying_stream_runner(
        warehouse,
        CUSTOMER_DIMENSION,
        lambda: maintain_customer_dimension(updates.stream, warehouse),
        *("customer_id", "customer_name"),
    )
    updates.add(update(5, "C1", "Bo  Ray!"))
    assert_same_rows(run_with_replay(), [("C1", "Bo Ray"), ("C2", "Ann Lee")])
    updates.add(update(4, "C1", "Too Old"), update(6, "C2", None), update(7, "C3"))
    assert_same_rows(
        run_with_replay(), [("C1", "Bo Ray"), ("C2", "Ann Lee"), ("C3", "Ann Lee")]
    )
    assert apply_updates(
        warehouse, make_df(spark, "customer_updates", [update(5, "C1", "Bo Ray")])
    ).isEmpty()


def test_very_late_line_updates_all_seven_sliding_windows(warehouse, lines, products):
    run_with_replay = make_replaying_stream_runner(
        warehouse,
        LIVE_WEEKLY_PROFIT,
        lambda: maintain_weekly_profit(lines.stream, products, products, warehouse),
        *("window_start", "n_lines"),
    )
    lines.add(
        make_order_line(1, "A"),
        make_order_line(2, "B", entered_at=timestamp_at(days=901, microseconds=-1)),
    )
    recent_windows = [(timestamp_at(days=900 - offset), 1) for offset in range(7)]
    assert_same_rows(
        run_with_replay(),
        recent_windows + [(timestamp_at(days=-offset), 1) for offset in range(7)],
    )
    lines.add(make_order_line(1, "A"), make_order_line(3, "A"))
    assert_same_rows(
        run_with_replay(),
        recent_windows + [(timestamp_at(days=-offset), 2) for offset in range(7)],
    )


def test_watermark_drops_only_lines_exceeding_max_lateness(
    spark, warehouse, lines, products
):
    start_query = partial(
        maintain_weekly_profit,
        lines.stream,
        products,
        products,
        warehouse,
        max_lateness="10 days",
    )
    for batch in (
        [make_order_line(1, "A")],
        [make_order_line(2, "B")],
        [
            make_order_line(3, "C", entered_at=timestamp_at(days=-9)),
            make_order_line(2, "B"),
        ],
    ):
        lines.add(*batch)
        run_stream(spark, start_query)
    lines.add(make_order_line(4, "D", entered_at=timestamp_at(days=-11)))
    run_stream(spark, start_query)
    assert (
        sum(row.n_lines for row in warehouse.reload(LIVE_WEEKLY_PROFIT).collect())
        == 7 * 3
    )


def test_version_ordering_is_exact_beyond_double_precision(spark, shop_of):
    versions = range(2**62, 2**62 + 30)
    data_dir = shop_of(
        raw_orders=[
            make_order_line(n, "A", profit=float(n - versions[0]))
            for n in reversed(versions)
        ],
        order_corrections=[
            make_correction(0, "A", profit=float(n - versions[0])) | {"change_id": n}
            for n in versions
        ],
    )
    assert stream_profit_by_year_category(spark, data_dir).first().total_profit == 0.0
    assert (
        stream_corrected_customer_profit(spark, data_dir).first().total_profit == 29.0
    )


def test_running_stream_publishes_each_batch_and_picks_up_replaced_dimension(
    spark, warehouse, lines
):
    trigger = {"processingTime": "100 milliseconds"}
    other_warehouse = Warehouse(
        spark, warehouse.location, f"{warehouse.database}_other"
    )
    query = maintain_profit_by_year_category(lines.stream, warehouse, trigger=trigger)
    try:
        for batch_number in range(1, 4):
            other_warehouse.replace(
                PRODUCT_DIMENSION,
                make_df(spark, "raw_products", [make_product("P1", str(batch_number))]),
            )
            lines.add(make_order_line(batch_number, f"O{batch_number}"))
            # Wait twice: the first call can return based on a directory listing that began before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            published_df = other_warehouse.reload(LIVE_PROFIT_BY_YEAR_CATEGORY).select(
                "category", "n_orders"
            )
            assert_same_rows(
                published_df.collect(), [(str(n + 1), 1) for n in range(batch_number)]
            )
    finally:
        query.stop()


def test_stream_join_writes_each_match_once_regardless_of_arrival_order(
    warehouse, lines, corrections
):
    run_with_replay = make_replaying_stream_runner(
        warehouse,
        QUICK_CORRECTIONS,
        lambda: match_quick_corrections(lines.stream, corrections.stream, warehouse),
        *("row_id", "change_id", "seconds_after"),
    )
    lines.add(make_order_line(1, "A"))
    corrections.add(
        make_correction(0, "A"), make_correction(168, "B"), make_correction(169, "B")
    )
    assert_same_rows(run_with_replay(), [(1, 0, 0)])
    lines.add(make_order_line(1, "A"), make_order_line(2, "B"))
    corrections.add(
        make_correction(1, "A"), make_correction(-1, "A"), make_correction(168, "B")
    )
    assert_same_rows(run_with_replay(), [(1, 0, 0), (1, 1, 3600), (2, 168, 168 * 3600)])


def get_rewritten_partitions(warehouse, table, apply_change):
    files_before = set(warehouse.table(table).inputFiles())
    apply_change()
    return {
        path.rsplit("/", 2)[1]
        for path in files_before ^ set(warehouse.reload(table).inputFiles())
    }


def test_single_row_batch_rewrites_one_partition(
    spark, warehouse, corrections, products
):
    orders = [
        make_order_line(
            n, f"O{n}", customer_id=f"C{n}", order_date=f"1/{n % 12 + 1}/2023"
        )
        for n in range(1, 60)
    ]
    orders = make_df(spark, "raw_orders", orders)
    warehouse.replace(
        CUSTOMER_DIMENSION,
        make_df(spark, "raw_customers", [make_customer(f"C{n}") for n in range(60)]),
    )
    warehouse.replace(PRODUCT_DIMENSION, products)

    upsert_order_lines(warehouse, orders)
    earlier_line_df = make_df(spark, "raw_orders", [make_order_line(0, "O2")])
    rewritten_partitions = get_rewritten_partitions(
        warehouse,
        LIVE_ORDER_FACT,
        lambda: upsert_order_lines(warehouse, earlier_line_df),
    )
    assert rewritten_partitions == {"month=3"}

    first_update_df, second_update_df = (
        make_df(spark, "customer_updates", [update(n, "C1", "Bo Ray")]) for n in (1, 2)
    )
    upsert_customer_updates(warehouse, first_update_df)
    rewritten_partitions = get_rewritten_partitions(
        warehouse,
        CUSTOMER_DIMENSION,
        lambda: upsert_customer_updates(warehouse, second_update_df),
    )
    assert (
        len(rewritten_partitions) == 1
        and warehouse.table(CUSTOMER_DIMENSION).count() == 60
    )

    start_query = partial(
        maintain_corrected_customer_profit,
        corrections.stream,
        cast_order_columns(orders),
        warehouse,
    )
    run_stream(spark, start_query)
    corrections.add(make_correction(1, "O1", profit=5.0))
    assert (
        len(
            get_rewritten_partitions(
                warehouse,
                LIVE_PROFIT_BY_CUSTOMER_YEAR,
                lambda: run_stream(spark, start_query),
            )
        )
        == 1
    )


def test_batch_prunes_week_partitions_outside_join_window(
    spark, warehouse, lines, corrections
):
    start_query = partial(
        match_quick_corrections, lines.stream, corrections.stream, warehouse
    )
    lines.add(
        *[
            make_order_line(weeks, "A", entered_at=timestamp_at(weeks=weeks))
            for weeks in (0, 10, 20)
        ]
    )
    corrections.add(make_correction(168 * 10, "A"))
    run_stream(spark, start_query)
    (middle_week,) = [row.week for row in warehouse.table(QUICK_CORRECTIONS).collect()]
    # Corrupt the middle week's partition files, so that reading them would fail the batch.
    files = list(
        Path(warehouse.location.removeprefix("file:")).rglob(
            f"week={middle_week}/part-*"
        )
    )
    assert len(files) == 2
    for path in files:
        path.write_bytes(b"x" * path.stat().st_size)
    corrections.add(make_correction(1, "A"), make_correction(168 * 20, "A"))
    run_stream(spark, start_query)
    matches_df = (
        warehouse.table(QUICK_CORRECTIONS)
        .filter(f"week <> {middle_week}")
        .select("row_id", "change_id")
    )
    assert_same_rows(matches_df.collect(), [(0, 1), (20, 168 * 20)])
