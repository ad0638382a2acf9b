"""Test the side effects of ingest jobs on folders and stores."""

import datetime as dt
import itertools
from pathlib import Path

import pytest

from riskframe.operators import revisions
from riskframe.operators.feed import get_accepted_deliveries, adjust_ohlc
from riskframe.plans import ingest
from riskframe.plans.tables import create_store
from riskframe.queries.ingest_sql import BAR_REVISION_HISTORY
from riskframe.schemas import (
    DAILY_PRICES,
    MEASURE_COLUMNS,
    PRICE_FEED,
    TICKERS,
    WATCHLIST,
)
from riskframe.session import get_parallelism
from riskframe.sources.raw_folder import read_raw_files, write_raw_files
from riskframe.sources.tables import read_table, create_scratch_store
from tests import odd_market
from tests.support import (
    assert_same_rows,
    bars,
    make_df,
    index_by_key,
    count_rows_on_disk,
    run_duckdb_sql,
    weekdays,
    write_tables,
)


def make_delivery(
    delivery_id: int, symbol: str, date: str, *measures: float | None
) -> tuple:
    *prices, volume = measures
    return delivery_id, symbol, date, *prices, None, volume, "2024-02-01"


def test_merge_updates_only_open_and_close_of_existing_bars(spark, store):
    dates = [f"2024-01-0{day}" for day in range(1, 7)]
    existing = {
        0: (10, 12, 9, 11, 100),
        1: (10, 12, 9, 11, 100),
        2: (10, None, 9, 11, 100),
    }
    existing[3] = (10, 12, 9, 11, 100)
    incoming = [
        (0, (5, 6, 4, 5.5, 200)),
        (1, (10, 12, 9, None, 100)),
        (2, (10, 12, 9, 11, 100)),
        (4, (5, 6, 4, 5.5, 200)),
        (5, (1, 2, 1, 2, 10)),
        (5, (3, 4, 3, 4, 20)),
    ]
    store.replace(TICKERS, make_df(spark, TICKERS, [(1, "AAA")]))
    rows = [(day + 1, 1, dates[day], *bar) for day, bar in existing.items()]
    store.replace(DAILY_PRICES, make_df(spark, DAILY_PRICES, rows))
    feed = [
        make_delivery(n, "AAA", dates[day], *bar)
        for n, (day, bar) in enumerate(incoming)
    ]

    ingest.merge_feed(store, make_df(spark, PRICE_FEED, feed))

    merged_df = store.read(DAILY_PRICES).orderBy("price_date")
    assert merged_df.select(*MEASURE_COLUMNS).collect() == [
        (5, 12, 9, 5.5, 100),
        (10, 12, 9, None, 100),
        (10, None, 9, 11, 100),
        (10, 12, 9, 11, 100),
        (5, 6, 4, 5.5, 200),
        (3, 2, 1, 4, 10),
    ]
    ids = list(index_by_key(merged_df, "id"))
    assert ids[:4] == [1, 2, 3, 4]


def test_merge_reports_every_bar_and_keeps_ids_unique(spark, store):
    store.replace(TICKERS, make_df(spark, TICKERS, [(1, "AAA"), (2, "BBB")]))
    store.replace(
        DAILY_PRICES, make_df(spark, DAILY_PRICES, bars({1: [10] * 30, 2: [20] * 30}))
    )
    feed = [
        make_delivery(1, "AAA", "2024-01-02", *[5] * 5),
        make_delivery(2, "AAA", "2024-06-03", *[6] * 5),
    ]

    outcomes_df = (
        ingest.merge_feed(store, make_df(spark, PRICE_FEED, feed))
        .groupBy("outcome")
        .count()
    )

    assert dict(outcomes_df.collect()) == {"untouched": 59, "matched": 1, "inserted": 1}
    assert len(index_by_key(store.read(DAILY_PRICES), "id")) == 61


def test_load_writes_only_changed_partitions(spark, store, tmp_path):
    def load(symbol_ids: range, last_close: int) -> set[str]:
        lines = f"2023-05-02,1,1,1,1,1,X\n2024-05-02,{last_close},1,1,1,1,X\n"
        for symbol_id in symbol_ids:
            (raw_dir / f"S{symbol_id}.csv").write_text(odd_market.HEADER + lines)
        ingest.load_raw_prices(store, str(raw_dir))
        return set(store.folders(DAILY_PRICES))

    create_store(store)
    (raw_dir := tmp_path / "raw").mkdir()
    initial_folders = load(range(40), last_close=1)
    assert load(range(40), last_close=1) == initial_folders
    assert not any(DAILY_PRICES.name in folder for folder in store.unused_folders())
    (new_folder,) = load(range(1), last_close=2) - initial_folders
    assert spark.read.parquet(new_folder).count() < 20
    assert dict(store.read(DAILY_PRICES).groupBy("close_price").count().collect()) == {
        1: 79,
        2: 1,
    }


@pytest.mark.parametrize("is_attached", [False, True])
def test_merge_appends_new_bars_and_rewrites_only_corrected_dates(
    spark, tmp_path, is_attached
):
    def merge_and_count_written(*deliveries: tuple) -> int:
        n_before = count_rows_on_disk(store, DAILY_PRICES)
        ingest.merge_feed_by_date(store, make_df(spark, PRICE_FEED, deliveries))
        return count_rows_on_disk(store, DAILY_PRICES) - n_before

    def make_feed(date: dt.date) -> list[tuple]:
        return [
            make_delivery(ticker_id, symbol, date, *[10] * 5)
            for ticker_id, symbol in tickers
        ]

    tickers, (*_, yesterday, today) = [(n, f"S{n}") for n in range(48)], weekdays(62)
    tables = {TICKERS: tickers, DAILY_PRICES: bars(dict.fromkeys(range(48), [10] * 60))}
    store = create_scratch_store(spark, write_tables(tmp_path, tables), *tables)
    if not is_attached:
        store.replace(DAILY_PRICES, store.read(DAILY_PRICES))

    assert merge_and_count_written(*make_feed(yesterday)) == 48
    assert (
        merge_and_count_written(
            *make_feed(yesterday), make_delivery(99, "S1", "2024-01-06", *[9] * 5)
        )
        == 1
    )
    assert (
        48
        < merge_and_count_written(
            *make_feed(today), make_delivery(99, "S1", yesterday, *[11] * 5)
        )
        < 48 + 16
    )
    close_counts_df = store.read(DAILY_PRICES).groupBy("close_price").count()
    assert dict(close_counts_df.collect()) == {9: 1, 10: 48 * 62 - 1, 11: 1}
    assert len(index_by_key(store.read(DAILY_PRICES), "id")) == 48 * 62 + 1


def test_back_adjusts_stock_split_by_median_overlap_ratio(spark, store):
    dates = weekdays(10)
    closes = {1: [40_000_000, None, -8, *[10] * 7], 2: [5] * 10}
    store.replace(TICKERS, make_df(spark, TICKERS, [(1, "AAA"), (2, "BBB")]))
    store.replace(DAILY_PRICES, make_df(spark, DAILY_PRICES, bars(closes)))
    # One incoming close is a correction and one is zero; the feed omits the sixth and last bars.
    incoming = {3: 90, 4: 30, 6: 0, 7: 30, 8: 20}
    feed = [
        make_delivery(day, "AAA", dates[day], *[close] * 5)
        for day, close in incoming.items()
    ]

    adjusted_df = ingest.back_adjust_prices(store, make_df(spark, PRICE_FEED, feed))

    assert adjusted_df.orderBy("price_date").select(
        "symbol", "factor", "close_price"
    ).collect() == [
        ("AAA", 3, 120_000_000),
        ("AAA", 3, None),
        ("AAA", 3, -24),
        ("AAA", 2.5, 25),
    ]
    stored = store.read(DAILY_PRICES).orderBy(*DAILY_PRICES.key).collect()
    expected = [None, None, -24, 90, 30, 25, 0, 30, 20, 10, *closes[2]]
    assert [bar.close_price for bar in stored] == expected
    assert stored[0].volume == 500
    folders = store.folders(DAILY_PRICES)
    rerun_df = ingest.back_adjust_prices(store, make_df(spark, PRICE_FEED, feed))
    assert [bar.factor for bar in rerun_df.collect()] == [1] * 4
    assert store.folders(DAILY_PRICES) == folders


def test_new_bars_get_unique_ids_above_existing_max(spark, store):
    create_store(store)
    existing_ids = {0}
    for dates in (
        ["1970-01-01", "2024-01-02", "2024-01-03"],
        ["2024-01-03", "2024-01-04"],
    ):
        keys = itertools.product(["AAA", "BBB", f"NEW{len(dates)}"], dates)
        feed = [
            make_delivery(delivery_id, *key, *[1] * 5)
            for delivery_id, key in enumerate(keys)
        ]
        merged_df = ingest.merge_feed(store, make_df(spark, PRICE_FEED, feed))
        new_ids = index_by_key(store.read(DAILY_PRICES), "id").keys() - existing_ids
        assert len(new_ids) == merged_df.filter("outcome = 'inserted'").count()
        assert min(new_ids) > max(existing_ids)
        existing_ids |= new_ids


def test_feed_without_adjusted_closes_is_unchanged(spark):
    feed_df = make_df(
        spark, PRICE_FEED, [make_delivery(1, "AAA", "2024-01-02", 1, 2, 0.5, 1.5, 10)]
    )
    assert_same_rows(adjust_ohlc(feed_df.drop("adj_close")), feed_df.drop("adj_close"))
    assert_same_rows(
        get_accepted_deliveries(feed_df.drop("adj_close")),
        get_accepted_deliveries(feed_df),
    )


def test_fetch_overwrites_only_files_of_requested_symbols(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    raw_dir.mkdir()
    for name in ("AAA.csv", "QUIET.csv", "OTHER.csv"):
        (raw_dir / name).write_text("earlier content")
    feed = [
        make_delivery(1, "AAA", "2024-01-03", 1, 2, 0.5, None, 10),
        make_delivery(2, "AAA", "2024-01-02", 1, 2, 0.5, 1.5, 10),
        make_delivery(3, "AAA", "2024-01-04", 1, 2, 0.5, 1.5, 10),
        make_delivery(4, "../UP", "2024-01-02", 1, 2, 0.5, 1.5, 10),
    ]
    symbols_df = make_df(spark, WATCHLIST, [("AAA",), ("QUIET",), ("../UP",)])
    dates = dt.date(2024, 1, 2), dt.date(2024, 1, 4)

    report_df = ingest.fetch_prices(
        make_df(spark, PRICE_FEED, feed), symbols_df, *dates, str(raw_dir)
    )

    assert dict(report_df.select("symbol", "n_bars").collect()) == {
        "AAA": 2,
        "QUIET": 0,
        "../UP": 1,
    }
    files = {path.name: path.read_text().splitlines() for path in raw_dir.iterdir()}
    assert files.keys() == {"AAA.csv", "QUIET.csv", "OTHER.csv", "%2E.%2FUP.csv"}
    assert files["OTHER.csv"] == ["earlier content"]
    assert len(files["QUIET.csv"]) == 3
    assert files["AAA.csv"] == [
        "Price,Close,High,Low,Open,Volume,ticker",
        "Ticker,AAA,AAA,AAA,AAA,AAA,",
        "Date,,,,,,",
        "2024-01-02,1.5,2.0,0.5,1.0,10.0,AAA",
        "2024-01-03,,2.0,0.5,1.0,10.0,AAA",
    ]


def test_reads_external_hidden_files_unless_superseded_by_fetch(spark, tmp_path):
    files = {
        ".OWN.csv": "a",
        "_OLD.csv": "b",
        "%5FOLD.csv": "c",
        ".half.draft": "d",
        "_DONE": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    actual = sorted(read_raw_files(spark, str(tmp_path)).collect())
    assert actual == [(".OWN.csv", "a"), ("_OLD.csv", "c")]


def test_raw_file_names_round_trip(spark, tmp_path):
    names = [
        "A%41.csv",
        "%2E.csv",
        "a+b c.csv",
        "*:?.csv",
        ".csv",
        "",
        "Ü" * 200 + "\n.csv",
    ]
    files_df = spark.createDataFrame(
        [(name, "a\nb") for name in names], ["file_name", "file_text"]
    )
    write_raw_files(files_df, str(tmp_path))
    assert_same_rows(read_raw_files(spark, str(tmp_path)), files_df)


def test_late_load_failure_does_not_register_tickers(spark, store, tmp_path):
    store.create(TICKERS)
    store.attach(DAILY_PRICES, str(tmp_path / "lost"))
    Path(tmp_path, "raw").mkdir()
    Path(tmp_path, "raw", "NEW.csv").write_text(
        odd_market.HEADER + "2024-01-02,1,1,1,1,1,X\n"
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.load_raw_prices(store, str(tmp_path / "raw"))
    assert store.read(TICKERS).isEmpty()


@pytest.mark.parametrize("run_length", [1, 7, 450])
def test_bar_versions_match_sql_when_deliveries_span_all_partitions(
    spark, tmp_path, run_length
):
    closes = [[1.0, None, 2.0][i // run_length % 3] for i in range(1_000)]
    feed = [
        make_delivery(n, "HOT", "2024-01-02", 1, 1, 1, close, 1)
        for n, close in enumerate(closes)
    ]
    folder = write_tables(tmp_path, {PRICE_FEED: feed + feed[::3]})
    versions_df = revisions.build_close_versions(
        get_accepted_deliveries(read_table(spark, folder, PRICE_FEED))
    )
    assert_same_rows(versions_df, run_duckdb_sql(BAR_REVISION_HISTORY, folder))


def test_unrevised_bars_are_not_compared_across_partitions(
    spark, tmp_path, monkeypatch
):
    edge_counts = []

    def spy_numbered_edges(edges_df, original=revisions._numbered_edges):
        edge_counts.append(edges_df.count())
        return original(edges_df)

    monkeypatch.setattr(revisions, "_numbered_edges", spy_numbered_edges)
    feed = [
        make_delivery(n, f"S{n % 999}", "2024-01-02", 1, 1, 1, n + 1.0, 1)
        for n in range(1_000)
    ]
    folder = write_tables(tmp_path, {PRICE_FEED: feed})
    versions_df = revisions.build_close_versions(
        get_accepted_deliveries(read_table(spark, folder, PRICE_FEED))
    )
    assert_same_rows(versions_df, run_duckdb_sql(BAR_REVISION_HISTORY, folder))
    assert sum(edge_counts) <= 2 + 2 * get_parallelism(spark)
