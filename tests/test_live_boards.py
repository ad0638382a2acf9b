"""Test that portfolio and forecast boards match batch results without rescanning full history."""

import dataclasses
import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from riskframe.operators import tails
from riskframe.operators.feed import get_accepted_deliveries, get_latest_deliveries
from riskframe.queries.streams_sql import STREAM_PORTFOLIO_RISK
from riskframe.schemas import DAILY_PRICES, PORTFOLIO_HOLDINGS
from riskframe.sources.store import Store
from riskframe.streaming import forecasts, risk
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

SUMS_SCHEMA = "portfolio_id long, price_date date, portfolio_return double, takers long, old_takers long"


def assert_portfolio_board(store, folder, holdings: list, price_rows: list) -> None:
    tables_dir = write_tables(
        folder, {PORTFOLIO_HOLDINGS: holdings, DAILY_PRICES: price_rows}
    )
    expected = run_duckdb_sql(STREAM_PORTFOLIO_RISK, tables_dir)
    assert expected.num_rows
    assert_same_rows(store.read(risk.PORTFOLIO_BOARD), expected)


def test_return_tails_update_incrementally_only_when_exact(spark, monkeypatch):
    monkeypatch.setattr(tails, "RESERVE", 1)
    dates = weekdays(200)
    history = [n / 100 for n in range(41)]
    # Cases: truncated, complete and empty tails; exhausted reserve; retracted return; new member.
    old = {1: history, 2: history[:2], 3: [], 4: history, 5: history, 6: history}
    new = {
        1: [-1, 0.01, 0.035, 9] * 5,
        2: [5, 6, 7],
        3: [],
        4: [9] * 30,
        5: [1],
        6: [1],
    }
    stored = [
        (p, date, r, 2, 0)
        for p, series in old.items()
        for date, r in zip(dates, series)
    ]
    stored += [(p, None, None, 2, 0) for p in old]
    updates = [
        (p, d, float(r), 2, 1)
        for p, series in new.items()
        for d, r in zip(dates[50:], series)
    ]
    updates += [
        (3, dates[0], 0.5, 1, 0),
        (5, dates[40], 0.2, 1, 2),
        (6, None, None, 3, 2),
    ]

    initial_df = tails.compute_return_tails(spark.createDataFrame(stored, SUMS_SCHEMA))
    updated_df = tails.update_return_tails(
        initial_df, spark.createDataFrame(updates, SUMS_SCHEMA)
    )

    assert index_by_key(initial_df, "portfolio_id")[1]["lowest"] == history[:4]
    assert index_by_key(updated_df, "portfolio_id").keys() == {1, 2, 3}
    board = index_by_key(tails.compute_latest_risk(updated_df), "portfolio_id")
    assert board.keys() == {1, 2}
    for portfolio_id, row in board.items():
        returns = old[portfolio_id] + new[portfolio_id]
        assert (row["n_returns"], row["last_return"]) == (len(returns), returns[-1])
        assert [row["var_95"], row["var_99"]] == pytest.approx(
            np.quantile(returns, [0.05, 0.01])
        )


def test_new_day_appends_one_aggregate_per_portfolio(spark, store, deliver, tmp_path):
    rng = random.Random(3)
    holdings = [(1, 7, 1, 0.6), (2, 7, 2, 0.4), (3, 8, 2, 1)]
    rows = bars({n: [rng.uniform(90, 110) for _ in range(50)] for n in (1, 2)})
    rows.sort(key=lambda row: row["price_date"])
    store.replace(PORTFOLIO_HOLDINGS, make_df(spark, PORTFOLIO_HOLDINGS, holdings))
    risk.start_portfolio_risk(
        store, deliver(DAILY_PRICES, rows[:-2])
    ).awaitTermination()
    n_written = count_rows_on_disk(store, risk.PORTFOLIO_STEPS)

    risk.start_portfolio_risk(
        store, deliver(DAILY_PRICES, rows[-2:])
    ).awaitTermination()

    assert count_rows_on_disk(store, risk.PORTFOLIO_STEPS) == n_written + 2
    assert_portfolio_board(store, tmp_path / "all", holdings, rows)


def test_batch_commits_nothing_if_any_parallel_write_fails(
    spark, store, deliver, tmp_path, monkeypatch
):
    holdings = [(1, 7, 1, 1)]
    rows = bars({1: [100, 90, 120, 110]})
    store.replace(PORTFOLIO_HOLDINGS, make_df(spark, PORTFOLIO_HOLDINGS, holdings))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "append", lambda *_: 1 / 0)
        risk.start_portfolio_risk(store, deliver(DAILY_PRICES, rows)).awaitTermination()
    assert not store.folders(risk.PORTFOLIO_STEPS) + store.folders(risk.PORTFOLIO_BOARD)

    risk.start_portfolio_risk(store, deliver(DAILY_PRICES, [])).awaitTermination()

    assert_portfolio_board(store, tmp_path / "all", holdings, rows)


def test_portfolio_board_matches_sql_after_on_time_late_and_duplicate_bars(
    spark, store, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(tails, "RESERVE", 1)
    rng, dates = random.Random(2), weekdays(480)[::4]
    holdings = [
        (n, n % 25, rng.randrange(21), rng.randint(-2, 6) / 10) for n in range(45)
    ]
    store.replace(PORTFOLIO_HOLDINGS, make_df(spark, PORTFOLIO_HOLDINGS, holdings))
    prices = [None, 0, *range(50, 110)]
    rows = bars(
        {n: rng.choices(prices + [...] * 4 ** (n % 6), k=120) for n in range(20)}, dates
    )
    batches, ingested_rows = [[], [], [], []], []
    for row in rows:
        is_late = row["ticker_id"] == 6 or rng.random() < row["ticker_id"] % 3 / 20
        batches[3 if is_late else dates.index(row["price_date"]) // 40].append(row)
    for batch_id, batch in enumerate(batches):
        stream = deliver(DAILY_PRICES, batch + ingested_rows[::10])
        risk.start_portfolio_risk(store, stream).awaitTermination()
        ingested_rows += batch
        assert_portfolio_board(
            store, tmp_path / f"batch{batch_id}", holdings, ingested_rows
        )


def test_portfolio_board_resumes_from_store_without_edges_and_tails(
    spark, store, deliver, tmp_path
):
    holdings = [(1, 7, 1, 1)]
    rows = bars({1: [100, 90, 120, 110]}, weekdays(280)[::70])
    store.replace(PORTFOLIO_HOLDINGS, make_df(spark, PORTFOLIO_HOLDINGS, holdings))
    risk.start_portfolio_risk(
        store, deliver(DAILY_PRICES, rows[:-1])
    ).awaitTermination()
    legacy_store = Store(spark, str(tmp_path / "older"))
    closes_table = risk.PORTFOLIO_BOARD_CLOSES
    for table in (PORTFOLIO_HOLDINGS, risk.PORTFOLIO_STEPS, risk.PORTFOLIO_BOARD):
        legacy_store.adopt(table, store)
    legacy_store.replace(
        dataclasses.replace(closes_table, grouped_by="ticker_id", dated_by=None),
        store.read(closes_table),
    )

    last_bar_stream = deliver(
        dataclasses.replace(DAILY_PRICES, name="later_bars"), rows[-1:]
    )
    risk.start_portfolio_risk(legacy_store, last_bar_stream).awaitTermination()

    assert_portfolio_board(legacy_store, tmp_path / "all", holdings, rows)


def deliveries(quotes: list[tuple]) -> list[tuple]:
    """Build feed rows from (symbol, date, close, volume); later rows supersede earlier ones."""
    return [
        (delivery_id, symbol, date, *[close] * 4, None, volume, "2026-01-01T00:00")
        for delivery_id, (symbol, date, close, volume) in enumerate(quotes)
    ]


def make_daily_feed(n_days: int) -> list[tuple]:
    days = enumerate(weekdays(n_days))
    return deliveries([("AAA", date, 100.0 + n % 7, 10.0 + n * n) for n, date in days])


def test_stores_only_return_intervals_shared_by_all_members(
    spark, store, deliver, tmp_path
):
    holdings = [(n, 7, n, 0.25) for n in (2, 3, 5)]
    closes = {
        n: [100 + d if d % n == 0 or d > 57 else ... for d in range(60)]
        for n in (2, 3, 5)
    }
    store.replace(PORTFOLIO_HOLDINGS, make_df(spark, PORTFOLIO_HOLDINGS, holdings))

    risk.start_portfolio_risk(
        store, deliver(DAILY_PRICES, bars(closes))
    ).awaitTermination()

    # Expect one row for the member count and one for the only shared return interval.
    assert count_rows_on_disk(store, risk.PORTFOLIO_STEPS) == 2
    assert_portfolio_board(store, tmp_path / "all", holdings, bars(closes))
