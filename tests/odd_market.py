"""A small market dataset covering the edge cases that the table constraints allow.

All symbols, prices and deliberately corrupted files are synthetic test data.
"""

import datetime as dt

import numpy as np
from tests.support import bars, weekdays

NAN, INF = float("nan"), float("inf")

DATES = weekdays(290, "2025-06-02")

SYMBOLS = {
    1: "BUSY",
    2: "busy",
    3: ".DJX",
    4: "A/B:C",
    5: "NULL",
    7: "007",
    8: " PAD ",
    9: 'Q"T,Z',
    10: "É%2F+",
    11: "FLAT",
    12: "ONEBAR",
    13: "NOBARS",
    14: "NOCLOSE",
    15: "_TWIN",
    16: "LATE",
    17: "SAMEVOL",
    2**40: "#BIG",
}

HOLDINGS = {
    1: [(1, 0.5), (2, 0.25), (3, 0.25)],
    2: [(1, 0.3), (1, 0.3), (4, -0.2), (13, 0.6)],
    3: [(13, 1)],
    4: [(11, 1)],
    5: [(1, 0.5), (14, 0)],
    6: [(1, 0.5), (15, -0.5)],
    7: [(ticker, 0.1) for ticker in (1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 15, 17, 2**40)],
    8: [(12, 0.5), (1, 0.5)],
    9: [(16, 1.4), (1, 0)],
    10: [(5, 0)],
    -1: [(2, 1)],
}

HEADER = "Price,Close,High,Low,Open,Volume,ticker\nTicker,X,X,X,X,X,\nDate,,,,,,\n"

RAW_FILES = {
    "BUSY.csv": HEADER
    + "2025-06-03,10.00005,11,9,-10.00005,1200.9,X\n"
    + "2025-06-03,NaN,1,1,N/A,1,X\n\n"
    + "2026-08-03 00:00:00-04:00,1.2e+01,.5,5.,+3,1.5e3,X\n"
    + "2026-08-03,2,2,2,2,2,X\n"
    + "2026-08-04,99999999.99994,,null,NA,9223372036854775807,X\n"
    + "2026-08-05,99999999.99995,1,1,1,1,X\n"
    + "2026-08-05,1,1,1,1,9223372036854775808,X\n"
    + "2026-08-05,inf,1,1,1,1,X\n2026-08-05, 1,1,1,1,1,X\n2026-08-05,1d,1,1,1,1,X\n"
    + "2026-02-30,1,1,1,1,1,X\n2026-8-5,1,1,1,1,1,X\n,1,1,1,1,1,X\n"
    + "2026-08-06,1,204.5,1,1,1,1,X\n2026-08-07,1,1",
    ".DJX.csv": "Price,Volume,Open,High,Low,Close\r\nT\r\nD\r\n2026-08-03,-0.5,1,2,0.5,1.5\r\n",
    "NEW.B.csv": HEADER + "2026-08-04,5,6,4,5,10,OTHER\n2026-08-03,,,,,,OTHER\n",
    "É%2F+.csv": HEADER + "1999-12-31,5,6,4,5,10,X\n",
    "*.csv": HEADER + "2026-08-03,1,1,1,1,1,X\n",
    "HEADONLY.csv": "Price,Close,High,Low,Open,Volume",
    "EMPTY.csv": "",
    "NOVOL.csv": "Price,Close,High,Low,Open\na\nb\n2026-08-03,1,1,1,1\n",
    "ELEVENCHARS.csv": HEADER + "2026-08-03,1,1,1,1,1,X\n",
    "LONG" * 80 + ".csv": HEADER,
    ".csv": HEADER,
    "BUSY.csv.tmp": HEADER + "2026-08-03,1,1,1,1,1,X\n",
    "UPPER.CSV": HEADER,
}


def _generate_prices(rng: np.random.Generator) -> list[dict]:
    n_days = len(DATES)
    market_returns = rng.normal(0, 0.01, n_days)
    closes = {
        ticker: list(
            50 * np.exp(np.cumsum(market_returns + rng.normal(0, 0.012, n_days)))
        )
        for ticker in SYMBOLS
    }
    closes[15] = list(np.array(closes[1]) * np.exp(rng.normal(0, 0.002, n_days)))
    closes[4][20:23] = [..., ..., None]
    closes[5][30], closes[5][60], closes[7][31] = 0, -0.37, None
    closes[11], closes[14] = [12.5] * n_days, [None] * n_days
    closes[12], closes[13] = [..., 3.0], []
    closes[16][:-12] = [...] * (n_days - 12)
    closes[8][150:] = []
    for series in closes.values():
        series[100:101] = [...] * len(series[100:101])
    rows = bars(closes, DATES)
    for row in rows:
        base_price = abs(row["close_price"] or 1)
        for column, factor in {
            "open_price": 1,
            "high_price": 1.02,
            "low_price": 0.98,
        }.items():
            row[column] = (
                None if rng.random() < 0.02 else base_price * rng.normal(factor, 0.015)
            )
        row["volume"] = 800 if row["ticker_id"] == 17 else int(rng.integers(0, 10_000))
        if row["ticker_id"] in (2, 9) and rng.random() < 0.03:
            row["volume"] = rng.choice([None, -1, 0, 2**63 - 1])
    return rows


def _generate_feed(rng: np.random.Generator) -> list[tuple]:
    symbols = ["BUSY"] * 6 + [
        "busy",
        ".DJX",
        "A/B:C",
        "NULL",
        "007",
        'Q"T,Z',
        " PAD ",
        "FRESH",
    ]
    keys = [(symbol, date) for symbol in symbols for date in weekdays(42, "2026-06-24")]
    edge_cases = [None, "", "ELEVENCHARS", "BUSY", "STRAY"]
    keys += [
        (symbol, date)
        for symbol in edge_cases
        for date in (None, "1970-01-01", "2026-07-01")
    ]
    anomalies = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -2.5,
        1e9,
        99_999_999.99995,
        1.00005,
        1e19,
        0.7,
    ]
    rows = []
    for delivery_id, (symbol, date) in zip(rng.permutation(len(keys)).tolist(), keys):
        close = float(
            rng.choice([20.0, 20.5, 21.25]) if symbol == "BUSY" else rng.gamma(400)
        )
        values = [close * 0.99, close * 1.01, close * 0.98, close, close * 0.5]
        values.append(rng.integers(1, 9_000) + 0.5)
        if rng.random() < (0.25 if symbol in ("BUSY", "busy") else 0.01):
            values[rng.integers(6)] = anomalies[rng.integers(len(anomalies))]
        fetched_at = dt.datetime(2026, 8, 20, 22, 45, tzinfo=dt.UTC)
        fetched_at += dt.timedelta(minutes=20 * int(rng.integers(8)))
        rows.append((delivery_id, symbol, date, *values, fetched_at))
    return rows + rows[::9]


def _generate_risk_history(rng: np.random.Generator) -> list[tuple]:
    def sample_metric(scale: float) -> float | None:
        return None if rng.random() < 0.15 else scale * rng.random()

    return [
        (
            row_id,
            int(rng.choice([1, 1, 1, 2, 4, 7, 99])),
            DATES[0] + dt.timedelta(days=15 * int(rng.integers(26))),
            sample_metric(-0.03),
            sample_metric(-0.05),
            sample_metric(900),
            None if row_id % 7 == 0 else "2026-03-29T01:30:00.750000",
        )
        for row_id in rng.permutation(120).tolist()
    ]


def _generate_forecast_history(rng: np.random.Generator) -> list[tuple]:
    predictions = [None, -0.004, 0.0, 0.002, 0.002, 0.002, 0.011, 0.25, 9999.999999]
    return [
        (
            row_id,
            int(rng.choice([1, 1, 1, 2, 3, 8, 11, 13, 16, 2**40])),
            DATES[-1] + dt.timedelta(days=int(rng.integers(-25, 3))),
            predictions[rng.integers(len(predictions))],
            [1, 1, 1, 1, 5, None][rng.integers(6)],
        )
        for row_id in rng.permutation(400).tolist()
    ]
