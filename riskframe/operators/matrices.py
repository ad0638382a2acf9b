"""Date-by-symbol views of the long price table.

These are outputs for users and external tools; no computation in the library depends on them.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators import skew
from riskframe.operators.ids import with_group_index
from riskframe.operators.series import TICKER_KEYS, join_by_date, build_trading_calendar
from riskframe.operators.tickers import select_ticker_symbols
from riskframe.session import materialize, get_parallelism

# Number of members transposed together in one block, a month at a time.
BLOCK_MEMBERS = 128

MATRICES = {"closes": "close_price", "volumes": "volume"}

_DAYS_OF_MONTH = range(31)

# Escape sequences for line breaks and quotes in CSV headers. A percent sign that could be
# mistaken for one of these escapes is encoded as %25.
_HEADER_ESCAPES = {"\n": "%0A", "\r": "%0D", '"': '""'}


def price_matrix(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot the closes of the given symbols to one row per date and one column per symbol.

    Duplicate bars for a requested symbol and date raise an error.
    """
    return _pivot_by_symbol(bars, symbols, F.col("close_price"))


def volume_matrix(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Like :func:`price_matrix`, for volumes."""
    return _pivot_by_symbol(bars, symbols, F.col("volume"))


def build_symbol_matrix(
    prices: DataFrame, tickers: DataFrame, symbols: Iterable[str]
) -> DataFrame:
    """Build a ``close`` and a ``volume`` row for each date in ``prices``, with a column per symbol.

    Symbols are deduplicated and sorted by code point. Unregistered symbols also get a column.
    """
    symbols = sorted(set(symbols))
    # The broadcast size is bounded by the caller's symbol list.
    requested_tickers = F.broadcast(
        select_ticker_symbols(tickers).filter(F.col("symbol").isin(symbols))
    )
    bars = prices.join(requested_tickers, "ticker_id")
    dates = prices.select("price_date").distinct()
    cell_columns = [f"cell_{index}" for index in range(len(symbols))]
    closes, volumes = (
        dates.join(
            build_matrix(bars, symbols).toDF("price_date", *cell_columns),
            "price_date",
            "left",
        ).select(F.lit(measure), "price_date", *cell_columns)
        for measure, build_matrix in {
            "close": price_matrix,
            "volume": volume_matrix,
        }.items()
    )
    return closes.union(volumes).toDF("measure", "price_date", *symbols)


def build_portfolio_matrices(
    prices: DataFrame, tickers: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the members' ``closes`` and ``volumes`` per portfolio and date, ordered by symbol."""
    holdings = positions.select("portfolio_id", "ticker_id")
    members = skew.salted_join(
        holdings, _get_priced_tickers(prices, tickers), TICKER_KEYS, "portfolio_id"
    )
    is_complete = F.expr("forall(closes, close -> close > 0) IS TRUE")
    rows = _merge_row_blocks(
        build_row_blocks(prices, members, "portfolio_id", "double"), "portfolio_id"
    )
    return rows.withColumn("is_complete", is_complete)


def build_matrix_csv_lines(
    prices: DataFrame, tickers: DataFrame, n_files: int
) -> DataFrame:
    """Format the ``closes`` and ``volumes`` of all priced tickers as CSV lines, one row per date.

    Dates are split into at most ``n_files`` ranges, and each ``file`` gets a header row with a
    null ``price_date``. Lines are plain text, so column count limits do not apply.
    """
    members = _get_priced_tickers(prices, tickers).withColumn("universe", F.lit(0))
    rows = _merge_row_blocks(
        build_row_blocks(prices, members, "universe", "string"), "universe"
    )
    calendar = materialize(build_trading_calendar(prices))
    file_number = F.expr(
        f"INT(day_no * {n_files}L DIV {max(calendar.count(), 1)}) AS file"
    )
    file_by_date = calendar.select("price_date", file_number)

    label = _replace_all(
        F.regexp_replace("symbol", "%(?=0A|0D|25)", "%25"), _HEADER_ESCAPES.items()
    )
    quoted = F.struct("symbol", F.concat(F.lit('"'), label, F.lit('"')).alias("label"))
    labels = members.agg(F.sort_array(F.collect_list(quoted))["label"].alias("labels"))
    file_numbers = sorted(
        {0, *(row.file for row in file_by_date.select("file").distinct().collect())}
    )
    headers = labels.select(
        F.explode(F.lit(file_numbers)).alias("file"),
        *(F.col("labels").alias(name) for name in MATRICES),
    )
    cells = join_by_date(rows, file_by_date).unionByName(
        headers, allowMissingColumns=True
    )
    date_field = F.array(
        F.coalesce(F.col("price_date").cast("string"), F.lit("price_date"))
    )
    lines = (
        F.array_join(F.concat(date_field, name), ",", "").alias(name)
        for name in MATRICES
    )
    return cells.select("file", "price_date", *lines)


def unpivot_matrix_lines(closes: DataFrame, volumes: DataFrame) -> DataFrame:
    """Unpivot both ``line`` columns of :func:`build_matrix_csv_lines` text to one row per cell."""
    is_header = F.col("line").startswith("price_date")
    n_partitions = get_parallelism(closes.sparkSession)
    unescape_pairs = [
        *((escape, char) for char, escape in _HEADER_ESCAPES.items()),
        ("%25", "%"),
    ]
    labels = F.posexplode(F.regexp_extract_all("line", F.lit('"((?:[^"]|"")*)"')))
    columns = closes.filter(is_header).distinct().select(labels.alias("i", "label"))
    columns = columns.select(
        "i", _replace_all(F.col("label"), unescape_pairs).alias("symbol")
    )
    closes, volumes = (
        lines.filter(~is_header)
        .selectExpr(
            "DATE(substring_index(line, ',', 1)) AS price_date",
            f"split(line, ',') AS {name}",
        )
        .repartition(n_partitions, "price_date")
        for name, lines in zip(MATRICES, (closes, volumes))
    )
    cells = closes.join(volumes, "price_date").selectExpr(
        "*", "posexplode(slice(closes, 2, size(closes))) AS (i, close)"
    )
    typed_cells = cells.selectExpr(
        "i",
        "price_date",
        "try_cast(close AS double) AS close_price",
        "try_cast(volumes[i + 1] AS double) AS volume",
    )
    return typed_cells.join(columns, "i").selectExpr(
        "symbol", "price_date", "i + 1 AS column_no", "close_price", "volume"
    )


def build_row_blocks(
    prices: DataFrame, members: DataFrame, group_key: str, cell_type: str
) -> DataFrame:
    """Build each group's matrices in blocks: one row per date and member ``block`` that has a bar.

    Members are indexed by symbol without being collected. No intermediate row holds more than one
    month of data for ``BLOCK_MEMBERS`` members, regardless of the group's member count (``width``).
    """
    indexed_members = with_group_index(
        materialize(members), group_key, ["symbol"], "place", size="width"
    )
    indexed_members = indexed_members.selectExpr(
        group_key,
        "ticker_id",
        "INT(width)",
        f"INT(place DIV {BLOCK_MEMBERS}) AS block",
        f"INT(place % {BLOCK_MEMBERS}) + 1 AS place",
    )
    ticker_shards = skew.Shards(indexed_members, TICKER_KEYS, skew.WIDE_SHARD_ROWS)
    member_months = ticker_shards.fan_out(
        indexed_members, _pack_ticker_months(prices, cell_type), group_key
    )
    partitioned = member_months.repartition(
        get_parallelism(prices.sparkSession), group_key, "block", "month"
    )
    block_months = partitioned.groupBy(group_key, "block", "month", "width").agg(
        F.bit_or("bar_days").alias("bar_days"),
        F.sort_array(F.collect_list(F.struct("place", *MATRICES))).alias("present"),
    )
    block_size = f"least({BLOCK_MEMBERS}, width - block * {BLOCK_MEMBERS})"
    gap_padding = (
        "array_repeat(NULL, one.place - coalesce(get(present, i - 1).place, 0) - 1)"
    )
    trailing_padding = (
        f"array_repeat(NULL, {block_size} - element_at(present, -1).place)"
    )
    padded_members = (
        f"flatten(transform(present, (one, i) -> {gap_padding} || array(one)))"
    )
    block_days = (
        block_months.withColumn(
            "members", F.expr(f"{padded_members} || {trailing_padding}")
        )
        .withColumn("day", F.explode(F.lit(list(_DAYS_OF_MONTH))))
        .filter("getbit(bar_days, day) = 1")
    )
    return block_days.selectExpr(
        *(group_key, "width", "block", "date_add(month, day) AS price_date"),
        *[f"transform(members, one -> one.{name}[day]) AS {name}" for name in MATRICES],
    )


def _pivot_by_symbol(
    bars: DataFrame, symbols: Sequence[str], value: Column
) -> DataFrame:
    symbols = list(dict.fromkeys(symbols))
    duplicate_error = F.raise_error(
        F.concat("symbol", F.lit(" has several bars on "), "price_date")
    )
    cell = (
        F.when(F.count("*") > 1, duplicate_error)
        .otherwise(F.max(value.cast("double")))
        .alias("cell")
    )
    cells = (
        bars.filter(F.col("symbol").isin(symbols))
        .groupBy("price_date", "symbol")
        .agg(cell)
    )
    # Look up cells in a map, since a pivot would parse symbols as column names.
    cells_by_symbol = F.map_from_entries(
        F.collect_list(F.struct("symbol", "cell"))
    ).alias("cells")
    rows = cells.groupBy("price_date").agg(cells_by_symbol)
    return rows.select(
        "price_date", *(F.col("cells")[F.lit(s)].alias(s) for s in symbols)
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _get_priced_tickers(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    return select_ticker_symbols(tickers).join(
        prices.select("ticker_id").distinct(), "ticker_id"
    )


def _merge_row_blocks(blocks: DataFrame, group_key: str) -> DataFrame:
    """Concatenate each date's blocks into a full row, padding missing blocks with nulls.

    Groups with a single block already have full rows and skip the extra shuffle.
    """
    is_single_block = F.col("width") <= BLOCK_MEMBERS
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", *MATRICES))).alias(
        "slices"
    )
    n_partitions = get_parallelism(blocks.sparkSession)
    partitioned = blocks.filter(~is_single_block).repartition(
        n_partitions, group_key, "price_date"
    )
    gap_size = (
        f"{BLOCK_MEMBERS} * (one.block - coalesce(get(slices, i - 1).block, -1) - 1)"
    )
    concat_exprs = [
        f"flatten(transform(slices, (one, i) -> array_repeat(NULL, {gap_size}) || one.{name})) AS {name}"
        for name in MATRICES
    ]
    padding_exprs = [
        f"{name} || array_repeat(NULL, width - size({name})) AS {name}"
        for name in MATRICES
    ]
    grouped = partitioned.groupBy(group_key, "price_date", "width").agg(sorted_blocks)
    merged = grouped.selectExpr("*", *concat_exprs).selectExpr(
        group_key, "price_date", *padding_exprs
    )
    return merged.union(blocks.filter(is_single_block).select(*merged.columns))


def _pack_ticker_months(prices: DataFrame, cell_type: str) -> DataFrame:
    """Pack each ticker and month into day-indexed arrays, with a bitmask of days that have a bar."""
    cell_fields = ", ".join(
        f"CAST({column} AS {cell_type}) AS {name}" for name, column in MATRICES.items()
    )
    bars = prices.selectExpr(
        "ticker_id",
        "trunc(price_date, 'month') AS month",
        "day(price_date) - 1 AS day",
        f"struct({cell_fields}) AS cells",
    )
    ticker_months = bars.groupBy("ticker_id", "month").agg(
        F.expr("bit_or(shiftleft(1, day)) AS bar_days"),
        F.expr("map_from_entries(collect_list(struct(day, cells))) AS by_day"),
    )
    dense_cells = F.transform(
        F.lit(list(_DAYS_OF_MONTH)), lambda day: F.try_element_at("by_day", day)
    )
    return ticker_months.withColumn("cells", dense_cells).select(
        "ticker_id", "month", "bar_days", *[f"cells.{name}" for name in MATRICES]
    )
