"""Reproducible synthetic orders, replies and logs for listed runs.

Every drawn value is a hash of (seed, run, order number, field), so the
output is the same under any partitioning, retry or executor loss. Orders
are produced by a two-level explode: each run is cut into chunks of at
most `chunk` orders, chunks are spread over tasks, and each chunk expands
locally, so no single row or task holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.operators import encode
from tapewatch.functions.times import truncate_micros
from tapewatch.operators.ordering import rank_within
from tapewatch.sources.symbols import PRESET_SYMBOLS

# One order every 7 ms of logical time (1 ms engine, 5 ms execution,
# 1 ms engine), for a default run of 10 minutes.
ORDER_INTERVAL_MS = 7
DEFAULT_MINUTES = 10
# A reject is drawn from 0..100 inclusive and happens when below the rate.
REJECT_DRAW_OUTCOMES = 101
INDEX_SET = "index"
SMALL_SET = "small"
MAX_BROADCAST_SYMBOLS = 1_000_000


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A non-negative 63-bit hash of the seed, a field name and keys."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.lit(field), *keys)
    return F.pmod(h, F.lit(1 << 62).cast("long"))


def uniform_int(seed: int, field: str, lo: int, hi: int, *keys: Column) -> Column:
    """Uniform integer in [lo, hi] drawn from the keys."""
    return (F.pmod(draw(seed, field, *keys), F.lit(hi - lo + 1)) + lo).cast("int")


def session_identity(sessions: DataFrame) -> DataFrame:
    """Per run: its `pid@host` session tag and client and broker ids."""
    pid, host = F.col("pid"), F.col("host")
    return sessions.select(
        "session_id", encode.session_tag(pid, host).alias("session"),
        encode.client_id(pid, host).alias("client_id"),
        encode.broker_id(pid, host).alias("broker_id"))


def order_slots(sessions: DataFrame, chunk: int = 10_000,
                carry: tuple[str, ...] = (), count: Column | None = None) -> DataFrame:
    """`session_id, seq, t0` (plus the run columns named in `carry`) for
    every order slot of every run: orders k = 0..floor(60000 * minutes / 7),
    or `count` of them, at started_at + 7k ms. Run settings ride along with the slots rather
    than being joined back, which would hash every order of a run into
    one task."""
    minutes = F.coalesce(F.col("minutes"), F.lit(DEFAULT_MINUTES)).cast("long")
    last_k = F.floor(F.lit(60_000) * minutes / F.lit(ORDER_INTERVAL_MS)) if count is None else count.cast("long") - 1
    runs = sessions.select("session_id", "started_at", *carry, last_k.alias("_last")).where(
        F.col("_last") >= 0)
    chunks = runs.select(
        "session_id", "started_at", *carry, "_last",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_last") / chunk))).alias("_c"))
    # An explicit partition count keeps adaptive execution from folding
    # this tiny shuffle into one task: each chunk expands into `chunk` rows.
    spread = 2 * sessions.sparkSession.sparkContext.defaultParallelism
    chunks = chunks.repartition(spread, "session_id", "_c")
    start = F.col("_c") * chunk
    end = F.least(start + chunk - 1, F.col("_last"))
    slots = chunks.select("session_id", "started_at", *carry,
                          F.explode(F.sequence(start, end)).alias("_k"))
    return slots.select(
        "session_id", *carry, (F.col("_k") + 1).alias("seq"),
        F.timestamp_add("MILLISECOND", F.col("_k") * ORDER_INTERVAL_MS, F.col("started_at"))
        .alias("t0"))


def generate_orders(sessions: DataFrame, symbols: DataFrame, seed: int = 0,
                    chunk: int = 10_000, carry: tuple[str, ...] = (), count: int | None = None,
                    each_symbol: bool = False) -> DataFrame:
    """Synthetic orders: `session_id, seq, t0, symbol, quantity, price, side`.

    A run has orders for as long as its settings say, `count` orders, or with
    `each_symbol` one for each entry of its symbol list, in the list's order.

    Symbols are uniform over the loaded list (repeats weigh more) for
    'index' runs and over the four-ticker preset for 'small' runs;
    quantity is 100..10000 in steps of 100; price is 5..10000 plus a
    two-digit fraction; side is 1 or 2.
    """
    n_symbols = symbols.count()
    keys = (F.col("session_id"), F.col("seq"))
    number = None if count is None else F.lit(count)
    if each_symbol:
        number = F.when(F.col("symbol_set") == SMALL_SET, len(PRESET_SYMBOLS)).otherwise(n_symbols)
    slots = order_slots(sessions, chunk, carry=("symbol_set", *carry), count=number)
    place = (F.col("seq") - 1).cast("int")
    drawn = slots.select(
        "session_id", "seq", "t0", "symbol_set", *carry,
        (place if each_symbol else F.pmod(draw(seed, "symbol", *keys), F.lit(max(n_symbols, 1))).cast("int")).alias("_idx"),
        F.get(F.array(*[F.lit(s) for s in PRESET_SYMBOLS]),
              place if each_symbol else uniform_int(seed, "preset", 1, len(PRESET_SYMBOLS), *keys) - 1).alias("_preset"),
        (uniform_int(seed, "quantity", 1, 100, *keys) * 100).alias("quantity"),
        (uniform_int(seed, "price", 5, 10000, *keys).cast("decimal(18,2)")
         + uniform_int(seed, "cents", 0, 99, *keys).cast("decimal(18,2)") / 100)
        .cast("decimal(18,2)").alias("price"),
        uniform_int(seed, "side", 1, 2, *keys).alias("side"))
    listed = symbols.select(F.col("symbol_idx").alias("_idx"), F.col("ticker").alias("_ticker"))
    if n_symbols <= MAX_BROADCAST_SYMBOLS:
        listed = F.broadcast(listed)
    joined = drawn.join(listed, "_idx", "left")
    symbol = F.when(F.col("symbol_set") == SMALL_SET, F.col("_preset")).when(
        F.col("symbol_set") == INDEX_SET, F.col("_ticker"))
    return joined.select("session_id", *carry, "seq", "t0", symbol.alias("symbol"), "quantity",
                         "price", "side")


def reject_rate(rate: Column) -> Column:
    """A run's reject percentage; NULL or negative means none."""
    return F.when(rate.isNull() | (rate < 0), F.lit(0)).otherwise(rate)


def reply_type(seed: int, rate: Column, *keys: Column) -> Column:
    """'j' (reject) when a draw from 0..100 is below the rate, else '8'.

    With 101 outcomes a rate of 100 still fills about 1 order in 101."""
    d = F.pmod(draw(seed, "reject", *keys), F.lit(REJECT_DRAW_OUTCOMES))
    return F.when(d < reject_rate(rate), F.lit("j")).otherwise(F.lit("8"))


def inject_rejects(orders: DataFrame, sessions: DataFrame, seed: int = 0) -> DataFrame:
    """Per distinct order: the run's reject rate decides fill or reject."""
    distinct = orders.select("order_id", "session_id").dropDuplicates(["order_id"])
    rates = sessions.select("session_id", F.col("reject_rate").alias("_rate"))
    joined = distinct.join(rates, "session_id", "left")
    return joined.select("order_id", "session_id",
                         reply_type(seed, F.col("_rate"), F.col("order_id")).alias("reply_type"))


def generate_logs(sessions: DataFrame, symbols: DataFrame, seed: int = 0,
                  chunk: int = 10_000) -> DataFrame:
    """Synthetic log lines for every run: `session, log_time, line, seq, kind`.

    Each generated order is followed by its fill, or by a business reject
    at the run's reject rate (drawn from run and order number).
    """
    orders = generate_orders(sessions, symbols, seed, chunk, carry=("pid", "host", "reject_rate"))
    reply = reply_type(seed, F.col("reject_rate"), F.col("session_id"), F.col("seq"))
    return encode.encode_orders(orders, reply)


def number_messages(orders: DataFrame) -> DataFrame:
    """Per run, number distinct orders 1, 2, ... by t0 then order id, the
    counter behind tags 34, 11, 37, 41 and 17; compare with stored seq."""
    distinct = orders.dropDuplicates(["order_id"]).select("order_id", "session_id", "t0", "seq")
    ranked = rank_within(distinct, ["session_id"], [F.col("t0").asc(), F.col("order_id").asc()],
                         truncate_micros("t0", 3_600_000_000), name="n")
    return ranked.select("order_id", "session_id", "t0", "seq", "n",
                         (F.col("n") == F.col("seq")).alias("seq_matches"))

