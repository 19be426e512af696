"""Secrets in text: known forms of keys, and strings that pass for random.

Keys and tokens are random strings in some encoding, which words, names and
numbers are not. Each long string without blanks is tested for randomness in the
alphabet that its characters point to: whether all symbols are as frequent
(chi-squared), whether the alphabet's halves alternate as often as chance has it
(runs), and whether neighbours are unrelated (serial correlation). A secret fails
such a test rarely, other strings nearly always, but only if they are long
enough. So the smallest p-value is corrected for the three tests and then, by
false-discovery control within each encoding and band of lengths, over all
strings of the corpus: what is still not discovered to be orderly is a secret.

Everything is built of column functions. Only a table with a row per encoding,
length band and p-value step passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which equal starts are listed: pattern, and the group whose length counts with its least length.
KNOWN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
KINDS = (*KNOWN, "random")
#: Long strings that may be encoded bytes: with a digit and a letter among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
#: Alphabets from the smallest; a string is taken to be in the first that has all its characters.
ENCODINGS = {
    "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz", "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: p-values are told apart in steps of a factor of two to the power of 1/4.
STEPS = 4
SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Matches whose places are added up one by one; lists of these are then joined, as long lists are slow to append to.
TOGETHER = 128


def spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Start, kind and end, in characters, of a pattern's matches: what lies
    between them and what they are add up to their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(SPAN)

    def step(a: Column, m: Column) -> Column:
        start = a["at"] + m["gap"]
        end = start + m["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["measured"] >= least, F.concat(a["out"], F.array(span))).otherwise(a["out"]).alias("out"))

    rows = F.transform(F.arrays_zip(found.alias("f"), measured.alias("m"), F.slice(gaps, 1, F.size(found)).alias("g")),
                       lambda x: F.struct(F.length(x["g"]).alias("gap"), F.length(x["f"]).alias("size"), F.length(x["m"]).alias("measured")))

    def placed(rows: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.size(rows), F.lit(TOGETHER)), lambda first: F.slice(rows, first, TOGETHER))
        sized = F.transform(parts, lambda part: F.struct(part.alias("rows"), F.aggregate(part, F.lit(0), lambda a, m: a + m["gap"] + m["size"]).alias("length")))
        starts = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        starts = F.aggregate(sized, starts, lambda a, part: F.struct((a["at"] + part["length"]).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all")), lambda a: a["all"])
        return F.flatten(F.zip_with(parts, starts, lambda part, at: F.aggregate(part, F.struct(at.alias("at"), none.alias("out")), step, lambda a: a["out"])))

    return F.when(F.regexp_like(text, F.lit(pattern)), let(rows, placed)).otherwise(none)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is worked out once, however often `then` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def normal_tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to seven digits (Abramowitz and Stegun 26.2.17)."""
    def tail(z: Column) -> Column:
        series = let(1 / (1 + 0.2316419 * F.abs(z)), lambda t: t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))))
        return let(series * F.exp(-z * z / 2) / 2.5066282746310002, lambda p: F.when(z >= 0, p).otherwise(1 - p))

    return let(z, tail)


def symbols(value: Column) -> Column:
    return F.split(value, "")


def chi_squared_p(places: Column, n: Column, size: Column) -> Column:
    """Are all symbols of the alphabet as frequent? Equal places are counted in
    order; Wilson and Hilferty's normal form stands for the distribution."""
    zero = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))

    def count(a: Column, x: Column) -> Column:
        # A run of k equal places adds 1 + 3 + ... + (2k - 1), the square of k.
        return let(F.when(x == a["last"], a["run"] + 1).otherwise(1.0), lambda run: F.struct(x.alias("last"), run.alias("run"), (a["sum"] + 2 * run - 1).alias("sum")))

    squares = F.aggregate(F.array_sort(places), zero, count, lambda a: a["sum"])
    chi, part = squares * size / n - n, 2 / (9 * (size - 1))
    return normal_tail((F.pow(F.greatest(chi, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - part)) / F.sqrt(part))


def runs_p(places: Column, n: Column, size: Column) -> Column:
    """Do symbols of the alphabet's two halves alternate as often as by chance?"""
    zero = F.struct(F.lit(None).cast("boolean").alias("last"), F.lit(0.0).alias("high"), F.lit(0.0).alias("runs"))
    sides = F.aggregate(F.transform(places, lambda x: x > size / 2), zero, lambda a, x: F.struct(
        x.alias("last"), (a["high"] + x.cast("int")).alias("high"), (a["runs"] + (~a["last"].eqNullSafe(x)).cast("int")).alias("runs")))

    def p(found: Column) -> Column:
        both = 2 * found["high"] * (n - found["high"])
        return let(both, lambda both: 2 * normal_tail(F.abs(found["runs"] - 1 - both / n) / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))))

    return let(sides, p)


def serial_p(places: Column, n: Column, size: Column) -> Column:
    """Are neighbours unrelated?"""
    zero = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum"))
    product = F.aggregate(F.transform(places, lambda x: x - (size + 1) / 2), zero,
                          lambda a, x: F.struct(x.alias("last"), (a["sum"] + a["last"] * x).alias("sum")), lambda a: a["sum"])
    return 2 * normal_tail(F.abs(product) / (F.sqrt(n - 1) * (size * size - 1) / 12))


def randomness(value: Column, alphabet: Column) -> Column:
    """The smallest of the three p-values for a string in `alphabet`, times three."""
    n, size = F.length(value).cast("double"), F.length(alphabet).cast("double")
    return let(F.transform(symbols(value), lambda c: F.instr(alphabet, c)),
               lambda places: F.least(F.lit(1.0), 3 * F.least(*(test(places, n, size) for test in (chi_squared_p, runs_p, serial_p)))))


def tested(text: Column) -> Column:
    """The long strings of a text: place, encoding, length band and step of the p-value."""
    alphabets = F.array(*map(F.lit, ENCODINGS.values()))

    def test(span: Column, value: Column, alphabet: Column) -> Column:
        step = F.ceil(STEPS * F.log2(F.greatest(randomness(value, alphabet), F.lit(2.0**-60)))).cast("int")
        band = F.floor(2 * F.log2(F.length(value))).cast("int")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.array_position(alphabets, alphabet).cast("int").alias("encoding"), band.alias("band"), step.alias("step"))

    def infer(span: Column) -> Column:
        return let(F.substr(text, span["start"] + 1, span["end"] - span["start"]), lambda value: let(
            F.try_element_at(F.filter(alphabets, lambda own: F.call_function("translate", value, own, F.lit("")) == ""), F.lit(1)),
            # In shorter strings the tests would hardly find any order, so passing them would mean nothing.
            lambda alphabet: F.when(2 * F.length(value) >= F.length(alphabet), test(span, value, alphabet))))

    return F.filter(F.transform(spans(text, CANDIDATE, KINDS.index("random")), infer), lambda x: x.isNotNull())


def orderly_steps(strings: DataFrame, rate: float) -> dict[tuple[int, int], int]:
    """Per encoding and length band, the highest step of a p-value that still
    counts as a discovery of order (Benjamini and Hochberg) at this rate."""
    counts = strings.groupBy("encoding", "band", "step").count().collect()
    out: dict[tuple[int, int], int] = {}
    for group in {(row.encoding, row.band) for row in counts}:
        own = sorted((row.step, row["count"]) for row in counts if (row.encoding, row.band) == group)
        total, below = sum(n for _, n in own), 0
        for step, n in own:
            below += n
            if 2 ** (step / STEPS) <= rate * below / total:
                out[group] = step
    return out


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """One row per document: its id and the `secrets` in its whole text, by start,
    then in the order of KINDS: `start`, `kind`, `end`, in characters, end exclusive.

    Strings that overlap a key of known form aren't listed again. Null and empty
    texts have none; repeated rows are scanned each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strings = docs.select(F.explode(tested(text)).alias("string")).select("string.*")
    limits = orderly_steps(strings, rate)
    limit = F.create_map(*(F.lit(x) for (encoding, band), step in limits.items() for x in (encoding * 1000 + band, step))) if limits else None
    known = F.concat(*(spans(text, pattern, KINDS.index(kind), group, least) for kind, (pattern, group, least) in KNOWN.items()))
    found = docs.select(id_col, known.alias("known"), tested(text).alias("strings"))

    def is_random(x: Column) -> Column:
        random = F.lit(True) if limit is None else x["step"] > F.coalesce(F.try_element_at(limit, x["encoding"] * 1000 + x["band"]), F.lit(-1000))
        return random & ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))

    more = F.transform(F.filter("strings", is_random), lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), x["end"].alias("end")))
    return found.select(id_col, F.array_sort(F.concat("known", more)).alias("found")).select(
        id_col, F.transform("found", lambda x: F.struct(x["start"].alias("start"), F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1).alias("kind"), x["end"].alias("end"))).alias("secrets"))
