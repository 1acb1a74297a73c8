"""Find secrets in text with Spark expressions alone: known patterns, and tokens that pass as random.

Keys and passwords made by a generator use their alphabet evenly and without order; names, words and numbers do
not. Every long token that mixes letters and digits is held against the alphabet of its likely encoding by three
tests: chi-squared uniformity, runs above and below the middle, and serial correlation. The tokens shown not to be
random are sorted out with a controlled false discovery rate, separately by token length, since short tokens give the
tests less to go by. What remains is reported as random.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch, table

#: Kinds of spans in their order of output, with their patterns. The assignment's second group is its value.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
LEAST_VALUE = 8
#: Alphabets of the encodings a token may be in, smallest first, in the order of their values.
ENCODINGS = {
    "0123456789abcdef": "^[0-9a-f]+$",
    "0123456789ABCDEF": "^[0-9A-F]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": "^[A-Z2-7]+=*$",
    "0123456789abcdefghijklmnopqrstuvwxyz": "^[0-9a-z]+$",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": "^[0-9A-Z]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "^[0-9A-Za-z]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": "^[0-9A-Za-z+/]+=*$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_": "^[0-9A-Za-z_-]+=*$",
}
#: Chances are rounded up to whole parts of this, so that their counts per token length stay few.
GRID = 10_000
CHUNK = 256


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _pair(left: Column, right: Column, names: tuple[str, str]) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct(a.alias(names[0]), b.alias(names[1])))


def _short_sums(values: Column) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("out"))
    step = lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["out"], F.array(a["sum"])).alias("out"))
    return F.aggregate(values, start, step, lambda a: a["out"])


def sums_before(values: Column) -> Column:
    """For each long in a non-empty array, the sum of those before it.

    Growing an array copies it, so the sums are made chunk by chunk, which keeps texts with very many matches cheap.
    """
    firsts = F.sequence(F.lit(1), F.size(values), F.lit(CHUNK))
    total = lambda chunk: F.aggregate(chunk, F.lit(0).cast("long"), lambda a, x: a + x)

    def joined(chunks: Column) -> Column:
        pairs = _pair(chunks, _short_sums(F.transform(chunks, total)), ("chunk", "before"))
        return F.flatten(F.transform(pairs, lambda p: F.transform(_short_sums(p["chunk"]), lambda x: x + p["before"])))

    return _let(F.transform(firsts, lambda c: F.slice(values, c, CHUNK)), joined)


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of `start, end, match`, in code points; `match` is the group's text."""
    length = lambda x: F.length(x).cast("long")

    def spans(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        steps = _pair(F.transform(between, length), F.transform(found, length), ("skip", "length"))

        def placed(steps: Column) -> Column:
            starts = _pair(steps, sums_before(F.transform(steps, lambda s: s["skip"] + s["length"])), ("step", "at"))
            ends = F.transform(starts, lambda s: F.struct((s["at"] + s["step"]["skip"]).alias("start"),
                                                          (s["at"] + s["step"]["skip"] + s["step"]["length"]).alias("end")))
            texts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
            return F.zip_with(ends, texts, lambda e, m: F.struct(e["start"].alias("start"), e["end"].alias("end"), m.alias("match")))

        return _let(steps, placed)

    none = F.array().cast("array<struct<start: bigint, end: bigint, match: string>>")
    return F.when(text.rlike(pattern), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(none)


def _beyond(z: Column) -> Column:
    """Chance of a standard normal value above `z`, within 0.0002."""
    bounded = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.070566 * F.pow(bounded, F.lit(3.0))))


def randomness(token: Column) -> Column:
    """Chance that symbols drawn evenly from the token's likely encoding come out as uneven or ordered as it is.

    The smallest of the three tests' chances, times three. Tokens need at least two symbols before any padding.
    """
    alphabet = F.coalesce(*(F.when(token.rlike(form), symbols) for symbols, form in ENCODINGS.items()), F.lit(list(ENCODINGS)[-1]))
    return _let(F.struct(F.rtrim(token, F.lit("=")).alias("token"), alphabet.alias("alphabet")), _tests)


def _tests(of: Column) -> Column:
    token, alphabet = of["token"], of["alphabet"]
    n, k = F.length(token).cast("double"), F.length(alphabet).cast("double")
    symbols = F.filter(F.split(token, ""), lambda c: c != "")
    count = lambda c: n - F.length(F.replace(token, c, F.lit("")))
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda a, c: a + count(c) * count(c))
    # Pearson's statistic of n draws has mean k - 1 and variance 2 (k - 1) (1 - 1 / n); its cube root is nearly normal.
    shape = 2 * (1 - 1 / n) / (9 * (k - 1))
    uneven = (F.cbrt((k * squares / n - n) / (k - 1)) - (1 - shape)) / F.sqrt(shape)

    names = ("high", "runs", "sum", "square", "product", "last")
    state = lambda *values: F.struct(*(v.cast("double").alias(name) for v, name in zip(values, names)))

    def step(a: Column, c: Column) -> Column:
        # Values are centred, so their sums tell the side of the middle and the correlation.
        return _let(F.position(c, alphabet) - (k + 1) / 2, lambda x: state(
            a["high"] + F.when(x > 0, 1).otherwise(0),
            a["runs"] + F.when(F.coalesce((x > 0) == (a["last"] > 0), F.lit(False)), 0).otherwise(1),
            a["sum"] + x, a["square"] + x * x, a["product"] + F.coalesce(x * a["last"], F.lit(0.0)), x,
        ))

    def combined(a: Column) -> Column:
        crossings = 2 * a["high"] * (n - a["high"])
        deviation = F.sqrt(F.greatest(F.lit(0.0), crossings * (crossings - n) / (n * n * (n - 1))))
        runs = F.coalesce(F.try_divide(a["runs"] - 1 - crossings / n, deviation), F.lit(20.0))
        spread = a["square"] - a["sum"] * a["sum"] / n
        serial = F.coalesce(F.try_divide(a["product"] - a["sum"] * a["sum"] / n, spread), F.lit(1.0))
        chances = (_beyond(uneven), 2 * _beyond(F.abs(runs)), 2 * _beyond(F.abs(serial + 1 / n) * F.sqrt(n)))
        return F.least(F.lit(1.0), 3 * F.least(*chances))

    return F.aggregate(symbols, state(*[F.lit(0)] * 5, F.lit(None)), step, combined)


def _hides_text(token: Column) -> Column:
    """Whether the token is plain ASCII text in base64. Random bytes of a token's length are almost never printable."""
    symbols = F.rtrim(token, F.lit("="))
    padded = F.concat(symbols, F.repeat(F.lit("="), F.pmod(-F.length(symbols), F.lit(4))))
    return F.coalesce(F.try_to_binary(padded, F.lit("base64")).cast("string").rlike(r"^[\x09-\x0D\x20-\x7E]+$"), F.lit(False))


def _limits(tokens: DataFrame, rate: float) -> dict[int, int]:
    """Per length class, the highest chance (in parts of GRID) up to which tokens count as not random.

    Benjamini and Hochberg's rule: among the tokens set aside, at most `rate` are expected to be random after all.
    """
    so_far = Window.partitionBy("length_class").orderBy("chance")
    ranked = tokens.groupBy("length_class", "chance").count().select(
        "length_class", "chance", F.sum("count").over(so_far).alias("rank"),
        F.sum("count").over(Window.partitionBy("length_class")).alias("n"),
    )
    passed = ranked.where(F.col("chance") * F.col("n") <= rate * GRID * F.col("rank"))
    return {r[0]: r[1] for r in passed.groupBy("length_class").agg(F.max("chance")).collect()}


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """`doc_id, found` for every row of `docs`: an array of `start, kind, end` by start, in code points.

    Kinds 0 to 2 are those of PATTERNS, 3 is a token that the tests leave as random and no pattern covers as a whole.
    Null and empty texts have no spans; ids may be null or repeat. `rate` is the false discovery rate among the tokens
    that are set aside as not random.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = lambda spans, kind: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
    )
    assigned = F.filter(places(text, PATTERNS["assign"], group=2), lambda s: F.length(s["match"]) >= LEAST_VALUE)
    base = F.concat(named(assigned, 0), named(places(text, PATTERNS["access"]), 1), named(places(text, PATTERNS["hex"]), 2))
    known = "|".join((PATTERNS["access"], PATTERNS["hex"]))
    mixed = F.filter(
        places(text, TOKEN),
        lambda s: s["match"].rlike("[0-9]") & s["match"].rlike("[A-Za-z]") & ~s["match"].rlike(known) & ~_hides_text(s["match"]),
    )
    tested = F.transform(mixed, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.floor(F.log2(s["end"] - s["start"])).cast("int").alias("length_class"),
        F.ceil(randomness(s["match"]) * GRID).cast("int").alias("chance"),
    ))
    scratch = Scratch(docs.sparkSession, "secrets")
    rows = scratch.write(docs.select("doc_id", base.alias("base"), tested.alias("tokens")))
    limits = _limits(rows.select(F.inline("tokens")), rate)

    def is_random(token: Column) -> Column:
        out = F.lit(True)
        for length_class, chance in limits.items():
            out &= (token["length_class"] != length_class) | (token["chance"] > chance)
        return out

    return rows.select("doc_id", F.array_sort(F.concat("base", named(F.filter("tokens", is_random), 3))).alias("found"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in all `documents`; `base_sha256` covers the three known patterns."""
    found = find_secrets(table(spark, root, "documents"))
    kinds = F.array(*(F.lit(kind) for kind in (*PATTERNS, "random")))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind, name: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")
    base = F.filter("found", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *(count(i, name) for i, name in enumerate(PATTERNS)),
        F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("found")).alias("spans"),
    )
