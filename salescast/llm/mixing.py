"""Mix overlapping sources to target weights: how often each document is taken, by minimum-cost flow.

Documents are summed up by the set of sources they belong to. A flow sends the words of each set to the quotas
of its sources, where the second and third use of the same words cost more than the first, so documents repeat
only where a quota cannot be met without. A seeded order then picks the documents that carry the flow.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch, table

CELL_BITS = 12
PICKS = "array<struct<layer: int, most: long, first: long, last: long>>"
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the sum of `sizes` by `weights`; no target exceeds `most` times its size, the rest share what is over."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = float(most * sizes[i])
        left -= sum(out[i] for i in full)
        open_ -= set(full)
    return out


def cheapest_flow(supply: Sequence[int], reach: Sequence[Sequence[int]], quotas: Sequence[int], most: int) -> list[int]:
    """Words taken from each set, repeats counted: the maximum flow into the quotas with the least repetition.

    Set `i` may serve the quotas in `reach[i]`. Its first `supply[i]` words cost nothing, each further round one
    more than the round before, up to `most` rounds. Flow grows along cheapest paths, which may take words back
    from a quota that another set can serve.
    """
    n_sets, n_quotas = len(supply), len(quotas)
    sink = 1 + n_sets + n_quotas
    arcs: list[list[int]] = []
    out: list[list[int]] = [[] for _ in range(sink + 1)]

    def arc(a: int, b: int, capacity: int, cost: int) -> None:
        for end, room, price in ((a, capacity, cost), (b, 0, -cost)):
            out[end].append(len(arcs))
            arcs.append([b if end == a else a, room, price])

    for i, words in enumerate(supply):
        for copy in range(most):
            arc(0, 1 + i, words, copy)
        for j in reach[i]:
            arc(1 + i, 1 + n_sets + j, sum(quotas), 0)
    for j, quota in enumerate(quotas):
        arc(1 + n_sets + j, sink, quota, 0)
    while True:
        cost, by, waiting = {0: 0}, {}, deque([0])
        while waiting:
            node = waiting.popleft()
            for k in out[node]:
                to, room, price = arcs[k]
                if room > 0 and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], by[to] = cost[node] + price, k
                    waiting.append(to)
        if sink not in by:
            break
        path, node = [], sink
        while node:
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        amount = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= amount
            arcs[k ^ 1][1] += amount
    # What a set sent is the room of its arcs back to the start.
    return [sum(arcs[k][1] for k in out[1 + i] if arcs[k][0] == 0) for i in range(n_sets)]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(
    docs: DataFrame, sources: Column, cycle: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 11
) -> tuple[DataFrame, DataFrame]:
    """Decide how many times each row of `docs` is taken into a mix of its sources.

    `sources` is an array of the names that a row belongs to; null is a name like others. Sorted by code point,
    null last, the sources weigh as `cycle` says, over and over, and share the words of the whole corpus; no row
    is taken more than `most` times. Returns `row` (the columns of `docs`), `words`, `of` (its sources) and
    `copies` for every row, and a table `source, source_size, target`.

    Within a set of sources that needs only part of a round, rows follow each other by a hash of `doc_id` until
    the words are reached; others that fit fill the gap left by the last one. Rows without words that come up to
    there are taken too, as they cost nothing. Equal ids are taken or left together. The plan that is joined
    to the rows has one row per set of sources.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    sized = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        docs["doc_id"],
        word_count(docs["text"]).alias("mix_size"),
        F.array_sort(F.array_distinct(sources)).alias("mix_sources"),
        F.xxhash64(F.lit(seed), docs["doc_id"]).alias("order"),
    )
    rows = scratch.write(sized.drop("row"))
    sets = rows.groupBy("mix_sources").agg(F.sum("mix_size").alias("words")).collect()
    sets = sorted(sets, key=lambda r: [(s is None, s) for s in r["mix_sources"] or []])
    names = sorted({s for r in sets for s in r["mix_sources"] or []}, key=lambda s: (s is None, s))
    reach = [[names.index(s) for s in r["mix_sources"] or []] for r in sets]
    sizes = [sum(r["words"] for r, to in zip(sets, reach) if j in to) for j in range(len(names))]
    weights = [cycle[j % len(cycle)] for j in range(len(names))]
    wanted = targets(sizes, weights, most)
    flows = cheapest_flow([r["words"] for r in sets], reach, [round(t) for t in wanted], most)
    source_table = spark.createDataFrame(
        list(zip(names, sizes, wanted)), "source string, source_size long, target double"
    )

    plan = [(r["mix_sources"], *divmod(f, max(1, r["words"]))) for r, f in zip(sets, flows)]
    kind = rows.schema["mix_sources"].dataType.simpleString()
    parts = spark.createDataFrame(plan, f"of {kind}, rounds long, rest long")
    same = F.col("mix_sources").eqNullSafe(F.col("of"))
    picks = _picks(rows, parts, most)
    final = spark.createDataFrame([(of, rounds, picks.get(tuple(of or []), [])) for of, rounds, _ in plan], f"of {kind}, rounds long, picks {PICKS}")
    taken = sized.join(F.broadcast(final), same)
    copies = (F.col("rounds") + _times("picks", most)).cast("int")
    return taken.select("row", F.col("mix_size").alias("words"), "of", copies.alias("copies")), source_table


def take(docs: DataFrame, sources: Column) -> DataFrame:
    """The mix itself: every row of `docs` as often as `mix` takes it."""
    taken, _ = mix(docs, sources)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def _times(picks: str, most: int) -> Column:
    """How often `picks` take a row beyond the full rounds. Those of layer n take, once more, rows taken n times."""
    times = F.lit(0)
    for layer in range(most):
        inside = lambda p: (
            (p["layer"] == layer) & (F.col("mix_size") <= p["most"]) & F.col("order").between(p["first"], p["last"])
        )
        times = F.when((times == layer) & F.exists(picks, inside), layer + 1).otherwise(times)
    return times


def _picks(rows: DataFrame, parts: DataFrame, most: int) -> dict[tuple, list[tuple[int, int, int, int]]]:
    """Per set of sources: the picks of rows that come nearest to the rest of the words (see `_times`).

    In the order of their hash, rows are picked up to the first that goes over, and then the row that ends nearest; from
    the others that still fit, again, until none does. If words are still missing, picked rows are repeated in the same
    way. So no single further row would bring a set nearer to its words.
    """
    spark, kind = rows.sparkSession, parts.schema["of"].dataType.simpleString()
    rests = {tuple(r["of"] or []): r for r in parts.where("rest > 0").collect()}
    gaps = {key: r["rest"] for key, r in rests.items()}
    picks: dict[tuple, list] = {key: [] for key in gaps}

    def left(keys: set[tuple], layer: int) -> DataFrame:
        table_ = spark.createDataFrame([(list(key), gaps[key], picks[key]) for key in keys], f"of {kind}, gap long, picks {PICKS}")
        mine = rows.join(F.broadcast(table_), F.col("mix_sources").eqNullSafe(F.col("of")))
        return mine.where((_times("picks", layer + 1) == layer) & (F.col("mix_size") > 0))

    for layer in range(most):
        missing = {key for key, gap in gaps.items() if gap > 0 and rests[key]["rounds"] + layer < most}
        while missing:
            for key, (last, words) in _up_to_gap(left(missing, layer).where("mix_size <= gap")).items():
                picks[key].append((layer, gaps[key], -(1 << 63), last))
                gaps[key] -= words
            missing = {key for key in missing if gaps[key]}
            if missing:
                rest = left(missing, layer).groupBy("of", "gap", "order").agg(F.sum("mix_size").alias("words"))
                off = F.abs(F.col("words") - F.col("gap")).alias("off")
                nearest = rest.where("words < 2 * gap").groupBy("of").agg(F.min(F.struct(off, "order", "words")).alias("next"))
                missing = set()
                for of, (_, order, words) in nearest.collect():
                    key = tuple(of or [])
                    picks[key].append((layer, (1 << 63) - 1, order, order))
                    gaps[key] -= words
                    missing |= {key} if gaps[key] > 0 else set()
    return picks


def _up_to_gap(rows: DataFrame) -> dict[tuple, tuple[int, int]]:
    """Per set: the last `order` up to which the words of `rows` stay within the gap, and the sum of these words.

    Sums per cell of the order find the cell in which the words run out; only its rows are then added up singly.
    """
    rows = rows.withColumn("cell", F.shiftright("order", 64 - CELL_BITS))
    earlier = Window.partitionBy("of").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("of", "cell", "gap").agg(F.sum("mix_size").alias("words"))
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    over = F.min(F.when(F.col("before") + F.col("words") > F.col("gap"), F.struct("cell", "before"))).alias("over")
    sums = cells.groupBy("of").agg(over, F.sum("words").alias("words")).collect()
    found = {tuple(r["of"] or []): ((1 << 63) - 1, r["words"]) for r in sums if not r["over"]}
    crossed = [(r["of"], *r["over"]) for r in sums if r["over"]]
    found |= {tuple(of or []): (max((cell << 64 - CELL_BITS) - 1, -(1 << 63)), before) for of, cell, before in crossed}
    if crossed:
        kind = rows.schema["of"].dataType.simpleString()
        last_cell = F.broadcast(rows.sparkSession.createDataFrame(crossed, f"of {kind}, cell long, before long"))
        so_far = F.sum("mix_size").over(Window.partitionBy(rows["of"]).orderBy("order"))
        same = rows["of"].eqNullSafe(last_cell["of"]) & (rows["cell"] == last_cell["cell"])
        inside = rows.join(last_cell, same).select(rows["of"], "gap", "order", (F.col("before") + so_far).alias("sum"))
        reached = inside.where("sum <= gap").groupBy("of").agg(F.max("order").alias("last"), F.max("sum").alias("sum"))
        found |= {tuple(r["of"] or []): (r["last"], r["sum"]) for r in reached.collect()}
    return found


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each of all `documents`, repeats counted."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    taken, sources = mix(docs, F.array("source"))
    with_source = taken.join(F.broadcast(sources), F.col("of")[0].eqNullSafe(F.col("source")))
    return with_source.select(
        "row.doc_id", F.col("words").alias("size"), "source_size", "target", (F.col("words") * F.col("copies")).alias("taken")
    )
