"""Repair and prefix tree of small made-up conversations, against plain brute-force versions."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest

from salescast.llm.contraction import subtree_totals
from salescast.llm.prefix_tree import prefix_tree
from salescast.llm.repair import repair
from salescast.llm.scratch import Scratch
from salescast.llm.turns import digests

SCHEMA = "conv_id long, turn int, role string, text string, place string"
SPACES = " \t\n\x0b\f\r"
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def made_up(seed, conversations=60):
    """Random turns with faults, shared beginnings, missing values, repeated rows, and one long conversation."""
    rng = random.Random(seed)
    texts = ["Yes.", "No", "Why?", " \t", "", None, "It is fine! ", "Grüße aus Köln.", "yes."]
    rows = []
    for conv_id in range(conversations):
        for turn in range(120 if conv_id == 7 else rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv_id, None if rng.random() < 0.05 else turn * 3, role, rng.choice(texts), "x"))
    return rows + rows[:3] + [(None, 1, "user", "Lost.", "x")]


def in_order(rows):
    found = {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            found.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {c: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])) for c, turns in found.items()}


def repaired_by_search(turns):
    """The cheapest edits by trying all of them in order of cost, then of their letters."""
    faults, seen = [], set()
    for _, role, text in turns:
        ends = text.rstrip(SPACES)
        fault = "blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else ""
        faults.append(fault)
        seen.add((role, text))
    waiting, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, i, state, out = heapq.heappop(waiting)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return faults, cost, letters, out
        for role in ("user", "assistant"):
            if (state, role[0]) in STEPS:
                heapq.heappush(waiting, (cost + 5, letters + "I", i, STEPS[state, role[0]], (*out, f"{role}:")))
        if i == len(turns):
            continue
        _, own, text = turns[i]
        heapq.heappush(waiting, (cost + 2, letters + "D", i + 1, state, out))
        if faults[i] in ("blank", "duplicate"):
            continue
        for letter, role in (("K", own), ("R", "user"), ("R", "assistant")):
            if (state, role[:1]) in STEPS:
                price = cost + (letter == "R") + 5 * (faults[i] == "truncated")
                heapq.heappush(waiting, (price, letters + letter, i + 1, STEPS[state, role[0]], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("seed", [1, 2])
def test_repair_finds_the_cheapest_edits(spark, seed):
    rows = made_up(seed)
    expected = {}
    for conv_id, turns in in_order(rows).items():
        faults, cost, letters, out = repaired_by_search(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (_, a, _), (_, b, _) in pairwise(turns))
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        digest = hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None
        expected[conv_id] = (conv_id, gaps, *counts, illegal, cost, letters, digest)
    report, repaired = repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = report.join(digests(repaired), "conv_id", "left").collect()
    assert {r.conv_id: tuple(r) for r in found} == expected
    # A repaired conversation has nothing to repair but the empty turns that were put in.
    again = repair(repaired.where("text <> ''").withColumnRenamed("place", "turn")).report
    untouched = {c for c, row in expected.items() if "I" not in row[7]}
    assert all(r.illegal == 0 for r in again.collect() if r.conv_id in untouched)


def test_empty_tables_of_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    report, repaired = repair(nothing)
    assert report.count() == repaired.count() == digests(repaired).count() == prefix_tree(nothing).count() == 0


def test_prefix_tree_counts_every_beginning(spark):
    rows = made_up(3) + [(200 + i, t, r, x, "x") for i in range(9) for t, r, x in [(1, "user", "Yes."), (2, "user", "Same words here.")]]
    turns = {c: [(r, x) for _, r, x in ts] for c, ts in in_order(rows).items()} | {500: []}
    members = {}
    for conv_id, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    children = {node: [n for n in members if n and n[:-1] == node] for node in members}
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[child] for child in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    expected = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        expected.add((min(ids), len(node), parent, len(ids), len(children[node]), *totals[node], digest))
    # Turns of one number are in a fixed but free order, so the test numbers them itself.
    numbered = [(c, i, r, x) for c, said in turns.items() for i, (r, x) in enumerate(said)]
    given = spark.createDataFrame(numbered, "conv_id long, turn int, role string, text string").repartition(5)
    found = prefix_tree(given, spark.createDataFrame([(c,) for c in turns], "conv_id long")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_contraction_of_chains_stars_and_random_trees(spark):
    rng = random.Random(5)
    parents = {0: None} | {i: i - 1 for i in range(1, 90)} | {i: 40 for i in range(90, 140)}
    parents |= {200: None} | {i: rng.randrange(200, i) for i in range(201, 400)} | {500: None}
    totals = {node: [node, 1] for node in parents}
    for node in sorted(parents, reverse=True):
        if parents[node] is not None:
            totals[parents[node]] = [a + b for a, b in zip(totals[parents[node]], totals[node])]
    rows = [(node, parent, node, 1) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "node long, parent long, value long, size long")
    found = subtree_totals(nodes, ["value", "size"], Scratch(spark, "test")).collect()
    assert {r.node: [r.value, r["size"]] for r in found} == totals and len(found) == len(totals)
