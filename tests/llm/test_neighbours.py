"""Approximate neighbours against comparing everything, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from salescast.llm.neighbours import nearest


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = {i: v.tolist() for i, v in enumerate(rng.standard_normal((300, 8)))}
    vectors |= {i: vectors[7] for i in range(400, 440)}
    odd = {500: None, 501: [0.0] * 8, 502: [float("nan")] * 8, 503: [1.0, None] * 4, 504: [1.0], 505: []}
    df = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0, k=10, rounds=1).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in vectors if i % 50 == 0}
    hits = 0
    for query, rows in found.items():
        scores = {i: float(np.dot(vectors[query], v)) for i, v in vectors.items() if i != query}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:10]
        hits += len(set(best) & {i for i, _ in rows})
        assert all(abs(scores[i] - s) < 1e-9 for i, s in rows)
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
