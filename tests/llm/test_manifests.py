"""Manifests, whitening and mixing against plain versions on small tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from emporium.llm import embedding_whitening, merkle_manifest, source_mixing


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[tuple[str, frozenset]], at: int, path: list[str]) -> str:
    """Plain tree: the root over ``nodes``; adds the siblings of node ``at`` to ``path``."""
    while len(nodes) > 1:
        run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
        path += [d for i, d in enumerate(run) if i != at % 16]
        nodes, at = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2])
def test_proofs_by_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 16**levels)
    sizes = {None: 3, "a": 1, "b": 16, "c": 17, "é": 600, "z": 257} | {f"s{i:02}": 2 for i in range(20)}
    rows = [(i, source, h(f"{source} {i}"), h("other") if i % 5 == 0 else None, "clash") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", h("none"), None, "clash"), (7, "b", h("b 7"), None, "clash")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, presented string, tree string").repartition(5)
    found = merkle_manifest.with_proofs(leaves).collect()

    trees = defaultdict(list)
    for i, source, leaf, shown, _ in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        trees[source].append((i, leaf, shown))
    subroots = [climb([leaf for _, leaf, _ in t], 0, []) for t in trees.values()]
    expected = []
    for k, tree in enumerate(trees.values()):
        for at, (i, leaf, shown) in enumerate(tree):
            path: list[str] = []
            subroot = climb([d for _, d, _ in tree], at, path)
            root = climb(subroots, k, path)
            changed = [shown if (shown and j == at) else d for j, (_, d, _) in enumerate(tree)]
            folded = climb([*subroots[:k], climb(changed, 0, []), *subroots[k + 1 :]], 0, [])
            expected.append((i, leaf, subroot, root, h(*path), folded, folded == root))
    assert Counter(map(tuple, found)) == Counter(expected)


def test_row_digests_tell_values_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, "")], "a string, b string")
    found = [r[0] for r in rows.select(merkle_manifest.row_digest(rows.a, rows.b)).collect()]
    assert found == [h("2:é", "-"), h("0:", "1:-"), h("-", "0:")]


def test_manifest_of_an_empty_table(spark):
    assert merkle_manifest.with_proofs(spark.createDataFrame([], "doc_id long, source string, leaf string, presented string")).count() == 0


@pytest.mark.parametrize("spread", [3, 1 << 20, 1 << 40])
def test_exact_scatter(spread):
    values = np.random.default_rng(1).integers(-spread, spread, (77, 5))
    plain = values.astype(object)
    assert (embedding_whitening.scatter(values) == plain.T @ plain).all()


def test_whitened_vectors_have_unit_covariance(spark):
    made = np.random.default_rng(2)
    points = made.normal(size=(300, 6)) @ made.normal(size=(6, 6)) + 5
    vectors = [*points.tolist(), *[points[0].tolist()] * 50]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, n int").repartition(4)
    rows = embedding_whitening.whiten(table, components=4).collect()
    assert Counter(r["vec_id"] for r in rows) == {i: 4 for i in range(350)}
    x = np.floor(256 * points)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        part = {r["vec_id"]: r for r in rows if r["component"] == k}
        got = np.array([part[i]["whitened"] for i in range(300)])
        plain = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(got, plain) or np.allclose(got, -plain)
        assert part[0]["explained"] == pytest.approx(values[-k] / values.sum())
        assert part[0]["n"] == 300 and part[0]["identity_error"] < 1e-9
        whole = [[int(v) for v in row] for row in x]
        sums = [sum(c) for c in zip(*whole, strict=True)]
        assert all(int(part[i]["deviation"]) == sum((300 * v - s) ** 2 for v, s in zip(whole[i], sums, strict=True)) for i in range(300))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_without_variance(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert embedding_whitening.whiten(table).count() == 0


def test_mix_reaches_its_targets(spark):
    words = {"a": 5, "b": 400, "é": 90, "z": 90, None: 7}
    docs = [(f"{s}{i}", s, " ".join(["w"] * (i % 9)), 1) for s, n in words.items() for i in range(n)]
    docs += [("long", "b", "w " * 300, 1), ("empty", "b", None, 1), ("empty", "b", None, 1)]
    table = spark.createDataFrame(docs, "doc_id string, source string, text string, number int").repartition(4)
    planned = source_mixing.plan_mix(table).collect()
    sizes = Counter()
    for _, s, text, _ in docs:
        sizes[s] += len((text or "").split())
    weights = dict(zip(["a", "b", "z", "é", None], [3, 1, 2, 3, 1], strict=True))
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        goal = {s: 2 * sizes[s] if s in full else left * w / sum(weights[t] for t in weights if t not in full) for s, w in weights.items()}
        over = {s for s in goal if goal[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in planned:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(goal[r["source"]])
        assert (len(r["positions"]) - 1) * r["size"] < r["taken"] <= len(r["positions"]) * r["size"] <= 2 * r["size"] or r["taken"] == 0 == len(r["positions"])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - goal[s]) <= 0.5 + 1e-6 for s in sizes)
    assert Counter((r["doc_id"], r["size"]) for r in planned) == Counter((d, len((t or "").split())) for d, _, t, _ in docs)
    again = source_mixing.plan_mix(table.repartition(2)).collect()
    assert Counter(map(str, planned)) == Counter(map(str, again))

    ordered = source_mixing.in_training_order(spark.createDataFrame(planned, "doc_id string, source string, size long, source_size long, target double, taken long, positions array<long>")).collect()
    read = [r for r in ordered if r["position"] is not None]
    assert [r["position"] for r in read] == sorted(r["position"] for r in read)
    before = 0
    for r in read:  # the words really read before a document stay near its position
        assert abs(before - r["position"]) < 700
        before += r["words"]
    # The schedule of "é" falls with time, so more of it is read in the first half.
    half = [Counter(), Counter()]
    for r in read:
        half[r["position"] > before / 2][r["source"]] += r["words"]
    assert half[0]["é"] > half[1]["é"]


def test_due_time_inverts_the_integral(spark):
    for weights in source_mixing.SCHEDULES + ((0.0, 1.0), (2.0, 0.0, 0.0, 5.0)):
        shares = spark.range(101).selectExpr("id / 100 AS share")
        back = shares.select("share", source_mixing.due_share(source_mixing.due_time(shares.share, weights), weights).alias("back")).collect()
        assert all(r["back"] == pytest.approx(r["share"], abs=1e-7) for r in back)


def test_mix_of_an_empty_table(spark):
    assert source_mixing.plan_mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
