"""Near-duplicate vectors against all pairs. All vectors are made up for the tests."""

import numpy as np

from credence.llm import near_vectors


def plain(rows):
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: set() for i, _ in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i < j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                links[i].add(j)
                links[j].add(i)
    component = {}
    for i in sorted(links):
        stack = [i] if i not in component else []
        while stack:
            j = stack.pop()
            if j not in component:
                component[j] = i
                stack += links[j]
    return {i: (len(links[i]), component[i]) for i in links}


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [v for v in rng.normal(size=(300, 24))]
    for i in range(40):
        rows += [rows[i] + rng.normal(size=24) * s for s in (0.02, 0.1, 0.2)]
    rows += [rows[7] + rng.normal(size=24) * 0.05 for _ in range(150)] + [rows[9]] * 70 + [rows[9] * 3]
    rows = [[float(np.float32(x)) for x in v] for v in rows]
    rows += [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], [1e-30] * 24, [1e30] * 24]
    order = rng.permutation(len(rows))
    rows = [(int(i), rows[k]) for i, k in enumerate(order)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicate_vectors(df).collect()}
    expected = plain(rows)
    links = sum(n for n, _ in expected.values())
    assert got.keys() == expected.keys() and all(got[i][0] <= expected[i][0] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.995 * links
    assert sum(got[i][1] == expected[i][1] for i in got) >= 0.995 * len(got)


def test_links_are_found_among_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    common = unit(rng.normal(size=64))
    base = unit(unit(rng.normal(size=(4000, 64))) * 0.5 + common * 0.87)
    aside = rng.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(axis=1, keepdims=True) * base)
    near = base * 0.951 + aside * np.sqrt(1 - 0.951 ** 2)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).collect()
    assert sum(r.n_links > 0 for r in got) >= 0.995 * len(rows)


def test_small_and_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, links int"
    run = lambda rows: sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept)
                              for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect())
    assert run([]) == []
    assert run([(5, [1.0, 0.0], 1)]) == [("5", 0, "5", True)]
    assert run([(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (None, [1.0, 0.0], 2), (4, [0.0, 1.0], 3)]) == [
        ("4", 0, "4", True), ("5", 1, "5", True), ("5", 1, "5", True), ("None", 0, "None", True)]
