import numpy as np

from selleratlas.llm.projection_dedup import near_copy_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kind string"


def brute_force(rows, cosine=0.98):
    sound = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    links = {i: set() for i, *_ in rows}
    for i, v, a in sound:
        for j, w, b in sound:
            if i != j and a == b and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i].add(j)
    parts = {}
    for i in sorted(links):
        if i not in parts:
            todo = [i]
            while todo:
                at = todo.pop()
                if at not in parts:
                    parts[at] = i
                    todo += links[at]
    return {(i, len(links[i]), parts[i], parts[i] == i) for i in links}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    near = np.repeat(centres, 25, axis=0) + 0.08 * rng.standard_normal((300, 16))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(near)]
    rows += [(300 + i, near[0].tolist(), 0) for i in range(20)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, near[0].tolist(), None), (404, [None] * 16, 1), (405, [], 1)]
    found = near_copy_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert {tuple(r) for r in found} == brute_force(rows) and len(found) == len(rows)


def test_empty_table(spark):
    assert near_copy_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lone_pairs_among_vectors_of_one_direction(spark):
    """Mean cosine 0.8, 200 pairs near 0.982; the others aren't linked."""
    rng = np.random.default_rng(5)
    rows = np.full(64, 2 / 8) + rng.standard_normal((20_000, 64)) / 8
    rows[200:400] = rows[:200] + 0.42 * rng.standard_normal((200, 64)) / 8
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit[:400] @ unit.T >= 0.98
    near[np.arange(400), np.arange(400)] = False
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows.astype(np.float32).tolist())], SCHEMA)
    found = {r.vec_id for r in near_copy_vectors(frame).where("n_links > 0 AND vec_id < 400").collect()}
    wanted = set(np.flatnonzero(near.any(axis=1)).tolist())
    assert len(wanted) > 100 and len(found & wanted) >= 0.98 * len(wanted)


def test_labels_of_unequal_length(spark):
    rows = [(1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.0, 0.0], 0, "x"), (3, [1.0, 0.01], 0, "x"), (4, [1.0, 0.0, 0.01], 1, "x")]
    found = near_copy_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False), (4, 0, 4, True)]
