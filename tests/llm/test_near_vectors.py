import numpy as np

from reelhouse.llm.near_vectors import LEAST_RECALL, _recall, near_vector_components, unit_vectors


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + random.normal(size=16) * (i % 7) * 0.06).tolist(), i % 40 % 3) for i in range(200)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] + [1.0] * 15, 0), (903, [float("nan")] * 16, 0),
             (904, rows[0][1], None), (905, [], 1), (906, [float("inf")] + [0.0] * 15, 1), (907, rows[0][1], 0)]
    good = [(i, np.array(v), label) for i, v, label in rows if i < 900 or i == 907]
    links = {i: {j for j, w, other in good if j != i and other == label and
                 v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v, label in good}
    want = []
    for i, *_ in rows:
        reached, todo = {i}, [i]
        while todo:
            todo += (new := links.get(todo.pop(), set()) - reached)
            reached |= new
        want.append((i, len(links.get(i, ())), min(reached)))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_vector_components(table).collect())) == sorted(want)
    assert near_vector_components(table.limit(0)).count() == 0


def test_groups_larger_than_a_neighbour_list_are_joined(spark):
    random = np.random.default_rng(4)
    first, second = np.eye(16)[0], 0.94 * np.eye(16)[0] + np.sqrt(1 - 0.94 ** 2) * np.eye(16)[1]
    rows = [(i, ((first, second, -first)[i // 12] + random.normal(size=16) * 1e-4).tolist(), 0) for i in range(36)]
    found = near_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == [(i, 23, 0) if i < 24 else (i, 11, 24) for i in range(36)]


def test_a_large_group_does_not_hide_lost_pairs(spark):
    axes = np.eye(16)
    rows = [(i, axes[0 if i < 100 else 1 + (i - 100) // 2].tolist(), 0) for i in range(110)]
    units = unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    components = spark.createDataFrame([(i, 0) for i in range(100)], "id long, component long")
    assert _recall(units, components) == 100 / 110 < LEAST_RECALL
    assert _recall(units.where("vec_id < 100"), components) == 1 == _recall(units.limit(0), components)


def test_many_copies_are_counted_without_comparing_them(spark):
    copies = spark.range(100_000).selectExpr("id as vec_id", "array(1D, 0D, 0D, 0D) as embedding", "0 as label")
    others = [(100_000, [2.0, 0.1, 0.0, 0.0], 0), (100_001, [0.0, 1.0, 0.0, 0.0], 0), (100_002, [1.0, 0.0, 0.0, 0.0], 1)]
    found = near_vector_components(copies.unionByName(spark.createDataFrame(others, copies.schema)))
    counts = sorted(map(tuple, found.groupBy("n_links", "component_id").count().collect()))
    assert counts == [(0, 100_001, 1), (0, 100_002, 1), (100_000, 0, 100_001)]
