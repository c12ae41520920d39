import numpy as np
import pytest

from ledgerline.llm.embedding_dedup import near_duplicate_vectors


def brute(rows, least=0.98):
    unit = {}
    for i, (_, v, label) in enumerate(rows):
        v = np.array([np.nan if x is None else x for x in v or []], dtype=np.float64)
        if label is not None and len(v) and np.isfinite(v).all() and v.any():
            unit[i] = v / np.linalg.norm(v)
    links = {i: [j for j in unit if j != i and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j])
                 and unit[i] @ unit[j] >= least] for i in unit}
    out = []
    for i, (key, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := [j for j in links.get(todo.pop(), []) if j not in seen])
            seen.update(new)
        out.append((key, len(links.get(i, [])), min(rows[j][0] for j in seen)))
    return sorted(out)


@pytest.mark.parametrize("noise", [0.1, 0.16])
def test_links_equal_brute_force(spark, noise):
    rng = np.random.default_rng(7)
    rows, centres = [], rng.normal(size=(12, 64))
    for i in range(700):   # made-up clusters, one of them large
        v = centres[0 if i % 2 else i % 12] / 8 + noise * rng.normal(size=64) / 8
        rows.append((i, v.astype(np.float32).tolist(), int(i % 3 == 0)))
    same = rows[0][1]
    rows += [(800, same, 1), (801, same, None), (802, None, 1), (803, [], 1), (804, [0.0] * 64, 1), (805, same, 1),
             (806, [None] + same[1:], 1), (807, [float("nan")] * 64, 1), (808, [2 * x for x in same], 1), (809, [1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = near_duplicate_vectors(df).collect()
    assert sorted(tuple(r)[:3] for r in got) == brute(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert near_duplicate_vectors(df.limit(0)).isEmpty()
