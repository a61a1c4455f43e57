import numpy as np
import pytest

from hopboard.llm import hard_negatives
from hopboard.llm.hard_negatives import SplitTree, mine_hard_negatives


def plain_mining(rows, every, k, percent=80):
    """The same search over every row for every anchor."""
    ids, labels, vectors = (np.array(column) for column in zip(*rows))
    out = set()
    for anchor in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:k]:
            fits = [i for i in order if labels[i] != labels[anchor]
                    and percent * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            out |= {(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i])
                    for rank, i in enumerate(fits[:k], 1)}
    return out


@pytest.mark.parametrize("leaf, held", [(1024, 16_384), (40, 30)])
def test_mining_equals_a_plain_search(spark, monkeypatch, leaf, held):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(hard_negatives, "HELD", held)
    rng = np.random.RandomState(3)
    centres = rng.randint(-60, 60, (12, 8))
    vectors = centres[rng.randint(0, 12, 900)] + rng.randint(-8, 9, (900, 8))
    vectors[100:160] = vectors[0]  # more copies than places
    vectors[5], vectors[20] = 0, 0
    rows = [(i, int(rng.randint(0, 4)), v.tolist()) for i, v in enumerate(vectors.astype(float))]
    odd = [(2000, None, [1.0] * 8), (2020, 1, None), (2040, 1, [None] + [1.0] * 7), (2060, 1, [float("nan")] * 8),
           (2080, 1, [float("-inf")] * 8), (None, 1, [1.0] * 8), rows[0], rows[7]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, score string")
    found = mine_hard_negatives(table, every=20)
    assert {tuple(r) for r in found.collect()} == plain_mining(rows, 20, 5) and found.count() == len(plain_mining(rows, 20, 5))
    assert mine_hard_negatives(table.limit(0), every=20).count() == 0


def test_ranges_close_leaves_but_never_one_that_holds_a_result():
    rng = np.random.RandomState(4)
    rows = np.concatenate([centre + rng.standard_normal((400, 6)) for centre in rng.uniform(-40, 40, (20, 6))])
    tree = SplitTree(rows[::2], len(rows) * 4)
    tree.low = [np.full((len(p), len(p)), np.inf) for p in tree.points]
    tree.high = [np.full((len(p), len(p)), -np.inf) for p in tree.points]
    for node, _, distances, nearest in tree.walk(rows):
        for i, row in zip(nearest, distances):
            tree.low[node][:, i] = np.minimum(tree.low[node][:, i], row)
            tree.high[node][:, i] = np.maximum(tree.high[node][:, i], row)
    leaves, visited = tree.leaf_of(rows), 0
    near, far = np.full(50, 2.0), np.full(50, 6.0)
    opened = {leaf: set(asked.tolist()) for leaf, asked in tree.open_leaves(rows[:50], near, far)}
    for anchor in range(50):
        away = np.sqrt(((rows - rows[anchor])**2).sum(axis=1))
        for leaf in set(leaves[(away >= 2) & (away <= 6)].tolist()):
            assert anchor in opened.get(leaf, ())
        visited += sum(anchor in asked for asked in opened.values())
    assert visited < 0.3 * 50 * tree.leaves
