import random

import numpy as np
import pyarrow as pa
import pytest

from hopboard.llm import links, ngram_join
from hopboard.llm.links import _to_compare
from hopboard.llm.near_copies import near_copy_groups
from hopboard.llm.ngram_join import prefix, similar_documents
from tests.llm.rows import documents, nothing, words
from tests.llm.test_copies import shingles


def plain_components(texts, width, percent):
    sets = {i: shingles(text, width) for i, text in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            union = len(sets[i] | sets[j])
            if j < i and union and 100 * len(sets[i] & sets[j]) >= percent * union and group[i] != group[j]:
                group = {k: min(group[i], group[j]) if g in (group[i], group[j]) else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def changed(rng, text, times):
    text = list(text)
    for _ in range(times):
        text[rng.randrange(len(text))] = rng.choice("pqrstuvwxyz")
    return " ".join(text)


@pytest.mark.parametrize("held, listed", [(1024, 16), (3, 0)])
def test_one_large_group_and_texts_with_a_common_passage(spark, monkeypatch, held, listed):
    """Hundreds of versions of one text, chains of versions, and other texts that share half of their words."""
    monkeypatch.setattr(links, "HELD", held)
    monkeypatch.setattr(links, "PASSING", 10 * held)
    monkeypatch.setattr(links, "PAIRS_PER_ROW", listed)
    rng, base, passage = random.Random(2), words(11, 70), words(12, 40)
    texts = [changed(rng, base, rng.randint(0, 4)) for _ in range(200)]
    texts += [" ".join(words(100 + i, 40) + passage) for i in range(60)]
    chain = words(13, 60)
    texts += [" ".join(chain[:20 + i] + words(14, 60)[i:]) for i in range(30)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for groups, width in ((similar_documents, 4), (near_copy_groups, 3)):
        got = {r.id: (r.n_shingles, r.component_id) for r in groups(docs, width=width, percent=85).collect()}
        assert got == plain_components(dict(enumerate(texts)), width, 85)


def test_odd_and_missing_rows(spark):
    docs = documents(spark)
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width=4, percent=85).collect()}
    assert got == plain_components({r.doc_id: r.text for r in docs.collect()}, 4, 85)
    assert similar_documents(nothing(spark)).count() == 0
    ids = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f")],
                                "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(ids).collect()), key=str) == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, None)]


def test_similar_sets_share_the_matches_that_their_prefixes_ask_for():
    rng = np.random.RandomState(6)
    keys = np.sort(rng.choice(5000, 1500, replace=False)).astype(np.uint64)
    counts, asked = rng.randint(2, 4000, 1500), set()
    for _ in range(600):
        one = np.unique(rng.randint(0, 5000, rng.randint(1, 400))).astype(np.uint64)
        other = np.unique(np.concatenate([one[rng.uniform(size=len(one)) > 0.1], rng.randint(0, 5000, 3).astype(np.uint64)]))
        shared = len(np.intersect1d(one, other))
        (m, first), (n, second) = (prefix(found, keys, counts, 85) for found in (one, other))
        asked |= {m, n}
        if 100 * shared >= 85 * (len(one) + len(other) - shared):
            least = min(m, n)
            read = first[:len(first) - m + least], second[:len(second) - n + least]
            assert len(np.intersect1d(*read)) >= least
    assert len(asked) > 1
    assert ngram_join.MOST_MATCHES >= max(asked)


def test_only_documents_that_share_enough_keys_are_compared():
    rows = [(1, [5, 6, 7], False), (4, [9], False), (2, [5, 6], True), (3, [7], True)]
    batch = pa.RecordBatch.from_pylist([
        {"id": i, "home": 1, "slice": 0, "part": 0, "passing": passing, "component": i, "matches": 2,
         "keys": keys, "levels": [1] * len(keys)} for i, keys, passing in rows])
    assert sorted(i for b in _to_compare([batch]) for i in b.column("id").to_pylist()) == [1, 2]
