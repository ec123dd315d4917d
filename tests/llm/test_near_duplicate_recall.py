"""Recall of near duplicates against brute force, where many unlike texts fall into the same buckets."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np

from starloom.llm import near_duplicates

FAMILIES = 200


def weighted(text):
    words = text.split()
    return Counter(zip(*(words[k:] for k in range(5))))


def similarity(a, b, weight):
    both = a.keys() | b.keys()
    shared = sum(min(a[s], b[s]) * weight[s] for s in both)
    return shared / sum(max(a[s], b[s]) * weight[s] for s in both)


def test_pairs_are_found_among_many_texts_with_a_common_part(spark):
    """Each made-up family has two texts of its own; all families share most of their words, so unlike texts meet in most buckets."""
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(10**6)}"
    common = [word() for _ in range(170)]
    texts = []
    for _ in range(FAMILIES):
        one = common + [word() for _ in range(30)]
        other = list(one)
        for at in draw.sample(range(170, 200), draw.randrange(1, 4)):
            other[at] = word()
        texts += [" ".join(one), " ".join(other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [weighted(t) for t in texts]
    seen = Counter(s for x in sets for s in x)
    weight = {s: max(0.5, min(1.0, np.log(len(texts) / n) / np.log(near_duplicates.RARE))) for s, n in seen.items()}
    classes = {r.doc_id: r.class_id for r in near_duplicates.with_class(docs).collect()}
    bands = defaultdict(list)
    for i in range(0, len(texts), 2):
        similar = similarity(sets[i], sets[i + 1], weight)
        if similar >= 0.8:
            bands[int(similar * 20)].append(classes[i] == classes[i + 1])
    assert len(bands) >= 2
    for band, found in bands.items():
        assert np.mean(found) >= 0.9, (band / 20, len(found), np.mean(found))
    # No text joins another family.
    for i, j in itertools.pairwise(range(0, len(texts), 2)):
        assert similarity(sets[i], sets[j], weight) < 0.8
        assert classes[i] != classes[j]


def test_every_link_in_a_crowded_bucket_is_found(spark, monkeypatch):
    """One bucket of made-up texts, half of them one component, dealt in small blocks: all similar pairs of different components are found."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 8_000)
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(10**6)}"
    common = [word() for _ in range(80)]
    texts = []
    for _ in range(30):
        one = common + [word() for _ in range(30)]
        texts.append(" ".join(one))
        for changes in (1, 2, 4):
            texts.append(" ".join(word() if at in draw.sample(range(80, 110), changes) else w for at, w in enumerate(one)))
    texts = list(dict.fromkeys(texts))
    key = [hashlib.md5(x.encode()).digest() for x in texts]
    root = [key[0] if i % 2 else k for i, k in enumerate(key)]
    members = spark.createDataFrame([(1, k, r, len(x)) for k, r, x in zip(key, root, texts, strict=True)], "bucket long, key binary, root binary, size long")
    stored = spark.createDataFrame(list(zip(key, texts, strict=True)), "key binary, text string")
    weights = spark.sparkContext.broadcast(({}, 1.0))
    links = near_duplicates._links_between(members, stored, weights, 0.8).collect()
    sets = [weighted(x) for x in texts]
    rare = Counter(dict.fromkeys((s for x in sets for s in x), 1))
    expected = {frozenset((key[i], key[j])) for i, j in itertools.combinations(range(len(texts)), 2)
                if root[i] != root[j] and similarity(sets[i], sets[j], rare) >= 0.8}
    assert len(expected) > 30
    assert len(links) == len(expected)
    assert {frozenset((bytes(r.a), bytes(r.b))) for r in links} == expected
