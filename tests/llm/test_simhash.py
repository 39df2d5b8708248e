import itertools
import random

import numpy as np
import xxhash

from pricebands.llm import simhash
from tests.llm.tables import ODD_TEXTS, documents, prose


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, max_bits):
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_groups_equal_brute_force(spark):
    base = [prose(s, 300).split() for s in range(12)]
    texts = [*ODD_TEXTS, *(" ".join(w[:i] + [f"new{i}"] + w[i:]) for w in base for i in range(0, 12, 2)), prose(1, 300), prose(1, 300)]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.simhash % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(prints, simhash.MAX_BITS)


def test_chains_of_links_are_one_component(spark):
    r = random.Random(3)
    prints = {0: r.getrandbits(64)}
    for i in range(1, 150):  # each two bits from an earlier one, so components are long and branched
        prints[i] = prints[max(0, i - r.randrange(1, 4))] ^ 1 << r.randrange(64) ^ 1 << r.randrange(64)
    prints |= {i: r.getrandbits(64) for i in range(150, 300)}
    signed = {i: p - (p >> 63 << 64) for i, p in prints.items()}
    distinct = {p: min(i for i in signed if signed[i] == p) for p in signed.values()}
    links = simhash.similar_links(spark.createDataFrame(list(distinct.items()), "simhash long, id long"))
    found = {r.a: r.b for r in simhash.components(links).collect()}
    want = brute_groups({i: prints[i] for i in distinct.values()}, 2)
    assert {i: found.get(i, i) for i in want} == want


def test_every_small_difference_is_hidden_by_a_mask():
    masks = np.array(simhash.upper_masks(2))
    for a, b in itertools.combinations_with_replacement(range(64), 2):
        assert any(int(m) % 2**64 & (1 << a | 1 << b) == 0 for m in masks)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(1, 99), prose(2, 99), prose(1, 99), None, ""]).withColumnRenamed("source", "component_id")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
