import random
from hashlib import sha256

import pytest

from pricebands.llm.manifest import prove_rows, row_digest


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, at):
    found = []
    for level in tree[:-1]:
        start = at - at % 8
        found += level[start:at] + level[at + 1:start + 8]
        at //= 8
    return found


def brute_force(rows):
    """The whole tree built at once, and once more for every received row."""
    def build(changed=None, digest=None):
        trees = {}
        for i, (number, group, leaf, _) in sorted(enumerate(rows), key=lambda r: (r[1][0] is not None, r[1][0], r[1][2])):
            trees.setdefault(group, []).append((digest if i == changed else leaf, i))
        names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
        built = {g: levels([d for d, _ in trees[g]]) for g in names}
        return trees, names, built, levels([built[g][-1][0] for g in names])

    trees, names, built, top = build()
    for at, name in enumerate(names):
        for i, (_, row) in enumerate(trees[name]):
            proof = siblings(built[name], i) + siblings(top, at)
            found = rows[row][3]
            new_root = None if found is None else build(row, found)[3][-1][0]
            yield rows[row], (built[name][-1][0], top[-1][0], proof, new_root)


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "de": 8, "": 9}, {"en": 600, None: 65, "é": 1, "z": 513, "Z": 7}])
def test_proofs_and_versions_equal_trees_built_anew(spark, sizes):
    r = random.Random(1)
    rows = [(n, group, h(f"{group}{n}"), r.choice([None, None, h(f"{group}{n}"), h("other")]) if n % 40 == 0 else None)
            for group, size in sizes.items() for n in range(size)]
    r.shuffle(rows)
    df = spark.createDataFrame([(*row, "kept") for row in rows], "id long, lang string, leaf string, found string, ROOT string")
    got = {(x.id, x.lang): x for x in prove_rows(df, "lang", "id").collect()}
    assert len(got) == len(rows)
    for (number, group, leaf, found), (subroot, root, proof, new_root) in brute_force(rows):
        row = got[number, group]
        assert (row.subroot, row.root, row.proof) == (subroot, root, proof)
        assert new_root == (None if row.copied is None else [found, *row.copied][-1])


def test_repeated_and_null_keys(spark):
    df = spark.createDataFrame([(None, None, "a", "a"), (1, None, "b", "b"), (1, None, "b", "c")],
                               "id long, lang string, leaf string, found string")
    rows = prove_rows(df, "lang", "id").collect()
    assert {r.root for r in rows} == {h("a", "b", "b")}
    assert sorted(r.copied[-1] == r.root for r in rows) == [False, True, True]
    assert prove_rows(df.limit(0), "lang", "id").count() == 0


def test_digest_tells_nulls_and_neighbouring_columns_apart(spark):
    df = spark.createDataFrame([("é", 12), ("é1", 2), (None, 2), ("-", 2)], "text string, n long")
    got = [r[0] for r in df.select(row_digest("text", "n")).collect()]
    assert got == [h("2:é2:12"), h("3:é11:2"), h("-1:2"), h("1:-1:2")]
