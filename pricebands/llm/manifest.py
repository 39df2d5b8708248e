"""A hash tree over the rows of a dataset, with a version of it for every row that was received anew.

Each group of rows, such as a language, has its own tree; the roots of all
groups are the leaves of one more tree, whose root stands for the dataset. The
trees are persistent: a version for a changed row shares all nodes that the row
doesn't lie under and copies only its ancestors. Spark builds the trees in
aligned blocks of ``FANOUT ** LEVELS`` nodes. A block's task continues each of
its versions above the block from the few siblings on the block's own way up.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pricebands.llm.batches import set_aside
from pricebands.session import stored

FANOUT = 8
# Levels that one task builds at a time.
LEVELS = 3
BLOCK = FANOUT ** LEVELS

STEP = "struct<before: array<string>, after: array<string>>"
WAY = f"subroot string, root string, way array<{STEP}>"
PROOF = "subroot string, root string, proof array<string>, copied array<string>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 in lowercase hex of the columns' texts, each after its length in bytes and a colon; ``-`` for null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def node_digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def block_levels(leaves: list[str], size: int) -> list[list[str]]:
    """The nodes of one block, from its leaves up. ``size`` counts the nodes of the whole tree beside the leaves."""
    levels = [leaves]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([node_digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def way_up(levels: list[list[str]], at: int) -> list[dict[str, list[str]]]:
    """For each step from leaf ``at`` to the top of the block: the siblings before and after it."""
    steps = []
    for level in levels[:-1]:
        start = at - at % FANOUT
        steps.append({"before": level[start:at], "after": level[at + 1:start + FANOUT]})
        at //= FANOUT
    return steps


def copied_ancestors(leaf: str | None, way: list[dict[str, list[str]]]) -> list[str] | None:
    """The new nodes of the version in which ``leaf`` stands at the start of ``way``, up to its root."""
    if leaf is None:
        return None
    copies = []
    for step in way:
        leaf = node_digest([*step["before"], leaf, *step["after"]])
        copies.append(leaf)
    return copies


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``position`` from 0 in the order of their tree, and the tree's ``size``.

    The rows are sorted over the cluster, so that a large tree is spread over many
    tasks. A row's position is its place in its part plus the tree's rows in the
    parts before.
    """
    nodes = stored(stored(nodes, "manifest").repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("place", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("place", 33)), "manifest")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (nodes.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
             .select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    return (nodes.join(parts, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift"))
            .withColumn("block", F.expr(f"position div {BLOCK}")).drop("part", "place", "shift"))


def _block_tops(nodes: DataFrame) -> DataFrame:
    """The top node of each block, as nodes of a tree that is ``LEVELS`` lower."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree, size, block = (table[c][0].as_py() for c in ("tree", "size", "block"))
        digest = block_levels(table["digest"].to_pylist(), size)[-1][0]
        return pa.table({"tree": [tree], "position": [block], "block": [block // BLOCK],
                         "size": [-(-size // BLOCK)], "digest": [digest]})

    return (nodes.select("tree", "position", "block", "size", "digest").groupBy("tree", "block")
            .applyInArrow(top, "tree string, position long, block long, size long, digest string"))


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, layer by layer, until each tree is down to one node."""
    layers = [nodes]
    while (layers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        layers.append(stored(_block_tops(layers[-1]), "manifest"))
    return layers


def _with_tops(nodes: DataFrame, tops: DataFrame, fields: str, make) -> DataFrame:
    """``nodes`` with ``fields``, worked out block by block from its levels and the way up from its top.

    ``make`` gets the nodes of a block in order, its levels and its row of ``tops``.
    """
    schema = T.StructType(nodes.schema.fields + T.StructType.fromDDL(fields).fields)
    kinds = to_arrow_schema(T.StructType.fromDDL(fields))

    def extend(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        levels = block_levels(table["digest"].to_pylist(), table["size"][0].as_py())
        for field, column in zip(kinds, make(table, levels, top.to_pylist()[0]), strict=True):
            table = table.append_column(field, pa.array(column, field.type))
        return table

    tops = tops.select(F.col("tree").alias("top_tree"), F.col("position").alias("top_block"), "subroot", "root", "way")
    return (nodes.groupBy("tree", "block").cogroup(tops.groupBy("top_tree", "top_block"))
            .applyInArrow(extend, schema))


def _ways(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the steps from each of them to the dataset's root."""
    def make(table, levels, top):
        n = table.num_rows
        return [top["subroot"]] * n, [top["root"]] * n, [way_up(levels, i) + top["way"] for i in range(n)]
    return _with_tops(nodes, tops, WAY, make)


def _ways_of_tops(layers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The way up from the top of each block of the lowest layer; ``roots`` has that of the trees' roots."""
    for layer in reversed(layers[1:-1]):
        roots = _ways(layer, roots)
    return roots


def _ways_of_roots(layers: list[DataFrame]) -> DataFrame:
    """The roots of all trees as leaves of one more tree, with the way from each to that tree's root."""
    forest = _layers(_numbered(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    root = forest[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"),
                             F.col("digest").alias("root"), F.expr(f"cast(array() AS array<{STEP}>)").alias("way"))
    return _ways(forest[0], _ways_of_tops(forest, root)).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "way")


def prove_rows(rows: DataFrame, tree: str, order: str, leaf: str = "leaf", found: str = "found") -> DataFrame:
    """``rows`` with their place in the dataset's hash tree and the version of it that each received row makes.

    ``tree`` names the column whose values have trees of their own (null comes
    first), ``order`` the one that orders their leaves, ``leaf`` a row's digest
    and ``found`` the digest of the row as received, or null if it wasn't. Added are

    - ``subroot`` and ``root``: of the row's tree and of the dataset,
    - ``proof``: the siblings on the way up, level by level, from left to right,
    - ``copied``: the received row's new ancestors up to the new root; null without a
      received row, empty if the row is the whole dataset.

    All other nodes are shared by the versions. Columns of ``rows`` with these names
    are replaced. Rows with the same ``order`` follow each other by digest.
    """
    new = ["subroot", "root", "proof", "copied"]
    rows = rows.drop(*[c for c in rows.columns if c.lower() in new])
    inner, names = set_aside(rows)
    inner = inner.select("*", F.coalesce(F.concat(F.lit(":"), F.col(names[tree]).cast("string")), F.lit("")).alias("tree"),
                         F.col(names[leaf]).alias("digest"))
    layers = _layers(_numbered(inner, names[order], "digest"))

    def make(table, levels, top):
        ways = [way_up(levels, i) + top["way"] for i in range(table.num_rows)]
        return ([top["subroot"]] * len(ways), [top["root"]] * len(ways),
                [[d for step in way for d in step["before"] + step["after"]] for way in ways],
                [copied_ancestors(d, way) for d, way in zip(table[names[found]].to_pylist(), ways)])

    proved = _with_tops(layers[0], _ways_of_tops(layers, _ways_of_roots(layers)), PROOF, make)
    return proved.select(*(F.col(i).alias(c) for c, i in names.items()), *new)
