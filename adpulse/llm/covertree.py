"""Exact near-duplicate vectors by dual traversal of a cover tree."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.components import connected_components
from adpulse.llm.store import stored

#: Vectors that the tree is built on, and vectors compared at once.
CENTRES = 256
BLOCK = 4096
_STRIP = 512
_LINK_SCHEMA = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("low", pa.int64())])


@dataclass
class Node:
    """A ball of the tree. ``radius`` covers every vector below it."""

    centre: int
    children: list[Node] = field(default_factory=list)
    radius: float = 0.0


def cover_tree(points: np.ndarray) -> Node:
    """Nested levels of centres; each level's radius is half of the one above.

    A point becomes a centre where no earlier centre covers it, and hangs below
    the nearest centre of the level above. Leaves hold one point each. Points that
    are nearly equal to an earlier centre get no leaf of their own.
    """
    root = Node(0)
    level, placed, radius = [root], np.zeros(len(points), dtype=bool), 2.0
    while len(level) < len(points) and radius > 1e-6:
        radius /= 2
        at = points[[n.centre for n in level]]
        gaps = np.sqrt(np.maximum(0, 2 - 2 * points @ at.T))
        parents, near = gaps.argmin(axis=1), gaps.min(axis=1)
        below = [Node(n.centre) for n in level]
        for node, same in zip(level, below):
            node.children.append(same)
        placed[[n.centre for n in level]] = True
        for i in np.flatnonzero((near > radius) & ~placed).tolist():
            if near[i] > radius:
                level[parents[i]].children.append(node := Node(i))
                below.append(node)
                placed[i] = True
                near = np.minimum(near, np.sqrt(np.maximum(0, 2 - 2 * points @ points[i])))
        level = below
    return root


def leaf_centres(node: Node) -> list[int]:
    """Centres of all leaves below a node."""
    return [c for child in node.children for c in leaf_centres(child)] or [node.centre]


def near_leaves(root: Node, points: np.ndarray, radii: np.ndarray, reach: float) -> tuple[list[int], set[tuple[int, int]]]:
    """The leaves' centres in tree order, and the pairs of leaves that may hold a link.

    ``radii`` has the covering radius of each leaf by centre. Both sides of a
    pair descend together; a pair is dropped, with all below it, once its balls
    lie further apart than ``reach``.
    """
    order: list[int] = []

    def measure(node: Node) -> float:
        if not node.children:
            order.append(node.centre)
            node.radius = float(radii[node.centre])
        else:
            node.radius = max(float(np.linalg.norm(points[c.centre] - points[node.centre])) + measure(c) for c in node.children)
        return node.radius

    measure(root)
    pairs, open_pairs = set(), [(root, root)]
    while open_pairs:
        a, b = open_pairs.pop()
        if np.linalg.norm(points[a.centre] - points[b.centre]) - a.radius - b.radius > reach + 1e-9:
            continue
        if not a.children and not b.children:
            pairs.add((a.centre, b.centre))
        elif a is b:
            open_pairs += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif a.children and (not b.children or a.radius >= b.radius):
            open_pairs += [(x, b) for x in a.children]
        else:
            open_pairs += [(a, y) for y in b.children]
    return order, pairs


def _unit(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length one, shorter ones filled up with zeros."""
    lengths = np.asarray(pc.list_value_length(column))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(column))
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _linked(left: pa.Table, right: pa.Table, least: float, width: int) -> pa.Table:
    """Partners of each vector across two blocks, and a node that its links lead to."""
    same = right is left
    a, b = _unit(left["vector"], width), _unit(right["vector"], width)
    near = np.concatenate([a[i : i + _STRIP] @ b.T >= least for i in range(0, len(a), _STRIP)])
    if same:
        np.fill_diagonal(near, False)
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(rows, columns)]
    ids = [left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]]
    sizes = [left["copies"].to_numpy()[rows], right["copies"].to_numpy()[columns]]
    low, most = [ids[0].copy(), ids[1].copy()], np.iinfo("i8").max
    moved = len(rows) > 0
    while moved:
        before = [x.copy() for x in low]
        for i in range(0, len(rows), _STRIP):
            low[0][i : i + _STRIP] = np.minimum(low[0][i : i + _STRIP], np.where(near[i : i + _STRIP], low[1], most).min(axis=1))
        for i in range(0, len(columns), _STRIP):
            low[1][i : i + _STRIP] = np.minimum(low[1][i : i + _STRIP], np.where(near[:, i : i + _STRIP].T, low[0], most).min(axis=1))
        moved = any((x != y).any() for x, y in zip(low, before))
    links = [(near * sizes[1]).sum(axis=1), (near * sizes[0][:, None]).sum(axis=0)]
    sides = range(1 if same else 2)
    return pa.table([np.concatenate([x[s] for s in sides]).astype("i8") for x in (ids, links, low)], schema=_LINK_SCHEMA)


def near_vectors(vectors: DataFrame, least: float = 0.95, centres: int = CENTRES, block: int = BLOCK) -> DataFrame:
    """Links between all ``vectors`` (``vec_id``, ``embedding``) of cosine ``least`` or more.

    A cover tree is built on ``centres`` vectors and every vector goes to its
    nearest leaf. The tree's true covering radii then tell which pairs of leaves
    may hold links; only these are compared, in blocks of at most ``block``
    vectors, in double precision. Equal vectors are compared once.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id that links
    lead to, itself included) and ``kept`` (whether that is the vector itself).
    Vectors that are null, all zero or hold null or non-finite numbers link with
    nothing; shorter vectors count as filled up with zeros. An empty table gives
    an empty result.
    """
    numbers = F.col("embedding").cast("array<double>")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists(numbers, lambda x: x != 0), F.lit(False))
    same = F.when(usable, F.concat_ws("-", F.xxhash64(numbers), F.xxhash64(F.lit(1), numbers)))
    single = vectors.schema["embedding"].dataType.elementType == T.FloatType()
    vector = F.col("embedding") if single else numbers
    keyed = vectors.select("vec_id", F.when(usable, vector).alias("vector"), same.alias("same"))
    classes = stored(
        keyed.where("same IS NOT NULL AND vec_id IS NOT NULL").groupBy("same")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(centres).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = classes.agg(F.max(F.size("vector"))).first()[0]
    points = _unit(sample["vector"], width)
    tree = cover_tree(points)
    leaves = np.array(leaf_centres(tree))
    centres_of_leaves = points[leaves].T

    def nearest(batches):
        for batch in batches:
            closeness = _unit(batch["vector"], width) @ centres_of_leaves
            gaps = np.sqrt(np.maximum(0, 2 - 2 * closeness.max(axis=1)))
            yield pa.record_batch([batch["node"], batch["copies"], batch["vector"], pa.array(leaves[closeness.argmax(axis=1)]), pa.array(gaps)],
                                  names=["node", "copies", "vector", "leaf", "gap"])

    placed = stored(
        classes.select("node", "copies", "vector").mapInArrow(nearest, f"node long, copies long, vector array<{'float' if single else 'double'}>, leaf long, gap double"),
        "vector-leaves",
    )
    found = {r["leaf"]: r for r in placed.groupBy("leaf").agg(F.count("*").alias("n"), F.max("gap").alias("radius")).collect()}
    radii = np.array([found[i]["radius"] if i in found else 0.0 for i in range(len(points))])
    order, pairs = near_leaves(tree, points, radii, float(np.sqrt(2 - 2 * least)))
    compared = placed.sparkSession.createDataFrame(*_plan(order, pairs, {k: r["n"] for k, r in found.items()}, block))
    links = stored(_compare(placed, compared, least, width), "vector-links")

    partners = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    results = (
        classes.select("same", "node", "copies").join(partners, "node", "left").join(components, "node", "left")
        .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = keyed.where("same IS NOT NULL").select("vec_id", "same").join(results, "same").drop("same")
    alone = keyed.where("same IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _plan(order: list[int], pairs: set[tuple[int, int]], sizes: dict[int, int], block: int) -> tuple[list[tuple], str]:
    """Which group and how many blocks each leaf falls in, and the groups to compare it with.

    Neighbouring small leaves form one group; a large leaf is a group of several
    blocks. The table has at most one row per pair of leaf and group.
    """
    group, room, groups, blocks = -1, 0, {}, {}
    for leaf in order:
        n = sizes.get(leaf, 0)
        if n > room or group < 0:
            group, room = group + 1, max(block, n)
            blocks[group] = -(-max(1, n) // block)
            room = block if n <= block else n
        groups[leaf] = group
        room -= n
    met = {(groups[a], groups[b]) for a, b in pairs} | {(groups[b], groups[a]) for a, b in pairs}
    rows = [(leaf, g, blocks[g], other, blocks[other]) for leaf, g in groups.items() for other in blocks if (g, other) in met]
    return rows, "leaf long, own int, own_blocks int, other int, other_blocks int"


def _compare(placed: DataFrame, compared: DataFrame, least: float, width: int) -> DataFrame:
    """Compare the blocks of all groups that meet, each pair of blocks in one task."""
    own = F.struct(F.col("own").alias("g"), F.pmod(F.xxhash64("node"), F.col("own_blocks")).cast("int").alias("b"))
    others = F.sequence(F.lit(0), F.col("other_blocks") - 1)
    sided = (
        placed.join(F.broadcast(compared), "leaf").select("node", "copies", "vector", own.alias("mine"), "other", F.explode(others).alias("b"))
        .withColumn("theirs", F.struct(F.col("other").alias("g"), "b"))
        .select("node", "copies", "vector", F.least("mine", "theirs").alias("one"), F.greatest("mine", "theirs").alias("two"), (F.col("mine") > F.col("theirs")).alias("second"))
    )

    def links(table: pa.Table) -> pa.Table:
        second = np.asarray(table["second"])
        if table["one"][0].as_py() == table["two"][0].as_py():
            return _linked(table, table, least, width)
        left, right = table.filter(pa.array(~second)), table.filter(pa.array(second))
        return _linked(left, right, least, width) if left.num_rows and right.num_rows else _LINK_SCHEMA.empty_table()

    return sided.groupBy("one", "two").applyInArrow(links, "node long, links long, low long")
