"""Merkle manifest of a dataset: one root hash that vouches for every record.

Records are leaves, hashed field by field.  Within each group they stand in
order, and every run of up to 16 consecutive nodes is hashed into a node of the
next level, until one is left: the group's subroot.  Subroots are joined in
the same way to the root.  The built levels are stored as rows: each inner node
holds its children's hashes, and the name of its parent and its seat there.

To check the records, a recursive query climbs from every leaf.  In each step
it folds the siblings in the node above with the hash carried so far, and goes
on to that node's parent.  A record that was altered ends at another root.  The
siblings themselves are appended on the way up only once for the leaves of one
run, which share them from there on, so a leaf's row stays small.  Groups of any size take one step for each factor of 16 in size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbering import exclusive_running_totals
from strata.llm.store import settings, settled, small

FAN = 16
TOP = ""  # the tree over the subroots; trees of groups have longer names

# One step up.  Leaves carry a hash, which is folded with its siblings in node n (32 bytes for each child); runs gather siblings.
_STEP = """
SELECT c.leaf_id, c.run, c.step + 1 AS step, n.parent AS node, n.parent_seat AS seat,
       coalesce(sha2(concat(lower(hex(substr(n.children, 1, 32 * c.seat))), c.folded,
                            lower(hex(substr(n.children, 32 * c.seat + 33)))), 256), c.folded) AS folded,
       CASE WHEN c.leaf_id IS NULL THEN concat(substr(n.children, 1, 32 * c.seat), substr(n.children, 32 * c.seat + 33)) END AS siblings
"""
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  {_STEP} FROM {{seats}} c LEFT JOIN {{nodes}} n ON c.node = n.node
  UNION ALL
  {_STEP} FROM climb c JOIN {{upper}} n ON c.node = n.node
)
SELECT leaf_id, run, step, folded, siblings FROM climb
"""


def record_hash(*values: Column) -> Column:
    """SHA-256 over the values as text, each after its length in bytes and a colon; null counts as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes`` (tree, n nodes in the tree's level, at, hash), lowest first, closed by an empty one."""
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        below = levels[-1] if levels else nodes
        runs = below.filter("n > 1").groupBy("tree", F.ceil(F.col("n") / FAN).alias("n"), F.expr(f"at div {FAN}").alias("run"))
        hashes = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda x: x["hash"])
        levels.append(settled(runs.agg(F.array_join(hashes, "").alias("text")).select(
            "tree", F.lit(len(levels) + 1).alias("level"), "n", F.col("run").alias("at"), F.sha2("text", 256).alias("hash"),
            F.unhex("text").alias("children")), "merkle-level"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``hash`` of the last node of each tree."""
    return reduce(DataFrame.union, [level.filter("n = 1").select("tree", "hash") for level in levels])


def _seated(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Adds ``parent``, the name of the node above, and the ``seat`` there; the root has no parent.

    ``tops`` gives the place of each tree's last node in the tree over the
    subroots: ``tree``, ``top_at``, and ``top_n``, the number of subroots.
    """
    def name(level: Column, at: str, tree: Column) -> Column:
        return F.concat_ws(".", level.cast("string"), F.expr(f"{at} div {FAN}").cast("string"), tree)

    within, above = F.col("n") > 1, F.col("top_n") > 1
    return nodes.join(small(tops), "tree", "left").select(
        *nodes.columns,
        F.when(within, name(F.col("level") + 1, "at", F.col("tree"))).when(above, name(F.lit(1), "top_at", F.lit(TOP))).alias("parent"),
        F.when(within, F.col("at") % FAN).when(above, F.col("top_at") % FAN).cast("int").alias("seat"))


def audited(docs: DataFrame, fields: list[str], altered: dict[str, Column], group: str = "source",
            order: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    A leaf is the hash of ``fields``.  ``altered`` maps fields to the values that
    a receiver holds instead; ``folded_root`` is where the climb from those
    ends, and ``verified`` whether that is the root.  ``proof_sha256`` is the
    hash of all siblings met on the way up, each as text, left to right.

    Groups are in byte order, null first.  Within a group rows are in
    ascending ``order``, null first; rows that repeat a value are in order of
    their hashes, so the root does not depend on how the rows were stored.  No
    rows give no rows; a single row is its own root, with an empty proof.
    """
    spark = docs.sparkSession
    hashed = settled(docs.select(
        F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0")).alias("tree"), F.col(order).alias("id"),
        record_hash(*[F.col(f) for f in fields]).alias("hash"),
        record_hash(*[altered.get(f, F.col(f)) for f in fields]).alias("held")), "merkle-hashes")
    place = F.struct("id", "hash", F.monotonically_increasing_id().alias("leaf_id"))
    placed = settled(exclusive_running_totals(hashed.select("tree", place.alias("place"), "held", F.lit(1).alias("one")),
                                              ["tree"], "place", ["one"]), "merkle-places")
    groups = settled(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), "merkle-groups")
    leaves = placed.join(small(groups), "tree").select(
        "tree", F.lit(0).alias("level"), "n", F.col("one_before").alias("at"), "place.*", "held")
    levels = _levels(leaves)

    subroots = settled(_roots([leaves, *levels]), "merkle-subroots")
    ranked = exclusive_running_totals(subroots.withColumn("one", F.lit(1)), [], "tree", ["one"])
    tops = settled(ranked.select("tree", F.col("one_before").alias("top_at"), F.lit(subroots.count()).alias("top_n"), "hash"), "merkle-tops")
    first = tops.select(F.lit(TOP).alias("tree"), F.col("top_n").alias("n"), F.col("top_at").alias("at"), "hash")
    over = _levels(first)
    root = _roots([first, *over]).first()

    places = tops.drop("hash")
    name = F.concat_ws(".", F.col("level").cast("string"), F.col("at").cast("string"), "tree").alias("node")
    rows = [_seated(level, places).select(name, "children", "parent", F.col("seat").alias("parent_seat")) for level in levels + over]
    nodes = settled(reduce(DataFrame.union, rows), "merkle-nodes")
    upper = settled(reduce(DataFrame.union, rows[1:]), "merkle-upper-nodes")
    seated = settled(_seated(leaves, places).select("leaf_id", "held", F.col("parent").alias("node"), "seat", "tree", "id", "hash"), "merkle-seats")
    none, start = F.lit(None), F.lit(0).alias("step")
    runs = nodes.join(seated.select("node").distinct(), "node", "left_semi")
    seats = seated.select("leaf_id", none.cast("string").alias("run"), start, "node", "seat", F.col("held").alias("folded")).union(
        runs.select(none.cast("long"), "node", start, "parent", "parent_seat", none.cast("string")))
    # The number of rows that a recursion may give is limited by default; here it is known: one for each climber and level.
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "-1"}):
        climbed = settled(spark.sql(CLIMB_SQL, seats=seats, nodes=nodes, upper=small(upper)), "merkle-climbs")
    folded = climbed.filter("leaf_id IS NOT NULL").groupBy("leaf_id").agg(F.max_by("folded", "step").alias("folded_root"))
    gathered = climbed.filter("leaf_id IS NULL").groupBy(F.col("run").alias("node")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("step", "siblings"))), lambda x: F.lower(F.hex(x["siblings"]))), "").alias("above"))
    beside = F.concat(F.expr("substr(children, 1, 32 * seat)"), F.expr("substr(children, 32 * seat + 33)"))
    proof = F.concat(F.coalesce(F.lower(F.hex(beside)), F.lit("")), F.coalesce("above", F.lit("")))
    known = nodes.select("node", "children").join(gathered, "node")
    top = F.lit(root["hash"] if root else None).cast("string")
    proved = seated.join(known, "node", "left").select("leaf_id", "tree", "id", "hash", F.sha2(proof, 256).alias("proof_sha256"))
    return proved.join(folded, "leaf_id").join(small(subroots.withColumnRenamed("hash", "subroot")), "tree").select(
        F.col("id").alias(order), F.col("hash").alias("leaf"), "subroot", top.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == top).alias("verified"))
