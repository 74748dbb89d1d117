"""A manifest of a dataset: a Merkle tree over all rows, and for every row a proof that leads to the root.

The rows of each group (a source, say) are numbered in order and form a tree in which up to 16 neighbours have one
parent; the groups' roots form a last tree in the same way. A parent is the SHA-256 of its children's digests as hex text.

Blocks of 256 neighbours build their own part of the tree. Then blocks swap roots in a butterfly: in round r a block meets
only those whose number differs in digit r (base 16), at most 16 in all, and each works out the shared parent itself. So
every block collects the siblings on its way up as it goes, and nothing has to be sent down again. No step gathers more
than 16 digests or one block, whatever the size of a group.

Rows whose group is null form a group of their own, before all others. Null order values come first. Repeated rows are
leaves of their own, side by side. An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendflow.session import stored

FANOUT = 16
BLOCK = FANOUT**2
STEPS = "array<struct<before:string,after:string>>"


def leaf(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text, or `-` where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(of: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It equals the manifest's root only for the leaf that was proven."""
    return F.aggregate(proof, of, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def _parent(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: _parent(F.slice(nodes, i * FANOUT + 1, FANOUT)))


def _siblings(nodes: Column, at: Column) -> Column:
    """The other nodes of the run of 16 that `at` belongs to."""
    place = at % FANOUT
    return F.struct(F.array_join(F.slice(nodes, at - place + 1, place), "").alias("before"), F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - place), "").alias("after"))


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """`rows` with each one's place in its group, `at`, and the group's size, `of`. `group` must not be null.

    Rows are sorted over all partitions and stored; then only the row counts of each partition and group are added up.
    """
    keys = [F.col(group), *(F.col(c).asc_nulls_first() for c in order)]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("part", group).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("part", group, (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("of"))
    return placed.join(runs, ["part", group]).withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def exchanged(parts: DataFrame, rounds: int) -> DataFrame:
    """Every part's way from its own `root` to that of its `tree`, in `rounds` rounds of swaps among parts.

    `parts` has tree, part (from 0), parts (in the tree) and root; the result also has `upper`, the proof's steps.
    """
    found = parts.withColumn("upper", F.array().cast(STEPS))
    for r in range(rounds):
        width = FANOUT**r
        subtree, member, last = F.expr(f"part div {width}"), F.col("part") % width, F.expr(f"(parts - 1) div {width}")
        # The last subtree may have fewer members than others; they also speak for those it lacks.
        speaks = F.when(subtree == last, F.sequence(member, F.lit(width - 1).cast("bigint"), F.col("parts") - last * width)).otherwise(F.array(member))
        met = Window.partitionBy("tree", F.expr(f"part div {width * FANOUT}"), "for").orderBy(subtree).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        found = found.select("*", F.explode(speaks).alias("for")).withColumn("nodes", F.collect_list("root").over(met))
        found = found.where(F.col("for") == member)
        step, grows = F.array(_siblings(F.col("nodes"), (subtree % FANOUT).cast("int"))), last > 0
        found = found.select(
            "tree", "part", "parts",
            F.when(grows, _parent(F.col("nodes"))).otherwise(F.col("root")).alias("root"),
            F.when(grows, F.concat("upper", step)).otherwise(F.col("upper")).alias("upper"),
        )
    return found


def _rounds(parts: DataFrame) -> int:
    most, rounds = parts.agg(F.max("parts")).first()[0] or 1, 0
    while FANOUT**rounds < most:
        rounds += 1
    return rounds


def prove(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Every row of `leaves` with its proof: row struct, subroot (of its group), root, proof array<struct<before, after>>.

    `digest` names the column with the rows' digests. A row's columns may have any name, but no map type.
    """
    named = F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"row.`{group}`").cast("string")), F.lit(""))  # null comes first
    rows = leaves.select(named).select(tree.alias("tree"), F.struct(*(F.col(f"row.`{c}`").alias(f"c{i}") for i, c in enumerate([*order, digest]))).alias("key"), "row")
    placed = numbered(rows, "tree", ["key"], "manifest-leaves")

    blocks = placed.groupBy("tree", F.expr(f"at div {BLOCK}").alias("part"), "of").agg(F.sort_array(F.collect_list(F.struct("at", "row"))).alias("rows"))
    blocks = blocks.withColumn("low", F.transform("rows", lambda x: x["row"][digest]))
    blocks = blocks.withColumn("high", F.when(F.col("of") > 1, _parents(F.col("low"))).otherwise(F.col("low")))
    root = F.when(F.col("of") > FANOUT, _parent(F.col("high"))).otherwise(F.col("high")[0])
    blocks = stored(blocks.select("tree", "part", "of", "rows", "low", "high", root.alias("root"), F.expr(f"(of - 1) div {BLOCK} + 1").alias("parts")), "manifest-blocks")

    parts = blocks.select("tree", "part", "parts", "root")
    ways = stored(exchanged(parts, _rounds(parts)), "manifest-groups")
    groups = numbered(ways.where("part = 0").select(F.lit(0).alias("all"), "tree", "root"), "all", ["tree"], "manifest-subroots")
    tops = groups.select(F.col("tree").alias("group"), F.col("root").alias("subroot"), F.lit(0).alias("tree"), F.col("at").alias("part"), F.col("of").alias("parts"), "root")
    names = tops.select(F.col("part").alias("number"), F.col("group").alias("tree"), "subroot")
    tops = exchanged(tops.select("tree", "part", "parts", "root"), _rounds(tops)).select(F.col("part").alias("number"), "root", F.col("upper").alias("top"))
    tops = names.join(tops, "number").drop("number")
    ways = ways.select("tree", "part", "upper").join(tops, "tree").select("tree", "part", "subroot", "root", F.concat("upper", "top").alias("upper"))

    def steps(i: Column) -> Column:
        low, high = F.array(_siblings(F.col("low"), i)), F.array(_siblings(F.col("high"), F.floor(i / FANOUT).cast("int")))
        none = F.array().cast(STEPS)
        return F.concat(F.when(F.col("of") > 1, low).otherwise(none), F.when(F.col("of") > FANOUT, high).otherwise(none))

    each = F.transform(F.sequence(F.lit(0), F.size("rows") - 1), lambda i: F.struct(F.col("rows")[i]["row"].alias("row"), steps(i).alias("lower")))
    proven = blocks.drop("root").join(ways, ["tree", "part"]).select("subroot", "root", "upper", F.inline(each))
    return proven.select("row", "subroot", "root", F.concat("lower", "upper").alias("proof"))
