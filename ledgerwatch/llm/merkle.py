"""A Merkle manifest of a dataset: one root for all of it, and a short proof for each record.

Every record has a digest, the leaf. The leaves of a group stand in order, and runs of
eight are hashed into their parents until one digest is left, the group's root. The roots
of all groups form a tree of the same kind above them. Who knows the root alone can check
any single record with the digests beside its way up.

The trees are built in aligned blocks of 512 nodes. A block keeps each of its levels as
one string of hexadecimal digits. Substrings of eight digests give the parents, and the
substrings on both sides of a node are its siblings. The blocks' roots are the nodes of
the next, 512 times smaller pass, so no task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.operators.joins import skew_safe_lookup
from ledgerwatch.session import materialize

#: Nodes that are hashed into one parent.
RUN = 8
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
#: Characters of a digest.
DIGITS = 64

PATH = "array<struct<left: binary, right: binary>>"


def digest(data: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(data, 256)


def record_digest(*values: Column) -> Column:
    """The leaf of a record: the digest of its values, each with its length in bytes before it.

    A null value counts as ``-``, which no other value looks like.
    """
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _parents(level: Column) -> Column:
    """The next level of a block: the digests of every eight digests in a row."""
    last = F.floor((F.octet_length(level) - 1) / (RUN * DIGITS)).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: digest(F.substring(level, i * (RUN * DIGITS) + 1, F.lit(RUN * DIGITS))))
    return F.array_join(runs, "").cast("binary")


def _siblings(levels: Column, place: Column) -> Column:
    """The path of the node at ``place`` (from 0): what stands left and right of it in its run, level by level."""

    def beside(level: Column, k: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(float(RUN)), k)).cast("int")
        within = node % RUN
        left = F.substring(level, (node - within) * DIGITS + 1, within * DIGITS)
        right = F.substring(level, (node + 1) * DIGITS + 1, (RUN - 1 - within) * DIGITS)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(levels, beside)


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``size``, the number of leaves in the tree, and ``place``, the leaf's rank in it from 0.

    Rows (tree, key, leaf, record) are ordered by key, nulls first, and then by leaf. They
    are sorted in ranges over all trees, so one large tree is spread over many tasks.
    """
    row = F.monotonically_increasing_id()
    order = ["tree", "key", "leaf"]
    # The last key only spreads equal leaves, whose order makes no difference.
    ranged = leaves.withColumn("row", row).repartitionByRange(*order, "row").sortWithinPartitions(*order).drop("row", "key")
    # Spark's row ids hold the partition above the lower 33 bits, and count up inside it.
    stored = materialize(ranged.withColumn("row", row), "leaves").withColumn("part", F.shiftright("row", 33))
    parts = stored.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", "first", before.alias("start"), F.sum("n").over(tree).alias("size"))
    return stored.join(starts, ["tree", "part"]).select("tree", "size", (F.col("start") + F.col("row") - F.col("first")).alias("place"), "leaf", "record")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block: tree, size, block, records (place, record), levels and top.

    A tree that fits into one block stops at its single root; other blocks go all levels up.
    """
    node = F.struct((F.col("place") % BLOCK).cast("int").alias("place"), "leaf", "record")
    listed = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    climbed = listed.withColumn("level_0", F.array_join("nodes.leaf", "").cast("binary"))
    for k in range(BLOCK_LEVELS):
        done = F.col("size") <= RUN**k
        climbed = climbed.withColumn(f"level_{k + 1}", F.when(~done, _parents(F.col(f"level_{k}"))))
    levels = [F.col(f"level_{k}") for k in range(BLOCK_LEVELS + 1)]
    return climbed.select(
        "tree",
        "size",
        "block",
        F.transform("nodes", lambda n: F.struct(n["place"].alias("place"), n["record"].alias("record"))).alias("records"),
        # The highest level is the block's root, which has no siblings in the block.
        F.filter(F.array(*(F.when(above.isNotNull(), own) for own, above in zip(levels, levels[1:]))), lambda level: level.isNotNull()).alias("levels"),
        F.coalesce(*reversed(levels)).cast("string").alias("top"),
    )


def _trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """(blocks of every pass, roots) of the trees over rows (tree, key, leaf, record).

    ``roots`` has tree, size and root; sizes are numbers of leaves.
    """
    passes, roots = [], None
    nodes = _placed(leaves)
    while True:
        blocks = materialize(_blocks(nodes), "blocks")
        passes.append(blocks)
        # A tree's root is found in the pass in which the tree fits into one block.
        found = blocks.where(F.col("size") <= BLOCK).select("tree", F.pow(F.lit(BLOCK), len(passes) - 1).cast("long").alias("size"), F.col("top").alias("root"))
        roots = found if roots is None else roots.unionByName(found)
        open_trees = blocks.where(F.col("size") > BLOCK)
        if open_trees.isEmpty():
            return passes, roots
        nodes = open_trees.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.col("top").alias("leaf"), F.col("block").alias("record"))


def _paths(passes: list[DataFrame], tops: DataFrame | None = None) -> DataFrame:
    """(tree, record, path) of every leaf; with ``tops`` (tree, size, above, ...) also its other columns.

    Paths are put together from the highest pass down, by joins of whole blocks.
    """
    none = F.array().cast(PATH)
    upper = None
    for i in range(len(passes) - 1, -1, -1):
        blocks, more = passes[i], []
        if upper is not None:
            blocks = blocks.join(upper, ["tree", "block"], "left")
        if i == 0 and tops is not None:
            more = [c for c in tops.columns if c not in ("tree", "size", "above")]
            blocks = skew_safe_lookup(blocks.drop("size"), tops, ["tree"], "size")
        beyond = [F.coalesce(F.col(c), none) for c in ("upper", "above") if c in blocks.columns]
        each = F.transform("records", lambda r: F.struct(r["record"].alias("record"), F.concat(_siblings(F.col("levels"), r["place"]), *beyond).alias("path")))
        upper = blocks.select("tree", *more, F.inline(each))
        if i:
            upper = upper.select("tree", F.col("record").alias("block"), F.col("path").alias("upper"))
    return upper


def inclusion_proofs(records: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Prove that each record is part of the dataset: add ``subroot``, ``root`` and ``path``.

    Inside a group (null is one, too) records stand in the order of ``key``, nulls first
    and equal keys by their leaf. Groups stand in the order of their names' bytes, null
    first. ``path`` has one pair of strings for each level from the leaf to the root: the
    digests left and right of the way in their run of eight. Repeated rows are leaves of
    their own. An empty table gives an empty one.

    All columns of ``records`` are carried along, so leave large ones out.
    """
    # A prefix keeps the null group apart from the empty name, and before it.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(records.columns)))
    passes, roots = _trees(records.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), packed.alias("record")))
    roots = materialize(roots, "group-roots")
    above, top = _trees(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.struct("tree", "size", F.col("root").alias("subroot")).alias("record")))
    tops = _paths(above, top.select("tree", "size", "root")).select("record.*", "root", F.col("path").alias("above"))
    found = _paths(passes, tops)
    own = [F.col(f"record.c{i}").alias(c) for i, c in enumerate(records.columns) if c not in ("subroot", "root", "path")]
    return found.select(*own, "subroot", "root", "path")


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and from left to right."""
    sides = F.flatten(F.transform(path, lambda s: F.array(s["left"].cast("string"), s["right"].cast("string"))))
    return digest(F.array_join(sides, ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; any change of either gives another one."""
    return F.aggregate(path, leaf, lambda node, s: digest(F.concat(s["left"], node.cast("binary"), s["right"])))


def audited_copies(docs: DataFrame) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``docs`` has doc_id, source, lang, n_chars and text, and in ``received_text`` the text
    that came with the copy. The manifest covers the originals, grouped by language.
    Returns doc_id, the original's ``leaf``, its group's ``subroot``, the dataset's
    ``root``, a digest of the proof, the ``folded_root`` that the copy leads to with
    the original's siblings, and whether it is the root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", record_digest(*fields, F.col("text")).alias("leaf"), record_digest(*fields, F.col("received_text")).alias("received"))
    proofs = inclusion_proofs(leaves, "lang", "doc_id", "leaf")
    checked = proofs.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
