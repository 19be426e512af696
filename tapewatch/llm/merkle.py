"""A signed-off list of documents: a tree of hashes, and for each document the
proof that it belongs to the tree's root.

The documents of a source are the leaves of its tree in the order of their ids;
each `FANOUT` neighbours are hashed together, level by level, until one hash is
left, and the sources' last hashes form the top tree in the same way. Whoever
knows the root can check a document with the hashes beside its way up.

These ways are put together by pointer jumping. At first each node knows the
hashes beside it, which lead to its parent. Joining each node with the one that
its hashes lead to doubles the distance, so a tree of a billion leaves takes
five joins, and nodes that no leaf will need are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.work import saved

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves that share a copy of an ancestor in joins; 3 to the power of 9.
NEIGHBOURS = FANOUT**9
STEPS = "array<struct<before: binary, after: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of strings one after the other, as bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hex_text(value: Column | str) -> Column:
    """Bytes in lower-case hexadecimal digits."""
    return F.lower(F.hex(value))


def leaf_hash(columns: dict[str, Column | str] | None = None, fields: tuple[str, ...] = FIELDS) -> Column:
    """The hash of a row's `fields`, each with its length in bytes or `-` if null;
    `columns` gives fields that are to be taken from elsewhere."""

    def written(field: str) -> Column:
        value = (columns or {}).get(field, field)
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(written, fields))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: digest(hex_text(step["before"]), hex_text(node), hex_text(step["after"])))


def proof_hash(proof: Column | str) -> Column:
    """The hash of all hashes of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(hex_text(step["before"]), hex_text(step["after"]))), ""), 256)


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with `idx`, their place in their `tree`, `leaves`, the tree's size,
    and `height`, its levels above the leaves.

    Rows are dealt by ranges, and each range adds what the earlier ones hold, so
    that a tree with most of the rows takes many tasks.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The last column deals out rows that are equal in all others.
    keys = ["tree", *order, "hash", "row"]
    ranged = leaves.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    at = F.monotonically_increasing_id()
    rows = saved(ranged.drop("row").withColumns({"range": F.shiftright(at, 33), "at": at.bitwiseAND(F.lit((1 << 33) - 1))}), "merkle-leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    starts = counts.select("tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"), F.sum("n").over(tree).alias("leaves"))
    height = F.size(F.filter(powers(), lambda power: power < F.col("leaves")))
    return rows.join(starts, ["tree", "range"]).withColumns({"idx": F.col("at") + F.col("start"), "height": height}).drop("range", "at", "start")


def grown(leaves: DataFrame, kept: list[str]) -> tuple[DataFrame, DataFrame]:
    """Every node below its tree's root with the hashes beside it, and each tree's
    root. `kept` are the columns that leaves keep."""
    kept_type = leaves.select(*kept).schema
    levels = leaves.agg(F.max("height")).first()[0] or 0
    node = ["tree", "leaves", "height"]
    nodes, level = leaves.select(*node, "idx", "hash", F.struct(*kept).alias("kept")), 0
    steps = nodes.where("height = 0").select(*node, F.lit(0).alias("level"), "idx", "kept", F.array().cast(STEPS).alias("proof"))
    roots = nodes.where("height = 0").select(*node, "hash")
    while level < levels:
        # No more than FANOUT nodes come together here.
        runs = nodes.where(F.col("height") > level).groupBy(*node, F.expr(f"idx div {FANOUT}").alias("up")).agg(
            F.sort_array(F.collect_list(F.struct("idx", "hash", "kept"))).alias("run"))
        runs = saved(runs.withColumn("hash", digest(F.array_join(F.transform("run", lambda x: hex_text(x["hash"])), ""))), "merkle-level")

        def beside(side) -> Column:
            return F.aggregate(F.filter("run", side), F.lit(b""), lambda all_, x: F.concat(all_, x["hash"]))

        one = runs.select("*", F.explode("run").alias("one"))
        step = F.struct(beside(lambda x: x["idx"] < F.col("one.idx")).alias("before"), beside(lambda x: x["idx"] > F.col("one.idx")).alias("after"))
        steps = steps.unionByName(one.select(*node, F.lit(level).alias("level"), "one.idx", "one.kept", F.array(step).cast(STEPS).alias("proof")))
        level += 1
        nodes = runs.select(*node, F.col("up").alias("idx"), "hash", F.lit(None).cast(kept_type).alias("kept"))
        roots = roots.unionByName(nodes.where(F.col("height") == level).select(*node, "hash"))
    return steps, roots


def powers() -> Column:
    """FANOUT to the power of each level, up to what 64 bits hold."""
    return F.array(*[F.lit(FANOUT**level).cast("long") for level in range(40)])


def power(level: Column) -> Column:
    return F.element_at(powers(), (level + 1).cast("int"))


def jumped(steps: DataFrame, levels: int) -> DataFrame:
    """Each leaf with its whole way to the root of its tree as `proof`."""
    reach = 1
    while reach < levels:
        lower = steps.where(F.col("level") % (2 * reach) == 0)
        upper = steps.where(F.col("level") % (2 * reach) == reach)
        # An ancestor of very many leaves has a copy for each so many of them, lest they meet in one task.
        first, last = F.col("idx") * power(F.col("level")), F.least((F.col("idx") + 1) * power(F.col("level")), "leaves") - 1
        copies = F.sequence(F.floor(first / NEIGHBOURS), F.floor(last / NEIGHBOURS))
        upper = upper.select("tree", F.col("level").alias("to_level"), F.col("idx").alias("to_idx"), F.col("proof").alias("further"), F.explode(copies).alias("part"))
        lower = lower.withColumns({"to_level": F.col("level") + reach, "to_idx": F.expr(f"idx div {FANOUT**reach}"), "part": F.floor(first / NEIGHBOURS)})
        met = lower.join(upper, ["tree", "to_level", "to_idx", "part"], "left")
        whole = F.concat("proof", F.coalesce("further", F.array().cast(STEPS)))
        steps = saved(met.select("tree", "leaves", "height", "level", "idx", "kept", whole.alias("proof")), "merkle-jump")
        reach *= 2
    return steps.where("level = 0").select("tree", "leaves", "idx", "kept.*", "proof")


def proofs(leaves: DataFrame, order: list[str], kept: list[str]) -> tuple[DataFrame, DataFrame]:
    """Each leaf's `kept` columns and `proof`, and each tree's root."""
    rows = placed(leaves, order)
    steps, roots = grown(rows, kept)
    return jumped(steps, rows.agg(F.max("height")).first()[0] or 0), roots


def merkle_manifest(docs: DataFrame, leaf: Column | None = None, id_col: str = "doc_id", source_col: str = "source",
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """Each document's `doc_id`, `leaf`, `subroot` (of its source), `root` and
    `proof`, hashes as bytes, and the columns of `keep`.

    A null source is a source, before all others, and a null id comes first in
    its source. Repeated rows and ids are leaves of their own, ordered by hash.
    An empty table gives no rows. Other columns are left out.
    """
    extra = list(keep or {})
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))  # never null, in the same order
    leaves = docs.select(source.alias("tree"), F.col(id_col).alias("doc_id"), (leaf_hash() if leaf is None else leaf).alias("hash"),
                         *[column.alias(name) for name, column in (keep or {}).items()])
    below, subroots = proofs(leaves, ["doc_id"], ["doc_id", "hash", *extra])
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash", F.col("leaves").alias("documents"))
    above, roots = proofs(sources, ["source"], ["source", "hash", "documents"])
    top = above.select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), F.col("proof").alias("further"),
                       F.explode(F.sequence(F.lit(0), F.floor((F.col("documents") - 1) / NEIGHBOURS))).alias("part"))
    root = roots.first()
    found = below.withColumn("part", F.floor(F.col("idx") / NEIGHBOURS)).join(top, ["tree", "part"])
    return found.select("doc_id", F.col("hash").alias("leaf"), "subroot", F.lit(bytes(root["hash"]) if root else None).cast("binary").alias("root"),
                        F.concat("proof", "further").alias("proof"), *extra)
