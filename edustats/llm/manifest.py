"""A Merkle manifest of a document table: one hash that vouches for every row.

The rows of each source, in order of their key, are the leaves of a tree whose
nodes hash three nodes of the level below; the roots of the sources are the
leaves of a last tree above them. Built levels are stored as node rows that
name their parent and hold the hashes of their siblings. A recursive query
then climbs from every leaf at once: at each step it hashes what it carries
with the siblings found, so that a changed row arrives at another root.

All hashes are SHA-256 over text, digests taken as lower-case hex digits.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm.tables import read_table, remainder, store
from edustats.session import new_work_path

RUN = 3  # nodes hashed into one of the next level
BROADCAST_NODES = 20_000  # upper nodes, under 300 bytes each, sent to every task
HEIGHTS = 64  # more than any tree has
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ABOVE = -1  # number of the tree that joins the sources

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT leaf_no, node, step, folded, siblings, leaves_lower FROM {leaves}
    UNION ALL
    SELECT c.leaf_no, n.parent, c.step + 1,
           unhex(sha2(concat(lower(hex(n.before)), lower(hex(c.folded)), lower(hex(n.after))), 256)),
           concat(n.before, n.after), n.leaves_lower
    FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT * FROM climb"""


def row_hash(*values: Column) -> Column:
    """The hash of a row: each value as its number of UTF-8 bytes, a colon and
    the value, or as a hyphen if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def numbered(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """Stored ``leaves`` with ``leaf_no`` (unique, ascending by group and order),
    ``place`` in the group, from 0, the group's ``size`` and its number ``tree``.

    Rows are sorted in ranges, so a group with most of the rows is spread over
    many tasks; only the number of rows of each range and group is added up.
    """
    ranged = store(leaves.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("leaf_no", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("leaf_no", 33)
    counts = ranged.groupBy(part.alias("part"), F.col(group).alias("of")) \
        .agg(F.min("leaf_no").alias("low"), F.count("*").alias("n"))
    counts = counts.withColumns({
        "before": F.expr("sum(n) over (partition by of order by part) - n"),
        "size": F.expr("sum(n) over (partition by of)"),
        "tree": F.expr("min(low) over (partition by of)")})
    return ranged.join(counts, (part == counts.part) & ranged[group].eqNullSafe(counts["of"])) \
        .select(*ranged.columns, (F.col("before") + F.col("leaf_no") - F.col("low")).alias("place"), "size", "tree")


def build_levels(leaves: DataFrame, path: str, height: int = 0) -> DataFrame:
    """Store the levels above ``leaves`` (``tree, place, size, node, hash``) under
    ``path`` and return them: a row for each run, with the ``run`` itself, the
    ``hash`` made of it, and the ``node``, ``place`` and ``size`` of the new level.
    A tree is finished at the level whose ``size`` is 1.

    A node is numbered by its first leaf and its height, counted from ``height``."""
    spark = leaves.sparkSession
    most = leaves.agg(F.max("size")).first()[0] or 0
    rows, kind = leaves.select("tree", "place", "size", "node", "hash"), None
    while most > 1 or kind is None:
        height, most = height + 1, -(-most // RUN)
        runs = rows.where("size > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("place")).agg(
            F.first(F.expr(f"(size + {RUN - 1}) div {RUN}")).alias("size"),
            F.array_sort(F.collect_list(F.struct("place", "node", "hash"))).alias("run"))
        runs = runs.withColumns({
            "node": F.expr(f"run[0].node div {HEIGHTS} * {HEIGHTS} + {height}"),
            "hash": F.unhex(F.sha2(F.array_join(F.transform("run.hash", lambda h: F.lower(F.hex(h))), ""), 256))})
        runs.write.parquet(f"{path}/height={height}")
        kind = runs.schema
        rows = spark.read.schema(kind).parquet(f"{path}/height={height}")
    return spark.read.schema(kind.add("height", "integer")).parquet(path)


def node_rows(levels: DataFrame) -> DataFrame:
    """Every node below another: itself, its ``parent``, and the hashes ``before``
    and ``after`` it in their run."""
    def joined(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(b""), lambda all_, h: F.concat(all_, h))
    own = levels.select("size", "height", F.col("node").alias("parent"), F.col("run.hash").alias("hashes"),
                        F.posexplode("run.node").alias("i", "node"))
    return own.select("node", "parent", "size", "height", joined(F.slice("hashes", F.lit(1), F.col("i"))).alias("before"),
                      joined(F.slice("hashes", F.col("i") + 2, F.lit(RUN))).alias("after"))


@contextmanager
def _long_recursion(spark: SparkSession):
    """Recursive queries run in here may return more rows than the default limit."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def proofs(hashes: DataFrame, group: str, key: str) -> DataFrame:
    """What the manifest of ``hashes`` says about each of its rows.

    ``hashes`` has ``leaf``, the hash of a row when the manifest was made,
    ``seen``, its hash now, and the columns named by ``group`` and ``key``. Returns
    these with ``subroot`` (of the group), ``root``, ``proof_sha256`` (the hash of all
    siblings on the way up), ``folded_root`` (the root that ``seen`` leads to) and
    ``verified``. Null groups and keys come first; rows with equal keys are
    ordered by their hashes. No rows give no rows.
    """
    spark = hashes.sparkSession
    binary = hashes.select(F.col(group).alias("group"), F.col(key).alias("key"), F.unhex("leaf").alias("hash"),
                           F.unhex("seen").alias("seen"))
    leaves = store(numbered(store(binary, "row-hashes"), "group", "key", "hash", "seen")
                   .withColumn("node", F.col("leaf_no") * HEIGHTS), "numbered")
    levels = build_levels(leaves, new_work_path(spark, "manifest"))
    columns = (F.col("tree").alias("below"), "node", "hash")
    subroots = store(leaves.where("size = 1").select(*columns).union(levels.where("size = 1").select(*columns))
                     .withColumn("all", F.lit(ABOVE)), "subroots")
    tops = numbered(subroots, "all", "below").withColumn("tree", F.lit(ABOVE))
    above = build_levels(tops, new_work_path(spark, "manifest"), HEIGHTS // 2)
    root = above.where("size = 1").select("hash").union(subroots.select("hash")).first()

    # Nodes low in the source trees are many, but each has few leaves below it;
    # the others are few, and many leaves pass them.
    nodes = levels.groupBy("height").count().collect()  # a row for each level
    split = max((n.height for n in nodes if RUN * sum(m["count"] for m in nodes if m.height >= n.height) > BROADCAST_NODES),
                default=0)
    climb = leaves.select("leaf_no", "node", F.lit(0).alias("step"), F.col("seen").alias("folded"),
                          F.lit(None).cast("binary").alias("siblings"),
                          ((F.col("size") == 1) | F.lit(split == 0)).alias("leaves_lower"))
    low = node_rows(levels.where(F.col("height") <= split)) \
        .withColumn("leaves_lower", (F.col("size") == 1) | (F.col("height") == split))
    high = store(node_rows(levels.where(F.col("height") > split)).unionByName(node_rows(above))
                 .withColumn("leaves_lower", F.lit(True)), "upper-nodes")
    if high.count() <= BROADCAST_NODES:
        high = F.broadcast(high)
    with _long_recursion(spark):
        if split:
            climb = store(spark.sql(CLIMB, leaves=climb, nodes=low), "climb")
        upper = spark.sql(CLIMB, leaves=climb.where("leaves_lower").withColumn("siblings", F.lit(None).cast("binary")), nodes=high)
        steps = store(climb.where("not leaves_lower or siblings is not null").union(upper).groupBy("leaf_no").agg(
            F.max_by("folded", "step").alias("folded"),
            F.array_sort(F.collect_list(F.when(F.col("siblings").isNotNull(), F.struct("step", "siblings")))).alias("way"))
            .select("leaf_no", "folded", F.sha2(F.array_join(F.transform("way.siblings", lambda s: F.lower(F.hex(s))), ""), 256).alias("proof")),
            "proofs")

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))
    subroots = subroots.select(F.col("below").alias("tree"), F.col("hash").alias("subroot"))
    return leaves.join(steps, "leaf_no").join(subroots, "tree").select(
        F.col("group").alias(group), F.col("key").alias(key), text("hash").alias("leaf"), text("seen").alias("seen"),
        text("subroot").alias("subroot"), F.lower(F.hex(F.lit(bytes(root[0]) if root else None))).alias("root"),
        F.col("proof").alias("proof_sha256"), text("folded").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents, tried on a copy in which every second
    document, by the checksum of its id, has lost its line breaks."""
    docs = read_table(spark, folder, "documents")
    joined = F.when(remainder(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    hashes = docs.select("doc_id", "source", row_hash(*(F.col(f) for f in FIELDS)).alias("leaf"),
                         row_hash(*(F.col(f) for f in FIELDS[:-1]), joined).alias("seen"))
    return proofs(hashes, "source", "doc_id") \
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
