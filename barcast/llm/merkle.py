"""A Merkle tree over a dataset: one root that changes with any value, and a short proof for each row.

Leaves are the rows' digests. Within each source they ascend by identifier, and every ``FAN_OUT`` consecutive
nodes hash into one until a single node is left, the source's subroot. The subroots form the top tree in the
same way. Each run of siblings is stored as one node row that names its parent run and its place there.

To check rows, a recursive query climbs from every run of leaves: each step joins the parent run, appends the
siblings found there to the proof and folds the rows' digests, which then arrive at the root. Rows of one run
share everything above it, so they climb in one record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.common import TableFolder

FAN_OUT = 16
#: Characters of a digest in hexadecimal.
HEX = 64
#: Tree number of the tree above the sources.
TOP = -1
#: Spark ends a recursive query beyond this many rows, a million by default.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value's part of its row's digest: length in bytes, colon, text; ``-`` if null. No two rows write alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(df: DataFrame, columns: list[str], replaced: dict[str, Column] | None = None) -> Column:
    """Digest of a row's ``columns`` in order, some of them ``replaced``."""
    return digest(*[field((replaced or {}).get(c, df[c])) for c in columns])


def numbered(df: DataFrame, group: str, order: list[str], tables: TableFolder, name: str) -> DataFrame:
    """``df`` with ``place``, each row's number from 0 within its ``group``, and the group's ``size``.

    Rows are sorted by range over all partitions, and a partition's rows of a group are counted after those of
    the partitions before it. A group that holds a third of all rows is thus spread like any other.
    """
    at = F.monotonically_increasing_id()
    ranged = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumns({"part": F.shiftright(at, 33), "line": at.bitwiseAND(F.lit((1 << 33) - 1))}))
    rows = tables.keep(name, ranged)
    whole = Window.partitionBy("of_group")
    starts = (rows.groupBy(F.col(group).alias("of_group"), F.col("part").alias("of_part"))
              .agg(F.min("line").alias("first_line"), F.count(F.lit(1)).alias("n"))
              .withColumns({"before": F.sum("n").over(whole.orderBy("of_part")) - F.col("n"), "size": F.sum("n").over(whole)}))
    return (rows.join(starts, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part")))
            .withColumn("place", F.col("before") + F.col("line") - F.col("first_line"))
            .drop("of_group", "of_part", "part", "line", "first_line", "n", "before"))


def grow(nodes: DataFrame, level: int, tables: TableFolder, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from ``tree, place, size, hash`` up: their runs by level, and each tree's last node as ``tree, hash``.

    A run is ``tree, level, run, hashes, size``, where ``size`` is the number of nodes in its level. The loop
    runs once per level, so as often as the largest tree is high.
    """
    runs, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", "hash"))
        open_nodes = nodes.where("size > 1")
        if open_nodes.isEmpty():
            return runs, reduce(DataFrame.union, tops)
        members = F.array_sort(F.collect_list(F.struct("place", "hash")))
        grouped = open_nodes.groupBy("tree", "size", run_of("place")).agg(F.array_join(members["hash"], "").alias("hashes"))
        runs.append(tables.keep(f"{name}-{level}", grouped.select("tree", F.lit(level).alias("level"), "run", "hashes", "size")))
        nodes = runs[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"), F.sha2("hashes", 256).alias("hash"))
        level += 1


def run_of(place: str) -> Column:
    return F.floor(F.col(place) / FAN_OUT).alias("run")


def parent(n_trees: int) -> list[Column]:
    """Where a run of ``tree, level, run, size`` hangs: the parent run and the place there, all null at the root."""
    inside, below_top = F.col("size") > FAN_OUT, (F.col("tree") != TOP) & F.lit(n_trees > 1)
    place = F.when(inside, F.col("run")).when(below_top, F.col("tree"))
    return [F.when(inside, F.col("tree")).when(below_top, F.lit(TOP)).cast("long").alias("up_tree"),
            F.when(inside, F.col("level") + 1).when(below_top, 0).alias("up_level"),
            F.floor(place / FAN_OUT).alias("up_run"), (place % FAN_OUT).cast("int").alias("up_place")]


def left(hashes: str, place: Column) -> Column:
    """The digests before ``place`` in a run."""
    return F.substring(hashes, F.lit(1), place * HEX)


def right(hashes: str, place: Column) -> Column:
    return F.substring(hashes, (place + 1) * HEX + 1, F.lit(FAN_OUT * HEX))


CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT tree, run, folded, CAST('' AS STRING) AS proof, up_tree, up_level, up_run, up_place FROM {{leaf_runs}}
  UNION ALL
  SELECT c.tree, c.run,
         transform(c.folded, h -> sha2(concat(left(r.hashes, c.up_place * {HEX}), h, substr(r.hashes, (c.up_place + 1) * {HEX} + 1)), 256)),
         concat(c.proof, left(r.hashes, c.up_place * {HEX}), substr(r.hashes, (c.up_place + 1) * {HEX} + 1)),
         r.up_tree, r.up_level, r.up_run, r.up_place
  FROM climb c JOIN {{nodes}} r ON c.up_tree = r.tree AND c.up_level = r.level AND c.up_run = r.run
)
SELECT tree, run, folded, proof FROM climb WHERE up_tree IS NULL
"""


def merkle_proofs(df: DataFrame, columns: list[str], found: dict[str, Column] | None = None,
                  id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Build the tree of ``df`` and check every row against it: ``id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``columns`` enter a row's digest in that order. ``found`` gives values of columns as a later reader finds
    them; a row is verified if these still lead to the root. Sources are ordered by their bytes, null first.
    Rows that share an identifier are ordered by digest, and each has its own leaf; equal rows are
    interchangeable. An empty table gives an empty result. Other columns are ignored.
    """
    spark = df.sparkSession
    tables = TableFolder(spark)
    rows = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                     row_digest(df, columns).alias("leaf"), row_digest(df, columns, found).alias("now"))
    rows = numbered(rows, "source", ["id", "leaf"], tables, "rows")
    sources = numbered(rows.select(F.col("source").alias("name"), F.lit(0).alias("all")).distinct(), "all", ["name"], tables, "sources")
    sources = tables.keep("trees", sources.select("name", F.col("place").alias("tree")))
    n_trees = sources.count()

    members = F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "now")))
    leaf_runs = (rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
                 .groupBy("tree", "size", run_of("place")).agg(members.alias("members"))
                 .select("tree", F.lit(0).alias("level"), "run", "size", "members", F.array_join(F.col("members.leaf"), "").alias("hashes")))
    leaf_runs = tables.keep("leaf_runs", leaf_runs)
    lone = F.col("size") == 1
    source_runs, subroots = grow(leaf_runs.select(
        "tree", F.col("run").alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
        F.when(lone, F.col("hashes")).otherwise(F.sha2("hashes", 256)).alias("hash")), 1, tables, "level")
    subroots = tables.keep("subroots", subroots.withColumnRenamed("hash", "subroot"))
    top_runs, top = grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("size"),
                                         F.col("subroot").alias("hash")), 0, tables, "top")
    root = (top.first() or [None, None])[1]
    nodes = spark.createDataFrame([], "tree long, level int, run long, hashes string, size long")
    nodes = reduce(DataFrame.union, [*source_runs, *top_runs], nodes).select("tree", "level", "run", "hashes", *parent(n_trees))

    folded = F.transform("members", lambda m, i: F.when(lone, m["now"]).otherwise(digest(left("hashes", i), m["now"], right("hashes", i))))
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = tables.keep("climbed", spark.sql(CLIMB, leaf_runs=leaf_runs.select("tree", "run", folded.alias("folded"), *parent(n_trees)), nodes=nodes))
    finally:
        spark.conf.set(ROW_LIMIT, before)
    tables.drop(*[name for name in tables.places if name not in ("leaf_runs", "subroots", "climbed")])

    return (leaf_runs.select("tree", "run", "hashes", F.posexplode("members").alias("at", "member"))
            .join(climbed, ["tree", "run"]).join(subroots, "tree")
            .select(F.col("member.id").alias(id_col), "member.leaf", "subroot", F.lit(root).alias("root"),
                    digest(left("hashes", F.col("at")), right("hashes", F.col("at")), F.col("proof")).alias("proof_sha256"),
                    F.col("folded")[F.col("at")].alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
