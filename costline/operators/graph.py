"""Deals and clients: leads, estimates and jobs linked to each other, grouped into components.

Connected components are found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014). Each round is a pair of grouped minimums and joins over the edge
list; the number of rounds grows with the logarithm of the component size,
not its diameter. Each round's edges are checkpointed to the shared
checkpoint folder so lineage stays short and a lost executor recomputes one
round at most.

A component's label is its smallest node id. The edge list never gathers a
component's members into one task: a node with a huge neighbourhood only
appears as a hot key in joins against one-row-per-node tables, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions import normalize_key
from costline.plans.job_costing import revenue
from costline.sources.snapshots import work_root


def _ensure_checkpoint_dir(spark) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/costline-checkpoints")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(m, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    d = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
           .unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal only for the same set of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """``(a, label)`` for every node ``a`` that has a smaller one in its component: the smallest.

    ``edges`` has ``a`` and ``b``. Rounds continue until a round leaves the edge
    set unchanged.
    """
    _ensure_checkpoint_dir(edges.sparkSession)
    e = (edges.filter(F.col("a") != F.col("b"))
         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
         .distinct().checkpoint())
    before, now = None, _mark(e)
    while now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, _mark(e)
    return e.groupBy("a").agg(F.min("b").alias("label"))


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` with label = smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``a`` and ``b``.
    """
    star = component_stars(edges)
    return (nodes.join(star, nodes["node"] == star["a"], "left")
            .select("node", F.coalesce(F.col("label"), F.col("node")).alias("label")))


def _record_nodes(leads: DataFrame, estimates: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every lead, estimate and job once: ``node``, ``kind``."""
    record = lambda rows, prefix, key, kind: rows.select(
        F.concat(F.lit(prefix), key).alias("node"), F.lit(kind).alias("kind"))
    return (record(leads, "L:", "lead_id", "lead")
            .unionByName(record(estimates, "E:", "estimate_id", "estimate"))
            .unionByName(record(jobs, "J:", "job_id", "job"))
            .filter(F.col("node").isNotNull())
            .dropDuplicates(["node"]))


def _references(leads: DataFrame, estimates: DataFrame) -> DataFrame:
    """The references between records, whether or not both exist: ``a``, ``b``."""
    def link(df, left_prefix, left_col, right_prefix, right_col):
        return df.filter(F.col(right_col).isNotNull()).select(
            F.concat(F.lit(left_prefix), left_col).alias("a"),
            F.concat(F.lit(right_prefix), right_col).alias("b"))

    return (link(estimates, "E:", "estimate_id", "L:", "lead_id")
            .unionByName(link(estimates, "E:", "estimate_id", "J:", "job_id"))
            .unionByName(link(leads, "L:", "lead_id", "J:", "job_id")))


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``label`` of their component, by the links whose ends both exist.

    Ids are long texts and every round shuffles the edges several times. So nodes
    are numbered in the order of their ids, and the rounds only see numbers: the
    smallest number of a component is that of its smallest id.
    """
    _ensure_checkpoint_dir(nodes.sparkSession)
    numbered = nodes.orderBy("node").withColumn("n", F.monotonically_increasing_id()).checkpoint()
    end = lambda c: numbered.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"))
    edges = (links.join(end("a"), "a").select("n_a", "b").join(end("b"), "b")
             .select(F.col("n_a").alias("a"), F.col("n_b").alias("b")))
    linked = component_stars(edges)
    first = numbered.select(F.col("n").alias("label"), F.col("node").alias("first"))
    return (numbered.join(linked.join(first, "label"), F.col("n") == F.col("a"), "left")
            .select(*nodes.columns, F.coalesce("first", "node").alias("label")))


def deal_groups(leads: DataFrame, estimates: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per lead, estimate and job: its deal (component) id and size.

    Edges join an estimate to its lead and job and a lead to its job, only
    when both ends exist.
    """
    members = _grouped(_record_nodes(leads, estimates, jobs), _references(leads, estimates))
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (members.join(sizes, "label")
            .select("node", "kind", F.col("label").alias("group_id"), "group_size"))


def client_members(leads: DataFrame, estimates: DataFrame, jobs: DataFrame) -> DataFrame:
    """Which client each lead, estimate and job belongs to: ``node``, ``kind``, ``client_id``.

    Records belong together if one refers to the other, and leads also if they share
    an email address, or a phone number and a name. White space and case don't
    matter, and of phone numbers only the digits count. Leads that share something
    are each linked to the first of them, not to each other.
    """
    filled = lambda c: F.when(c != "", c)
    email, name = filled(normalize_key("email")), filled(normalize_key("name"))
    phone = filled(F.regexp_replace("phone", "[^0-9]", ""))
    shared = (F.array(F.struct(email.alias("x"), F.lit(None).cast("string").alias("y")), F.struct(phone.alias("x"), name.alias("y"))))
    keyed = (leads.select(F.concat(F.lit("L:"), "lead_id").alias("a"), F.posexplode(shared).alias("kind", "key"))
             .where("key.x IS NOT NULL AND (kind = 0 OR key.y IS NOT NULL)"))
    first = keyed.groupBy("kind", "key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    alike = (keyed.join(first, [keyed["kind"] == first["kind"], keyed["key"].eqNullSafe(first["key"])])
             .select("a", "b").where("a != b").distinct())
    members = _grouped(_record_nodes(leads, estimates, jobs), _references(leads, estimates).unionByName(alike))
    return members.select("node", "kind", F.col("label").alias("client_id"))


def client_accounts(members: DataFrame, leads: DataFrame, estimates: DataFrame, jobs: DataFrame, payments: DataFrame) -> DataFrame:
    """Per client: its name, records of each kind, revenue and money collected.

    ``members`` comes from ``client_members``. The name is that of the record the client is called after.
    """
    paid = payments.groupBy("job_id").agg(F.sum("amount").alias("collected"))
    nothing = F.lit(None).cast("decimal(22,2)")
    record = lambda rows, prefix, key, name, earned, got: rows.select(
        F.concat(F.lit(prefix), key).alias("node"), F.col(name).alias("name"), earned.alias("revenue"), got.alias("collected"))
    records = (record(leads, "L:", "lead_id", "name", nothing, nothing)
               .unionByName(record(estimates, "E:", "estimate_id", "client_name", nothing, nothing))
               .unionByName(record(jobs.join(paid, "job_id", "left"), "J:", "job_id", "client_name", revenue(), F.col("collected"))))
    of_kind = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    total = lambda c, dtype: F.coalesce(F.sum(c), F.lit(0)).cast(dtype).alias(c)
    return members.join(records, "node").groupBy("client_id").agg(
        F.max(F.when(F.col("node") == F.col("client_id"), F.col("name"))).alias("client_name"),
        of_kind("lead").alias("leads"), of_kind("estimate").alias("estimates"), of_kind("job").alias("jobs"),
        total("revenue", "decimal(24,2)"), total("collected", "decimal(22,2)"))
