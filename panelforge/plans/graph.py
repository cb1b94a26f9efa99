"""Graph reports: households of machines sharing persons, and domain PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lower_domain
from ..operators.graph import connected_components, pagerank
from ..sources.tables import Tables


def household_components(spark: SparkSession, root: str) -> DataFrame:
    """Machines grouped into households: linked directly or through others by a shared person.

    A person seen with several machines (in visits or demographics, any
    month) links them.  Persons seen with one machine add no link, so they
    are dropped before the iterative part; every machine still gets a row.
    """
    t = Tables(spark, root)
    pm = (t.desktop_visits.select("person_id", "machine_id")
          .unionByName(t.person_demos.select("person_id", "machine_id"))
          .where(F.col("machine_id").isNotNull()))
    machines = pm.select("machine_id").distinct()
    links = pm.where(F.col("person_id").isNotNull()).distinct()
    first = links.groupBy("person_id").agg(F.min("machine_id").alias("hub"),
                                            F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    # A star from each shared person's least machine connects the same machines.
    edges = links.join(first, "person_id").where(F.col("machine_id") != F.col("hub")) \
        .select(F.col("hub").alias("src"), F.col("machine_id").alias("dst"))
    comp = connected_components(edges)
    out = machines.join(comp, machines["machine_id"] == comp["vertex"], "left").select(
        "machine_id", F.coalesce("component", "machine_id").alias("household_id"))
    size = out.groupBy("household_id").agg(F.count(F.lit(1)).alias("machines"))
    return out.join(size, "household_id").select("machine_id", "household_id", "machines")


def referral_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of domains over the referral graph of desktop and mobile visits."""
    t = Tables(spark, root)
    cols = [lower_domain("url_refer_domain").alias("src"), lower_domain("domain_name").alias("dst")]
    v = t.desktop_visits.select(*cols).unionByName(t.mobile_visits.select(*cols))
    nodes = (v.select(F.col("src").alias("node")).unionByName(v.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = (v.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return pagerank(edges, nodes).select(F.col("node").alias("domain"), "rank")
