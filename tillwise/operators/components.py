"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In every step, each
node merges into the node with the lowest hash among itself and its neighbours. This removes a constant fraction
of the nodes regardless of topology, so even a long chain takes a logarithmic number of steps. The first
step orders by node ID instead, which collapses a star centred on its smallest node in one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join
from tillwise.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component`` (the smallest node ID) and the component's ``size``.

    ``edges`` must have ``node`` and ``neighbour`` columns, contain both directions and be cheap to rescan.
    """
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, step=len(leader_mappings)))
        edges = materialize(_contract_edges(edges, leaders))
        leader_mappings.append(leaders)

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = joined.select("node", F.coalesce("root", "leader").alias("leader"))
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, materialize(components), "leader").drop("leader")


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    candidates = edges.select(
        "node", F.explode(F.array("node", "neighbour")).alias("leader")
    )
    sort_key = F.xxhash64("leader", F.lit(step)) if step else F.col("leader")
    return candidates.groupBy("node").agg(F.min_by("leader", sort_key).alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        edges = (
            edges.join(leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()
