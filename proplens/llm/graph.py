"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplens.llm.tables import stored


def _follow(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each node's root by that root's own parent, where it has one."""
    up = parents.select(F.col("node").alias("root"), F.col("root").alias("_up"))
    return nodes.join(up, "root", "left").select("node", F.coalesce("_up", "root").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, a table of pairs (a, b).

    In every round each node points to its smallest neighbour if that is
    smaller than itself, pointers are followed to shorten them, and links are
    carried over to the nodes pointed to; links within one node vanish.  A star
    is done in one round, and each round at least halves the nodes that still
    have links.  Links and pointers stay distributed: every round's tables are
    written to the shared folder, so joins read plain files and adaptive
    execution can split a node that has very many links.

    Null ends are ignored; with no links the result is empty.
    """
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = stored(links.where("a <> b").select(*ends).distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")), F.struct(F.col("b").alias("node"), F.col("a").alias("root")))).alias("x")).select("x.*")
        parents = stored(both.groupBy("node").agg(F.min("root").alias("root")).select("node", F.least("node", "root").alias("root")), "parents")
        for _ in range(2):
            parents = stored(_follow(parents, parents), "parents")
        rounds.append(parents)
        for end in ("a", "b"):
            to = parents.select(F.col("node").alias(end), F.col("root").alias(f"_{end}"))
            links = links.join(to, end)
        links = links.where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
        links = stored(links.distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for parents in rounds[1:]:
        found = _follow(found, parents)
    return found
