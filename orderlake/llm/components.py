"""Connected components of a large graph, by alternating star contractions.

Each pass hooks the neighbours of every node to the smallest among them: first
the larger neighbours, then the smaller ones.  Passes go on until the links no
longer change; their number grows with the logarithm of the longest path.
Nodes with very many neighbours are met by a join, which adaptive execution
splits, never by gathering their neighbours.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import staged


def _hook(links: DataFrame) -> DataFrame:
    """For links (node, other): every ``other`` linked to the smallest of the node and its others."""
    least = links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return links.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "node"))
    return (_hook(both).filter("other > node AND other != least")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    hooked = _hook(links)
    return (hooked.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(hooked.select("node", "least"))
            .filter("node != other").distinct())


def component_labels(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node ``label``, for nodes that aren't smallest.

    ``links`` has two columns of one comparable type.
    """
    first, second = links.columns
    links = (links.filter(F.col(first) != F.col(second))
             .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
             .distinct())
    links = staged(spark, links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).head()
        if state == before or not state[0]:
            return links.select("node", F.col("other").alias("label"))
        before = state
        links = staged(spark, _small_star(_large_star(links)), "links")
