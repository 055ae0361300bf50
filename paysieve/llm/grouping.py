"""Group duplicates by computing the connected components of the links between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.side_tables import SideTable
from paysieve.operators.frames import explode_records
from paysieve.runtime.workspace import materialize_with_metric

_EDGE_COLUMNS = ("src", "dst")


class ConnectedComponents:
    """Connected components of a graph given as links between numeric node ids ``src`` and ``dst``.

    Each iteration merges every node into the node with the lowest random priority among itself and its neighbours,
    which shrinks any graph by a constant factor. Priorities are reseeded every two iterations, which is enough to fully
    contract the star graphs that duplicates form.
    """

    def __init__(self, links: DataFrame) -> None:
        self._merges: list[SideTable] = []
        while True:
            canonical_df = links.select(
                F.least(*_EDGE_COLUMNS).alias("src"),
                F.greatest(*_EDGE_COLUMNS).alias("dst"),
            )
            links, num_links = materialize_with_metric(
                canonical_df.filter("src != dst").distinct(), F.count("*")
            )
            if not num_links:
                break
            candidates_df = links.select(
                explode_records(
                    {"node": F.col(a), "option": F.col(b)}
                    for a in _EDGE_COLUMNS
                    for b in _EDGE_COLUMNS
                )
            )
            priority = F.xxhash64(F.lit(len(self._merges) // 2), "option")
            merge_table = SideTable(
                candidates_df.groupBy("node").agg(
                    F.min_by("option", priority).alias("merged_into")
                )
            )
            self._merges.append(merge_table)
            links = _apply_merges(
                _apply_merges(links, "src", merge_table), "dst", merge_table
            )

    def relabel(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each node in ``column`` with its component's representative. Isolated nodes are unchanged."""
        for merge_table in self._merges:
            df = _apply_merges(df, column, merge_table)
        return df


def _apply_merges(df: DataFrame, column: str, merge_table: SideTable) -> DataFrame:
    joined_df = merge_table.attach(df, node=F.col(column))
    return joined_df.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )
