"""Group near-duplicate documents by the Jaccard similarity of their word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.grouping import ConnectedComponents
from paysieve.llm.jaccard import search
from paysieve.llm.jaccard.shingles import find_shared_shingles
from paysieve.llm.side_tables import SideTable, releasing_shuffles
from paysieve.llm.text import fingerprint, sanitize_text
from paysieve.operators.joins import lookup_join
from paysieve.operators.ranking import first_per_group
from paysieve.runtime.workspace import materialize, materialize_with_metric


class JaccardJoin:
    """Jaccard similarity self-join of ``docs_df``, which has ``doc_id`` and ``text`` columns. Computed eagerly.

    A text's shingle set holds its distinct n-grams of ``width`` words, with ASCII letters lowercased. A shorter text is
    a single shingle. Two documents are linked if their intersection is at least ``percent`` of their union, and groups
    are the connected components of those links. Nothing is capped or approximated: the groups match an all-pairs
    comparison of the hashed shingle sets.

    Identical texts are compared once, and a group of near-duplicates takes time linear in its size. A null or empty
    text has an empty set and no links. Every row is treated as a separate document, even if its id is duplicated or
    null. Other columns do not affect the join.
    """

    def __init__(
        self, docs_df: DataFrame, *, width: int = 5, percent: int = 75
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                f"width must be positive and percent between 1 and 100, got {width} and {percent}"
            )
        self._docs, self._percent = docs_df, percent
        fingerprinted_df = docs_df.select(
            "doc_id", sanitize_text("text").alias("text")
        ).withColumn("fingerprint", fingerprint("text"))
        with releasing_shuffles(docs_df.sparkSession):
            metadata_df = fingerprinted_df.select(
                "doc_id", "fingerprint", F.octet_length("text").alias("bytes")
            )
            rows_df, text_bytes = materialize_with_metric(metadata_df, F.sum("bytes"))
            exact_duplicates = SideTable(_find_exact_duplicates(rows_df))
            flagged_df = exact_duplicates.attach(
                fingerprinted_df, fingerprint=F.col("fingerprint")
            )
            first_copies_df = flagged_df.filter(
                "first_copy IS NULL OR first_copy = doc_id"
            ).select("fingerprint", "text")
            shingle_sets_df = search.with_prefix_lengths(
                find_shared_shingles(first_copies_df, text_bytes, width), percent
            )
            texts_df = _assign_node_ids(
                exact_duplicates.attach(
                    shingle_sets_df, fingerprint=F.col("fingerprint")
                )
            )

            initial_components = ConnectedComponents(
                search.find_leader_links(texts_df.filter("probe_length > 0"), percent)
            )
            texts_df = materialize(initial_components.relabel(texts_df, "cluster"))
            final_components = ConnectedComponents(
                search.find_inter_cluster_links(
                    texts_df.filter("probe_length > 0"), percent
                )
            )
            self._texts = final_components.relabel(texts_df, "cluster")
            labels_df = self._texts.select(
                "fingerprint", "node", "size", "copies", "cluster"
            )
            self._rows = materialize(
                lookup_join(rows_df.drop("bytes"), labels_df, "fingerprint")
            )
            self._groups = SideTable(_find_duplicate_groups(self._rows))

    def documents(self, *, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its group).

        ``count_links`` adds ``n_links``, the number of other rows directly linked to the row. This requires a self-join
        within every group, which takes time quadratic in the group's number of distinct texts.
        """
        rows_df = self._groups.attach(self._rows, cluster=F.col("cluster"))
        columns = [
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("first_id", "doc_id").alias("component_id"),
        ]
        if count_links:
            group_texts_df = self._groups.attach(
                self._texts.filter("probe_length > 0"),
                "inner",
                cluster=F.col("cluster"),
            )
            rows_df = lookup_join(
                rows_df,
                search.count_intra_cluster_links(group_texts_df, self._percent),
                "node",
                "left",
            )
            link_count = F.coalesce("partners", F.lit(0)) + F.when(
                F.col("size") > 0, F.col("copies") - 1
            ).otherwise(0)
            columns.append(link_count.alias("n_links"))
        return rows_df.select(*columns)

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents with all their columns, keeping one row with the smallest id per group."""
        group_texts_df = self._groups.attach(
            self._texts, "inner", cluster=F.col("cluster")
        )
        keep_flags_df = group_texts_df.select(
            "fingerprint", (F.col("fingerprint") == F.col("first_text")).alias("stays")
        )
        packed_df = self._docs.select(
            F.struct("*").alias("row"),
            fingerprint(sanitize_text("text")).alias("fingerprint"),
        )
        flagged_df = SideTable(keep_flags_df).attach(
            packed_df, fingerprint=F.col("fingerprint")
        )
        order_by = [F.asc_nulls_last("row.doc_id"), F.xxhash64(F.to_json("row"))]
        representatives_df = first_per_group(
            flagged_df.filter("stays"), ["fingerprint"], order_by
        )
        return (
            flagged_df.filter(F.isnull("stays"))
            .unionByName(representatives_df)
            .select("row.*")
        )


def _find_exact_duplicates(rows_df: DataFrame) -> DataFrame:
    """Return each duplicated ``fingerprint`` with its number of ``copies`` and its smallest id, ``first_copy``."""
    counts_df = rows_df.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_copy")
    )
    return counts_df.filter("copies > 1")


def _assign_node_ids(shingle_sets_df: DataFrame) -> DataFrame:
    """Materialize the distinct texts, each with a ``node`` id, a singleton ``cluster``, and ``keys`` only if needed."""
    pruned_df = shingle_sets_df.withColumn(
        "keys", F.when(F.col("probe_length") > 0, F.col("keys"))
    ).drop("first_copy")
    distinct_df = pruned_df.fillna({"copies": 1}).dropDuplicates(["fingerprint"])
    nodes_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    return nodes_df.withColumn("cluster", F.col("node"))


def _find_duplicate_groups(rows_df: DataFrame) -> DataFrame:
    """Return each ``cluster`` of two or more rows with its ``first_id`` and that row's fingerprint, ``first_text``."""
    first_fingerprint = F.min_by(
        "fingerprint", F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")
    )
    return (
        rows_df.filter("size > 0")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("rows"),
            F.min("doc_id").alias("first_id"),
            first_fingerprint.alias("first_text"),
        )
        .filter("rows > 1")
        .drop("rows")
    )
