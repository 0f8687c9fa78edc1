"""An exact Jaccard similarity join on word shingles, implemented as a metric-space join.

Each document is represented by its set of `width`-word shingles, with A-Z lowercased; a shorter text is one shingle.
Two documents are linked if their Jaccard similarity is at least `percent` percent. A null or blank text has an empty
set and matches nothing.

Identical shingle sets are deduplicated before the join. `shingles` partitions the sets into candidate components, and
`metric_join` finds the links within each component using pivots, Voronoi regions and windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.llm.blocks import BLOCK_BYTES
from rowguard.llm.metric_join import PART_SHINGLES, metric_links
from rowguard.llm.shingles import find_candidate_components, profile_documents
from rowguard.llm.tables import ScratchSpace, content_hash, keep
from rowguard.llm.voronoi import MetricJoin
from rowguard.operators.clusters import connected_components
from rowguard.operators.joins import lookup_join


@dataclass(frozen=True)
class JaccardJoin:
    """Join configuration. `block_bytes` and `part_shingles` bound per-task memory and do not affect the result."""

    width: int = 5
    percent: int = 80
    block_bytes: int = BLOCK_BYTES
    part_shingles: int = PART_SHINGLES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

        Rows are linked by text only, even if they share an id. A row with a null id can connect other rows, but is
        ignored when choosing the component id.
        """
        return self._leaders(docs).select(
            "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum id (nulls last) from each component, unchanged.

        Ties are broken by row hash, and identical rows are deduplicated. Texts with no words are retained.
        """
        leader_keys = self._leaders(docs).filter("key = leader").select("key")
        rows = docs.select(_key(docs), F.struct("*").alias("row")).dropDuplicates(
            ["key"]
        )
        return rows.join(leader_keys, "key", "left_semi").select("row.*")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all linked pairs of equivalence classes (rows with identical sets), and the class of each row.

        Pairs have `left_id` <= `right_id`, `n_common` and `n_union`; rows have `doc_id` and `class_id`, the minimum id
        in the class. Unlike `components`, the output grows quadratically with the size of a near-duplicate cluster.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            profiles, sets, links = self._join(docs, scratch, all_links=True)
            for endpoint in ("high", "low"):
                class_ids = sets.select(
                    F.col("set_no").alias(endpoint),
                    F.col("leader.doc_id").alias(f"{endpoint}_id"),
                )
                links = lookup_join(links, class_ids, [endpoint])
            sorted_ids = F.array_sort(F.array("high_id", "low_id"))
            pairs = links.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                "n_common",
                "n_union",
            )
            classes = _assign_leaders(profiles, sets).select(
                "doc_id", F.col("leader.doc_id").alias("class_id")
            )
            return keep(pairs), keep(classes)

    def _leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key` and its `leader`, the minimum key in its component."""
        with ScratchSpace(docs.sparkSession) as scratch:
            profiles, sets, links = self._join(docs, scratch, all_links=False)
            roots = connected_components(links.select("high", "low")).toDF(
                "set_no", "root"
            )
            labeled_sets = sets.select("set_no", "digest", "leader").join(
                roots, "set_no", "left"
            )
            labeled_sets = labeled_sets.withColumn("root", F.coalesce("root", "set_no"))
            leaders = labeled_sets.groupBy("root").agg(F.min("leader").alias("leader"))
            return keep(
                _assign_leaders(
                    profiles,
                    lookup_join(labeled_sets.drop("leader"), leaders, ["root"]),
                )
            )

    def _join(
        self, docs: DataFrame, scratch: ScratchSpace, all_links: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the row profiles, the distinct candidate sets, and the links between those sets."""
        rows = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), _key(docs)
        )
        profiles = scratch.keep(
            profile_documents(rows, self.width, self.percent, self.block_bytes)
        )
        distinct_sets = profiles.groupBy("digest", "n_shingles").agg(
            F.min("key").alias("leader"),
            F.max("typicality").alias("typicality"),
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("shingles", "anchors")
            ),
        )
        candidate_sets = distinct_sets.filter("shingles IS NOT NULL")
        sets = scratch.keep(
            candidate_sets.withColumn("set_no", F.monotonically_increasing_id())
        )
        join = MetricJoin(self.percent, all_links)
        components = find_candidate_components(sets, self.percent, scratch)
        return (
            profiles,
            sets,
            metric_links(sets, components, join, scratch, self.part_shingles),
        )


def _key(docs: DataFrame) -> Column:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), doc_id, content_hash(docs).alias("content")
    ).alias("key")


def _assign_leaders(profiles: DataFrame, leaders: DataFrame) -> DataFrame:
    """Assign each row the `leader` of its set, falling back to the row's own key."""
    joined = lookup_join(
        profiles, leaders.select("digest", "leader"), ["digest"], "left"
    )
    return joined.select(
        "doc_id", "n_shingles", "key", F.coalesce("leader", "key").alias("leader")
    )
