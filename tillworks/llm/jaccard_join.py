"""An exact self-join of documents by the Jaccard similarity of their word shingles.

`shingles` counts all shingles and builds the candidate blocks (families), such that similar sets always share one;
`bitmap_tiles` compares the members of a family. Identical sets are collapsed into one node throughout. Grouping avoids
an all-pairs comparison in large near-duplicate clusters: members are first compared with the most typical one (the
hub), and only those still unmerged are then compared with all other members.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.bitmap_tiles import (
    signature,
    similar_members,
    meets_jaccard_threshold,
)
from tillworks.llm.joins import salted_join, apply_keep_decisions
from tillworks.llm.shingles import (
    ShingleCensus,
    compute_set_digest,
    compute_shingle_sets,
)
from tillworks.llm.tasks import Batches, Columns, map_batches, chunk_text_batches
from tillworks.operators.components import connected_components
from tillworks.scratch import checkpointed
from tillworks.session import session_settings, enable_skew_join_optimization

# Every step is checkpointed, so its shuffle files can be deleted immediately instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A-Z is lowercased, words are split on ASCII whitespace, and texts are never truncated. A text with fewer than
    ``shingle_words`` words is a single shingle. A text that is null or has no words matches nothing, not even an
    identical text. Shingles are compared by 64-bit hash; no match is lost to sampling or caps. Duplicate rows are
    treated like any other duplicates, and null ids sort last. Other columns are ignored, and empty input gives
    empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        shingle_words: int = 5,
        threshold: float = 0.8,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        enable_skew_join_optimization(docs.sparkSession)
        input_df = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
            self._census = ShingleCensus.of(input_df, shingle_words, self._threshold)
            self._members = _select_family_members(
                self._census.prefixes, self._threshold
            )
            self._sets = _recompute_shingle_sets(
                input_df,
                shingle_words,
                self._census.sets.join(self._members, "node", "left_semi"),
            )

    def groups(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        return self._decisions.select(
            F.col("id").alias(self._id_col), "n_shingles", "component_id"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one row per group, keeping the row with the smallest id and all its columns."""
        return apply_keep_decisions(
            self._docs, self._decisions, self._id_col, self._text_col
        )

    def representatives(self) -> DataFrame:
        """Return each row's id and ``representative_id``, the smallest id with an identical shingle set."""
        min_ranks = self._census.sets.select("digest", F.col("rank").alias("first"))
        return salted_join(
            self._census.documents, min_ranks, ["digest"], spread="rank"
        ).select(
            F.col("rank.id").alias(self._id_col),
            F.coalesce("first", "rank")["id"].alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of `representatives`: ``a_id``, ``b_id``, ``shared`` shingles and ``jaccard``.

        Set ``a`` is never larger than ``b``. Unlike `groups`, this is quadratic in the size of a near-duplicate cluster.
        """
        all_members = self._members.withColumns(
            {"group": F.col("family"), "label": F.col("node"), "active": F.lit(True)}
        )
        edges = similar_members(all_members, self._sets, self._threshold)
        for side in "ab":
            edges = edges.join(
                self._census.sets.select("node", "rank.id").toDF(side, f"{side}_id"),
                side,
            )
        return edges.select("a_id", "b_id", "shared", "jaccard")

    @cached_property
    def _decisions(self) -> DataFrame:
        with session_settings(self._docs.sparkSession, SHUFFLE_CLEANUP_CONF):
            labelled_sets = self._census.sets.join(
                self._components(), "node", "left"
            ).select(
                "digest", "rank", F.coalesce("component", "node").alias("component")
            )
            min_ranks = checkpointed(
                labelled_sets.groupBy("component").agg(F.min("rank").alias("first"))
            )
        min_rank_by_digest = labelled_sets.join(min_ranks, "component").select(
            "digest", "first"
        )
        min_rank = F.coalesce("first", "rank")
        return salted_join(
            self._census.documents, min_rank_by_digest, ["digest"], spread="rank"
        ).select(
            "rank.id",
            "text_hash",
            F.col("size").alias("n_shingles"),
            min_rank["id"].alias("component_id"),
            (min_rank["row"] == F.col("rank.row")).alias("kept"),
        )

    def _components(self) -> DataFrame:
        hub_groups = self._members.groupBy(
            F.col("hub").alias("group"), "node", "size"
        ).agg(F.max("remaining").alias("remaining"))
        hub_groups = hub_groups.withColumns(
            {"label": F.col("node"), "active": F.col("node") == F.col("group")}
        )
        hub_edges = similar_members(hub_groups, self._sets, self._threshold)
        components = connected_components(hub_edges)
        extra_edges = similar_members(
            _find_unmerged_members(self._members, components),
            self._sets,
            self._threshold,
        )
        return (
            components
            if extra_edges.isEmpty()
            else connected_components(hub_edges.union(extra_edges))
        )


def _select_family_members(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep families that occur in the prefixes of several sets, using each one's most typical member as its ``hub``.

    Members with too few remaining shingles to match even the family's smallest viable candidate are pruned.
    As a result, pages that share one long passage but differ enough elsewhere are never compared.
    """
    remaining = F.col("remaining")
    size = F.col("size")
    hubs = (
        prefixes.groupBy("family")
        .agg(
            F.max_by("node", F.struct("typical", "node")).alias("hub"),
            F.min(
                F.when(meets_jaccard_threshold(remaining, 2 * size, threshold), size)
            ).alias("least_size"),
            F.count("*").alias("members"),
        )
        .filter("members > 1 AND least_size IS NOT NULL")
    )
    is_candidate = meets_jaccard_threshold(
        remaining, size + F.col("least_size"), threshold
    )
    members = prefixes.join(checkpointed(hubs), "family").filter(is_candidate)
    return checkpointed(members.select("family", "node", "size", "remaining", "hub"))


def _recompute_shingle_sets(
    docs: DataFrame, n: int, required_sets: DataFrame
) -> DataFrame:
    """Recompute each of ``required_sets`` from one of its documents, which takes less space than storing all sets."""
    required_sets = checkpointed(
        required_sets.select("digest", "node", F.col("rank.id").alias("wanted_id"))
    )
    texts = docs.join(
        required_sets, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi"
    ).select("text")
    sets = map_batches(
        texts,
        partial(_compute_signatures, n),
        "digest binary, signature binary, shingles binary",
    )
    # All rows that share an id pass the semi join, so the result may contain duplicate or unrelated sets.
    return checkpointed(
        sets.dropDuplicates(["digest"])
        .join(required_sets, "digest")
        .select("node", "signature", "shingles")
    )


def _compute_signatures(n: int, batches: Batches) -> Iterator[Columns]:
    for chunk in chunk_text_batches(batches):
        sets = compute_shingle_sets(chunk["text"], n)
        yield {
            "digest": [compute_set_digest(shingles) for shingles in sets],
            "signature": [signature(shingles) for shingles in sets],
            "shingles": [shingles.tobytes() for shingles in sets],
        }


def _find_unmerged_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label the members of families that span several components, marking those outside the largest ``active``."""
    labelled_members = checkpointed(
        members.join(components, "node", "left").select(
            F.col("family").alias("group"),
            "node",
            "size",
            "remaining",
            F.coalesce("component", "node").alias("label"),
        )
    )
    unmerged_families = (
        labelled_members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(F.max_by("label", "count").alias("largest"), F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    return labelled_members.join(checkpointed(unmerged_families), "group").withColumn(
        "active", F.col("label") != F.col("largest")
    )
