"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical shingle sets, keeping the smallest document id as the representative.
2. Assign similar sets to the same *family*, and split each family into *groups* of bounded size.
3. Query the matrix for groups that contain one of a set's rarest shingles and pass the position and size filters.
   This prunes the many groups that share only common phrases with the set.
4. Use each candidate group's stored union as an upper bound on the overlap, and skip the group if it is too low.
5. Compute connected components from the links, which form a spanning forest per group rather than all pairs.

If a family is too large for one group, its most central set is searched first as a pivot. Sets connected through the
pivot can skip each other's groups, so a near-duplicate cluster takes time linear in its size. Only sets whose
similarity to the rest of their cluster is just below the threshold scan all of its groups.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattscreen.llm.components import connected_components
from wattscreen.llm.shingles import build_ranked_sets
from wattscreen.llm.tasks import (
    select_id_and_bytes,
    deduplicate_by_key,
    releasing_shuffles,
)
from wattscreen.llm.token_groups import (
    GROUP_SCHEMA,
    LINKS_SCHEMA,
    TokenGroupIndex,
    store_group,
)
from wattscreen.runtime.scratch import materialise, materialise_step

GROUP_SHINGLES = 1 << 18
# Size of each query batch run against a group, as a multiple of the maximum group size.
QUERIES_PER_GROUP = 4
# Minimum weight of a set in shingles, which also bounds the number of members per group.
MIN_WEIGHT = 128


def near_copy_classes(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, distinct ``n_shingles``, and ``component_id`` (its cluster's smallest id).

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold``; clusters are the
    connected components. Text is split on ASCII whitespace, with A-Z lowercased. A text with too few words forms one
    shingle; a null text or one with no words has no links. Duplicate ids keep the row with the smallest text. Rows with
    a null id are dropped, as are other columns. ``group_shingles`` does not affect the result.

    ``count_links`` adds ``n_links``, the number of other directly linked documents. This requires comparing every pair
    in a near-duplicate cluster, group by group, whereas components alone need about one comparison per duplicate.
    """
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < similarity <= 1 or words_per_shingle < 1:
        raise ValueError("Need 0 < threshold <= 1 and one word or more per shingle")

    def build_clusters() -> DataFrame:
        texts = deduplicate_by_key(select_id_and_bytes(docs), "doc_id", "text").filter(
            "doc_id IS NOT NULL"
        )
        sets = materialise(build_ranked_sets(texts, words_per_shingle, similarity))
        clusters = _cluster_near_duplicates(
            sets, similarity, count_links, group_shingles
        )
        return clusters if count_links else clusters.drop("n_links")

    with releasing_shuffles(docs.sparkSession):
        return materialise_step(docs.sparkSession, build_clusters)


def _cluster_near_duplicates(
    sets: DataFrame, threshold: Fraction, count_links: bool, group_shingles: int
) -> DataFrame:
    non_empty = sets.filter("fingerprint IS NOT NULL")
    canonical = non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    canonical = materialise(canonical)
    distinct_sets = materialise(
        non_empty.drop("fingerprint", "shingles").join(
            canonical.drop("fingerprint"), "doc_id"
        )
    )
    matrix = _TokenGroupMatrix(
        non_empty.select("doc_id", "shingles"), threshold, group_shingles
    )
    links = materialise(
        matrix.all_links(distinct_sets)
        if count_links
        else matrix.connecting_links(distinct_sets)
    )
    components = connected_components(links.drop("n_links"))
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("degree"))
    clusters = canonical.join(components, "doc_id", "left").join(
        degrees, "doc_id", "left"
    )
    clusters = clusters.selectExpr(
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "copies - 1 + coalesce(degree, 0) AS n_links",
    )
    linked = non_empty.select("doc_id", "size", "fingerprint").join(
        clusters, "fingerprint"
    )
    linked = linked.selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "n_links"
    )
    return linked.union(
        sets.filter("fingerprint IS NULL").selectExpr(
            "doc_id", "size", "doc_id AS component_id", "0L"
        )
    )


@dataclass(frozen=True)
class _TokenGroupMatrix:
    """Similarity search over distinct sets. Both sides of every join are kept simple so Spark can split skewed keys."""

    shingles: DataFrame
    threshold: Fraction
    group_shingles: int

    def all_links(self, sets: DataFrame) -> DataFrame:
        """Return ``LINKS_SCHEMA`` rows that connect and count linked sets, skipping those ``known`` to be connected."""
        grouped = self._grouped(sets)
        return self._search(grouped, grouped, both_ways=True)

    def connecting_links(self, sets: DataFrame) -> DataFrame:
        """Link the most central set of each large family to its neighbours, then run ``all_links``."""
        most_central = max_by("doc_id", struct("centrality", "doc_id")).alias("doc_id")
        pivots = materialise(
            sets.groupBy("label").agg(most_central, self._parts()).filter("parts > 1")
        )
        if pivots.isEmpty():
            return self.all_links(sets)
        grouped = self._grouped(sets)
        pivot_links = materialise(
            self._search(grouped.join(pivots, "doc_id", "left_semi"), grouped)
        )
        pivot_components = connected_components(pivot_links.drop("n_links"))
        known = pivot_components.select(
            explode(array("doc_id", "component_id")), "component_id"
        ).distinct()
        return self.all_links(
            sets.join(known.toDF("doc_id", "known"), "doc_id", "left")
        ).union(pivot_links)

    def _parts(self) -> Column:
        weight = least(greatest("size", lit(MIN_WEIGHT)), lit(self.group_shingles))
        return ceil(F.sum(weight) / self.group_shingles).alias("parts")

    def _grouped(self, sets: DataFrame) -> DataFrame:
        """Add ``family`` and ``group`` columns. Sets already ``known`` to be connected get separate families."""
        known = col("known") if "known" in sets.columns else lit(None).cast("long")
        members = sets.withColumns({"known": known, "family": xxhash64("label", known)})
        families = materialise(
            members.groupBy("family").agg(self._parts()).filter("parts > 1")
        )
        salt = pmod(xxhash64("doc_id"), "parts")
        return materialise(
            members.join(families, "family", "left").withColumn(
                "group", xxhash64("family", salt)
            )
        )

    def _search(
        self, queries: DataFrame, members: DataFrame, both_ways: bool = False
    ) -> DataFrame:
        """Find links from queries to members. A self-join (``both_ways``) compares each pair of groups only once."""
        candidates = self._candidate_groups(queries, members)
        candidates = materialise(
            candidates.filter("group >= own_group") if both_ways else candidates
        )
        load = F.sum(greatest("size", lit(MIN_WEIGHT))) / (
            QUERIES_PER_GROUP * self.group_shingles
        )
        batch_counts = materialise(
            candidates.groupBy("group").agg(
                least(ceil(load), count("*")).alias("turns")
            )
        )

        targets = members.select("doc_id", "copies", "group").join(
            batch_counts, "group", "left_semi"
        )
        batch_id = (pmod(xxhash64("doc_id", "group"), "turns") + 1).alias("asked_turn")
        probe_list = collect_list(struct(col("group").alias("asked"), batch_id)).alias(
            "calls"
        )
        probes = (
            candidates.join(batch_counts, "group")
            .groupBy("doc_id", "copies")
            .agg(probe_list)
        )
        # Most sets are neither queries nor targets, so fetch the shingles for both roles in a single join.
        active_sets = materialise(
            targets.join(probes, ["doc_id", "copies"], "full").join(
                self.shingles, "doc_id"
            )
        )

        target_sets = active_sets.drop("calls").filter("group IS NOT NULL")
        groups = materialise(
            target_sets.groupBy("group").applyInArrow(store_group, GROUP_SCHEMA)
        )
        replicas = groups.join(batch_counts, "group").withColumn(
            "turn", explode(sequence(lit(1), "turns"))
        )
        batches = active_sets.select(
            "doc_id", "copies", "shingles", inline("calls")
        ).groupBy("asked", "asked_turn")
        threshold = self.threshold

        def search_group(group: pa.Table, queries: pa.Table) -> pa.Table:
            return TokenGroupIndex(group).links(queries, threshold)

        return (
            replicas.groupBy("group", "turn")
            .cogroup(batches)
            .applyInArrow(search_group, LINKS_SCHEMA)
        )

    def _candidate_groups(self, queries: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each query with the groups that match its prefix. A matrix row covers one token for a whole family."""
        matrix = self._postings(members).groupBy("token", "family", "known")
        matrix = matrix.agg(
            collect_set("group").alias("groups"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            when(count("*") == 1, F.min("doc_id")).alias("only_id"),
        )
        join_condition = expr(
            """asked.token = held.token AND held.size <= asked.reach AND asked.size <= held.reach
            AND (asked.doc_id = held.only_id OR asked.known = held.known) IS NOT TRUE"""
        )
        matches = (
            self._postings(queries)
            .alias("asked")
            .join(materialise(matrix).alias("held"), join_condition)
        )
        by_query = matches.groupBy(
            "doc_id", "copies", "asked.size", col("group").alias("own_group")
        )
        candidates = by_query.agg(
            array_distinct(flatten(collect_set("groups"))).alias("groups")
        )
        return candidates.select(
            "doc_id", "copies", "size", "own_group", explode("groups").alias("group")
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Explode shared prefix tokens. ``reach`` is the largest linkable set size if that token is the first match."""
        tokens = sets.select("*", posexplode("prefix").alias("position", "token"))
        num, denom = self.threshold.as_integer_ratio()
        return tokens.withColumn(
            "reach",
            expr(f"(size - unshared - position) * {num + denom} DIV {num} - size"),
        )
