"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Under any global ordering of shingles, two sets that meet the threshold share a shingle in their
*prefixes*. A shingle is in the prefix if the suffix starting at it covers at least the threshold
fraction of the set. A candidate pair must pass the prefix filter under each of several orderings
before its intersection is computed (Rong et al., TKDE 2013). The first ordering puts rare shingles
first and is used to build the inverted index; the others are seeded permutations. Every ordering
keeps the shingles of a bundle contiguous and places them after the unshared shingles.

Shingles are compared by 64-bit hash, and identical sets are deduplicated before the join.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.arrays import lengths_to_offsets, list_array, splitmix64
from panelwright.llm.components import connected_components
from panelwright.llm.frames import skew_safe_join, filter_documents
from panelwright.llm.shingles import build_shingle_profiles
from panelwright.session import materialize

# Maximum pivots compared with each set in the first pass. The second pass checks unresolved pairs.
PIVOTS_PER_SET = 3
# Target number of sets per cell (a block of sets). Each pair of cells is compared in one task.
CELL_SETS = 256

_PROFILE_COLUMNS = ["n_shingles", "prefixes", "weights"]


class SimilarPairs(NamedTuple):
    """All similar pairs of distinct shingle sets, and the mapping from documents to sets.

    ``pairs`` has representative IDs ``left_id`` < ``right_id`` and their ``jaccard`` similarity.
    ``members`` has every ``doc_id`` with its ``n_shingles`` and ``representative_id``.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75, orders: int = 3
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard >= ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID
    in the component. The first pass compares each set with the pivots (most central sets) of its
    posting lists, which connects a large near-duplicate cluster in linear time. The second pass
    checks all candidate pairs still in different components, so the components are exact.

    A text shorter than ``shingle_words`` forms a single shingle. Null, empty and blank texts have
    no shingles and match nothing. Texts are never truncated, and the threshold is inclusive.
    Repeated rows are treated as duplicates. Edges connect IDs, so rows with the same ID merge their
    groups. Rows with a null ID are dropped. Empty input returns an empty result. Extra columns are
    ignored regardless of name.
    """
    index = _PrefixIndex(documents, shingle_words, percent, orders)
    pivot_components = connected_components(index.pivot_links())
    merged_components = connected_components(index.links_between(pivot_components))
    labels = _relabel(
        index.sets.select("fingerprint", F.col("doc_id").alias("label")),
        pivot_components,
    )
    if not merged_components.isEmpty():
        label_roots = merged_components.withColumnRenamed("node", "label")
        labels = skew_safe_join(
            materialize(labels), label_roots, ["label"], "fingerprint", "left"
        )
        labels = labels.select(
            "fingerprint", F.coalesce("root", "label").alias("label")
        )
    return index.label_documents(materialize(labels), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the smallest ID in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, percent)
    return filter_documents(documents, groups, F.col("doc_id") == F.col("component_id"))


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75, orders: int = 3
) -> SimilarPairs:
    """Return all similar pairs, handling edge cases as ``find_near_duplicate_groups`` does.

    Exact duplicates collapse into one set, but near duplicates produce one row per matching pair.
    Prefer ``find_near_duplicate_groups`` if a group may contain many thousands of documents.
    """
    index = _PrefixIndex(documents, shingle_words, percent, orders)
    representatives = index.sets.select("fingerprint", F.col("doc_id").alias("label"))
    members = index.label_documents(representatives, "representative_id")
    return SimilarPairs(index.links_between(None), members)


class _PrefixIndex:
    """Inverted index of the ``sets`` with a shared shingle in their prefix, as ``postings``."""

    def __init__(
        self, documents: DataFrame, shingle_words: int, percent: int, orders: int
    ) -> None:
        if not (0 < percent <= 100 and shingle_words >= 1 and orders >= 1):
            raise ValueError("Expected a percent from 1 to 100, and positive counts")
        self.percent = percent
        self.documents = materialize(
            build_shingle_profiles(documents, shingle_words, percent)
        )
        self.sets = materialize(_profile_sets(self.documents, percent, orders))
        set_columns = ["fingerprint", "doc_id", "n_shingles"]
        self.postings = self.sets.select(*set_columns, F.inline("postings"))

    def label_documents(self, labels: DataFrame, name: str) -> DataFrame:
        """Assign each document the ``label`` of its set, falling back to its own ID."""
        labeled_df = skew_safe_join(
            self.documents.drop("bundles"), labels, ["fingerprint"], "doc_id", "left"
        )
        return labeled_df.select(
            "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias(name)
        )

    def pivot_links(self) -> DataFrame:
        """Return verified edges from each set to the pivots of its longest posting lists.

        The pivot of a posting list is the set with the smallest fraction of rarer shingles.
        """
        pivot = F.struct(
            (-F.col("rest") / F.col("n_shingles")).alias("distance"),
            F.col("fingerprint").alias("pivot"),
            F.col("n_shingles").alias("pivot_size"),
        )
        posting_stats = self.postings.groupBy("bundle").agg(
            F.min(pivot).alias("best"), F.count("*").alias("n")
        )
        pivots = materialize(
            posting_stats.filter("n > 1").select("bundle", "n", "best.*")
        )
        rank_window = Window.partitionBy("fingerprint").orderBy(
            F.desc("n"), "distance", "pivot"
        )
        candidates = materialize(
            skew_safe_join(self.postings, pivots, ["bundle"], "fingerprint")
            .filter(F.col("fingerprint") != F.col("pivot"))
            .filter(
                self._reaches(F.col("rest"), F.col("n_shingles"), F.col("pivot_size"))
            )
            .groupBy("fingerprint", "pivot")
            .agg(F.max("n").alias("n"), F.min("distance").alias("distance"))
            .select(
                "fingerprint", "pivot", F.row_number().over(rank_window).alias("choice")
            )
            .filter(F.col("choice") <= PIVOTS_PER_SET)
        )
        profile = F.struct("doc_id", *_PROFILE_COLUMNS)
        pivot_profiles = self.sets.select(
            F.col("fingerprint").alias("pivot"), profile.alias("b")
        )
        set_profiles = self.sets.select("fingerprint", profile.alias("a"))
        pairs = skew_safe_join(
            candidates, pivot_profiles, ["pivot"], "fingerprint"
        ).join(set_profiles, "fingerprint")
        return self._verified(pairs).select("left_id", "right_id")

    def links_between(self, components: DataFrame | None) -> DataFrame:
        """Return all edges between different ``components``, using their roots as endpoints.

        Sets are blocked into cells. Two cells are compared once if any posting list contains a
        candidate pair that spans them. This avoids row explosion from long posting lists and from
        pairs that appear in many lists.
        """
        postings = self._open_postings(components)
        if postings.isEmpty():
            null_id = F.lit(None).cast("long")
            return postings.select(
                null_id.alias("left_id"),
                null_id.alias("right_id"),
                F.lit(0.0).alias("jaccard"),
            )
        cells = postings.groupBy("bundle", "cell").agg(
            F.max("is_outsider").alias("has_outsider")
        )
        outsider_cells = cells.filter("has_outsider").select(
            "bundle", F.col("cell").alias("other")
        )
        cell_pairs = skew_safe_join(cells, outsider_cells, ["bundle"], "cell").select(
            F.least("cell", "other").alias("cell_a"),
            F.greatest("cell", "other").alias("cell_b"),
        )
        cell_assignments = postings.groupBy("fingerprint", "cell", "label").agg(
            F.max("rest").alias("rest")
        )
        profile = F.struct(F.col("label").alias("doc_id"), *_PROFILE_COLUMNS, "rest")
        members = cell_assignments.join(self.sets, "fingerprint").select(
            "cell", profile.alias("profile")
        )
        members = materialize(members)
        cell_pairs = materialize(cell_pairs.distinct())
        left_members = skew_safe_join(
            cell_pairs, members.toDF("cell_a", "a"), ["cell_a"], "cell_b"
        )
        pairs = skew_safe_join(
            left_members, members.toDF("cell_b", "b"), ["cell_b"], "cell_a"
        )
        max_overlap = F.least("a.rest", "b.rest")
        return self._verified(
            pairs.filter(
                "a.doc_id < b.doc_id OR (a.doc_id > b.doc_id AND cell_a <> cell_b)"
            ).filter(
                self._reaches(max_overlap, F.col("a.n_shingles"), F.col("b.n_shingles"))
            )
        )

    def _open_postings(self, components: DataFrame | None) -> DataFrame:
        """Return the postings that could still connect two components, with each set's ``cell``.

        A posting list is kept if it has outsiders, meaning sets outside its largest component. A
        posting is kept if its suffix is long enough to meet the threshold with the list's smallest
        set. Sets are assigned to cells by their longest remaining list, with outsiders in separate
        cells. Cell keys sort by size, so the smaller cell of each pair is the one that is shuffled.
        """
        labeled_postings = self.postings.withColumnRenamed("doc_id", "label")
        if components is not None:
            labeled_postings = materialize(_relabel(labeled_postings, components))
        posting_stats = (
            labeled_postings.groupBy("bundle", "label")
            .agg(F.count("*").alias("n"), F.min("n_shingles").alias("smallest"))
            .groupBy("bundle")
            .agg(
                F.max(F.struct("n", "label")).alias("main"),
                (F.sum("n") - F.max("n")).alias("outsiders"),
                F.min("smallest").alias("smallest"),
            )
        )
        is_outsider = F.col("label") != F.col("main.label")
        group_size = F.when(is_outsider, F.col("outsiders")).otherwise(F.col("main.n"))
        salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(group_size / CELL_SETS))
        cell_key = F.struct(
            group_size.alias("size"),
            F.xxhash64("bundle", is_outsider, salt).alias("hash"),
        )
        cell = F.max_by(
            cell_key, F.struct(F.col("outsiders") + F.col("main.n"), "bundle")
        )
        return materialize(
            skew_safe_join(
                labeled_postings,
                materialize(posting_stats.filter("outsiders > 0")),
                ["bundle"],
                "fingerprint",
            )
            .filter(
                self._reaches(F.col("rest"), F.col("n_shingles"), F.col("smallest"))
            )
            .select(
                "fingerprint",
                "label",
                "bundle",
                "rest",
                is_outsider.alias("is_outsider"),
                cell.over(Window.partitionBy("fingerprint")).alias("cell"),
            )
        )

    def _reaches(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs (``a``, ``b``) that pass every prefix filter and meet the threshold."""
        a, b = F.col("a"), F.col("b")
        prefix_matches = F.zip_with(
            a.prefixes, b.prefixes, lambda x, y: F.arrays_overlap(x, y)
        )
        shared_weights = F.map_zip_with(
            a.weights, b.weights, lambda _, x, y: F.when(x == y, x).otherwise(0)
        )
        overlap = F.reduce(
            F.map_values(shared_weights), F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        meets_threshold = self._reaches(overlap, a.n_shingles, b.n_shingles)
        return pairs.filter(
            F.when(~F.array_contains(prefix_matches, False), meets_threshold)
        ).select(
            F.least(a.doc_id, b.doc_id).alias("left_id"),
            F.greatest(a.doc_id, b.doc_id).alias("right_id"),
            (overlap / (a.n_shingles + b.n_shingles - overlap)).alias("jaccard"),
        )


def _profile_sets(shingle_profiles: DataFrame, percent: int, orders: int) -> DataFrame:
    """Return one row per distinct set, with its bundle ``weights`` and per-ordering ``prefixes``.

    ``postings`` holds the first ordering's prefix, where ``rest`` is the suffix length in shingles
    starting at each bundle.
    """

    def add_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(orders):
                batch = batch.append_column(
                    f"prefix_{order}", _compute_prefixes(batch, percent, order)
                )
            yield batch

    sets = (
        shingle_profiles.filter(F.size("bundles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bundles").alias("bundles"))
    )
    prefix_columns = [f"prefix_{order}" for order in range(orders)]
    prefix_ddl = ", ".join(
        f"{name} array<struct<bundle: long, rest: long>>" for name in prefix_columns
    )
    return sets.mapInArrow(add_prefixes, f"{sets.schema.toDDL()}, {prefix_ddl}").select(
        "fingerprint",
        "doc_id",
        "n_shingles",
        F.map_from_arrays("bundles.bundle", "bundles.weight").alias("weights"),
        F.array(*(f"{name}.bundle" for name in prefix_columns)).alias("prefixes"),
        F.col(prefix_columns[0]).alias("postings"),
    )


def _compute_prefixes(batch: pa.RecordBatch, percent: int, order: int) -> pa.ListArray:
    """Compute each set's prefix, sorting by ascending frequency for order 0, otherwise by hash."""
    bundle, frequency, weight = (
        field.to_numpy() for field in batch["bundles"].flatten().flatten()
    )
    bundle_counts = batch["bundles"].value_lengths().to_numpy()
    set_indices = np.repeat(np.arange(len(batch)), bundle_counts)
    sort_indices = np.lexsort(
        (bundle, splitmix64(bundle ^ order) if order else frequency, set_indices)
    )
    weight_offsets = lengths_to_offsets(weight[sort_indices])
    suffix_lengths = (
        weight_offsets[np.cumsum(bundle_counts)][set_indices] - weight_offsets[:-1]
    )
    in_prefix = (
        100 * suffix_lengths >= percent * batch["n_shingles"].to_numpy()[set_indices]
    )
    entries = pa.StructArray.from_arrays(
        [bundle[sort_indices][in_prefix], suffix_lengths[in_prefix]], ["bundle", "rest"]
    )
    return list_array(
        entries,
        lengths_to_offsets(np.bincount(set_indices[in_prefix], minlength=len(batch))),
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` with its component root. Assumes ``label`` is not a skewed key."""
    joined_df = df.join(components.withColumnRenamed("node", "label"), "label", "left")
    return joined_df.withColumn("label", F.coalesce("root", "label")).drop("root")
