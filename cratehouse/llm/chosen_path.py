"""Candidate generation for a set similarity join, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A run starts
with all sets in one bucket. Each bucket samples about ``1 / threshold`` signature positions and is
split by the token at each, so a similar pair collides in one child bucket on average, while
dissimilar pairs separate quickly. Small buckets are searched by brute force, as are dense buckets
whose sets are too similar to separate by splitting. The target recall determines the number of runs.

A bucket is identified by its path hash, which each set can compute independently. A set therefore
traverses several levels of all runs at once, and a shuffle is only needed to compute bucket sizes
between rounds.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cratehouse.llm.arrays import component_labels, mix64, expand_group_indices
from cratehouse.llm.runtime import Batches, map_batches, scratch_table
from cratehouse.llm.shingles import SIGNATURE_TOKENS
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.sets import union_all

# Maximum path fan-out per set between shuffles; determines the number of levels per round.
_GROWTH_PER_ROUND = 3.1
_MAX_LEVELS_PER_ROUND = 16
_DENSITY_TOKENS = 64
_PATH_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class PathSearch:
    """Search parameters: a pair at ``threshold`` similarity is found with probability >= ``recall``.

    This bound assumes the pair's buckets stay large until the last level. Most pairs reach a bucket
    of at most ``small_bucket`` sets far sooner, and more similar pairs are missed far less often.

    Among texts that are half one shared passage, about one in 30 still collide after each of the
    ``rounds`` of splitting. Add a round if billions share a passage; ``runs`` adjusts automatically.
    """

    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 64
    rounds: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.2 to 1, and recall between 0 and 1"
            )
        if self.rounds < 1:
            raise ValueError("a search needs at least one round")

    @cached_property
    def levels_per_round(self) -> int:
        levels = range(1, _MAX_LEVELS_PER_ROUND + 1)
        return max(
            (n for n in levels if self.threshold**-n <= _GROWTH_PER_ROUND), default=1
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds), (1 - self.recall) / 100)
        )

    @cached_property
    def runs(self) -> int:
        """Minimum runs for the target recall, modeling bucket collisions as a branching process."""
        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        min_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss = np.zeros(len(match_counts))
        for _ in range(self.rounds * self.levels_per_round):
            p_child_miss = 1 - match_counts / SIGNATURE_TOKENS * (1 - p_miss)
            p_miss = p_child_miss**min_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        p_miss[match_counts < self.least_agreement] = 1
        return next(
            n for n in count(1) if self._agreement_odds @ p_miss**n <= 1 - self.recall
        )

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial PMF of the number of matching positions for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def candidate_groups(signatures: DataFrame, search: PathSearch) -> DataFrame:
    """Return ``group`` and ``node`` rows, where nodes in the same group are candidate matches.

    ``signatures`` has a unique ``node`` and its ``signature``. Pairs are never materialized. A large
    bucket becomes a single group if it is dense or at the last level. A group's id is its lowest
    node, which merges the many buckets in which the same nodes collide.
    """
    signatures = signatures.select("node", "signature")
    roots = transform(
        sequence(lit(1), lit(search.runs)), lambda run: xxhash64(lit(search.seed), run)
    )
    frontier = signatures.withColumn("paths", roots)
    small_buckets = []
    unsplit_buckets = []
    for rounds_left in reversed(range(search.rounds)):
        members = _extend_paths(frontier, search)
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("group")
        )
        collisions = members.join(prepare_skew_join(buckets.filter("size > 1")), "path")
        collisions = scratch_table(collisions, "path-buckets")
        small_buckets.append(collisions.filter(col("size") <= search.small_bucket))
        large_buckets = collisions.filter(col("size") > search.small_bucket)
        if not rounds_left or large_buckets.isEmpty():
            unsplit_buckets.append(large_buckets)
            break
        dense_paths = scratch_table(
            _find_dense_buckets(large_buckets, signatures, search), "dense-paths"
        )
        unsplit_buckets.append(large_buckets.join(dense_paths, "path", "left_semi"))
        sparse_buckets = large_buckets.join(dense_paths, "path", "left_anti")
        active_paths = sparse_buckets.groupBy("node").agg(
            collect_list("path").alias("paths")
        )
        frontier = signatures.join(active_paths, "node")
    candidates = union_all(
        [
            _search_small_buckets(union_all(small_buckets), signatures, search),
            *unsplit_buckets,
        ]
    )
    return _merge_overlapping(
        scratch_table(candidates.select("group", "node").distinct(), "groups")
    )


def _find_dense_buckets(
    members: DataFrame, signatures: DataFrame, search: PathSearch
) -> DataFrame:
    """Return the buckets whose mean pairwise signature similarity meets the candidate cutoff.

    Each token is hashed to a random sign. The squared mean sign at a position then estimates the
    fraction of pairs that match there.
    """
    positions = range(1, 2 * _DENSITY_TOKENS, 2)
    signs = (
        f"sign(hash(path, {pos}, substring(signature, {pos}, 2)))" for pos in positions
    )
    sum_of_squares = expr(" + ".join(f"pow(sum({sign}), 2)" for sign in signs))
    match_rate = sum_of_squares / F.count("*") ** 2 / _DENSITY_TOKENS
    densities = (
        members.join(signatures, "node").groupBy("path").agg(match_rate.alias("share"))
    )
    return densities.filter(
        col("share") >= search.least_agreement / SIGNATURE_TOKENS
    ).select("path")


def _merge_overlapping(groups: DataFrame) -> DataFrame:
    """Merge each group into the lowest-id group that contains its lowest node.

    Each bucket covers only part of a dense cluster; this merges the parts into one or a few groups.
    """
    merge_targets = groups.groupBy("node").agg(F.min("group")).toDF("group", "home")
    remapped = groups.join(prepare_skew_join(merge_targets), "group")
    return remapped.select(col("home").alias("group"), "node").distinct()


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
        -1, SIGNATURE_TOKENS
    )


def _extend_paths(frontier: DataFrame, search: PathSearch) -> DataFrame:
    """Extend each node's ``paths`` by one round and return the resulting bucket assignments."""
    branching = 1 / search.threshold
    levels = search.levels_per_round

    def traverse_paths(batches: Batches) -> Batches:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            tokens = _signature_matrix(batch["signature"])
            input_paths = batch["paths"].flatten().to_numpy().view(np.uint64)
            input_rows, _ = expand_group_indices(
                batch["paths"].value_lengths().to_numpy()
            )
            for start in range(0, len(input_paths), _PATH_BATCH_SIZE):
                paths, rows = (
                    arr[start : start + _PATH_BATCH_SIZE]
                    for arr in (input_paths, input_rows)
                )
                for _ in range(levels):
                    parents, child_idx = expand_group_indices(
                        (branching + (paths >> 32) / 2**32).astype(np.int64)
                    )
                    draws = mix64(paths[parents] + child_idx.view(np.uint64))
                    rows = rows[parents]
                    paths = mix64(draws ^ tokens[rows, draws % SIGNATURE_TOKENS])
                yield pa.record_batch(
                    {"path": paths.view(np.int64), "node": nodes[rows]}
                )

    return map_batches(frontier, traverse_paths, "path bigint, node bigint")


def _search_small_buckets(
    members: DataFrame, signatures: DataFrame, search: PathSearch
) -> DataFrame:
    """Compare all signature pairs within each bucket and group nodes with similar signatures."""
    min_matches = search.least_agreement

    def compare_signatures(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            flat = batch["members"].flatten()
            nodes = flat.field("node").to_numpy()
            tokens = _signature_matrix(flat.field("signature"))
            buckets, positions = expand_group_indices(sizes)
            remaining_in_bucket = sizes[buckets] - positions - 1
            left, similar_pairs = np.arange(len(nodes)), []
            for offset in range(1, sizes.max()):
                left = left[remaining_in_bucket[left] >= offset]
                match_counts = (tokens[left] == tokens[left + offset]).sum(
                    axis=1, dtype=np.uint8
                )
                similar_pairs.append(
                    left[match_counts >= min_matches] + np.array([[0], [offset]])
                )
            labels = component_labels(
                len(nodes), *np.concatenate(similar_pairs, axis=1)
            )
            group_ids = nodes.copy()
            np.minimum.at(group_ids, labels, nodes)
            groups = pa.record_batch({"group": group_ids[labels], "node": nodes})
            yield groups.filter(np.bincount(labels)[labels] > 1)

    # Many buckets contain the same nodes; deduplicate them to avoid repeating comparisons.
    node_lists = members.groupBy("path").agg(
        array_sort(collect_list("node")).alias("nodes")
    )
    deduped = node_lists.groupBy("nodes").agg(F.min("path").alias("path"))
    with_signatures = deduped.select("path", explode("nodes").alias("node")).join(
        signatures, "node"
    )
    members_agg = collect_list(struct("node", "signature")).alias("members")
    return map_batches(
        with_signatures.groupBy("path").agg(members_agg),
        compare_signatures,
        "group bigint, node bigint",
    )
