"""Near-duplicate detection by Jaccard similarity of word n-gram (shingle) sets.

Documents with the same set collapse into one node, so exact duplicates add no further work. The
chosen-path search generates candidate groups of nodes, whose exact similarities are then computed
in tiles of bounded size. Tiles emit counts and spanning links instead of all pairs, and the
near-duplicate classes are the connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from cratehouse.functions.draws import random_int, random_fraction
from cratehouse.llm.arrays import (
    binary_array,
    component_labels,
    run_bounds,
    expand_group_indices,
    struct_array,
)
from cratehouse.llm.chosen_path import PathSearch, candidate_groups
from cratehouse.llm.runtime import (
    content_hash,
    corpus_job,
    read_table,
    scratch_table,
    text_bytes,
    apply_text_kernel,
)
from cratehouse.llm.shingles import set_digests, shingle_sets, signatures
from cratehouse.llm.texts import TextBlock
from cratehouse.operators.components import connected_components
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.ranking import first_per_group
from cratehouse.operators.sets import union_all

SHINGLE_WORDS = 5
# A tile compares two blocks, each limited to roughly this many nodes or shingles.
BLOCK_NODES = 512
BLOCK_SHINGLES = 400_000
PROBE_NODES = 32

_MAX_MATRIX_CELLS = 1 << 22


def jaccard_join(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    shingle_words: int = SHINGLE_WORDS,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    Two rows are linked if their similarity is at least ``search.threshold``. Every link is verified
    on the full sets, and ``search.recall`` bounds the false negative rate. ``n_links`` counts the
    other rows that a row is linked to, including exact duplicates and repeated rows. ``class_id``
    is the lowest id in the row's connected component, and is null only if all of those ids are.

    ASCII case and punctuation are ignored. A text shorter than a shingle is linked to texts with
    the same words, and a text without words to its exact duplicates. Null is treated as empty.
    """
    rows, nodes = _build_set_nodes(docs, search, shingle_words)
    classes = _classes(
        nodes,
        _TileVerifier(docs, nodes, search, shingle_words, block_nodes).all_links(),
    )
    return (
        rows.select("doc_id", "set_key")
        .join(classes, "set_key")
        .select("doc_id", col("keeper.doc_id").alias("class_id"), "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    shingle_words: int = SHINGLE_WORDS,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one unmodified row per ``jaccard_join`` class, choosing the lowest id.

    Links are not counted, so the cost of a dense near-duplicate group is about linear in its size.
    """
    _, nodes = _build_set_nodes(docs, search, shingle_words)
    links = _TileVerifier(
        docs, nodes, search, shingle_words, block_nodes
    ).connecting_links()
    canonical_keys = (
        _classes(nodes, links)
        .filter("keeper.text_key = first.text_key")
        .select("first.text_key")
    )
    keyed = docs.select(struct("*").alias("doc"), _text_key())
    distinct_docs = first_per_group(keyed, ["text_key"], [asc_nulls_last("doc.doc_id")])
    return distinct_docs.join(canonical_keys, "text_key", "left_semi").select("doc.*")


def _text_key() -> Column:
    return substring(content_hash(), 1, 16).alias("text_key")


def _build_set_nodes(
    docs: DataFrame, search: PathSearch, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set metadata, and one node per distinct set.

    A node records its ``first`` row and its number of ``copies``.
    """

    def summarize_sets(block: TextBlock) -> pa.Array:
        shingles, bounds = shingle_sets(block, shingle_words)
        return struct_array(
            set_key=binary_array(set_digests(shingles, bounds)),
            size=np.diff(bounds),
            signature=binary_array(signatures(shingles, bounds, search.seed)),
        )

    set_summary = apply_text_kernel(
        summarize_sets, "set_key binary, size bigint, signature binary"
    )
    rows = docs.select("doc_id", _text_key(), set_summary.alias("set"))
    rows = scratch_table(rows.select("doc_id", "text_key", "set.*"), "shingle-sets")
    nodes = rows.groupBy("set_key", "size", "signature").agg(
        F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias(
            "first"
        ),
        count("*").alias("copies"),
    )
    return rows, scratch_table(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _cluster_links(links: DataFrame) -> DataFrame:
    return connected_components(links.filter("node > parent").select("node", "parent"))


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``set_key``, ``n_links``, ``first`` and ``keeper`` for each node.

    ``first`` is the node's first row, and ``keeper`` is the first row of its class.
    """
    components = _cluster_links(links)
    linked = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node", "left")
    )
    labeled = nodes.drop("signature").join(linked, "node", "left")
    labeled = labeled.withColumn("root", coalesce("parent", "node"))
    canonical_rows = labeled.groupBy("root").agg(F.min("first").alias("keeper"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return labeled.join(prepare_skew_join(canonical_rows), "root").select(
        "set_key", "first", "keeper", n_links.alias("n_links")
    )


class _TileVerifier:
    """Verifies the search's candidates by computing their exact Jaccard similarity."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        search: PathSearch,
        shingle_words: int,
        block_nodes: int,
    ):
        self._threshold = search.threshold
        self._words = shingle_words
        self._block_nodes = block_nodes
        self._groups = scratch_table(
            candidate_groups(nodes, search), "candidate-groups"
        )
        node_metadata = nodes.select("node", "size", "copies", "first.text_key")
        texts = docs.select(_text_key(), text_bytes().alias("text")).dropDuplicates(
            ["text_key"]
        )
        members = node_metadata.join(self._groups, "node", "left_semi").join(
            texts, "text_key"
        )
        self._members = scratch_table(members.drop("text_key"), "candidates")

    def all_links(self) -> DataFrame:
        return self._compare(self._groups.withColumn("leads", lit(True)))

    def connecting_links(self) -> DataFrame:
        """Return links with the connectivity of ``all_links`` within groups, but no valid counts.

        In a group spanning several blocks, only a few probe nodes are compared with all members.
        After that, only members outside the group's largest component can still add a connection.
        """
        sizes = self._groups.groupBy("group").agg(count("*").alias("members"))
        groups = scratch_table(
            self._groups.join(prepare_skew_join(sizes), "group"), "candidate-groups"
        )
        is_small = col("members") <= self._block_nodes
        is_probe = (
            random_fraction(0, lit("scout"), "node") * col("members") < PROBE_NODES
        )
        links = self._compare(groups.withColumn("leads", is_small | is_probe))
        if groups.filter(~is_small).isEmpty():
            return links

        labeled = groups.filter(~is_small).join(_cluster_links(links), "node", "left")
        labeled = labeled.select(
            "group", "node", coalesce("parent", "node").alias("root")
        )
        components = labeled.groupBy("group", "root").count()
        largest = components.groupBy("group").agg(
            F.max(struct("count", "root"))["root"].alias("main")
        )
        second_pass = labeled.join(prepare_skew_join(largest), "group").withColumn(
            "leads", expr("root != main")
        )
        return union_all(
            [links, self._compare(scratch_table(second_pass, "candidate-groups"))]
        )

    def _compare(self, groups: DataFrame) -> DataFrame:
        """Compare each member flagged with ``leads`` against all other members of its group.

        A member is replicated to one tile per block it must be compared with. It belongs to exactly
        one block, so a pair is compared in only one tile, even if several groups contain it.
        """
        blocks = self._blocks(groups)
        is_probe = col("leads")
        group_blocks = (
            groups.join(blocks, "node")
            .groupBy("group")
            .agg(
                collect_set("block").alias("every"),
                collect_set(when(is_probe, col("block"))).alias("leading"),
            )
        )
        target_blocks = when(is_probe, col("every")).otherwise(col("leading"))
        partners = array_distinct(flatten(collect_set(target_blocks))).alias("partners")
        node_partners = (
            groups.join(prepare_skew_join(group_blocks), "group")
            .groupBy("node")
            .agg(partners)
        )
        members = node_partners.join(blocks, "node").join(self._members, "node")
        return scratch_table(
            _compare_tiles(members, self._threshold, self._words), "links"
        )

    def _blocks(self, groups: DataFrame) -> DataFrame:
        """Assign each node a ``block``, co-locating nodes that have the same lowest neighbour."""
        anchor = xxhash64(F.min("group"), F.max("leads")).alias("anchor")
        members = groups.groupBy("node").agg(anchor).join(self._members, "node")
        load = greatest(count("*") / self._block_nodes, F.sum("size") / BLOCK_SHINGLES)
        block_counts = members.groupBy("anchor").agg(ceil(load).alias("blocks"))
        block = xxhash64("anchor", random_int(col("blocks"), 0, "node")).alias("block")
        assignments = members.join(prepare_skew_join(block_counts), "anchor").select(
            "node", block
        )
        return scratch_table(assignments, "candidate-blocks")


def _compare_tiles(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the linked row count and lowest connected node for each linked node in each tile."""

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        left, right = (np.flatnonzero(blocks == block.as_py()) for block in key)
        shingles, bounds = shingle_sets(
            TextBlock(tile["text"].to_pylist()), shingle_words
        )
        sizes = np.diff(bounds)
        overlap = _intersection_sizes(shingles, bounds, left, right)
        is_link = overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
        src, dst = np.nonzero(np.triu(is_link, 1) if key[0] == key[1] else is_link)
        src, dst = left[src], right[dst]
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        parents = nodes[component_labels(len(nodes), src, dst)]
        return pa.table({"node": nodes, "parent": parents, "links": n_links}).filter(
            n_links > 0
        )

    exploded = members.select(
        "node", "copies", "block", "text", explode("partners").alias("partner")
    )
    tiles = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    schema = "node bigint, parent bigint, links bigint"
    return tiles.groupBy("low", "high").applyInArrow(compare_tile, schema)


def _intersection_sizes(
    shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left and right set using incidence matrix products."""
    order = np.argsort(shingles)
    doc_freq = np.diff(run_bounds(shingles[order]))
    rows = expand_group_indices(np.diff(bounds))[0][order][
        np.repeat(doc_freq > 1, doc_freq)
    ]
    columns, _ = expand_group_indices(doc_freq[doc_freq > 1])
    n_sets = len(bounds) - 1
    n_shared = np.count_nonzero(doc_freq > 1)
    overlap = np.zeros((len(left), len(right)))
    width = max(1, _MAX_MATRIX_CELLS // n_sets)
    for offset in range(0, n_shared, width):
        low, high = np.searchsorted(columns, [offset, offset + width])
        incidence = np.zeros((n_sets, min(width, n_shared - offset)), np.float32)
        incidence[rows[low:high], columns[low:high] - offset] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap


@corpus_job
def near_duplicate_classes(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return jaccard_join(read_table(spark, source, "documents"), PathSearch(threshold))
