"""Incremental, reversible deduplication of lines across documents.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. A
key of at least ``min_length`` code points that occurs in two or more documents is kept only in the
document with the lowest id, its owner. Keys are stored as 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cratehouse.llm.arrays import run_bounds, expand_group_indices, struct_array
from cratehouse.llm.cuckoo import CuckooFilter, FilterFullError
from cratehouse.llm.runtime import (
    Batches,
    make_arrow_udf,
    corpus_job,
    map_batches,
    read_table,
    scratch_table,
    ship_library,
    unique_column_name,
    text_bytes,
)
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.sets import union_all

MIN_LENGTH = 10
SHARDS = 1024

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id bigint",
    "counts": "key binary, n_docs bigint, owner bigint",
    "filters": "shard int, filter binary",
}
_DROPPED_LINES = pa.list_(pa.struct([("number", pa.int32()), ("line", pa.binary())]))


@dataclass(frozen=True)
class LineIndex:
    """An inverted index from lines to documents. Updates return a new index; this one stays valid.

    ``references`` lists the keys of every document, and ``counts`` stores the exact document count
    and the owner of each duplicate key. ``filters`` has one cuckoo filter of duplicate keys per
    shard, at a few bytes per key, so that only possible duplicates are looked up in ``counts``. A
    key is added to its filter when its document count reaches two and removed when it drops below.

    A task loads one shard's duplicate keys at a time, so use about one shard per million of them.
    Rows that share an id are one document. Rows with a null id are not indexed or deduplicated.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_length: int

    @classmethod
    def empty(
        cls, spark: SparkSession, shards: int = SHARDS, min_length: int = MIN_LENGTH
    ) -> "LineIndex":
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(*tables, shards, min_length)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LineIndex":
        settings = spark.read.parquet(f"{location}/settings").first().asDict()
        tables = (
            spark.read.schema(ddl).parquet(f"{location}/{name}")
            for name, ddl in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, **settings)

    def save(self, location: str) -> None:
        """Write a full snapshot of the index to a new directory.

        The settings are written last, so a partially written index cannot be loaded.
        """
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{location}/{name}")
        settings = (
            lit(getattr(self, name)).alias(name) for name in ("shards", "min_length")
        )
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{location}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by ``doc_id``. Reruns are idempotent."""
        return self._replace(
            docs, scratch_table(self._references_of(docs), "line-references")
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete the given ``doc_id``s, if present, and reassign ownership of their lines."""
        return self._replace(docs, self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines owned by another document from each ``text``.

        Adds ``n_lines``, the original line count, and ``dropped``, which ``restore_lines`` uses to
        rebuild the text. Lines are split on line feeds. A null text is treated as an empty text,
        which has one empty line.
        """
        return self._without_lost_lines(docs, self._held_by(docs))

    def admit(self, docs: DataFrame) -> tuple["LineIndex", DataFrame]:
        """``insert`` and ``deduplicate`` documents, extracting their keys only once."""
        references = self._held_by(docs)
        index = self._replace(docs, references.drop("variant"))
        return index, index._without_lost_lines(docs, references)

    def _held_by(self, docs: DataFrame) -> DataFrame:
        return scratch_table(
            self._references_of(docs, _text_variant().alias("variant")), "line-probes"
        )

    def _without_lost_lines(self, docs: DataFrame, references: DataFrame) -> DataFrame:
        owners = self._probe(references).join(self.counts, "key")
        duplicates = references.join(prepare_skew_join(owners), "key").filter(
            "doc_id <> owner"
        )
        to_drop = duplicates.groupBy("doc_id", "variant").agg(
            collect_set("key").alias("keys")
        )
        tmp_col = unique_column_name(docs, "loss")
        variant = _text_variant()
        join_cond = [
            col("doc_id") == col(tmp_col)["doc_id"],
            variant == col(tmp_col)["variant"],
        ]
        joined = docs.join(
            to_drop.select(struct("*").alias(tmp_col)), join_cond, "left"
        )
        min_length = self.min_length

        def drop_lines(texts: pa.Array, duplicate_keys: pa.Array) -> pa.Array:
            deduplicated, line_counts, dropped = [], [], []
            for text, row_keys in zip(texts.to_pylist(), duplicate_keys.to_pylist()):
                lines, drop_keys = text.split(b"\n"), set(row_keys or ())
                line_keys = _keyed_lines(text, min_length) if drop_keys else ()
                removed = {
                    number: lines[number]
                    for number, key in line_keys
                    if key in drop_keys
                }
                deduplicated.append(
                    b"\n".join(line for i, line in enumerate(lines) if i not in removed)
                )
                line_counts.append(len(lines))
                dropped.append(list(removed.items()))
            return struct_array(
                text=pa.array(deduplicated, pa.binary()),
                n_lines=pa.array(line_counts, pa.int64()),
                dropped=pa.array(dropped, _DROPPED_LINES),
            )

        schema = "text binary, n_lines bigint, dropped array<struct<number: int, line: binary>>"
        result = make_arrow_udf(drop_lines, schema)(text_bytes(), col(tmp_col)["keys"])
        output_cols = {
            "text": result["text"].cast("string"),
            "n_lines": result["n_lines"],
            "dropped": result["dropped"].cast(
                "array<struct<number: int, line: string>>"
            ),
        }
        return joined.withColumns(output_cols).drop(tmp_col)

    def _references_of(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return each row's distinct keys with its id and ``extra_cols``, skipping null ids."""
        min_length = self.min_length

        def extract_keys(batches: Batches) -> Batches:
            for batch in batches:
                keys = [
                    dict.fromkeys(key for _, key in _keyed_lines(text, min_length))
                    for text in batch["text"].to_pylist()
                ]
                rows = batch.drop_columns("text").take(
                    expand_group_indices(list(map(len, keys)))[0]
                )
                yield rows.add_column(
                    0, "key", pa.array(chain.from_iterable(keys), pa.binary())
                )

        texts = docs.select(
            col("doc_id").cast("long"), *extra_cols, text_bytes().alias("text")
        )
        schema = texts.select(col("text").alias("key"), "*").drop("text").schema
        return map_batches(
            texts.filter(isnotnull("doc_id")), extract_keys, schema.toDDL()
        )

    def _replace(self, docs: DataFrame, added: DataFrame) -> "LineIndex":
        """Replace the given documents' references with ``added`` and recount the affected keys.

        Only the changes are written. A small batch's keys are broadcast, so the index is scanned
        but not shuffled.
        """
        ids = docs.select("doc_id").distinct()
        removed = scratch_table(
            self.references.join(ids, "doc_id", "left_semi"), "line-references"
        )
        retained = self.references.join(
            removed.select("doc_id").distinct(), "doc_id", "left_anti"
        )
        affected_keys = union_all([added, removed]).select("key").distinct()
        affected_refs = union_all(
            [added, retained.join(prepare_skew_join(affected_keys), "key", "left_semi")]
        ).distinct()
        recounted = affected_refs.groupBy("key").agg(
            F.count("*").alias("n_docs"), F.min("doc_id").alias("owner")
        )
        new_counts = scratch_table(recounted.filter("n_docs > 1"), "line-counts")

        old_counts = scratch_table(
            self.counts.join(affected_keys, "key", "left_semi"), "line-counts"
        )
        counts = union_all(
            [new_counts, self.counts.join(old_counts, "key", "left_anti")]
        )
        inserts = new_counts.join(old_counts, "key", "left_anti").withColumn(
            "step", lit(1)
        )
        deletes = old_counts.join(new_counts, "key", "left_anti").withColumn(
            "step", lit(-1)
        )
        filters = self._update_filters(union_all([inserts, deletes]), counts)
        return replace(
            self,
            references=union_all([added, retained]),
            counts=counts,
            filters=filters,
        )

    def _update_filters(self, changes: DataFrame, counts: DataFrame) -> DataFrame:
        """Apply key deletes and inserts. Missing or full filters are rebuilt from ``counts``."""

        def update_filter(
            key: tuple, stored: pa.Table, shard_changes: pa.Table
        ) -> pa.Table:
            hashes = shard_changes["hash"].to_numpy()
            deltas = shard_changes["step"].to_numpy()
            if not len(stored):
                return _filter_row(key, None)
            shard_filter = CuckooFilter(stored["filter"][0].as_py())
            shard_filter.delete(hashes[deltas < 0])
            try:
                shard_filter.insert(hashes[deltas > 0])
            except FilterFullError:
                return _filter_row(key, None)
            return _filter_row(key, bytes(shard_filter))

        def build_filter(key: tuple, shard_keys: pa.Table) -> pa.Table:
            return _filter_row(
                key, bytes(CuckooFilter.holding(shard_keys["hash"].to_numpy()))
            )

        ship_library(counts.sparkSession)
        by_shard = changes.select(*self._placement(), "step").groupBy("shard")
        cogrouped = self.filters.groupBy("shard").cogroup(by_shard)
        updated = scratch_table(
            cogrouped.applyInArrow(update_filter, _TABLE_SCHEMAS["filters"]),
            "line-filters",
        )
        shards_to_rebuild = updated.filter(isnull("filter")).select("shard")
        keys = counts.select(*self._placement()).join(
            broadcast(shards_to_rebuild), "shard"
        )
        rebuilt = keys.groupBy("shard").applyInArrow(
            build_filter, _TABLE_SCHEMAS["filters"]
        )
        return union_all(
            [
                updated.filter(isnotnull("filter")),
                scratch_table(rebuilt, "line-filters"),
            ]
        )

    def _probe(self, references: DataFrame) -> DataFrame:
        """Return the distinct reference keys that match the filters, including false positives."""

        def probe_filters(batches: Batches) -> Batches:
            loaded_shard, shard_filter = None, None
            for batch in batches:
                shards = batch["shard"].to_numpy()
                hashes = batch["hash"].fill_null(0).to_numpy()
                is_candidate = np.zeros(len(batch), bool)
                for start, end in pairwise(run_bounds(shards).tolist()):
                    if content := batch["filter"][start].as_py():
                        loaded_shard = shards[start]
                        shard_filter = CuckooFilter(content)
                        start = start + 1
                    if shards[end - 1] == loaded_shard:
                        is_candidate[start:end] = shard_filter.may_hold(
                            hashes[start:end]
                        )
                yield batch.select(["key"]).filter(is_candidate)

        # Probe each key once regardless of document count. Sort each filter before its shard's keys.
        keys = references.select("key").distinct().select("key", *self._placement())
        partitioned = union_all([keys, self.filters]).repartition("shard")
        partitioned = partitioned.sortWithinPartitions("shard", isnull("filter"))
        return map_batches(partitioned, probe_filters, "key binary")

    def _placement(self) -> tuple[Column, Column]:
        digest = xxhash64("key")
        return pmod(digest, lit(self.shards)).cast("int").alias("shard"), digest.alias(
            "hash"
        )


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Reinsert the ``dropped`` lines into each ``text``. A null text is restored as empty."""

    def restore(texts: pa.Array, dropped: pa.Array, counts: pa.Array) -> pa.Array:
        restored = []
        for text, items, count in zip(
            texts.to_pylist(), dropped.to_pylist(), counts.to_pylist()
        ):
            retained, removed = iter(text.split(b"\n")), {
                item["number"]: item["line"] for item in items
            }
            lines = (
                removed[i] if i in removed else next(retained) for i in range(count)
            )
            restored.append(b"\n".join(lines))
        return pa.array(restored, pa.binary())

    dropped = col("dropped").cast("array<struct<number: int, line: binary>>")
    text = make_arrow_udf(restore, "binary")(text_bytes(), dropped, "n_lines").cast(
        "string"
    )
    return deduplicated.withColumn("text", text).drop("n_lines", "dropped")


def _text_variant() -> Column:
    """Hash the text to distinguish rows that share an id, limiting each key list to one text."""
    return xxhash64("text")


def _keyed_lines(text: bytes, min_length: int) -> Iterator[tuple[int, bytes]]:
    """Yield the line number and digest of each key with at least ``min_length`` code points."""
    for number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        # A UTF-8 code point is at most four bytes, so long keys need no decoding.
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            yield number, xxh3_128_digest(key)


def _filter_row(key: tuple, content: bytes | None) -> pa.Table:
    shard_array = pa.array(key, pa.int32())
    filter_array = pa.array([content], pa.binary())
    return pa.table({"shard": shard_array, "filter": filter_array})


@corpus_job
def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    _, deduplicated = LineIndex.empty(spark).admit(
        read_table(spark, source, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )
