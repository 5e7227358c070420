"""Document fingerprints that can be subtracted to find which paragraphs differ.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the
text's paragraph digests. Subtracting two tables cancels the paragraphs they share, regardless of
text length, and peeling decodes the remaining set difference (Eppstein et al., 2011).

A paragraph is a non-blank line with leading and trailing ASCII whitespace stripped. Each repeat
within a text gets a distinct digest. Order is ignored, and a null text has no paragraphs. The
column functions need no shuffle and do not affect other columns.
"""

import base64
from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, max_by, xxhash64
from xxhash import xxh3_64_intdigest

from cratehouse.llm.arrays import list_array, mix64, struct_array
from cratehouse.llm.runtime import (
    make_arrow_udf,
    corpus_job,
    read_table,
    scratch_table,
    text_bytes,
)

FINGERPRINT_CELLS = 24

_CELLS_PER_DIGEST = 3
_CELL = np.dtype([("digests", "<u8"), ("checks", "<u4"), ("count", "<i4")])
_DIFFERENCE_SCHEMA = (
    "removed array<bigint>, added array<bigint>, likeness double, cells bigint"
)


def paragraph_digests(text: bytes) -> list[int]:
    """Return each paragraph's unsigned 64-bit digest, in order. Spark shows them as signed."""
    seen: Counter[bytes] = Counter()
    digests = []
    for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
        digests.append(xxh3_64_intdigest(paragraph, seed=seen[paragraph]))
        seen[paragraph] += 1
    return digests


def fingerprint(text: Column | str, cells: int = FINGERPRINT_CELLS) -> Column:
    """Return a text's base64-encoded IBLT, which can decode about ``cells / 2`` differences."""
    _validate_cell_count(cells)

    def build_fingerprints(texts: pa.Array) -> pa.Array:
        tables = _build_tables(
            [paragraph_digests(text) for text in texts.to_pylist()], cells
        )
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    return make_arrow_udf(build_fingerprints, "string")(text_bytes(text))


def fingerprint_difference(old: Column | str, new: Column | str) -> Column:
    """Compare stored fingerprints without their texts; see ``version_difference`` for the fields.

    The result is null if either is null, if they differ in size, or if they are too small to decode
    the difference. Use ``version_difference`` for those pairs.
    """

    def diff_fingerprints(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        old_tables, new_tables = (
            [
                np.frombuffer(base64.b64decode(encoded or ""), _CELL)
                for encoded in side.to_pylist()
            ]
            for side in (old_batch, new_batch)
        )
        sizes = np.array(
            [len(a) * (len(a) == len(b)) for a, b in zip(old_tables, new_tables)]
        )
        decoded = _DecodedDifferences(len(sizes))
        for cells in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == cells)
            tables = (
                np.stack([side[row] for row in rows])
                for side in (old_tables, new_tables)
            )
            decoded.attempt(rows, *tables)
        return decoded.result()

    return make_arrow_udf(diff_fingerprints, _DIFFERENCE_SCHEMA)(old, new)


def version_difference(
    old: Column | str, new: Column | str, cells: int = FINGERPRINT_CELLS
) -> Column:
    """Compare two texts by fingerprint, doubling the cell count until the difference decodes.

    The result is never null. It contains the sorted digests of the ``removed`` and ``added``
    paragraphs, the number of ``cells`` used, and ``likeness``: the Jaccard similarity of the
    paragraph digests, or 1 if neither text has any.
    """
    _validate_cell_count(cells)

    def diff_texts(before: pa.Array, after: pa.Array) -> pa.Array:
        sides = [
            [paragraph_digests(text) for text in side.to_pylist()]
            for side in (before, after)
        ]
        decoded, pending, size = (
            _DecodedDifferences(len(before)),
            np.arange(len(before)),
            cells,
        )
        while len(pending):
            tables = (
                _build_tables([side[row] for row in pending], size) for side in sides
            )
            pending, size = decoded.attempt(pending, *tables), 2 * size
        return decoded.result()

    return make_arrow_udf(diff_texts, _DIFFERENCE_SCHEMA)(
        text_bytes(old), text_bytes(new)
    )


def compare_snapshots(
    old: DataFrame, new: DataFrame, cells: int = FINGERPRINT_CELLS
) -> DataFrame:
    """Return the ``version_difference`` fields for each ``doc_id`` in either snapshot.

    Fingerprints are joined first; texts are needed only for pairs that fail to decode. A document
    missing from one side is treated as empty. Rows with a null id are dropped. If an id has several
    texts, one is selected by hash so that the choice is consistent across snapshots.
    """

    def join_snapshots(snapshots: Sequence[DataFrame], value: Column) -> DataFrame:
        before, after = (
            df.filter(isnotnull("doc_id"))
            .groupBy("doc_id")
            .agg(max_by(value, xxhash64("text")).alias(name))
            for df, name in zip(snapshots, ("old", "new"))
        )
        return before.join(after, "doc_id", "full")

    empty = base64.b64encode(bytes(cells * _CELL.itemsize)).decode()
    pairs = join_snapshots([old, new], fingerprint("text", cells)).fillna(
        empty, ["old", "new"]
    )
    diffs = pairs.select("doc_id", fingerprint_difference("old", "new").alias("found"))
    diffs = scratch_table(diffs, "differences")
    failed_ids = diffs.filter(isnull("found")).select("doc_id")
    texts = join_snapshots(
        [df.join(failed_ids, "doc_id") for df in (old, new)], col("text")
    )
    retried = texts.select(
        "doc_id", version_difference("old", "new", 2 * cells).alias("found")
    )
    return (
        diffs.filter(isnotnull("found"))
        .unionByName(retried)
        .select("doc_id", "found.*")
    )


class _DecodedDifferences:
    """Accumulates the differences decoded so far for a batch of fingerprint pairs."""

    def __init__(self, n_pairs: int):
        self._cells = np.zeros(n_pairs, np.int64)
        self._old_paragraphs = np.zeros(n_pairs, np.int64)
        self._found = [np.zeros((3, 0), np.int64)]

    def attempt(self, rows: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Subtract and peel the given rows' tables, and return the rows that failed to decode."""
        difference = old.copy()
        for field in _CELL.names:
            difference[field] -= new[field]
        table_ids, digests, signs = _peel(difference)
        is_decoded = ~difference.view(np.uint64).any(axis=1)
        self._found.append(
            np.stack([rows[table_ids], digests, signs])[:, is_decoded[table_ids]]
        )
        self._cells[rows[is_decoded]] = old.shape[1]
        self._old_paragraphs[rows] = old["count"].sum(axis=1) // _CELLS_PER_DIGEST
        return rows[~is_decoded]

    def result(self) -> pa.Array:
        n_pairs = len(self._cells)
        entries = np.concatenate(self._found, axis=1)
        rows, digests, signs = entries[:, np.lexsort((entries[1], entries[0]))]
        is_removed, is_added = signs > 0, signs < 0
        n_shared = self._old_paragraphs - np.bincount(
            rows[is_removed], minlength=n_pairs
        )
        n_union = self._old_paragraphs + np.bincount(rows[is_added], minlength=n_pairs)
        differences = struct_array(
            removed=list_array(rows[is_removed], digests[is_removed], n_pairs),
            added=list_array(rows[is_added], digests[is_added], n_pairs),
            likeness=np.divide(
                n_shared, n_union, out=np.ones(n_pairs), where=n_union > 0
            ),
            cells=self._cells,
        )
        return differences.take(pa.array(np.arange(n_pairs), mask=self._cells == 0))


def _validate_cell_count(cells: int) -> None:
    if cells < 1 or cells % _CELLS_PER_DIGEST:
        raise ValueError(f"cells must be a positive multiple of {_CELLS_PER_DIGEST}")


def _checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _build_tables(digest_lists: Sequence[list[int]], cells: int) -> np.ndarray:
    """Build one IBLT per list of digests and return them as the rows of a matrix."""
    tables = np.zeros((len(digest_lists), cells), _CELL)
    rows = np.repeat(
        np.arange(len(digest_lists)), [len(digests) for digests in digest_lists]
    )
    flat_digests = np.fromiter(chain.from_iterable(digest_lists), np.uint64, len(rows))
    _add(tables, rows, flat_digests, np.ones(len(rows), np.int32))
    return tables


def _add(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Add each digest to one cell in each third of its table; return the updated cell indices."""
    cells = tables.reshape(-1)
    subtable_size = tables.shape[1] // _CELLS_PER_DIGEST
    deltas = (
        digests * signs.astype(np.uint64),
        _checksums(digests) * signs.astype(np.uint32),
        signs,
    )
    updated = []
    for offset in range(0, tables.shape[1], subtable_size):
        slots = mix64(digests + np.uint64(offset + subtable_size)) % np.uint64(
            subtable_size
        )
        updated.append(rows * tables.shape[1] + offset + slots.astype(np.int64))
        for field, delta in zip(_CELL.names, deltas):
            np.add.at(cells[field], updated[-1], delta)
    return np.concatenate(updated)


def _peel(tables: np.ndarray) -> np.ndarray:
    """Peel pure cells in place until none remain; return the table indices, digests and signs."""
    cells = tables.reshape(-1)
    entries = [np.zeros((3, 0), np.int64)]
    updated = np.arange(len(cells))
    # Each iteration empties a cell in every table it updates, so the cell count bounds the loop.
    for _ in range(tables.shape[1]):
        candidates = updated[np.abs(cells["count"][updated]) == 1]
        signs = cells["count"][candidates]
        rows = candidates // tables.shape[1]
        digests = cells["digests"][candidates] * signs.astype(np.uint64)
        pure = np.flatnonzero(
            cells["checks"][candidates] * signs.astype(np.uint32) == _checksums(digests)
        )
        if not len(pure):
            break
        pure = pure[np.unique(digests[pure] ^ mix64(rows[pure]), return_index=True)[1]]
        entries.append(
            np.stack([rows[pure], digests[pure].view(np.int64), signs[pure]])
        )
        updated = _add(tables, rows[pure], digests[pure], -signs[pure])
    return np.concatenate(entries, axis=1)


@corpus_job
def changed_paragraphs(spark: SparkSession, source: str, earlier: str) -> DataFrame:
    """Return each document's removed and added paragraphs since an earlier corpus snapshot."""
    return compare_snapshots(
        *(read_table(spark, path, "documents") for path in (earlier, source))
    )
