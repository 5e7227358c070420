"""Shuffle large numbers of small records as compressed packets instead of one Spark row each.

Request records (questions) are bucketed by ``key``. Each bucket produces responses (answers), which
are routed to the bucket of the originating row, identified by ``doc`` and ``variant``. Records are
combined map-side and whenever a bucket's buffer fills up, which limits memory use for hot keys.

With millions of buckets, a task would emit single-record packets. Above ``fan_out`` buckets,
packets are therefore routed to bucket ranges first, where relay stages merge and repartition them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.recfunctions import repack_fields
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from cratehouse.llm.arrays import binary_array, mix64, run_bounds
from cratehouse.llm.runtime import Batches, map_batches

HELD_BYTES = 32 << 20
FAN_OUT = 8192

_PACKET_SCHEMA = "bucket int, kind int, content binary"
_QUESTIONS, _ANSWERS, _REMARKS = range(3)
_OUTPUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "answers": pa.binary(),
        "remark": pa.int64(),
    }
)


@dataclass(frozen=True)
class Exchange:
    """A single request/response round over a packed shuffle.

    ``condense`` combines requests into a smaller equivalent set, and also returns responses for the
    requests it removed. ``tidy`` combines responses into a smaller equivalent set, sorted by row.
    """

    question: np.dtype
    answer: np.dtype
    condense: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    tidy: Callable[[np.ndarray], np.ndarray]
    buckets: int
    # The high 32 bits of a key select the bucket; only this many low bits are sent to it.
    key_bits: int
    fan_out: int = FAN_OUT

    def run(
        self,
        df: DataFrame,
        emit_requests: Callable[[Batches], Batches],
        settle: Callable[[np.ndarray], Batches],
    ) -> DataFrame:
        """Run the exchange and return the responses grouped by originating row.

        ``emit_requests`` calls ``send`` with each task's requests, and ``settle`` calls ``reply``
        with each bucket's responses.

        Each input row with responses yields one output row, whose ``answers`` column holds the raw
        bytes of all but the first two response fields. Each ``remark`` gets a separate row.
        """
        # Combining depends on arrival order. Sort each task's input so that a retry after
        # executor loss produces identical packets.
        sorted_df = df.sortWithinPartitions("doc_id", "variant")
        requests = self._carry(
            map_batches(sorted_df, emit_requests, _PACKET_SCHEMA), _QUESTIONS
        )
        responses = map_batches(
            requests, partial(self.receive, settle=settle), _PACKET_SCHEMA
        )
        schema = "doc_id bigint, variant bigint, answers binary, remark bigint"
        return map_batches(self._carry(responses, _ANSWERS), self.deliver, schema)

    def send(self, requests: np.ndarray) -> Batches:
        requests, responses = self.condense(requests)
        # Sort by document so that the fields its records share compress well.
        yield self._parcels(_QUESTIONS, requests.take(np.argsort(requests["doc"])))
        yield self.reply(responses)

    def reply(self, answers: np.ndarray) -> pa.RecordBatch:
        return self._parcels(_ANSWERS, self.tidy(answers))

    def remark(self, values: np.ndarray) -> pa.RecordBatch:
        """Emit integers as a side output that is not tied to any input row."""
        return _make_packet_batch(
            _REMARKS, np.zeros(1), [values.astype("<i8").tobytes()]
        )

    def receive(
        self, packets: Batches, settle: Callable[[np.ndarray], Batches]
    ) -> Batches:
        """Buffer requests one bucket at a time and pass them to ``settle``."""
        for is_bucket, batches in _group_by_bucket(packets, _QUESTIONS):
            if not is_bucket:
                yield from batches
                continue
            buffer, limit = bytearray(), HELD_BYTES
            for payload in _iter_payloads(batches):
                buffer += _unpack(payload, self.question)
                if len(buffer) > limit:
                    requests, responses = self.condense(
                        np.frombuffer(buffer, self.question)
                    )
                    buffer = bytearray(requests.tobytes())
                    limit = max(limit, 2 * requests.nbytes)
                    yield self.reply(responses)
            yield from settle(np.frombuffer(buffer, self.question))

    def deliver(self, packets: Batches) -> Batches:
        """Convert each bucket's responses, and any side outputs, into output rows."""
        for is_bucket, batches in _group_by_bucket(packets, _ANSWERS):
            if not is_bucket:
                yield _make_output_batch(
                    remark=np.frombuffer(b"".join(_iter_payloads(batches)), "<i8")
                )
                continue
            buffer, limit = bytearray(), HELD_BYTES
            for payload in _iter_payloads(batches):
                buffer += _unpack(payload, self.answer)
                if len(buffer) > limit:
                    buffer = bytearray(
                        self.tidy(np.frombuffer(buffer, self.answer)).tobytes()
                    )
                    limit = max(limit, 2 * len(buffer))
            responses = self.tidy(np.frombuffer(buffer, self.answer))
            bounds = run_bounds(responses["doc"], responses["variant"])
            yield _make_output_batch(
                doc_id=responses["doc"][bounds[:-1]],
                variant=responses["variant"][bounds[:-1]],
                answers=binary_array(
                    repack_fields(responses[list(self.answer.names[2:])]), bounds
                ),
            )

    @property
    def _spans(self) -> list[int]:
        """Number of buckets per destination at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _carry(self, packets: DataFrame, kind: int) -> DataFrame:
        """Shuffle packets of ``kind`` by bucket. Other kinds pass through to any partition."""
        num_partitions = int(
            packets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt = F.hash("content").cast("long")
        for span in self._spans:
            salted_bucket = col("bucket") * span + pmod(salt, lit(span))
            key = when(col("kind") == kind, salted_bucket).otherwise(salt)
            packets = packets.repartitionById(
                num_partitions, pmod(key, lit(num_partitions)).cast("int")
            )
            packets = packets.sortWithinPartitions("kind", "bucket", "content")
            if span > 1:
                relay = partial(self._relay, kind=kind, span=span // self.fan_out)
                packets = map_batches(packets, relay, _PACKET_SCHEMA)
        return packets

    def _relay(self, packets: Batches, kind: int, span: int) -> Batches:
        dtype = self.question if kind == _QUESTIONS else self.answer
        for is_range, batches in _group_by_bucket(packets, kind):
            if not is_range:
                yield from batches
                continue
            buffer = bytearray()
            for payload in _iter_payloads(batches):
                buffer += _unpack(payload, dtype)
                if len(buffer) > HELD_BYTES:
                    yield self._parcels(kind, np.frombuffer(buffer, dtype), span)
                    buffer = bytearray()
            yield self._parcels(kind, np.frombuffer(buffer, dtype), span)

    def _parcels(
        self, kind: int, records: np.ndarray, span: int | None = None
    ) -> pa.RecordBatch:
        """Build one packet per range of ``span`` buckets (default: the first stage's span)."""
        span = span or self._spans[0]
        is_request = kind == _QUESTIONS
        routing_keys = (
            records["key"] >> 32
            if is_request
            else mix64(records["doc"] ^ records["variant"])
        )
        destinations = (routing_keys % self.buckets // span).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(destinations, kind="stable")
        sorted_records = records.take(order)
        bounds = run_bounds(destinations[order])
        if is_request and span == 1:
            sorted_records["key"] &= (1 << self.key_bits) - 1
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            _pack(sorted_records[start:end], compressor)
            for start, end in pairwise(bounds)
        ]
        return _make_packet_batch(kind, destinations[order[bounds[:-1]]], payloads)


def _make_packet_batch(
    kind: int, destinations: np.ndarray, payloads: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": destinations.astype(np.int32),
            "kind": np.full(len(payloads), kind, np.int32),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _group_by_bucket(packets: Batches, kind: int) -> Iterator[tuple[bool, Batches]]:
    """Group consecutive packets, flagging each bucket of ``kind`` True and other kinds False."""

    def split_by_bucket(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        buckets = np.where(
            batch["kind"].to_numpy() == kind, batch["bucket"].to_numpy(), -1
        )
        return (
            (buckets[start], batch[start:end])
            for start, end in pairwise(run_bounds(buckets))
        )

    for bucket, group in groupby(
        chain.from_iterable(map(split_by_bucket, packets)), itemgetter(0)
    ):
        yield bucket >= 0, map(itemgetter(1), group)


def _iter_payloads(packets: Batches) -> Iterator[bytes]:
    return (payload for batch in packets for payload in batch["content"].to_pylist())


def _make_output_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    (num_rows,) = set(map(len, columns.values()))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _OUTPUT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_OUTPUT_SCHEMA)


def _numeric_field_bytes(kind: np.dtype) -> int:
    """Return the byte size of a record's numeric fields, which precede the optional ``text``."""
    return kind.fields["text"][1] if "text" in kind.fields else kind.itemsize


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress records, byte-shuffling the numeric fields so their high bytes form long runs."""
    raw = records.view(np.uint8).reshape(len(records), -1)
    numeric_size = _numeric_field_bytes(records.dtype)
    stream = compressor.compressobj(raw.size)
    numeric_block = stream.compress(raw[:, :numeric_size].T.tobytes())
    numeric_block += stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return (
        numeric_block
        + stream.compress(raw[:, numeric_size:].tobytes())
        + stream.flush()
    )


def _unpack(content: bytes, kind: np.dtype) -> bytes:
    raw = np.frombuffer(zstandard.decompress(content), np.uint8)
    numeric_size = _numeric_field_bytes(kind)
    count = len(raw) // kind.itemsize
    records = np.empty((count, kind.itemsize), np.uint8)
    records[:, :numeric_size] = (
        raw[: numeric_size * count].reshape(numeric_size, count).T
    )
    records[:, numeric_size:] = raw[numeric_size * count :].reshape(count, -1)
    return records.tobytes()
