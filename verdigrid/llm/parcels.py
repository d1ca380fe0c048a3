"""Shuffles integer columns between tasks as compressed binary messages.

Some operators shuffle an entry for nearly every word of the corpus. As Spark rows, these would take
several times the size of the corpus; batched by receiver, one row holds thousands at a few bytes each.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from verdigrid.llm.kernels.arrays import lengths_to_offsets

MESSAGE_SCHEMA = "address BIGINT, payload BINARY"

# Approximate maximum messages sent per group. Beyond this, routing uses multiple hops to keep messages large.
FAN_OUT = 2048


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialise integer columns as compressed byte planes, delta-encoding any sorted column."""
    return _build_payload(
        [
            _encode_byte_planes(column, np.array([0, len(column)]))[0]
            for column in columns
        ]
    )


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Deserialise a :func:`pack_columns` payload into 64-bit integer columns."""
    num_columns = int.from_bytes(payload[:8], "little")
    headers = np.frombuffer(payload, "<i8", 4 * num_columns, 8).reshape(-1, 4).tolist()
    decompressed_size = sum(length * width for length, width, *_ in headers)
    planes = np.frombuffer(
        pa.Codec("zstd").decompress(
            memoryview(payload)[8 + 32 * num_columns :], decompressed_size
        ),
        np.uint8,
    )
    columns = []
    for length, width, is_sorted, base_value in headers:
        values = np.full(length, 0 if width else base_value, "<i8")
        for byte in range(width):
            values.view(np.uint8)[byte::8], planes = planes[:length], planes[length:]
        columns.append(values.cumsum() + base_value if is_sorted and width else values)
    return columns


def unpack_messages(messages: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Decode one or more messages into a sender column followed by the columns that were sent."""
    return _concat_column_parts(
        unpack_columns(payload.as_py())[1:] for payload in messages["payload"]
    )


@dataclass(frozen=True)
class Route:
    """Routes messages to about ``receivers`` groups, identified by arbitrary integers.

    Entries with the same sender and receiver arrive in a single message, in the order they were sent.
    """

    receivers: int
    fan_out: int

    @classmethod
    def to(cls, receivers: int) -> "Route":
        return cls(max(receivers, 1), FAN_OUT)

    @property
    def hops(self) -> int:
        return max(math.ceil(math.log(self.receivers, self.fan_out)), 1)

    def send(self, sender: int, targets: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Build the ``MESSAGE_SCHEMA`` rows that route each entry of ``columns`` to its target. Call within a task."""
        return self._forward(
            sender, 1, [targets, np.broadcast_to(sender, len(targets)), *columns]
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Relay messages through the remaining hops until each ``address`` is the target of its entries."""
        for hop in range(2, self.hops + 1):
            messages = self._relay(messages, hop)
        return messages

    def _relay(self, messages: DataFrame, hop: int) -> DataFrame:
        def repack(key: tuple, rows: pa.Table) -> pa.Table:
            return self._forward(
                key[0].as_py(),
                hop,
                _concat_column_parts(
                    unpack_columns(payload.as_py()) for payload in rows["payload"]
                ),
            )

        return messages.groupBy("address").applyInArrow(repack, MESSAGE_SCHEMA)

    def _forward(
        self, current_address: int, hop: int, columns: Sequence[np.ndarray]
    ) -> pa.Table:
        addresses = columns[0].astype(np.int64, copy=False)
        if hop < self.hops:
            # Each hop replaces one more digit of the current address with the corresponding digit of the target.
            radix = math.ceil(self.receivers ** (1 / self.hops))
            modulus = radix**hop
            addresses = (
                current_address % radix**self.hops // modulus * modulus
                + addresses % modulus
            )
        codes, unique_addresses = pd.factorize(addresses)
        order = np.argsort(
            codes.astype(np.min_scalar_type(len(unique_addresses))), kind="stable"
        )
        offsets = lengths_to_offsets(np.bincount(codes))
        payloads = [
            _build_payload(runs)
            for runs in zip(
                *(_encode_byte_planes(column[order], offsets) for column in columns)
            )
        ]
        return pa.table(
            {
                "address": pa.array(unique_addresses, pa.int64()),
                "payload": pa.array(payloads, pa.binary()),
            }
        )


class _PackedRun(NamedTuple):
    """An encoded run of a column. ``header`` holds its length, byte width, delta-encoding flag and base value."""

    header: list[int]
    octets: np.ndarray


def _encode_byte_planes(column: np.ndarray, offsets: np.ndarray) -> list[_PackedRun]:
    """Encode all runs of a column in one vectorised pass, so the cost barely depends on the number of runs.

    Runs may be empty only if the whole column is empty.
    """
    values, starts, lengths = (
        np.ascontiguousarray(column, "<i8"),
        offsets[:-1],
        np.diff(offsets),
    )
    if not len(values):
        return [_PackedRun([0] * 4, np.empty(0, np.uint8))] * len(starts)
    is_decrease = np.append(False, values[1:] < values[:-1])
    is_decrease[starts] = False
    is_sorted = ~np.logical_or.reduceat(is_decrease, starts)
    base_values = values[starts] * is_sorted
    if is_sorted.any():
        deltas = np.empty_like(values)
        np.subtract(values[1:], values[:-1], out=deltas[1:])
        deltas[starts] = 0
        values = (
            deltas
            if is_sorted.all()
            else np.where(np.repeat(is_sorted, lengths), deltas, values)
        )
    widths = [
        (used_bits.bit_length() + 7) // 8
        for used_bits in np.bitwise_or.reduceat(values.view("<u8"), starts).tolist()
    ]
    planes = values.view(np.uint8).reshape(-1, 8)[:, : max(widths)].T.copy()
    headers = np.column_stack([lengths, widths, is_sorted, base_values]).tolist()
    return [
        _PackedRun(header, planes[:width, start:stop])
        for header, width, (start, stop) in zip(
            headers, widths, pairwise(offsets.tolist())
        )
    ]


def _build_payload(columns: Sequence[_PackedRun]) -> bytes:
    header = np.array(
        [len(columns), *(field for column in columns for field in column.header)], "<i8"
    )
    planes = b"".join(column.octets.ravel() for column in columns)
    return header.tobytes() + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _concat_column_parts(parts: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    columns = list(zip(*parts))
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]
