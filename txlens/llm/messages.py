"""Batched, compressed messages for shuffling many small integers efficiently.

One row per word would make the shuffle several times larger than the corpus. Instead, all entries from one `block`
of documents to one `shard` of a distributed table are batched into a single row with a compressed `payload`.
Shards reply in request order, so replies do not need to repeat the keys.
"""

import io
import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from txlens.llm.arrays import is_ascending, run_starts

MESSAGE_SCHEMA = "block int, shard int, payload binary"

# Header formats: payload (row count, column count), column (encoding, byte plane count), byte plane (stored length).
_HEADER, _COLUMN, _PLANE = "<IB", "<BB", "<I"
_VALUES, _GAPS, _WORDS = range(3)
_MIN_COMPRESS_SIZE = 64


class _PayloadCodec:
    """Serializes and deserializes payloads. Reuse instances: compressor setup costs more than encoding a payload."""

    def __init__(self) -> None:
        # Integer byte planes rarely contain repeated sequences, so minimize the match search.
        entropy_only = zstandard.ZstdCompressionParameters.from_level(
            1, hash_log=6, min_match=7
        )
        self._compress = zstandard.ZstdCompressor(
            compression_params=entropy_only
        ).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, *columns: np.ndarray) -> bytes:
        num_rows = len(columns[0])
        parts = [struct.pack(_HEADER, num_rows, len(columns))]
        for column in columns:
            if column.dtype == object:
                encoding, planes = _WORDS, [b" ".join(column)]
            else:
                values = column.astype("<u8")
                encoding = _GAPS if is_ascending(values) else _VALUES
                if encoding == _GAPS:
                    values[1:] = values[1:] - values[:-1]
                num_planes = (int(values.max(initial=0)).bit_length() + 7) // 8
                planes = [
                    values.view(np.uint8)[byte_index::8].copy()
                    for byte_index in range(num_planes)
                ]
            parts.append(struct.pack(_COLUMN, encoding, len(planes)))
            for plane in (
                map(self._compress, planes)
                if num_rows >= _MIN_COMPRESS_SIZE
                else planes
            ):
                parts += struct.pack(_PLANE, len(plane)), plane
        return b"".join(parts)

    def unpack(self, payload: bytes) -> list[np.ndarray]:
        stream = io.BytesIO(payload)

        def read_struct(fmt: str) -> tuple[int, ...]:
            return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

        num_rows, num_columns = read_struct(_HEADER)
        columns = []
        for _ in range(num_columns):
            encoding, num_planes = read_struct(_COLUMN)
            planes = [stream.read(*read_struct(_PLANE)) for _ in range(num_planes)]
            planes = (
                list(map(self._decompress, planes))
                if num_rows >= _MIN_COMPRESS_SIZE
                else planes
            )
            if encoding == _WORDS:
                columns.append(np.array(planes[0].split(b" ")[:num_rows], object))
                continue
            values = np.zeros(num_rows, "<i8")
            for byte_index, plane in enumerate(planes):
                values.view(np.uint8)[byte_index::8] = np.frombuffer(plane, np.uint8)
            columns.append(np.cumsum(values) if encoding == _GAPS else values)
        return columns


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns, each holding either integers or words as `bytes` objects.

    Sorted integers are delta-encoded, and each byte plane of an integer column is compressed separately.
    """
    return _PayloadCodec().pack(*columns)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the columns written by `pack`. Integers are returned as int64."""
    return _PayloadCodec().unpack(payload)


def decode_messages(messages: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Decode each message's payload into its columns."""
    return map(
        _PayloadCodec().unpack, (payload.as_py() for payload in messages["payload"])
    )


def concat_messages(
    messages: pa.Table | pa.RecordBatch,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the concatenated columns of one or more messages, and the message boundaries for `np.split`."""
    decoded = list(decode_messages(messages))
    return [np.concatenate(column) for column in zip(*decoded)], np.cumsum(
        [len(first) for first, *_ in decoded]
    )[:-1]


def build_replies(
    requests: pa.Table | pa.RecordBatch, payloads: Iterable[bytes]
) -> pa.Table:
    """Build one reply message per request."""
    payload_array = pa.array(list(payloads), pa.binary())
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "payload": payload_array,
        }
    )


class Routing:
    """Scatters entries to their destination addresses and gathers the replies in the original entry order.

    `extra_columns` are appended to every message. Entries already sorted by address are not reordered.
    """

    def __init__(self, addresses: np.ndarray, *extra_columns: np.ndarray) -> None:
        addresses = addresses.astype(np.int64, copy=False)
        self._order = slice(None)
        if not is_ascending(addresses):
            sorted_keys = np.sort(addresses << 32 | np.arange(len(addresses)))
            addresses = sorted_keys >> 32
            self._order = sorted_keys & 0xFFFFFFFF
        self._size = len(addresses)
        self._starts = np.flatnonzero(run_starts(addresses))
        self._addresses = addresses[self._starts]
        self._enclosed = extra_columns

    def send(self, block: int, *columns: np.ndarray) -> pa.Table:
        """Build one message per distinct address, containing its entries' values from `columns`."""
        groups = (
            np.split(column[self._order], self._starts)[1:]
            for column in (*columns, *self._enclosed)
        )
        payloads = list(map(_PayloadCodec().pack, *groups))
        return pa.table(
            {
                "block": np.full(len(payloads), block, np.int32),
                "shard": self._addresses.astype(np.int32),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def receive(self, replies: pa.Table, width: int = 1) -> np.ndarray:
        """Decode the shards' replies into `width` columns, each with one value per entry in the original order."""
        columns = np.empty((width, self._size), np.int64)
        if self._size:
            for column, values in zip(
                columns, concat_messages(replies.sort_by("shard"))[0], strict=True
            ):
                column[self._order] = values
        return columns


@dataclass(frozen=True)
class MessageExchange:
    """Routes messages between blocks and shards.

    With a very high shard count, a block would have only a few entries per shard. Above `fan_out` shards, routing
    therefore takes two hops. Shards are grouped into lanes of about sqrt(shards) each, and blocks are grouped the
    same way. A block writes one message per lane, and a relay for each (block group, lane) pair regroups the entries
    by shard. This keeps hundreds of entries per message even with millions of shards. A hot shard that alone gets a
    lane's share of the entries is still addressed directly, to avoid overloading a relay. Lanes and relays have
    negative ids.
    """

    shards: int
    fan_out: int

    @property
    def _lane(self) -> int:
        return 1 if self.shards <= self.fan_out else math.isqrt(self.shards) + 1

    def routing(self, shard_ids: np.ndarray) -> Routing:
        """Build the routing of entries to `shard_ids`. Messages sent with it must be passed through `delivered`."""
        if self._lane == 1:
            return Routing(shard_ids)
        shard_ids = shard_ids.astype(np.int64)
        _, inverse, counts = np.unique(
            shard_ids, return_inverse=True, return_counts=True
        )
        return Routing(
            np.where(
                counts[inverse] * self._lane > len(shard_ids),
                shard_ids,
                ~(shard_ids // self._lane),
            ),
            shard_ids,
        )

    def delivered(self, requests: DataFrame) -> DataFrame:
        """Return the requests addressed to their destination shards, forwarding them through relays if needed."""

        def forward_requests(messages: pa.Table) -> pa.Table:
            *columns, shard_ids = concat_messages(messages.sort_by("block"))[0]
            return Routing(shard_ids).send(messages["relay"][0].as_py(), *columns)

        return (
            requests
            if self._lane == 1
            else self._by_relay(requests).applyInArrow(forward_requests, MESSAGE_SCHEMA)
        )

    def returned(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        """Convert the shards' `replies` to the delivered messages into replies to the original `requests`."""

        def route_replies(messages: pa.Table, shard_replies: pa.Table) -> pa.Table:
            messages = messages.sort_by("block")
            (*_, shard_ids), split_indices = concat_messages(messages)
            columns = Routing(shard_ids).receive(
                shard_replies, width=len(next(decode_messages(shard_replies)))
            )
            return build_replies(
                messages,
                (pack(*chunk) for chunk in np.split(columns, split_indices, axis=1)),
            )

        if self._lane == 1:
            return replies
        address_expr = (
            f"int(if(block < 0, ~(shard DIV {self._lane}), shard)) AS address"
        )
        replies_by_relay = replies.selectExpr("*", address_expr).groupBy(
            "address", "block"
        )
        return (
            self._by_relay(requests)
            .cogroup(replies_by_relay)
            .applyInArrow(route_replies, MESSAGE_SCHEMA)
        )

    def _by_relay(self, requests: DataFrame) -> GroupedData:
        relay_expr = f"int(if(shard < 0, ~(block DIV {self._lane}), block)) AS relay"
        return requests.selectExpr("block", "shard", "payload", relay_expr).groupBy(
            "shard", "relay"
        )


def create_exchange(df: DataFrame, num_shards: int) -> MessageExchange:
    """The post for so many shards, with the fan-out that `spark.txlens.messageFanOut` sets for the frame's session."""
    return MessageExchange(
        num_shards, int(df.sparkSession.conf.get("spark.txlens.messageFanOut", "1024"))
    )
