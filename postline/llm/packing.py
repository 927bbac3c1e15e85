"""Packing tokenized documents into training sequences by harmonic classes.

Class k holds pieces of length ``capacity // k``, and exactly k of them fill a
sequence. A document is cut into the longest such pieces, so no search for a
fitting sequence is needed: every task fills its own sequences as documents
come in, and no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import table
from postline.llm.tokens import vocabulary_path, worker_encoder

CAPACITY = 2048
END_ID = 1
#: Sequence numbers of one task lie in a range of this size.
TASK_SEQUENCES = 1 << 33
_OUT_BYTES = 4_000_000
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def piece_length(rest: int, capacity: int) -> int:
    """The longest ``capacity // k`` that is not over ``rest``."""
    if rest >= capacity:
        return capacity
    exact = capacity // (capacity // rest)
    return rest if exact == rest else capacity // (capacity // rest + 1)


class _Packer:
    """The open sequences of one task: one per class, so their number is bounded."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []
        self.bytes = 0

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc, start, n, ids, total, self.next, offset))
            offset += n
        self.bytes += 4 * offset + 64 * len(pieces)
        self.next += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        while start < total:
            n = piece_length(total - start, self.capacity)
            pieces = self.open.setdefault(n, [])
            pieces.append((doc, start, ids[4 * start : 4 * (start + n)], total))
            if len(pieces) == self.capacity // n:
                self.close(self.open.pop(n))
            start += n

    def finish(self) -> None:
        """Cut what the open sequences hold anew, to fill sequences in a row.

        The last one is split at powers of two, which need no padding.
        """
        rest = [piece for n in sorted(self.open, reverse=True) for piece in self.open[n]]
        self.open = {}
        left = sum(len(ids) // 4 for _, _, ids, _ in rest)
        pieces: list[tuple] = []
        room = size = 0
        for doc, start, ids, total in rest:
            while ids:
                if not room:
                    room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                n = min(room, len(ids) // 4)
                pieces.append((doc, start, ids[: 4 * n], total))
                start, ids, room = start + n, ids[4 * n :], room - n
                if not room:
                    self.close(pieces)
                    pieces, left = [], left - size

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [part.split()[0] for part in _SCHEMA.split(", ")]
        self.rows, self.bytes = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    vocabulary: str | None = None,
) -> DataFrame:
    """The pieces of all documents and their places in training sequences.

    A document is its token ids and then ``end_id``; null and empty texts are
    that one id. Each id lies in exactly one piece. Returns per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Rows with a null id are packed under null, and
    rows that repeat an id are packed each.
    """
    path = vocabulary_path(vocabulary)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        packer = _Packer(capacity, TaskContext.get().partitionId() * TASK_SEQUENCES)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc, encoder.encode(text.as_py()) + end)
                if packer.bytes >= _OUT_BYTES:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack, _SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table ``documents`` packed into sequences of 2048 tokens."""
    return with_checksums(pack_documents(table(spark, folder, "documents")))
