"""Removal of passages that an earlier document already holds.

Every window of 13 words is an edge of the corpus's word graph. Edges are
dealt out by hash, each is given to the smallest document that has it, and
every later document learns which of its edges are repeated. Neighbouring
repeated edges then merge into one path in the document, which is removed.

Edges travel as packed hashes, one row per bucket and slice of the input, and
answers come back as bits, which each slice then deals out to its documents. An
edge that occurs many times in one slice is sent once, so passages that very
many documents share stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import stored, table
from postline.llm.words import Words, slices

WINDOW = 13
#: Text bytes whose edges share a bucket, and text bytes compared before sending.
BUCKET_BYTES = 24_000_000
SLICE_BYTES = 12_000_000
#: ``docs`` says whose edges ``data`` holds. From a slice to a bucket it has two
#: integers per document: the id, and its place in the slice with its number of
#: edges. Back to the slice it has only the second.
_ROW = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), ("docs", pa.binary()), ("data", pa.binary())])
_ROW_DDL = "bucket int, slice long, docs binary, data binary"
_FOUND_DDL = "id long, text_key long, slice long, answers array<struct<bucket: int, data: binary>>"
_COUNT_BITS = 32


def _edges(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window, in order, and the text it is in."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, end in slices(texts):
        words = Words(texts.slice(begin, end - begin))
        first, text = words.windows(WINDOW)
        hashes.append(words.runs(first, first + WINDOW))
        rows.append(text + begin)
    return np.concatenate(hashes), np.concatenate(rows)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so sorted hashes keep each one together."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)


def _lows(order: np.ndarray, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For edges in hash order: the smallest id that has the same edge."""
    ordered = hashes[order]
    lead = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return np.repeat(np.minimum.reduceat(ids[order], lead), np.diff(np.append(lead, len(ordered))))


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Bytes of ``values`` from each cut to the next."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents' places in their slice, and their numbers of edges."""
    return docs >> _COUNT_BITS, docs & ((1 << _COUNT_BITS) - 1)


def _ask(batch: pa.RecordBatch, number: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The edges of a slice that only other slices can tell about, and its own answers."""
    ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    hashes, rows = _edges(batch.column(2))
    if not len(hashes):
        return
    order = np.argsort(hashes)
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order] = ids[rows[order]] > _lows(order, hashes, ids[rows])
    # What the slice knows itself only passes through the buckets, in a group of its own.
    own = np.concatenate((ids, keys, np.bincount(rows, minlength=len(ids)))).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([buckets + number % buckets], pa.int32()),
            pa.array([number]),
            pa.array([own.tobytes()], pa.binary()),
            pa.array([np.packbits(repeated).tobytes()], pa.binary()),
        ],
        schema=_ROW,
    )
    open_ = order[~repeated[order]]
    place = _bucket(hashes[open_], buckets).astype(np.int64) * len(ids) + rows[open_]
    by_place = np.argsort(place, kind="stable")
    sent, place = hashes[open_[by_place]], place[by_place]
    fresh = np.concatenate(([True], (sent[1:] != sent[:-1]) | (place[1:] != place[:-1])))
    sent, place = sent[fresh], place[fresh]
    lead = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    bucket, owner = np.divmod(place[lead], len(ids))
    docs = np.stack((ids[owner], (owner << _COUNT_BITS) | np.diff(np.append(lead, len(sent)))), axis=1)
    turn = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[turn].astype(np.int32)),
            pa.array(np.full(len(turn), number)),
            _binary(docs.ravel(), 2 * np.append(turn, len(lead))),
            _binary(sent, np.append(lead[turn], len(sent))),
        ],
        schema=_ROW,
    )


def _answer(group: pa.Table, buckets: int) -> pa.Table:
    """Per slice, which of the edges it sent to this bucket an earlier document has."""
    group = group.combine_chunks()
    if not group.num_rows or group.column("bucket")[0].as_py() >= buckets:
        return group
    docs = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 2) for x in group.column("docs")]
    hashes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("data")])
    runs = np.concatenate(docs)
    count = _unpacked(runs[:, 1])[1]
    ids = np.repeat(runs[:, 0], count)
    order = np.argsort(hashes)
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order] = ids[order] > _lows(order, hashes, ids)
    # Documents without a repeated edge need no answer.
    hit = np.add.reduceat(repeated, np.cumsum(count) - count, dtype=np.int64) > 0
    bits = repeated[np.repeat(hit, count)]
    rows = np.concatenate(([0], np.cumsum([len(x) for x in docs])))
    told = np.concatenate(([0], np.cumsum(hit)))[rows]
    edges = np.concatenate(([0], np.cumsum(count * hit)))[rows]
    some = np.flatnonzero(np.diff(told))
    whose = runs[hit, 1]
    return pa.Table.from_arrays(
        [
            group.column("bucket").take(pa.array(some)),
            group.column("slice").take(pa.array(some)),
            pa.array([whose[told[i] : told[i + 1]].tobytes() for i in some], pa.binary()),
            pa.array([np.packbits(bits[edges[i] : edges[i + 1]]).tobytes() for i in some], pa.binary()),
        ],
        schema=_ROW,
    )


def _deal(group: pa.Table, buckets: int) -> pa.Table:
    """The answers to a slice, for each of its documents that has repeated edges."""
    answers: dict[int, list[dict]] = {}
    ids = keys = np.zeros(0, np.int64)
    for row in group.to_pylist():
        docs = np.frombuffer(row["docs"], np.int64)
        if row["bucket"] >= buckets:
            ids, keys, count = docs.reshape(3, -1)
            place = np.arange(len(ids))
        else:
            place, count = _unpacked(docs)
        ends = np.cumsum(count)
        bits = np.unpackbits(np.frombuffer(row["data"], np.uint8), count=int(ends[-1]))
        before = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))
        for i in np.flatnonzero(before[ends] > before[ends - count]):
            data = np.packbits(bits[ends[i] - count[i] : ends[i]]).tobytes()
            answers.setdefault(int(place[i]), []).append({"bucket": min(row["bucket"], buckets), "data": data})
    found = np.fromiter(answers, np.int64, len(answers))
    kind = pa.list_(pa.struct([("bucket", pa.int32()), ("data", pa.binary())]))
    number = group.column("slice")[0].as_py()
    return pa.Table.from_arrays(
        [pa.array(ids[found]), pa.array(keys[found]), pa.array(np.full(len(found), number)), pa.array(list(answers.values()), kind)],
        ["id", "text_key", "slice", "answers"],
    )


def _kept(text: str, answers: list[dict], buckets: int) -> tuple[int, int, bytes]:
    """Words, removed words and what is left of a text with repeated edges."""
    hashes, _ = _edges(pa.array([text], pa.large_string()))
    repeated = np.zeros(len(hashes), dtype=bool)
    for a in answers:
        if a["bucket"] >= buckets:
            repeated |= np.unpackbits(np.frombuffer(a["data"], np.uint8), count=len(hashes)).astype(bool)
    asked = np.unique(hashes[~repeated])
    place = _bucket(asked, buckets)
    gone = [asked[:0]]
    for a in answers:
        if a["bucket"] < buckets:
            sent = asked[place == a["bucket"]]
            gone.append(sent[np.unpackbits(np.frombuffer(a["data"], np.uint8), count=len(sent)).astype(bool)])
    repeated |= np.isin(hashes, np.concatenate(gone))
    words = text.encode().split()
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    steps[: len(repeated)] += repeated
    steps[WINDOW : WINDOW + len(repeated)] -= repeated
    keep = np.cumsum(steps[:-1]) == 0
    return len(words), int(len(words) - keep.sum()), b" ".join(compress(words, keep.tolist()))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words that earlier documents already hold in passages.

    A word goes if a window of 13 consecutive words covers it whose word sequence
    also starts in a document with a smaller id. Words are runs of characters
    other than ASCII white space. Returns one row per input row with an integer
    id: ``id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by
    one space. Null and empty texts have no words, and texts of fewer than 13
    words lose none. Rows with the same id never remove words from each other.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).filter("id is not null")
    rows = rows.select("id", F.xxhash64("text").alias("text_key"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end in slices(batch.column(2), SLICE_BYTES):
                number += 1
                yield from _ask(batch.slice(begin, end - begin), number, buckets)

    def answer(group: pa.Table) -> pa.Table:
        return _answer(group, buckets)

    def deal(group: pa.Table) -> pa.Table:
        return _deal(group, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, answers in zip(batch.column(1), batch.column(2), strict=True):
                text, answers = text.as_py(), answers.as_py()
                if answers:
                    out.append(_kept(text, answers, buckets))
                else:
                    words = text.encode().split()
                    out.append((len(words), 0, b" ".join(words)))
            total, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    answers = rows.mapInArrow(ask, _ROW_DDL).groupBy("bucket").applyInArrow(answer, _ROW_DDL)
    answers = answers.groupBy("slice").applyInArrow(deal, _FOUND_DDL)
    # A row that occurs again was asked about each time; one set of answers is whole.
    answers = answers.groupBy("id", "text_key").agg(F.min_by("answers", "slice").alias("answers"))
    answers = stored(answers, "repeated-edges")
    both = rows.join(answers, ["id", "text_key"], "left").select("id", "text", "answers")
    return both.mapInArrow(cut, "id long, n_words long, n_removed long, kept string")


def document_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table ``documents`` without repeated passages, as counts and a digest."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
