"""Removing passages that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import freed_shuffles, stored_meanwhile, text_slices
from tessera.llm.words import mix
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Bytes of a passage that may occur only once.
LENGTH = 200

#: Bytes of text handled at once; a longer text is handled in overlapping pieces.
_PIECE = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ORDER = ["bucket", "refined", "mark", "start"]
_POSITIONS = "bucket long, refined long, mark long, start int, size int"
_SORTED = _POSITIONS + ", repeated boolean, open boolean"


def bucket_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the strings of ``length`` bytes that begin at each place.

    Up to eight bytes are their own identifier. That of a longer string
    combines the identifiers of two shorter ones, at its start and at a later
    offset, so each step refines the buckets of the step before.
    """
    if length <= 8:
        ids = np.zeros(len(data) - length + 1, np.uint64)
        for k in range(length):
            ids |= data[k:k + len(ids)].astype(np.uint64) << np.uint64(8 * k)
        return ids
    half = -(-length // 2)
    return _refine(bucket_ids(data, half), length - half)


def _refine(ids: np.ndarray, offset: int) -> np.ndarray:
    later = ids[offset:]
    return mix(ids[:len(later)] * _FACTOR + later)


def _least(ids: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` identifiers in a row, from running minima of blocks in both directions."""
    blocks = np.concatenate([ids, np.full(-len(ids) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(ids) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows, their bytes, where each text begins and the last ends in them, and how much of a long text came before."""
    for part in text_slices(batches, "text", _PIECE):
        texts = part["text"].cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if ends[-1] - ends[0] < length:
            continue
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        if len(texts) > 1 or len(data) < 2 * _PIECE:
            yield part, data, ends - ends[0], 0
            continue
        for at in range(0, len(data) - length + 1, _PIECE):
            piece = data[at:at + _PIECE + length - 1]
            yield part, piece, np.array([0, len(piece)]), at


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each beginning on, ``size`` of them."""
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


def _first_buckets(length: int):
    """Runs of places whose strings fall into one bucket: that of the least identifier of half the length inside them.

    Equal strings have equal least identifiers, so they share a bucket
    wherever they stand. ``refined`` tells the whole text of a run.
    """
    half = -(-length // 2)
    width = length - half + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends, before in _pieces(batches, length):
            ids = bucket_ids(data, half)
            whole, least = _refine(ids, length - half), _least(ids, width)
            places = np.maximum(np.diff(ends) - length + 1, 0)
            at, text = _ranges(ends[:-1], places), np.repeat(np.arange(len(places)), places)
            if not len(at):
                continue
            bucket = least[at]
            new = np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1])])
            first = np.flatnonzero(new)
            size = np.diff(np.append(first, len(at)))
            # A run that holds a string twice is halved, so that it's not alone in its bucket. There
            # a place begins with the least identifier and the next place still has the same one.
            twice = np.searchsorted(first, np.flatnonzero((ids[at[:-1]] == bucket[:-1]) & ~new[1:]), "right") - 1
            step = np.full(len(first), width)
            step[twice] = np.minimum(width, -(-size[twice] // 2))
            cuts = -(-size // step)  # A run in text that repeats itself may be long.
            first = np.repeat(first, cuts) + np.repeat(step, cuts) * _ranges(np.zeros(len(cuts), np.int64), cuts)
            size = np.diff(np.append(first, len(at)))
            start = at[first]
            refined = mix(whole[start] * _FACTOR + whole[start + size - 1] + size.astype(np.uint64))
            text = text[first]
            start = start - ends[text] + before
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[first].view(np.int64)), pa.array(refined.view(np.int64)), part["mark"].take(pa.array(text)),
                pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
            ], names=[*_ORDER, "size"])
    return run


def _single_places(length: int):
    """Refine runs to single places, each told by its whole string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends, before in _pieces(batches, length):
            whole = bucket_ids(data, length)
            runs = part["runs"]
            text = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
            bucket, start, size = (x.to_numpy().astype(np.int64) for x in runs.flatten().flatten())
            begin = np.maximum(start - before, 0)
            end = np.minimum(start + size - before, np.diff(ends)[text] - length + 1)
            size = np.maximum(end - begin, 0)
            at, text = _ranges(begin, size), np.repeat(text, size)
            yield pa.RecordBatch.from_arrays([
                pa.array(whole[ends[text] + at].view(np.int64)), pa.array(np.repeat(bucket, size)), part["mark"].take(pa.array(text)),
                pa.array((at + before).astype(np.int32)), pa.array(np.ones(len(at), np.int32)),
            ], names=[*_ORDER, "size"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark rows of a sorted slice whose refined bucket holds another row, and rows that are still open.

    Of each refined bucket the last row is open if its bucket holds, or may
    hold beyond the ends of the slice, other refined buckets. Rows that are
    neither are dropped.
    """
    held: pa.Table | None = None
    alike, several = False, True

    def decide(table: pa.Table, done: bool) -> pa.Table:
        nonlocal alike, several
        bucket, refined = table["bucket"].to_numpy(), table["refined"].to_numpy()
        new_bucket = np.concatenate([[False], bucket[1:] != bucket[:-1]])
        new = new_bucket | np.concatenate([[False], refined[1:] != refined[:-1]])
        same_next = np.append(~new[1:], False)
        same_before = ~new
        same_before[0] = alike
        changes = np.cumsum(new)
        since = np.maximum.accumulate(np.where(new_bucket, np.arange(len(new)), 0))
        mixed = (changes > changes[since]) | ((since == 0) & several)
        open_ = ~same_next & (mixed | np.append(~new_bucket[1:], True))
        n = len(new) if done else len(new) - 1
        alike, several = bool(same_before[-1]), bool(mixed[-1])
        table = table.append_column("repeated", pa.array(same_before | same_next)).append_column("open", pa.array(open_))
        return table.slice(0, n).filter(pa.array((same_before | same_next | open_)[:n]))

    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            yield from decide(held, False).combine_chunks().to_batches()
            held = held.slice(held.num_rows - 1)
    if held is not None:
        yield from decide(held, True).combine_chunks().to_batches()


def _sort_buckets(positions: DataFrame) -> DataFrame:
    """Bring equal buckets together; a bucket of any size is spread over as many slices as it needs."""
    compared = positions.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(_compare, _SORTED)
    with freed_shuffles(positions):
        return stored(compared.withColumns({c: F.when(F.col("open"), F.col(c)) for c in ("bucket", "refined")}), "sorted")


def _cut(length: int):
    """Join the repeated places of each text to spans and take these out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _PIECE):
            kept, removed = [], []
            for text, places in zip(part["text"].cast(pa.large_binary()), part["places"]):
                data = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
                spans = np.zeros((0, 2), np.int64)
                if places.is_valid:
                    start, size = (x.to_numpy().astype(np.int64) for x in places.values.flatten())
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate((start + size)[order] + length - 1)
                    gap = np.flatnonzero(start[1:] > reach[:-1])
                    spans = np.stack([start[np.append(0, gap + 1)], reach[np.append(gap, len(start) - 1)]], 1)
                edges = [0, *spans.ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans.tolist()])
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([len(t) for t in kept], pa.int64()), pa.array(kept, pa.binary()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], names=["doc_id", "n_kept", "kept", "removed"])
    return run


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out of each text every byte inside a string of ``length`` bytes that also begins anywhere else.

    Returns doc_id, n_kept, kept (the remaining bytes, which may end inside
    a character) and removed (spans of bytes, start and end). Texts count as
    UTF-8. All occurrences go, also the first, in one text or in several, and
    also where they overlap; strings never span two texts.

    Works like the refinement of a suffix array's buckets, down to ``length``
    bytes. Places are first put into buckets by a q-gram of half the length.
    Within a bucket they are sorted by identifiers of longer strings, which are
    made from those of shorter ones at later offsets. Places that are alone in
    their bucket are left out, whole runs with equal surroundings are settled at
    once, and only places at the edges of repeats are refined one by one. Every
    sort is cut into ranges of rows, so a passage in most documents is still
    spread over all tasks. Strings are told apart by 128 bits of hashes, texts by 64.

    A null or empty text has no bytes. Each repeated row counts as a document,
    so its text, if long enough, is removed everywhere. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("mark", F.xxhash64("doc_id", "text"))
    with stored_meanwhile(texts.select("mark", "text").mapInArrow(_first_buckets(length), _POSITIONS), "buckets") as buckets:
        runs = _sort_buckets(buckets)
    unsettled = runs.where("open").groupBy("mark").agg(F.collect_list(F.struct("bucket", "start", "size")).alias("runs"))
    single = _sort_buckets(texts.select("mark", "text").join(unsettled, "mark").mapInArrow(_single_places(length), _POSITIONS))
    # A bucket cut by the end of a slice has an open row on both sides.
    edges = single.where("open").drop("repeated", "open").coalesce(1).sortWithinPartitions(*_ORDER).mapInArrow(_compare, _SORTED)
    places = runs.unionByName(single).unionByName(edges).where("repeated").groupBy("mark").agg(
        F.collect_list(F.struct("start", "size")).alias("places"))
    return texts.join(places, "mark", "left").select("doc_id", "text", "places").mapInArrow(
        _cut(length), "doc_id long, n_kept long, kept binary, removed array<struct<start: long, end: long>>")


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages of 200 bytes leave of each document, as counts and a digest."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", (F.col("n_kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
