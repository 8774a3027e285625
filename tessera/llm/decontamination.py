"""Finding benchmark passages in training text with a positional inverted index."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import text_slices
from tessera.llm.words import ALPHANUMERIC, word_hashes
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Words of a passage that must follow each other to count as a leak.
WINDOW = 10
#: How far a word may stand from its place in a near match.
SLOP = 2
#: Bytes of text in one segment of the index.
SEGMENT_BYTES = 2_000_000
#: Benchmark text searched at once, in characters; more is searched in several blocks.
BLOCK_CHARS = 8_000_000

_POSTINGS = "segment long, term long, doc_id long, positions array<int>"
_MATCHES = "doc_id long, item_id string, hit array<int>, near int"
#: Free places between documents of a segment, so that no passage spans two.
_GAP = 64


def _index_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per term of a segment with all its places, and one per document with its first place and length."""
    segment = TaskContext.get().partitionId() << 32
    for part in text_slices(batches, "text", SEGMENT_BYTES):
        terms, counts = word_hashes(part["text"], ALPHANUMERIC)
        first = np.concatenate([[0], np.cumsum(counts + _GAP)[:-1]])
        place = (np.arange(len(terms)) + np.repeat(np.arange(len(counts)) * _GAP, counts)).astype(np.int32)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        begin = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.zeros(0, np.int64)
        n_docs, n_terms = len(counts), len(begin)
        ends = np.concatenate([np.arange(n_docs) * 2, 2 * n_docs + begin, [2 * n_docs + len(terms)]]).astype(np.int32)
        values = np.concatenate([np.stack([first, counts], 1).ravel().astype(np.int32), place[order]])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n_docs + n_terms, segment)),
            pa.concat_arrays([pa.nulls(n_docs, pa.int64()), pa.array(terms[begin].view(np.int64))]),
            pa.concat_arrays([part["doc_id"].cast(pa.int64()), pa.nulls(n_terms, pa.int64())]),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
        ], names=["segment", "term", "doc_id", "positions"])
        segment += 1


def positional_index(documents: DataFrame) -> DataFrame:
    """Store the postings of every word of every text.

    The index consists of segments of whole documents. Each term of a segment
    has one row with its positions, and each document one row (term null) with
    its first position and its number of words. Terms are 64-bit hashes.
    """
    return stored(documents.select("doc_id", "text").mapInArrow(_index_text, _POSTINGS), "postings")


class _Windows(NamedTuple):
    """Distinct windows of benchmark items, and the items that hold each."""

    terms: np.ndarray  # one row per window, zeros after its length
    length: np.ndarray
    first: np.ndarray  # where the window's items begin in ``items``
    holders: np.ndarray  # how many these are
    items: np.ndarray
    names: list[str]


def _windows(items: pa.Table, window: int) -> _Windows:
    terms, counts = word_hashes(items["text"].combine_chunks(), ALPHANUMERIC)
    begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
    per_item = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(counts)), per_item)
    start = begin[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    length = np.minimum(counts[item], window)
    padded = np.concatenate([terms, np.zeros(window, np.uint64)])
    rows = np.where(np.arange(window) < length[:, None], padded[start[:, None] + np.arange(window)], 0)
    rows, which = np.unique(np.column_stack([length.astype(np.uint64), rows]), axis=0, return_inverse=True)
    held = np.unique(which.ravel() * len(counts) + item)
    holders = np.bincount(held // max(len(counts), 1), minlength=len(rows))
    return _Windows(rows[:, 1:], rows[:, 0].astype(np.int64), np.cumsum(holders) - holders, holders, held % max(len(counts), 1), items["item_id"].to_pylist())


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row as often as ``counts`` says, and its number among the row's repeats."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _search(postings: pa.Table, query: _Windows, slop: int) -> pa.Table:
    """Match all windows in one segment.

    A window starts from the places of its rarest term. The lists of its other
    terms, shifted by their offsets in the window, are intersected with these
    from the next rarest on, so few places are left when the long lists come.
    """
    is_doc = postings["term"].is_null().to_numpy()
    docs, lists = postings.filter(pa.array(is_doc)), postings.filter(pa.array(~is_doc)).sort_by("term")
    empty = pa.table({"doc_id": pa.array([], pa.int64()), "item_id": pa.array([], pa.string()),
                      "hit": pa.array([], pa.list_(pa.int32())), "near": pa.array([], pa.int32())})
    if not lists.num_rows:
        return empty
    terms = lists["term"].to_numpy().view(np.uint64)
    by_hash = np.argsort(terms)
    places = lists["positions"].combine_chunks()
    sizes = np.diff(places.offsets.to_numpy()).astype(np.int64)
    places = places.flatten().to_numpy().astype(np.int64)
    span = int(places.max()) + 4 * _GAP
    keys = places + np.repeat(np.arange(len(sizes)), sizes) * span + _GAP  # sorted: by term, then by place

    windows, length = query.terms, query.length
    rank = by_hash[np.minimum(np.searchsorted(terms, windows, sorter=by_hash), len(terms) - 1)]
    used = np.arange(windows.shape[1]) < length[:, None]
    whole = ((terms[rank] == windows) | ~used).all(1)
    rank, used, length, number = rank[whole], used[whole], length[whole], np.flatnonzero(whole)
    rarest = np.argsort(np.where(used, sizes[rank], np.iinfo(np.int64).max), axis=1, kind="stable")

    anchor = rank[np.arange(len(rank)), rarest[:, 0]]
    w, nth = _spread(sizes[anchor])
    start = places[(np.cumsum(sizes) - sizes)[anchor[w]] + nth] - rarest[w, 0]
    exact = np.ones(len(w), bool)
    for step in range(1, windows.shape[1]):
        offset = rarest[w, step]
        due = rank[w, offset] * span + start + offset + _GAP
        past = step >= length[w]
        nearest = keys[np.minimum(np.searchsorted(keys, due - slop), len(keys) - 1)]
        exact &= past | (keys[np.minimum(np.searchsorted(keys, due), len(keys) - 1)] == due)
        keep = past | ((nearest >= due - slop) & (nearest <= due + slop))
        w, start, exact = w[keep], start[keep], exact[keep]
    if not len(w):
        return empty

    bounds = docs["positions"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    in_order = np.argsort(bounds[:, 0])
    doc = in_order[np.searchsorted(bounds[in_order, 0], np.maximum(start, 0) + slop * (start < 0), side="right") - 1]
    match, nth = _spread(query.holders[number[w]])
    pair = doc[match] * len(query.names) + query.items[query.first[number[w[match]]] + nth]
    order = np.lexsort((start[match], pair))
    match, (pairs, group) = match[order], np.unique(pair[order], return_inverse=True)
    near = np.bincount(group[~exact[match]], minlength=len(pairs))

    # Each exact match adds the places that earlier ones of the same document and item have not covered.
    match, group = match[exact[match]], group[exact[match]]
    begin = group * span + start[match]
    end = begin + length[w[match]]
    begin = np.maximum(begin, np.concatenate([[0], np.maximum.accumulate(end)[:-1]])[:len(end)])
    new, nth = _spread(np.maximum(end - begin, 0))
    ends = np.concatenate([[0], np.cumsum(np.bincount(group[new], minlength=len(pairs)))])
    return pa.table({
        "doc_id": docs["doc_id"].combine_chunks().take(pa.array(pairs // len(query.names))),
        "item_id": pa.array(query.names, pa.string()).take(pa.array(pairs % len(query.names))),
        "hit": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(begin[new] + nth - group[new] * span, pa.int32())),
        "near": pa.array(near, pa.int32()),
    })


def _searcher(query: Broadcast, slop: int) -> Callable:
    """The search of one segment for the windows held by ``query``."""
    return lambda postings: _search(postings, query.value, slop)


def passage_matches(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Exact and near occurrences of benchmark items in an index.

    Returns doc_id, item_id (as text), hit (places covered by exact windows,
    counted within the segment) and near (distinct windows whose words all stand within
    ``slop`` places of where they belong, without being exact). The benchmark
    is searched in blocks of bounded size, each against the whole index.
    """
    spark = index.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    found = spark.createDataFrame([], _MATCHES)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        windows = _windows(table, window)
        if not len(windows.terms):
            continue
        wanted = pa.table({"term": pa.array(np.unique(windows.terms).view(np.int64))})
        lists = index.join(spark.createDataFrame(wanted), "term", "left_semi").select("segment", "term", "doc_id", "positions")
        docs = index.where("term is null").select("segment", "term", "doc_id", "positions")
        search = _searcher(spark.sparkContext.broadcast(windows), slop)
        found = found.unionByName(lists.unionByName(docs).groupBy("segment").applyInArrow(search, _MATCHES))
    return found


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """For each document, how much of it repeats benchmark items word for word.

    Returns doc_id, n_words, n_hit (words inside any run of ``window`` words of
    an item), item_ids (these items, sorted as text), n_near (further windows
    that match but for shifts of up to ``slop`` words) and contaminated.

    Words are runs of digits, letters and characters beyond ASCII, in lower
    case. An item with fewer words must occur as a whole. Null, empty and
    wordless texts have no words and no hits, and such items match nothing.
    Repeated items count once by their id; an empty benchmark clears all.
    """
    index = positional_index(documents)
    by_doc = passage_matches(index, benchmark, window, slop).groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("hit") > 0, F.col("item_id")))).alias("item_ids"),
        F.sum("near").alias("n_near"))

    def filled(name: str, default: Column) -> Column:
        return F.coalesce(name, default).alias(name)

    return (index.where("term is null").select("doc_id", F.get("positions", F.lit(1)).cast("long").alias("n_words"))
            .join(by_doc, "doc_id", "left")
            .select("doc_id", "n_words", filled("n_hit", F.lit(0).cast("long")), filled("item_ids", F.array().cast("array<string>")),
                    filled("n_near", F.lit(0).cast("long")))
            .withColumn("contaminated", F.col("n_hit") > 0))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all documents, with the items found as a digest of their sorted ids."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "n_near")
