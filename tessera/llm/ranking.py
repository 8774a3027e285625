"""Ranking documents for short texts with trees over the grid of terms and documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import text_slices
from tessera.llm.words import ALPHANUMERIC, word_hashes
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Documents returned for each item.
MOST = 50
#: Documents in one grid.
GRID_DOCUMENTS = 4096
#: Text of items searched at once, in characters; more is searched in several blocks.
BLOCK_CHARS = 8_000_000

_SLICE_BYTES = 2_000_000
#: Document ranges of an item that are opened in one go.
_STEP = 512
#: How many of a cell's quarters before each quarter are not empty, by the mask of quarters.
_RANK = np.array([[(mask & ((1 << q) - 1)).bit_count() for q in range(4)] for mask in range(16)])


class Items(NamedTuple):
    """Terms of a block of items: sorted hashes, each one's row in the grid, and the rows of each item."""

    ids: pa.Array
    terms: np.ndarray
    row: np.ndarray
    rows: list[np.ndarray]


class Tree(NamedTuple):
    """Non-empty cells of all sizes: greatest impact inside, mask of non-empty quarters and place of the first of these.

    Cell 0 stands for every empty cell, cell 1 is the whole grid.
    """

    height: int
    most: np.ndarray
    mask: np.ndarray
    first: np.ndarray


def _items(table: pa.Table) -> Items:
    """Rows of an item's terms lie together in the grid, which keeps the maxima of larger cells close to its own."""
    terms, counts = word_hashes(table["text"].combine_chunks(), ALPHANUMERIC)
    ids = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    owner = np.repeat(ids.indices.to_numpy(), counts)
    order = np.argsort(owner, kind="stable")
    owner, terms = owner[order], terms[order]
    distinct, seen, code = np.unique(terms, return_index=True, return_inverse=True)
    row = np.empty(len(distinct), np.int64)
    row[np.argsort(seen)] = np.arange(len(distinct))
    ends = np.searchsorted(owner, np.arange(len(ids.dictionary) + 1))
    return Items(ids.dictionary, distinct, row, [np.unique(row[code[a:b]]) for a, b in zip(ends[:-1], ends[1:])])


def _count_terms(items: Broadcast):
    """How many terms each document has, and how often each term of the items occurs in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, row = items.value.terms, items.value.row
        for part in text_slices(batches, "text", _SLICE_BYTES):
            words, counts = word_hashes(part["text"], ALPHANUMERIC)
            place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            hit = terms[place] == words
            cell, times = np.unique(np.repeat(np.arange(len(counts)), counts)[hit] * len(terms) + row[place[hit]], return_counts=True)
            ends = pa.array(np.searchsorted(cell, np.arange(len(counts) + 1) * len(terms)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(counts.astype(np.int64)),
                pa.ListArray.from_arrays(ends, pa.array((cell % len(terms)).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
            ], names=["doc_id", "n", "terms", "times"])
    return run


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before each bit of 32-bit numbers."""
    x = x.astype(np.uint64)
    for shift, keep in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(keep)
    return x


def build_tree(term: np.ndarray, document: np.ndarray, impact: np.ndarray) -> Tree:
    """Quarter the grid again and again, from single cells up, and keep the cells that hold anything."""
    height = max(int(term.max()), int(document.max()), 1).bit_length()
    code = (_spread(term) << np.uint64(1)) | _spread(document)
    order = np.argsort(code)
    code, most = code[order], impact[order]
    levels = [(most, np.zeros(len(most), np.uint8), np.zeros(len(most), np.int64))]
    for _ in range(height):
        begin = np.flatnonzero(np.concatenate([[True], (code[1:] >> np.uint64(2)) != (code[:-1] >> np.uint64(2))]))
        mask = np.bitwise_or.reduceat(np.left_shift(1, (code & np.uint64(3)).astype(np.uint8)).astype(np.uint8), begin)
        most, code = np.maximum.reduceat(most, begin), code[begin] >> np.uint64(2)
        levels.append((most, mask, begin))
    levels.reverse()
    after = np.cumsum([1] + [len(most) for most, _, _ in levels])
    first = [begin + start for (_, _, begin), start in zip(levels, after[1:])]
    return Tree(height, *(np.concatenate([np.zeros(1, part[0].dtype), *part]) for part in (
        [most for most, _, _ in levels], [mask for _, mask, _ in levels], first)))


def best_documents(tree: Tree, rows: np.ndarray, weights: np.ndarray, most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a grid that may be among the ``most`` best with a score of at least ``floor``, and their scores.

    All terms' paths descend together through ranges of documents. A range
    cannot score more than the sum of its terms' weighted maxima. Ranges with
    the highest bounds are halved first, until none can reach the best found.
    """
    inside = rows < 1 << tree.height
    rows, weights = rows[inside], weights[inside]
    cells = np.ones((1, len(rows)), np.int64)
    bound, height, column = np.array([(tree.most[1] * weights).sum()]), np.array([tree.height]), np.zeros(1, np.int64)
    documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(bound):
        chosen = np.argpartition(-bound, _STEP)[:_STEP] if len(bound) > _STEP else np.arange(len(bound))
        at, level, parent = column[chosen], height[chosen] - 1, cells[chosen]
        quarter = 2 * ((rows >> level[:, None]) & 1)
        mask, first = tree.mask[parent], tree.first[parent]
        halves = []
        for side in (0, 1):
            there = (mask >> (quarter + side)) & 1
            halves.append(np.where(there == 1, first + _RANK[mask, quarter + side], 0))
        new = np.concatenate(halves)
        score = (tree.most[new] * weights).sum(1)
        at, level = np.concatenate([2 * at, 2 * at + 1]), np.concatenate([level, level])
        last = (level == 0) & (score >= floor)
        if last.any():
            documents, scores = np.concatenate([documents, at[last]]), np.concatenate([scores, score[last]])
            if len(scores) >= most:
                floor = max(floor, int(np.partition(scores, len(scores) - most)[len(scores) - most]))
                good = scores >= floor
                documents, scores = documents[good], scores[good]
        rest = np.ones(len(bound), bool)
        rest[chosen] = False
        rest &= bound >= floor
        more = (level > 0) & (score >= floor)
        bound, height, column = (np.concatenate([old[rest], new[more]]) for old, new in ((bound, score), (height, level), (column, at)))
        cells = np.concatenate([cells[rest], new[more]])
    return documents, scores


def _search(items: Broadcast, weights: Broadcast, n_documents: int, n_terms: int, most: int):
    """The best documents of a task for each item, grid by grid; what earlier grids found cuts the later searches short."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, weight = items.value.ids, items.value.rows, weights.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(rows)
        for batch in batches:
            for at in range(0, batch.num_rows, GRID_DOCUMENTS):
                part = batch.slice(at, GRID_DOCUMENTS)
                terms, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                if not len(terms):
                    continue
                document = np.repeat(np.arange(part.num_rows), np.diff(part["terms"].offsets.to_numpy()))
                length = 50 + 50 * part["n"].to_numpy() * n_documents // n_terms
                tree = build_tree(terms, document, 1_000_000_000 * times // (1000 * times + 20 * length[document]))
                doc_ids = part["doc_id"].to_numpy()
                for i, own in enumerate(rows):
                    docs, scores = found[i]
                    new, score = best_documents(tree, own, weight[own], most, int(scores[-1]) if len(scores) == most else 1)
                    if len(new):
                        docs, scores = np.concatenate([docs, doc_ids[new]]), np.concatenate([scores, score])
                        order = np.lexsort([docs, -scores])[:most]
                        found[i] = docs[order], scores[order]
        owner = np.repeat(np.arange(len(rows)), [len(docs) for docs, _ in found])
        if len(owner):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                                             names=["item_id", "doc_id", "score"])
    return run


def rank_documents(documents: DataFrame, items: DataFrame, most: int = MOST, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``most`` documents that match each item best: item_id, rank, doc_id, score.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. A term weighs more the fewer documents have it, and counts more
    the more often it occurs in a document, with less and less gain, and the
    shorter the document is. Scores are whole numbers; equal ones are ranked by
    doc_id, and documents without any term of the item are left out.

    Documents are searched in grids of bounded size, terms against documents.
    A grid is kept as a quadtree of its non-empty cells with the greatest impact
    in each. Each task returns its best documents for each item, from which the
    best of all are taken. Items are searched in blocks of bounded size. Terms
    are told apart by 64-bit hashes.

    Null, empty and wordless texts have no terms: such documents do not count
    and such items have no rows. Items that share an id are one item with all
    their terms; each repeated document row is a document. ``documents`` needs
    doc_id and text, ``items`` item_id and text; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    asked = items.select("item_id", "text").where("text is not null")
    kind = items.schema["item_id"].dataType.simpleString()
    result = f"item_id {kind}, doc_id long, score long"
    found = spark.createDataFrame([], result)
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        chosen = _items(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if not len(chosen.terms):
            continue
        shared = spark.sparkContext.broadcast(chosen)
        counted = stored(texts.mapInArrow(_count_terms(shared), "doc_id long, n long, terms array<int>, times array<int>"), "counted")
        n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n_documents:
            continue
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(chosen.terms), np.int64)
        weights[holders["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holders["count"].to_pylist()]
        search = _search(shared, spark.sparkContext.broadcast(weights), n_documents, n_terms, most)
        found = found.unionByName(stored(counted.mapInArrow(search, result), "found"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def run_rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
