"""Joining documents that share most of their word n-grams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import text_slices
from tessera.llm.words import SPACED, mix, word_hashes
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Least similarity in percent: shared n-grams out of all n-grams of both.
SIMILAR = 90
#: Words in an n-gram.
WORDS = 3

_SLICE_BYTES = 1_500_000
#: Counters of how frequent n-grams are; n-grams share them by hash, so their size is fixed.
_COUNTER_BITS = 22
#: Lists up to this length plus one are compared in full at once.
_NEIGHBOURS = 8
#: Documents of a long list that others are first compared with.
_HUBS = 64
#: Candidates for the next hub.
_TRIALS = 16
#: Documents of a long list that are compared with as many others in one go.
_BLOCK = 1024
#: Parts in which a long list is joined, so that it does not meet in one task there.
_PARTS = 16
_POSTINGS = "gram long, size int, set_id long, sketch binary"


def gram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct n-grams; a shorter text is one n-gram, one without words has none."""
    terms, counts = word_hashes(texts, SPACED)
    grams = np.zeros(len(terms), np.uint64)
    begin = np.cumsum(counts) - counts
    padded = np.concatenate([terms, np.zeros(words, np.uint64)])
    left = np.repeat(begin + counts, counts) - np.arange(len(terms))
    for k in range(words):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + np.where(k < left, padded[k:k + len(terms)], np.uint64(0)) + np.uint64(k + 1))
    return [np.unique(grams[b:b + max(n - words + 1, min(n, 1))]) for b, n in zip(begin, counts)]


def needed_overlap(size: int, percent: int) -> int:
    """How many of its ``size`` n-grams a document shares with any similar one, at least."""
    return -(-size * percent // 100)


def _set_id(grams: np.ndarray) -> int | None:
    """A 64-bit digest of a set; the empty set has none."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "big", signed=True) if len(grams) else None


def _sketch_bits(size: int) -> int:
    """Bits in a full sketch: two to four for each n-gram, so that it tells sets of any size apart."""
    return max(256, 1 << (2 * size).bit_length())


def _parities(grams: np.ndarray, bits: int) -> bytes:
    """For each of ``bits`` classes of n-grams whether their number is odd."""
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def _describe(words: int):
    """Per document its set's size, id and a sketch that grows with the set, and per task counters of n-grams that are frequent there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in text_slices([batch], "text", _SLICE_BYTES) for s in gram_sets(part["text"], words)]
            grams, seen = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            often = seen >= 4
            slots = (grams[often] >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)
            n, m = batch.num_rows, len(slots)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch["doc_id"].cast(pa.int64()), pa.nulls(m, pa.int64())]),
                pa.array(np.concatenate([[len(s) for s in sets], seen[often]]).astype(np.int64)),
                pa.array([_set_id(s) for s in sets] + [None] * m, pa.int64()),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(slots)]),
                pa.array([_parities(s, _sketch_bits(len(s))) for s in sets] + [None] * m, pa.binary()),
            ], names=["doc_id", "size", "set_id", "slot", "sketch"])
    return run


def _short_lists(words: int, percent: int, levels: Broadcast):
    """Each set's rarest n-grams: as many as must include a shared one of any similar set. A task gives equal sets once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for part in text_slices(batches, "text", _SLICE_BYTES):
            new = {i: s for s in gram_sets(part["text"], words) if (i := _set_id(s)) not in seen}
            seen.update(new)
            sets = list(new.values())
            chosen, sketches = [], []
            for s in sets:
                level = levels.value[(s >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)]
                chosen.append(s[np.argsort(level, kind="stable")][:len(s) - needed_overlap(len(s), percent) + 1])
                sketches.append(_parities(s, 256))
            times = np.array([len(c) for c in chosen], np.int64)
            rows = np.repeat(np.arange(len(sets)), times)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*chosen, np.zeros(0, np.uint64)]).view(np.int64)),
                pa.array(np.array([len(s) for s in sets], np.int32)[rows]),
                pa.array(new, pa.int64()).take(pa.array(rows)),
                pa.array(sketches, pa.binary()).take(pa.array(rows)),
            ], names=["gram", "size", "set_id", "sketch"])
    return run


def _may_link(size_a: np.ndarray, size_b: np.ndarray, sketch_a: np.ndarray, sketch_b: np.ndarray, percent: int) -> np.ndarray:
    """False only for pairs that cannot be similar.

    A sketch has the parity of the number of n-grams in each of 256 classes.
    Each n-gram that only one of two sets has changes one parity, so sketches
    differ in at most as many bits as the sets differ in n-grams.
    """
    both = size_a.astype(np.int64) + size_b
    apart = np.bitwise_count(sketch_a ^ sketch_b).sum(-1, dtype=np.int64)
    return (100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)) & (apart * (100 + percent) <= both * (100 - percent))


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows sorted by gram so that no list is cut."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        grams = table["gram"].to_numpy()
        if grams[0] == grams[-1]:
            rest = table
            continue
        cut = int(np.flatnonzero(grams != grams[-1])[-1]) + 1
        yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, 4)


def _first_pairs(percent: int):
    """Pairs that may be similar, and long lists to come back to (with ``other`` null).

    Of a short list all pairs are looked at. Of a long one, only pairs with
    the next few sets by size and with a few hubs, which are chosen for having
    many neighbours.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _lists(batches):
            grams, size, sets = (table[c].to_numpy() for c in ("gram", "size", "set_id"))
            once = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])]))
            table, grams, size, sets = table.take(pa.array(once)), grams[once], size[once], sets[once]
            same = np.flatnonzero(grams[1:] == grams[:-1])
            if not len(same):
                continue
            keep = np.unique(np.concatenate([same, same + 1]))
            table = table.take(pa.array(keep))
            grams, size, sets, sketch = grams[keep], size[keep], sets[keep], _sketches(table)
            pairs = []
            for k in range(1, min(_NEIGHBOURS, len(grams) - 1) + 1):
                i = np.flatnonzero(grams[k:] == grams[:-k])
                i = i[_may_link(size[i], size[i + k], sketch[i], sketch[i + k], percent)]
                pairs.append((sets[i], sets[i + k]))
            begin = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            length = np.diff(np.append(begin, len(grams)))
            late = np.flatnonzero(np.repeat(length > _NEIGHBOURS + 1, length))
            for b, n in zip(begin[length > _NEIGHBOURS + 1], length[length > _NEIGHBOURS + 1]):
                left = np.arange(b, b + n)
                for _ in range(_HUBS):
                    tried = left[:: max(1, len(left) // _TRIALS)]
                    near = _may_link(size[tried, None], size[left], sketch[tried, None], sketch[left], percent)
                    best = near.sum(1).argmax()
                    others = left[near[best] & (left != tried[best])]
                    if not len(others):
                        break
                    pairs.append((np.full(len(others), sets[tried[best]]), sets[others]))
                    left = left[~near[best] & (left != tried[best])]
                    if len(left) < 2:
                        break
            a, b = (np.concatenate(side) for side in zip(*pairs))
            pair = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            n, m = len(pair), len(late)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([pair[:, 0], sets[late]])), pa.concat_arrays([pa.array(pair[:, 1]), pa.nulls(m, pa.int64())]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(grams[late])]),
                pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array(size[late])]),
                pa.concat_arrays([pa.nulls(n, pa.binary()), table["sketch"].combine_chunks().take(pa.array(late))]),
            ], names=["set_id", "other", "gram", "size", "sketch"])
    return run


def _folded(sketches: np.ndarray) -> np.ndarray:
    """Sketches with half as many classes."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def _cross_pairs(percent: int, nearest: bool):
    """Pairs of two blocks of a long list, or of one, that may be similar by their full sketches and are not in one component yet.

    With ``nearest`` only the most similar partner of each set and block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _lists(batches):
            grams, size, sets, component, block, other = (
                table[c].to_numpy() for c in ("gram", "size", "set_id", "component", "block", "other_block"))
            begin = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            for b, e in zip(begin, np.append(begin[1:], len(grams))):
                # Rows are sorted by size, so sketches of one length lie together. A similar set is at most one length longer.
                held = table["full_sketch"].slice(b, e - b).to_pylist()
                length = np.array([len(x) for x in held])
                cuts = b + np.flatnonzero(np.concatenate([[True], length[1:] != length[:-1], [True]]))
                groups = [(lo, hi, np.frombuffer(b"".join(held[lo - b:hi - b]), np.uint64).reshape(hi - lo, -1)) for lo, hi in zip(cuts[:-1], cuts[1:])]
                for g, (lo, hi, sketch) in enumerate(groups):
                    longer = groups[g + 1] if g + 1 < len(groups) and groups[g + 1][2].shape[1] == 2 * sketch.shape[1] else None
                    sides = [(lo, hi, sketch)] + ([(*longer[:2], _folded(longer[2]))] if longer else [])
                    for i in range(lo, hi):
                        to = b + int(np.searchsorted(size[b:e], size[i] * 100 // percent, side="right"))
                        best = (len(held) << 32, 0)
                        for first, last, others in sides:
                            j = np.arange(max(i + 1, first), min(to, last))
                            j = j[(component[j] != component[i]) & ((block[j] != block[i]) | (block[i] == other[i]))] if len(j) else j
                            if len(j):
                                apart = np.bitwise_count(others[j - first] ^ sketch[i - lo]).sum(1, dtype=np.int64)
                                near = apart * (100 + percent) <= (size[j].astype(np.int64) + size[i]) * (100 - percent)
                                j, apart = j[near], apart[near]
                            if len(j) and nearest:
                                best = min(best, (int(apart.min()), int(j[apart.argmin()])))
                            elif len(j):
                                yield pa.RecordBatch.from_arrays([
                                    pa.array(np.minimum(sets[i], sets[j])), pa.array(np.maximum(sets[i], sets[j]))], names=["set_id", "other"])
                        if best[1]:
                            pair = sorted([int(sets[i]), int(sets[best[1]])])
                            yield pa.RecordBatch.from_arrays([pa.array(pair[:1]), pa.array(pair[1:])], names=["set_id", "other"])
    return run


def _block_pairs(lists: DataFrame, sketches: DataFrame) -> DataFrame:
    """Long lists that still span several components, cut into blocks that meet two by two, sorted by size.

    ``gram`` becomes a key of the list and its two blocks, so that a list of
    any length is spread over many tasks. ``sketches`` has the full sketches.
    """
    open_ = lists.groupBy("gram").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"), F.min("component").alias("least"),
                                      F.max("component").alias("most")).where("least <> most").select("gram", "blocks")
    parts = open_.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    met = (lists.withColumn("part", F.pmod(F.hash("set_id"), F.lit(_PARTS))).join(parts, ["gram", "part"])
           .drop("sketch").join(sketches.select("set_id", F.col("sketch").alias("full_sketch")), "set_id").withColumn("block", F.pmod("set_id", "blocks").cast("int"))
           .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    key = F.xxhash64("gram", F.least("block", "other_block"), F.greatest("block", "other_block"))
    return met.withColumn("gram", key).drop("blocks", "part").repartition("gram").sortWithinPartitions("gram", "size")


def _probe(percent: int):
    """Keep pairs whose full overlap is large enough: the members of the smaller set are looked up in the larger by binary search."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["grams"], batch["other_grams"]):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)), key=len)
                shared = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
                good.append(100 * shared >= percent * (len(few) + len(many) - shared))
            yield batch.select(["set_id", "other"]).filter(pa.array(good, pa.bool_()))
    return run


def _same_length(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fold the longer of two sketches until both have as many classes."""
    while len(x) != len(y):
        few, many = sorted((x, y), key=len)
        x, y = few, many[:len(many) // 2] ^ many[len(many) // 2:]
    return x, y


def _plausible(percent: int):
    """Drop pairs whose sketches differ in more classes than similar sets can differ in n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y, both in zip(batch["sketch"], batch["other_sketch"], pc.add(batch["size"], batch["other_size"]).to_pylist()):
                x, y = _same_length(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8))
                good.append(int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= both * (100 - percent))
            yield batch.select(["set_id", "other"]).filter(pa.array(good, pa.bool_()))
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part["set_id"], part["other"], pa.array([s.tobytes() for s in gram_sets(part["text"], words)], pa.binary())],
                                             names=["set_id", "other", "grams"])
    return run


def _similar(pairs: DataFrame, texts: DataFrame, firsts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that really are similar. Each set is made anew from the first text that has it."""
    wanted = pairs.select("set_id", "other").unionByName(
        pairs.select(F.col("other").alias("set_id"), F.lit(None).cast("long").alias("other")).distinct())
    grams = stored(texts.join(wanted.join(firsts, "set_id"), "doc_id").select("set_id", "other", "text")
                   .mapInArrow(_sets(words), "set_id long, other long, grams binary"), "grams")
    partners = grams.where("other is null").select(F.col("set_id").alias("other"), F.col("grams").alias("other_grams"))
    return stored(grams.where("other is not null").join(partners, "other").select("set_id", "other", "grams", "other_grams")
                  .mapInArrow(_probe(percent), "set_id long, other long"), "similar")


def similar_groups(documents: DataFrame, percent: int = SIMILAR, words: int = WORDS) -> DataFrame:
    """Group documents linked by an n-gram similarity of at least ``percent``.

    Returns doc_id, n_shingles (distinct n-grams) and component_id, the
    smallest doc_id that can be reached over links. Two documents are linked
    when shared n-grams are that part of all n-grams of both.

    A document that shares T of its n n-grams shares one of any n - T + 1 of
    them. So only the lists of each document's rarest n - T + 1 n-grams are
    merged to find partners; the other, long lists are never walked but
    probed: a candidate's n-grams are looked up by binary search. Rarity comes
    from counters over all documents and affects speed only. Copies with equal
    sets take part once. Each set is first compared in full with one partner,
    then with the nearest in each block of its lists; further pairs only matter,
    and are only compared, between components that are not linked by then.

    Words are runs of anything but white space, with A-Z in lower case. A text
    with fewer words than an n-gram has one n-gram, all its words. Null, empty
    and blank texts have none and are linked with nothing. N-grams and sets
    are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(_describe(words), "doc_id long, size long, set_id long, slot long, sketch binary"), "described")
    docs = described.where("slot is null").select("doc_id", "size", "set_id")
    firsts = stored(docs.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "firsts")
    sketches = described.join(firsts, ["set_id", "doc_id"], "left_semi").select("set_id", "size", "sketch")

    def plausible(pairs: DataFrame, name: str) -> DataFrame:
        others = sketches.select(F.col("set_id").alias("other"), F.col("size").alias("other_size"), F.col("sketch").alias("other_sketch"))
        return stored(pairs.join(sketches, "set_id").join(others, "other").select("set_id", "other", "size", "other_size", "sketch", "other_sketch")
                      .mapInArrow(_plausible(percent), "set_id long, other long"), name)

    counters = described.where("slot is not null").groupBy("slot").agg(F.sum("size").alias("n")).toArrow()
    levels = np.zeros(1 << _COUNTER_BITS, np.uint8)
    levels[counters["slot"].to_numpy()] = np.log2(counters["n"].to_numpy()).astype(np.uint8)
    found = stored(texts.mapInArrow(_short_lists(words, percent, spark.sparkContext.broadcast(levels)), _POSTINGS)
                   .repartition("gram").sortWithinPartitions("gram", "size", "set_id")
                   .mapInArrow(_first_pairs(percent), "set_id long, other long, gram long, size int, sketch binary"), "pairs")
    pairs = plausible(found.where("other is not null").select("set_id", "other").distinct(), "candidates")
    one_each = pairs.groupBy(F.col("other").alias("set_id")).agg(F.min("set_id").alias("other"))
    linked = components(_similar(one_each, texts, firsts, words, percent))

    def component_of(table: DataFrame, key: str, name: str) -> DataFrame:
        known = linked.select(F.col("node").alias(key), F.col("component").alias(name))
        return table.join(known, key, "left").withColumn(name, F.coalesce(name, key))

    compared = one_each.select(F.col("other").alias("set_id"), F.col("set_id").alias("other"))
    # Most sets are linked by their nearest partner, which leaves few pairs between components for the second turn.
    for nearest in (True, False):
        late = _block_pairs(component_of(found.where("other is null").drop("other"), "set_id", "component"), sketches).mapInArrow(
            _cross_pairs(percent, nearest), "set_id long, other long")
        apart = component_of(component_of(pairs, "set_id", "component"), "other", "other_component").where("component <> other_component")
        rest = stored(apart.select("set_id", "other").unionByName(late).distinct().join(compared, ["set_id", "other"], "left_anti"), "rest")
        compared = compared.unionByName(rest)
        more = _similar(rest, texts, firsts, words, percent)
        if not more.isEmpty():
            linked = components(linked.select("node", "component").unionByName(more.toDF("node", "component")))

    sets = component_of(firsts, "set_id", "component")
    smallest = sets.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = stored(sets.join(smallest, "component").select("set_id", "component_id"), "groups")
    return docs.join(groups, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_groups(read_table(spark, folder, "documents"))
