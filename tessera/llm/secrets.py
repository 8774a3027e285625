"""Finding and masking secrets with patterns and a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import text_slices
from tessera.llm.words import find_words, hash_words
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Documents with secrets that the field is fitted on, at most, and as many without.
TRAINING_DOCUMENTS = 6000
#: What a masked secret becomes.
MASK = "[secret]"

KINDS = ("assign", "access", "hex", "field")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CUES = ("password", "passwd", "secret", "token", "apikey", "api_key")

Span = tuple[int, int, int]  # start, end and the kind's place in KINDS


def pattern_spans(text: str) -> list[Span]:
    """Secrets that follow a fixed pattern, sorted by start and then by kind.

    Three kinds: a value of 12 or more characters assigned to a name such as
    password or token; an access key id of 18 or more; 16 or more hexadecimal
    digits. A span covers the whole match.
    """
    found = []
    lower = text.lower()
    if any(cue in lower for cue in _CUES):
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


_byte = np.arange(256)
_is_lower, _is_upper, _is_digit = (((_byte >= ord(a)) & (_byte <= ord(b))) for a, b in ("az", "AZ", "09"))
_is_symbol = np.isin(_byte, list(b"+/_.-"))
_TOKEN = np.where(_is_lower | _is_upper | _is_digit | _is_symbol | (_byte >= 128), np.where(_is_upper, _byte + 33, _byte + 1), 0).astype(np.uint64)
#: The class of each byte: 1 lower case or beyond ASCII, 2 upper case, 4 digit, 8 symbol, 0 between tokens.
_CLASS = (_is_lower | (_byte >= 128)) * 1 + _is_upper * 2 + _is_digit * 4 + _is_symbol * 8
_cue_tokens = pa.array([*_CUES, "key", "pwd", "credential", "auth", "bearer"])
_CUE_HASHES = np.sort(hash_words(*find_words(_cue_tokens, _TOKEN)[:2], _TOKEN))

#: Sizes of the features, each a small number: the token's length class, the
#: character classes in it, how often these change, how many digits it has,
#: cue words before it, whether it is assigned or quoted, the shapes of its
#: neighbours, and how much of the document looks like data.
_SIZES = (7, 16, 4, 4, 3, 4, 4, 3)
#: Outside, begin, inside.
_STATES = 3
_AROUND = 8


def token_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all tokens of all texts, where tokens begin and end in the texts' bytes, and tokens per text."""
    data, begin, ends, counts = find_words(texts, _TOKEN)
    if not len(begin):
        return np.zeros((0, len(_SIZES)), np.int8), begin, begin, counts
    kind = _CLASS[data].astype(np.uint8)
    length = np.add.reduceat(kind > 0, begin, dtype=np.int64)
    # A text that ends in a token may be followed by the next text's token, which has a start of its own.
    classes = np.bitwise_or.reduceat(kind, begin)
    digits = np.add.reduceat(kind == 4, begin, dtype=np.int64)
    turn = np.zeros(len(kind), bool)
    turn[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    turn[begin] = False
    turns = np.add.reduceat(turn, begin, dtype=np.int64)

    text = np.repeat(np.arange(len(counts)), counts)
    hashed = hash_words(data, begin, _TOKEN)
    cue = _CUE_HASHES[np.minimum(np.searchsorted(_CUE_HASHES, hashed), len(_CUE_HASHES) - 1)] == hashed
    mixed = (length >= 12) & (classes != 1) & (classes != 2) & (digits > 0)

    def shifted(values: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros_like(values)
        if by > 0:
            out[by:] = np.where(text[by:] == text[:-by], values[:-by], 0)
        else:
            out[:by] = np.where(text[:by] == text[-by:], values[-by:], 0)
        return out

    before = np.where(begin > 0, data[begin - 1], 0)
    earlier = np.where(begin > 1, data[begin - 2], 0)
    assigned = np.isin(before, list(b"=:")) | np.isin(earlier, list(b"=:"))
    quoted = np.isin(before, list(b"\"'"))
    share = np.bincount(text, mixed, minlength=len(counts)) / np.maximum(counts, 1)
    features = np.stack([
        np.searchsorted([4, 8, 12, 16, 24, 40], length), classes & 15, np.minimum(turns, 3), np.searchsorted([0, 2, 7], digits),
        np.where(shifted(cue, 1), 2, shifted(cue, 2)), assigned * 2 + quoted, shifted(mixed, 1) * 2 + shifted(mixed, -1),
        np.searchsorted([0.002, 0.05], share)[text],
    ], 1).astype(np.int8)
    return features, begin, begin + length, counts


def _scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    offsets = np.cumsum((0, *_SIZES[:-1]))
    return sum(weights[features[..., k] + at] for k, at in enumerate(offsets))


def fit_field(features: np.ndarray, states: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition weights that make the given states most likely.

    ``features`` are windows of equal length, ``states`` their labels. The
    gradient is the difference between labelled and expected counts, the
    latter from the forward and backward sums over all labellings.
    """
    offsets = np.cumsum((0, *_SIZES[:-1]))
    weights, moves = np.zeros((sum(_SIZES), _STATES)), np.zeros((_STATES, _STATES))
    n, length = states.shape
    size = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, moves)]
    given = np.eye(_STATES)[states]
    given_moves = np.zeros_like(moves)
    np.add.at(given_moves, (states[:, :-1].ravel(), states[:, 1:].ravel()), 1)
    for step in range(1, steps + 1):
        score = _scores(features, weights)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        off = np.exp(ahead + behind - whole) - given
        change = np.zeros_like(weights)
        for k, at in enumerate(offsets):
            for state in range(_STATES):
                change[at:at + _SIZES[k], state] = np.bincount(features[..., k].ravel(), off[..., state].ravel(), _SIZES[k])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - whole[..., None]).sum((0, 1))
        for p, g, (m, v) in zip((weights, moves), (change / n + penalty * weights, (pairs - given_moves) / n + penalty * moves), size):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.2 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return weights, moves


def decode(score: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely states of all tokens (Viterbi), for texts with ``counts`` tokens each.

    Where `outside` leads by more than any change of both transitions around a
    token can bring, the best path goes through it. The tokens between such
    places are decoded by themselves, all stretches side by side.
    """
    states = np.zeros(len(score), np.int8)
    margin = score[:, 0] - score[:, 1:].max(1)
    open_ = np.flatnonzero(margin <= 2 * (moves.max() - moves.min()))
    if not len(open_):
        return states
    text = np.repeat(np.arange(len(counts)), counts)[open_]
    first = np.concatenate([[True], (np.diff(open_) > 1) | (np.diff(text) > 0)])
    begin = open_[first]
    length = np.diff(np.append(np.flatnonzero(first), len(open_)))
    order = np.argsort(-length)
    begin, length = begin[order], length[order]
    best = moves[0] + score[begin]
    back: list[np.ndarray] = []
    last = best.copy()
    for t in range(1, int(length[0])):
        live = int(np.searchsorted(-length, -t, side="left"))
        paths = best[:live, :, None] + moves
        back.append(paths.argmax(1).astype(np.int8))
        best = paths.max(1) + score[begin[:live] + t]
        last[:live] = best
    state = (last + moves[:, 0]).argmax(1)
    for t in range(int(length[0]) - 1, -1, -1):
        live = int(np.searchsorted(-length, -t, side="left"))
        states[begin[:live] + t] = state[:live]
        if t:
            state[:live] = back[t - 1][np.arange(live), state[:live]]
    return states


def _characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Turn places in UTF-8 into places in the text."""
    at = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return [(int(at[a]) - 1, int(at[b - 1])) for a, b in spans]


def find_spans(texts: pa.Array, field: tuple[np.ndarray, np.ndarray] | None) -> list[list[Span]]:
    """All secrets of each text: those with a fixed pattern, and those the field adds elsewhere."""
    found = [pattern_spans(t or "") for t in texts.to_pylist()]
    if field is None:
        return found
    features, begin, end, counts = token_features(texts)
    states = decode(_scores(features, field[0]), counts, field[1])
    hits = np.flatnonzero(states)
    if not len(hits):
        return found
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))])
    new = (states[hits] == 1) | np.concatenate([[True], (np.diff(hits) > 1) | (np.diff(text[hits]) > 0)])
    by_text: dict[int, list[tuple[int, int]]] = {}
    for tokens in np.split(hits, np.flatnonzero(new)[1:]):
        i = int(text[tokens[0]])
        by_text.setdefault(i, []).append((int(begin[tokens[0]] - starts[i]), int(end[tokens[-1]] - starts[i])))
    for i, spans in by_text.items():
        taken = found[i]
        added = [(a, b, 3) for a, b in _characters(texts[i].as_py().encode(), spans) if all(b <= s or a >= e for s, e, _ in taken)]
        found[i] = sorted(taken + added, key=lambda s: (s[0], s[2]))
    return found


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the patterns find a secret in each text that is long enough for a window."""
    for part in text_slices(batches, "text", 1_000_000):
        marked = np.array([bool(pattern_spans(t)) for t in part["text"].to_pylist()], bool)
        if marked.any():
            marked[marked] = find_words(part["text"].filter(pa.array(marked)), _TOKEN)[3] > 2 * _AROUND
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(marked)], names=["doc_id", "marked"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled windows of tokens: around each pattern's secret, each other long token with digits, and one place per text."""
    for part in text_slices(batches, "text", 1_000_000):
        features, begin, end, counts = token_features(part["text"])
        rows, labels, marked = [], [], []
        first = 0
        starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))])
        for i, text in enumerate(part["text"].to_pylist()):
            n = int(counts[i])
            own = slice(first, first + n)
            first += n
            if n < 2 * _AROUND + 1:
                continue
            states = np.zeros(n, np.int8)
            for m in [(m.start(2), m.end(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12] + [s[:2] for s in pattern_spans(text) if s[2]]:
                a, b = (len(text[:x].encode()) + starts[i] for x in m)
                inside = np.flatnonzero((begin[own] < b) & (end[own] > a))
                states[inside] = 2
                states[inside[:1]] = 1
            odd = np.flatnonzero((features[own][:, 0] >= 2) & (features[own][:, 3] > 0))
            for at in {*odd.tolist(), *np.flatnonzero(states).tolist(), n // 2}:
                a = min(max(at - _AROUND, 0), n - 2 * _AROUND - 1)
                rows.append(features[own][a:a + 2 * _AROUND + 1].tobytes())
                labels.append(states[a:a + 2 * _AROUND + 1].tobytes())
                marked.append(any(labels[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels, pa.binary()), pa.array(marked, pa.bool_())],
                                         names=["features", "states", "marked"])


def fit_from_patterns(documents: DataFrame, limit: int = TRAINING_DOCUMENTS, windows: int = 5_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit the field on what the patterns find; None if that is nothing.

    At most ``limit`` of all documents with a secret and as many of the others,
    chosen by a hash of doc_id, give at most ``windows`` windows of 17 tokens
    with a secret and as many without. So rare secrets are learned from, too.
    """
    texts = documents.where("text is not null").select("doc_id", "text")
    marks = stored(texts.mapInArrow(_marks, "doc_id long, marked boolean"), "marks")

    def first(table: DataFrame, number: int, key: str, *order: str) -> DataFrame:
        with_secret, without = (table.where(which).orderBy(F.xxhash64(key), key, *order).limit(number) for which in ("marked", "not marked"))
        return with_secret.union(without)

    chosen = stored(first(marks, limit, "doc_id").select("doc_id"), "sample")
    found = stored(texts.join(chosen, "doc_id", "left_semi").select("text").mapInArrow(_windows, "features binary, states binary, marked boolean"), "windows")
    table = first(found, windows, "features", "states").toArrow()
    if not table.num_rows:
        return None
    length = 2 * _AROUND + 1
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.int8).reshape(-1, length, len(_SIZES)).astype(np.int64)
    states = np.frombuffer(b"".join(table["states"].to_pylist()), np.int8).reshape(-1, length).astype(np.int64)
    return fit_field(features, states) if states.any() else None


def _scan(field: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1_000_000):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in found] for found in find_spans(part["text"], field.value)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
                                             names=["doc_id", "spans"])
    return run


def find_secrets(documents: DataFrame) -> DataFrame:
    """Where secrets stand in each text: doc_id, spans (kind, start, end; in characters, end exclusive, by start).

    Secrets with a fixed pattern (`assign`, `access`, `hex`) are always found.
    A conditional random field labels all tokens as outside, begin or inside
    of a secret, from their shape, their neighbours and the kind of document;
    it is fitted on the patterns' finds and adds secrets like them in other
    places (`field`). What overlaps a pattern's find is not added. Null and
    empty texts have no spans. If the patterns find nothing in any document,
    there is nothing to learn from, and only patterns are used.
    """
    field = documents.sparkSession.sparkContext.broadcast(fit_from_patterns(documents))
    return documents.select("doc_id", "text").mapInArrow(_scan(field), "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def _masked(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _mask(field: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1_000_000):
            texts = [t if not spans else _masked(t, spans) for t, spans in zip(part["text"].to_pylist(), find_spans(part["text"], field.value))]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part.schema.field("text").type))
    return run


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by a mark. Null texts stay null."""
    field = documents.sparkSession.sparkContext.broadcast(fit_from_patterns(documents))
    return documents.mapInArrow(_mask(field), documents.schema)


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per pattern, a digest of the patterns' finds, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(number(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "field")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), number("field").alias("n_field"))
