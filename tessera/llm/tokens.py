"""Counting tokens, and counting again after edits without reading whole texts anew."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import text_slices

#: How byte-pair vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a leaf of a tree, at least.
LEAF_CHARS = 512

# No pre-token reaches from text into following white space, so a text can be
# cut there: both sides have the tokens that they have together.
_CUT = re.compile(r"(?<=\S)(?=[ \n\t])")
# Runs of white space that are encoded on their own: the search for pre-tokens recurses once for each of their characters.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
_TREE = "leaves int, chars array<int>, tokens array<int>"


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """A tokenizer from the lines of a rank file: base64 of a token, then its number."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


class TokenTree:
    """Sums of characters and tokens over a text's leaves, as a binary tree.

    Node i has the children 2i and 2i + 1, and node 1 is the root. The leaves
    are runs of whole pre-tokens in the order of the text.
    """

    def __init__(self, leaves: int, chars: list[int], tokens: list[int]) -> None:
        self.leaves, self.chars, self.tokens = leaves, chars, tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        pieces, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + LEAF_CHARS)
            to = cut.start() if cut else len(text)
            pieces.append(text[at:to])
            at = to
        leaves = 1 << max(0, len(pieces) - 1).bit_length()
        tree = cls(leaves, [0] * (2 * leaves), [0] * (2 * leaves))
        for i, piece in enumerate(pieces):
            tree.chars[leaves + i], tree.tokens[leaves + i] = len(piece), count(piece)
        for i in range(leaves - 1, 0, -1):
            tree._sum(i)
        return tree

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf begins."""
        i, begin = 1, 0
        while i < self.leaves:
            i *= 2
            if place >= begin + self.chars[i]:
                begin += self.chars[i]
                i += 1
        return i, begin

    def replace(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Put ``new`` in place of text[start:end]; gives the new text and how many characters were encoded again.

        Leaves that the edit touches, with the character before and the one
        after it, become one leaf; then only sums above these leaves change.
        """
        if not text:
            first, begin, last, to = self.leaves, 0, self.leaves, 0
        else:
            first, begin = self._leaf(max(0, start - 1))
            last, to = self._leaf(min(len(text) - 1, end))
            to += self.chars[last]
        region = text[begin:start] + new + text[end:to]
        changed = set()
        for i in range(first, last + 1):
            self.chars[i] = self.tokens[i] = 0
            changed.add(i // 2)
        self.chars[first], self.tokens[first] = len(region), count(region)
        while changed - {0}:
            for i in changed:
                self._sum(i)
            changed = {i // 2 for i in changed if i > 1}
        return text[:begin] + region + text[to:], len(region)


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Counts the tokens of a text, which may hold white space of any length."""
    encode, encode_blanks = encoding(ranks).encode_ordinary, encoding(ranks, r"\s+").encode_ordinary

    def count(text: str) -> int:
        total = at = 0
        for run in _BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank belongs to what follows
            total += len(encode(text[at:run.start()])) + len(encode_blanks(text[run.start():end]))
            at = end
        return total + len(encode(text[at:]))
    return count


def _build(ranks: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks.value)
        for part in text_slices(batches, "text", 2_000_000):
            trees = [TokenTree.of(t or "", count) for t in part["text"].to_pylist()]
            kind = pa.struct([("leaves", pa.int32()), ("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
            yield part.append_column("tree", pa.array([vars(t) for t in trees], kind))
    return run


def count_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Add a ``tree`` of token counts to each row, and their sum ``n_tokens``.

    Keep the result as a table: `apply_edits` starts from its trees, in this run
    or a later one, and gives a table of the same kind.
    ``ranks`` is the content of a tokenizer's rank file. Null and empty texts
    have no tokens. Lone surrogates do not occur in text columns. Columns of
    these two names that the table has already are replaced.
    """
    documents = documents.drop("tree", "n_tokens")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    built = documents.mapInArrow(_build(documents.sparkSession.sparkContext.broadcast(ranks)), f"{fields}, tree struct<{_TREE.replace(' ', ':').replace(',:', ',')}>")
    return built.withColumn("n_tokens", F.get("tree.tokens", F.lit(1)).cast("long"))


def _edit(ranks: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks.value)
        for part in text_slices(batches, "text", 2_000_000):
            texts, trees, again = [], [], []
            for text, tree, edits in zip(part["text"].to_pylist(), part["tree"].to_pylist(), part["edits"].to_pylist()):
                tree, encoded = TokenTree(**tree), 0
                for edit in sorted(edits or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                    text, n = tree.replace(text or "", edit["start"], edit["end"], edit["replacement"] or "", count)
                    encoded += n
                texts.append(text)
                trees.append(vars(tree))
                again.append(encoded)
            at = part.schema.get_field_index
            part = part.set_column(at("text"), "text", pa.array(texts, pa.string())).set_column(at("tree"), "tree", pa.array(trees, part.schema.field("tree").type))
            yield part.drop_columns(["edits"]).append_column("n_encoded", pa.array(again, pa.int64()))
    return run


def apply_edits(counted: DataFrame, ranks: bytes) -> DataFrame:
    """Edit texts and update their trees and token counts.

    ``counted`` comes from `count_tokens` and has a column ``edits``: structs
    of start, end (exclusive, in characters of the old text, not overlapping)
    and replacement. Only the leaves around each edit are encoded again; how
    many characters that were is in ``n_encoded``. Null edits change nothing,
    a null replacement deletes.
    """
    rows = counted.drop("n_tokens", "n_encoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "edits")
    return (rows.mapInArrow(_edit(counted.sparkSession.sparkContext.broadcast(ranks)), f"{fields}, n_encoded long")
            .withColumn("n_tokens", F.get("tree.tokens", F.lit(1)).cast("long")))
