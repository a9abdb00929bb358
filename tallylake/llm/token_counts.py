"""Token counts that follow edits without encoding whole documents again.

A document is cut into the tokenizer's pieces, and runs of pieces form the
leaves of a segment tree that holds character and token sums.  An edit encodes
anew from the last leaf that it can't influence to the next leaf boundary that
the new text shares with the old one, and then updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from tallylake.llm.batches import with_columns
from tallylake.llm.byte_bpe import Vocabulary, ship, vocabulary
from tallylake.llm.text_arrays import SLICE_BYTES

Edit = tuple[int, int, str]

LEAF_PIECES = 32
# The split pattern looks at most this many characters past the end of a piece.
LOOK_AHEAD = 2


@dataclass
class TokenTree:
    """Sums over leaves in heap order: node i covers nodes 2i and 2i + 1, node 1 all.

    The second half of both arrays holds the leaves, padded with zeros.
    """

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_leaves(cls, chars: np.ndarray, tokens: np.ndarray) -> TokenTree:
        size = 1 << max(0, len(chars) - 1).bit_length()
        sums = []
        for leaves in (chars, tokens):
            levels = [np.concatenate([leaves, np.zeros(size - len(leaves), dtype=np.int64)])]
            while len(levels[-1]) > 1:
                levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
            sums.append(np.concatenate([[0], *reversed(levels)]).astype(np.int64))
        return cls(*sums)

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_before(self, place: int) -> tuple[int, int]:
        """The last leaf that starts at ``place`` or earlier, and its first character."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            left = int(self.chars[node])
            if place >= start + left and self.chars[node + 1]:
                start, node = start + left, node + 1
        return node - len(self.chars) // 2, start

    def replace(self, first: int, last: int, chars: np.ndarray, tokens: np.ndarray) -> TokenTree:
        """Put new leaves in the place of leaves first to last - 1."""
        half = len(self.chars) // 2
        if len(chars) == last - first:
            for sums, new in ((self.chars, chars), (self.tokens, tokens)):
                sums[half + first : half + last] = new
                a, b = (half + first) // 2, (half + last - 1) // 2
                while a:
                    sums[a : b + 1] = sums[2 * a : 2 * b + 2].reshape(-1, 2).sum(axis=1)
                    a, b = a // 2, b // 2
            return self
        used = int(np.count_nonzero(self.chars[half:]))
        spliced = [np.concatenate([s[half : half + first], new, s[half + last : half + used]]) for s, new in ((self.chars, chars), (self.tokens, tokens))]
        return TokenTree.of_leaves(*spliced)


def leaves(chars: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of each run of pieces."""
    at = np.arange(0, len(chars), LEAF_PIECES)
    return (np.add.reduceat(chars, at), np.add.reduceat(tokens, at)) if len(at) else (chars, tokens)


def trees_of(texts: list[str], words: Vocabulary) -> list[TokenTree]:
    """The tree of every text; texts are encoded together up to a bounded size."""
    trees, waiting, size = [], [], 0
    for number, text in enumerate(texts, 1):
        waiting.append(text)
        size += len(text)
        if size > SLICE_BYTES or number == len(texts):
            trees += [TokenTree.of_leaves(*leaves(*sums)) for sums in words.measure(waiting)]
            waiting, size = [], 0
    return trees


def touched(text: str, tree: TokenTree, edit: Edit, words: Vocabulary) -> tuple[str, int, int, list[str]]:
    """Apply one edit to a text: the new text, the leaves it touches and their new pieces."""
    start, end, new = edit
    first, begin = tree.leaf_before(max(0, start - LOOK_AHEAD))
    after = text[:start] + new + text[end:]
    shift = len(after) - len(text)
    half = len(tree.chars) // 2
    last, old_end = first, begin
    pieces, at = [], begin
    for piece in words.pieces_from(after, begin):
        # Leaf boundaries of the old text behind the edit, moved along with it.
        while last < half and tree.chars[half + last] and (old_end < end or old_end + shift < at):
            old_end += int(tree.chars[half + last])
            last += 1
        if old_end >= end and old_end + shift == at and at > begin:
            break
        pieces.append(piece)
        at += len(piece)
    else:
        last = int(np.count_nonzero(tree.chars[half:]))
    return after, first, last, pieces


def edit_texts(texts: list[str], trees: list[TokenTree], edits: list[list[Edit]], words: Vocabulary) -> list[int]:
    """Apply every text's edits in place, the first of each text together, then the second and so on.

    Returns how many characters of each text were encoded again.
    """
    encoded = [0] * len(texts)
    for turn in range(max(map(len, edits), default=0)):
        members = [i for i, e in enumerate(edits) if turn < len(e)]
        regions = [touched(texts[i], trees[i], edits[i][turn], words) for i in members]
        tokens = words.piece_counts([p for region in regions for p in region[3]])
        for i, (after, first, last, pieces) in zip(members, regions, strict=True):
            chars = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
            texts[i], trees[i] = after, trees[i].replace(first, last, *leaves(chars, tokens[: len(pieces)]))
            tokens = tokens[len(pieces) :]
            encoded[i] += int(chars.sum())
    return encoded


def in_reverse(text: str, changes: list[dict]) -> list[Edit]:
    """Valid edits from the back of the text to its front, so that places stay right."""
    chosen: list[Edit] = []
    free = 0
    # Places arrive as floats if any edit of the batch is null.
    spans = [(max(0, min(int(c["start"]), len(text))), min(int(c["end"]), len(text)), c["replacement"] or "") for c in changes if c]
    for start, end, new in sorted(spans):
        if start >= free:
            free = max(start, end)
            chosen.append((start, free, new))
    return chosen[::-1]


def _tree_columns(trees: list[TokenTree]) -> dict[str, pa.Array]:
    lists = [pa.array([getattr(t, k) for t in trees], pa.list_(pa.int64())) for k in ("chars", "tokens")]
    return {"token_tree": pa.StructArray.from_arrays(lists, names=["chars", "tokens"]), "n_tokens": pa.array([t.total for t in trees], pa.int64())}


TREE = StructType().add("chars", ArrayType(LongType())).add("tokens", ArrayType(LongType()))


def build_trees(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add token_tree and n_tokens to every row; a null text counts as empty.

    Input columns with the added names are replaced.
    """
    docs = docs.drop("token_tree", "n_tokens")
    name = ship(docs.sparkSession, ranks_path)

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(SparkFiles.get(name))
        for batch in batches:
            trees = trees_of([value or "" for value in batch.column(text).to_pylist()], words)
            yield with_columns(batch, _tree_columns(trees))

    schema = StructType(docs.schema.fields[:]).add("token_tree", TREE).add("n_tokens", "long")
    return docs.mapInArrow(built, schema)


def apply_edits(trees: DataFrame, ranks_path: str, edits: str = "edits", text: str = "text") -> DataFrame:
    """Apply each row's edits to its text, token_tree and n_tokens.

    ``edits`` is an array of (start, end, replacement) in code points of the text
    before any edit.  Of overlapping edits the one that starts first holds; null
    edits change nothing, and places beyond the text mean its end.  Adds
    encoded_chars, the number of characters that had to be encoded again.
    """
    trees = trees.drop("encoded_chars")
    name = ship(trees.sparkSession, ranks_path)

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(SparkFiles.get(name))
        for batch in batches:
            old = batch.column(text).to_pylist()
            texts = [t or "" for t in old]
            kept = batch.column("token_tree")
            sums = [TokenTree(*(kept.field(k)[i].values.to_numpy().copy() for k in (0, 1))) for i in range(len(texts))]
            changes = [in_reverse(t, c) if c is not None else [] for t, c in zip(texts, batch.column(edits).to_pylist(), strict=True)]
            encoded = edit_texts(texts, sums, changes, words)
            now = {text: pa.array([t if c else o for t, c, o in zip(texts, changes, old, strict=True)], pa.string()), **_tree_columns(sums)}
            others = [now.get(c, batch.column(c)) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*others, pa.array(encoded, pa.int64())], names=[*batch.schema.names, "encoded_chars"])

    return trees.mapInArrow(changed, StructType(trees.schema.fields[:]).add("encoded_chars", "long"))
