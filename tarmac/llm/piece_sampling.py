"""Sampled segmentations of texts into the pieces of a SentencePiece model.

A word has many segmentations; training on different ones makes a model more
robust.  The lattice of a word's pieces is summed from front to back, and a
segmentation is then drawn from back to front, each with its exact probability.
Draws depend only on the row's key and the place in its text, so they can be
repeated.  Every segmentation decodes to the same text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# memory for the lattices of words that come again, in each task
MAX_CACHE_BYTES = 64 << 20
# words that are sampled at once
BLOCK_WORDS = 20_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Ids, probabilities and bytes of a model's pieces.

    The pieces of a BPE model are ordered by merge; their probabilities are
    taken from Zipf's law for that order, to the power of ``sharpness``.
    """

    def __init__(self, model: str, sharpness: float = 1.0) -> None:
        processor = SentencePieceProcessor(model_file=model)
        self.known: dict[str, tuple[int, float]] = {}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes: list[bytes] = []
        mass = np.log(processor.get_piece_size()) + 1
        byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if i in byte_of:
                self.bytes.append(bytes([byte_of[i]]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace(SPACE, " ").encode())
                rank = max(0.0, -processor.get_score(i))
                if SPACE not in piece[1:]:
                    self.known[piece] = i, ((rank + 2.7) * mass) ** -sharpness
        self.byte_weight = (len(self.bytes) * mass) ** -sharpness

        # the pieces as a trie: a state is a beginning of pieces, 0 the empty one
        states = {"": 0}
        for piece in self.known:
            for n in range(1, len(piece) + 1):
                states.setdefault(piece[:n], len(states))
        steps = sorted((states[s[:-1]] << 21 | ord(s[-1].replace(SPACE, " ")), n) for s, n in states.items() if s)
        self.steps, self.after = np.array([*steps, (1 << 62, -1)], np.int64).T.copy()
        # the first step by the character's number, as every place takes it
        self.first_state = self.follow(np.int64(0), np.arange(0x110000)).astype(np.int32)
        ids, weights = zip(*[self.known.get(s, (-1, 0.0)) for s in states])
        self.state_piece, self.state_weight = np.array(ids, np.int32), np.array(weights)

    def follow(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states after one more character each, -1 where no piece goes on so."""
        step = states << 21 | chars
        at = np.searchsorted(self.steps, step)
        return np.where(self.steps[at] == step, self.after[at], -1)

    def decode(self, ids: np.ndarray) -> str:
        """The text of any segmentation, without the space that encoding puts first."""
        return b"".join([self.bytes[i] for i in ids.tolist()])[1:].decode()


class Lattices:
    """The lattices of many words, in flat arrays that are sampled together.

    A node is a place in a word; its edges are the pieces that end there.  Edge
    ``e`` of node ``n`` has ``upper[e]`` = n plus the summed probability of the
    node's edges up to it; ``last`` has each node's last edge, that of its longest piece.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.end: dict[str, int] = {}
        # edge 0 belongs to no node, and ends every search
        self.upper, self.piece, self.previous = array("d", [0]), array("i", [0]), array("i", [-1])
        self.last, self.nodes = array("i"), 0

    def size(self) -> int:
        """About how many bytes the lattices take, with some 150 for a word and its entry."""
        return sum(a.itemsize * len(a) for a in (self.upper, self.piece, self.previous, self.last)) + 150 * len(self.end)

    def add(self, words: list[str]) -> None:
        """Build the lattices of words that are not there yet, all at once.

        The words stand in a row, each after its space, and the node after a
        character has that character's number.
        """
        if not words:
            return
        pieces, text = self.pieces, " " + " ".join(words)
        size = len(text)
        chars = np.frombuffer((text + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
        first = chars == ord(" ")
        before = np.where(first[:-1], -1, self.nodes + np.arange(size) - 1)

        # the pieces at each place, one character longer each time
        place, state, length, found = np.arange(size), pieces.first_state[chars[:-1]].astype(np.int64), 1, []
        while len(place):
            place, state = place[state >= 0], state[state >= 0]
            whole = pieces.state_weight[state] > 0
            at, piece = place[whole], state[whole]
            found.append((at, at + length - 1, before[at], pieces.state_piece[piece], np.log(pieces.state_weight[piece])))
            state = pieces.follow(state, chars[place + length])
            length += 1

        # a character without a piece is spelt in bytes, with nodes of their own between them
        spelt = np.setdiff1d(np.arange(size), found[0][0], assume_unique=True)
        raw = np.array(pieces.byte_ids, np.int32)[np.frombuffer(text.encode(), np.uint8)]
        width = 1 + (chars[:-1] >= 0x80) + (chars[:-1] >= 0x800) + (chars[:-1] >= 0x10000)
        last_byte, inner = np.cumsum(width)[spelt] - 1, width[spelt] - 1
        chain_end = np.cumsum(inner)
        chain = np.arange(inner.sum())
        to_go = np.repeat(chain_end, inner) - chain
        chain_before = np.where(to_go == np.repeat(inner, inner), np.repeat(before[spelt], inner), self.nodes + size + chain - 1)
        found.append((spelt, spelt, np.where(inner > 0, self.nodes + size + chain_end - 1, before[spelt]), raw[last_byte],
                      np.log(pieces.byte_weight) * width[spelt]))

        start, end, previous, piece, weight = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(end, kind="stable")
        start, end, previous, piece, weight = (column[order] for column in (start, end, previous, piece, weight))
        edges = np.bincount(end, minlength=size)
        share = self._shares(first, start, end, weight, edges)
        summed, node = np.cumsum(share), self.nodes + end
        head = np.cumsum(edges) - edges
        upper = np.minimum(node + summed - np.repeat(summed[head] - share[head], edges), node + 1)
        upper[head + edges - 1] = self.nodes + np.arange(size) + 1

        self.end.update(zip(words, (self.nodes + np.flatnonzero(first)[1:] - 1).tolist()))
        last = np.concatenate([head + edges - 1, len(upper) + chain])
        self.last.frombytes((last + len(self.upper)).astype(np.int32).tobytes())
        self.upper.frombytes(np.concatenate([upper, self.nodes + size + chain + 1.0]).tobytes())
        self.piece.frombytes(np.concatenate([piece, raw[np.repeat(last_byte, inner) - to_go]]).tobytes())
        self.previous.frombytes(np.concatenate([previous, chain_before]).astype(np.int32).tobytes())
        self.nodes += size + len(chain)

    @staticmethod
    def _shares(first: np.ndarray, start: np.ndarray, end: np.ndarray, weight: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Each edge's part of its node's probability, summed from front to back.

        All words go forward together, a character at a time.  Sums are kept as
        logarithms, which long words don't exhaust.
        """
        words = np.flatnonzero(first)
        depth = np.arange(len(edges)) - np.repeat(words[:-1], np.diff(words))
        nodes, rows = np.argsort(depth, kind="stable"), np.argsort(depth[end], kind="stable")
        node_cuts, row_cuts = np.cumsum(np.bincount(depth)), np.cumsum(np.bincount(depth[end]))
        reached, share = np.zeros(len(first)), np.empty(len(end))
        for a, b, c, d in zip([0, *node_cuts], node_cuts, [0, *row_cuts], row_cuts):
            node, row = nodes[a:b], rows[c:d]
            many = edges[node]
            heads = np.cumsum(many) - many
            value = reached[start[row]] + weight[row]
            top = np.maximum.reduceat(value, heads)
            odds = np.exp(value - np.repeat(top, many))
            total = np.add.reduceat(odds, heads)
            share[row] = odds / np.repeat(total, many)
            reached[node + 1] = np.where(first[node + 1], 0, top + np.log(total))
        return share

    def sample(self, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation for each word, given by its last node.

        Returns the piece ids of all words in order, and the number for each.
        """
        upper, piece, previous, last_edge = (np.frombuffer(a, a.typecode) for a in (
            self.upper, self.piece, self.previous, self.last))
        sizes = np.zeros(len(ends), np.int64)
        active, node, steps = np.arange(len(ends)), ends, []
        while len(active):
            draw = (seeds[active] + np.uint64(len(steps) + 1)) * np.uint64(0x9E3779B97F4A7C15)
            draw ^= draw >> np.uint64(29)
            draw *= np.uint64(0xBF58476D1CE4E5B9)
            value, edge = node + (draw >> np.uint64(40)) * 2.0**-24, last_edge[node]
            # long pieces are the likeliest, so that few draws go far back
            lower = np.flatnonzero(value < upper[edge - 1])
            while len(lower):
                edge[lower] -= 1
                lower = lower[value[lower] < upper[edge[lower] - 1]]
            steps.append((active, piece[edge]))
            sizes[active] += 1
            node = previous[edge]
            going = node >= 0
            active, node = active[going], node[going]
        last = np.cumsum(sizes) - 1
        ids = np.empty(last[-1] + 1 if len(last) else 0, np.int32)
        for back, (words, drawn) in enumerate(steps):
            ids[last[words] - back] = drawn
        return ids, sizes


def encode_texts(lattices: Lattices, texts: list[str], keys: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and how many each text has."""
    words, seeds, counts = [], [], []
    if lattices.size() > MAX_CACHE_BYTES:
        lattices.clear()
    for text, key in zip(texts, keys):
        own = text.split(" ")
        words += own
        seed = np.uint64(xxhash.xxh64_intdigest(str(key), 3))
        seeds.append(seed + np.arange(len(own), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        counts.append(len(own))
    end = lattices.end
    lattices.add([w for w in dict.fromkeys(words) if w not in end])
    ids, sizes = lattices.sample(np.fromiter(map(end.__getitem__, words), np.int64, len(words)), np.concatenate(seeds))
    return ids, np.add.reduceat(sizes, np.cumsum([0, *counts[:-1]]))


def encode_documents(docs: DataFrame, model: str | None = None, sharpness: float = 1.0) -> DataFrame:
    """Sample a segmentation for each document, seeded by its doc_id.

    Returns doc_id, text, ``ids`` and ``restored``, whether the ids decode to the
    text again.  Null texts are encoded as empty ones, which have the piece for a
    space alone.  Repeated rows get equal ids.  An empty table gives an empty result.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model or default_model(), sharpness))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(pieces.value)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and size < BLOCK_WORDS:
                    texts.append(batch.column(1)[at + len(texts)].as_py() or "")
                    size += texts[-1].count(" ") + 1
                part = batch.slice(at, len(texts))
                ids, sizes = encode_texts(lattices, texts, part.column(0).to_pylist())
                ends = np.cumsum(sizes)
                offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                restored = [pieces.value.decode(own) == text for own, text in zip(np.split(ids, ends[:-1]), texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(restored)],
                    names=["doc_id", "text", "ids", "restored"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, text string, ids array<int>, restored boolean")


def decode_column(ids: Column, model: str | None = None) -> Column:
    """The text of a column of piece ids."""
    pieces = Pieces(model or default_model())

    @F.pandas_udf(T.StringType())
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([pieces.decode(row) for row in rows])

    return decode(ids)
