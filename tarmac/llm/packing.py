"""Packing tokenised documents into training sequences of a fixed length.

Harmonic packing: a piece of length n belongs to the class k = capacity // n,
and k pieces of a class fill one sequence, so that filling needs no search and
every worker can do it alone.  Documents may be cut, so they are cut where a
class is filled exactly: into whole sequences, halves, quarters and so on, down
to ``smallest``.  Only the short end of a document has another length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.operators.joins import maybe_broadcast

# how byte-level BPE splits a text before merging
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_bpe(definition: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE given as a ``tokenizers`` JSON file.

    Gives the same ids as that library, several times faster.
    """
    model = json.loads(definition)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    # the file writes each byte as one printable character
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(total: int, capacity: int, smallest: int) -> Iterator[int]:
    """Lengths of a document's pieces: whole sequences, then halving lengths."""
    yield from [capacity] * (total // capacity)
    rest, size = total % capacity, capacity // 2
    while rest >= smallest and size >= smallest:
        if rest >= size:
            yield size
            rest -= size
        else:
            size //= 2
    if rest:
        yield rest


def _first_fit(pieces: pd.DataFrame, capacity: int) -> pd.Series:
    """Bins for a few pieces, longest first, each in the first bin with room."""
    room: list[int] = []
    bins = pd.Series(0, index=pieces.index, dtype="int64")
    for i, length in pieces["length"].sort_values(ascending=False, kind="stable").items():
        at = next((k for k, free in enumerate(room) if free >= length), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= length
        bins[i] = at
    return bins


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, smallest: int, end_id: int,
                     with_ids: bool = False) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces.

    Returns doc_id, start, length, ids_crc32, doc_tokens, and for each piece
    the task that made it, its class and its number within both; with
    ``with_ids`` also the ids themselves.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
              ("task", pa.int32()), ("class", pa.int32()), ("number", pa.int64())]
    if with_ids:
        fields.append(("ids", pa.binary()))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, made = byte_bpe(definition.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows: list[tuple] = []
            source: list[int] = []
            for at, text in enumerate(batch.column(1)):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                total, start = len(ids) // 4, 0
                for length in cut(total, capacity, smallest):
                    own = ids[4 * start:4 * (start + length)]
                    k = capacity // length
                    number = made.get(k, 0)
                    made[k] = number + 1
                    rows.append((start, length, zlib.crc32(own), total, task, k, number, own)[:len(fields)])
                    source.append(at)
                    start += length
            columns = list(zip(*rows)) or [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *[pa.array(c, t) for c, (_, t) in zip(columns, fields)]],
                names=["doc_id", *[name for name, _ in fields]])

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, class int, number long"
              + ", ids binary" * with_ids)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, smallest: int = 128,
                   end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text`` and returns one row per piece: doc_id, start
    (the document's ids before it), length, ids_crc32, doc_tokens, sequence_id
    and offset in the sequence; with ``with_ids`` also the piece's ids as
    little-endian unsigned 32-bit integers.  Null and empty texts have
    the closing id alone.  Repeated rows are packed as often as they occur;
    an empty table gives no rows.

    The tokenised pieces are written once, and numbered in their class from the
    counts of each task.  What is left over of a class, always less than one
    sequence, is packed with the others' by first fit: at most ``capacity``
    classes, however large the corpus.
    """
    made = stored(tokenised_pieces(docs, tokenizer or default_tokenizer(), capacity, smallest, end_id, with_ids),
                  "pieces")
    by_task = made.groupBy("task", "class").agg(F.count("*").alias("n"))
    before = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("task", "class", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    classes = by_task.groupBy("class").agg(F.expr("sum(n) div class").alias("full"))
    # one row for each class, at most ``capacity`` of them; ids below ``capacity``
    # are for the sequences made of what is left over
    smaller = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select("class", "full", (capacity + F.coalesce(F.sum("full").over(smaller), F.lit(0))).alias("base"))

    numbered = (made.join(maybe_broadcast(first.join(F.broadcast(classes), "class")), ["task", "class"])
                .withColumn("bin", F.expr("(first + number) div class")))
    out = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    full = numbered.where("bin < full").select(*out, (F.col("base") + F.col("bin")).alias("sequence_id"))

    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["class", "number", "task"], ignore_index=True)
        pieces["sequence_id"] = _first_fit(pieces, capacity)
        return pieces[[*out, "sequence_id"]]

    rest = numbered.where("bin >= full").select(*out, "class", "number", "task", F.lit("rest").alias("all"))
    filled = rest.groupBy("all").applyInPandas(fill, full.schema)
    place = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "length").rowsBetween(Window.unboundedPreceding, -1)
    return full.unionByName(filled).withColumn("offset", F.coalesce(F.sum("length").over(place), F.lit(0)))
