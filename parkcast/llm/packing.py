"""Packing examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of different
examples) and of loss-bearing tokens.  Each of these is one dimension of a
vector bin packing problem.  One sequence is open at a time; of the examples
that still fit, the one whose demand has the largest dot product with the free
room is placed next.  When none fits, the best one is cut to fill the gap.

Partitions are packed on their own, in one pass without a shuffle, from a pool
of bounded size.  What is left at the end of a partition goes into sequences
whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from parkcast.llm.batches import map_texts
from parkcast.llm.tokens import encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold.  By default segments are limited by their tokens alone."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Packer:
    """Packs examples, given one by one, into sequences.

    An example is ``(key, start, length, prompt)``: a run of tokens of which
    those before position ``prompt`` of its document bear no loss."""

    def __init__(self, limits: Limits, pool_sequences: int = 256):
        self.limits, self.most = limits, pool_sequences * limits.tokens
        self.items: list[tuple] = []
        self.held = 0

    @staticmethod
    def _loss(start: int, length: int, prompt: int) -> int:
        return max(0, start + length - max(start, prompt))

    def add(self, key, length: int, prompt: int = 0) -> Iterator[list[tuple]]:
        """Take an example; sequences that are full come back as lists of pieces."""
        if length:
            self.items.append((key, 0, length, prompt))
            self.held += length
        if self.held >= self.most:
            yield from self._pack(self.most // 2)

    def finish(self) -> Iterator[list[tuple]]:
        """Pack what is left; only here do sequences stay shorter than the limit."""
        yield from self._pack(0)

    def _pack(self, rest: int) -> Iterator[list[tuple]]:
        """Examples of equal demand are one choice, so many short ones are placed as fast as a few long ones."""
        most, stacks, slots = self.limits, [], {}
        tokens, loss = np.zeros(0), np.zeros(0)

        def put(item: tuple) -> None:
            nonlocal tokens, loss
            demand = item[2], self._loss(*item[1:])
            if demand not in slots:
                slots[demand] = len(stacks)
                stacks.append([])
                if len(stacks) > len(tokens):
                    tokens, loss = (np.append(x, np.zeros(len(x) + 64)) for x in (tokens, loss))
            at = slots[demand]
            stacks[at].append(item)
            tokens[at], loss[at] = demand

        for item in self.items:
            put(item)
        while self.held > rest:
            room, segments, loss_room, pieces = most.tokens, most.segments, most.loss_tokens, []
            while room and segments and self.held:
                demand = tokens * (room / most.tokens**2) + loss * (loss_room / most.loss_tokens**2)
                demand[tokens == 0] = -1
                whole = (tokens <= room) & (loss <= loss_room) & (tokens > 0)
                if segments == 1 and tokens.max() > room:
                    whole[:] = False  # the last segment has to fill the gap
                at = int(np.argmax(np.where(whole, demand, -1) if whole.any() else demand))
                key, start, length, prompt = stacks[at][-1]
                take = min(length, room)
                if self._loss(start, take, prompt) > loss_room:
                    take = max(0, prompt - start) + loss_room
                if not take:
                    break
                stacks[at].pop()
                if not stacks[at]:
                    tokens[at] = loss[at] = 0
                pieces.append((key, start, take))
                room, segments, loss_room = room - take, segments - 1, loss_room - self._loss(start, take, prompt)
                self.held -= take
                if length > take:
                    put((key, start + take, length - take, prompt))
            if room and not self.held:
                yield from self._tail(pieces)
            else:
                yield pieces
        self.items = [item for stack in stacks for item in stack]

    def _tail(self, pieces: list[tuple]) -> Iterator[list[tuple]]:
        """Cut a sequence that isn't full into some whose lengths are powers of two."""
        pieces = pieces[::-1]
        left = sum(length for *_, length in pieces)
        while left:
            size, out = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                key, start, length = pieces.pop()
                take = min(length, size)
                out.append((key, start, take))
                size -= take
                if length > take:
                    pieces.append((key, start + take, length - take))
            yield out


PIECES = StructType([
    StructField("doc_id", LongType()), StructField("start", LongType()), StructField("length", LongType()),
    StructField("ids", BinaryType()), StructField("doc_tokens", LongType()), StructField("loss_tokens", LongType()),
    StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("sequence_tokens", IntegerType())])


def pack_documents(docs: DataFrame, vocabulary: str, end: int = 1, limits: Limits = Limits(),
                   prompt: str | None = None) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) in a sequence.

    ``vocabulary`` is a tokenizer file's text; the id ``end`` closes each
    document.  ``ids`` has a piece's ids as little-endian unsigned 32-bit
    numbers.  ``prompt`` names an optional column with the number of text
    characters at the start of an instruction example that bear no loss; such
    a text is encoded as prompt and answer apart.  A null or empty text is the
    id ``end`` alone; rows that repeat a ``doc_id`` are packed each on its own;
    further columns are ignored; an empty table gives no rows."""

    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode, packer = encoder(vocabulary).encode, Packer(limits)
        first, made = TaskContext.get().partitionId() << 40, 0
        held: dict[int, list] = {}

        def rows(sequences: Iterator[list[tuple]]) -> dict | None:
            nonlocal made
            out: dict[str, list] = {f.name: [] for f in PIECES}
            for sequence in sequences:
                offset, size = 0, sum(length for *_, length in sequence)
                for key, start, length in sequence:
                    doc = held[key]
                    out["doc_id"].append(doc[0])
                    out["start"].append(start)
                    out["length"].append(length)
                    out["ids"].append(doc[1][4 * start:4 * (start + length)])
                    out["doc_tokens"].append(len(doc[1]) // 4)
                    out["loss_tokens"].append(Packer._loss(start, length, doc[2]))
                    out["sequence_id"].append(first + made)
                    out["offset"].append(offset)
                    out["sequence_tokens"].append(size)
                    offset += length
                    doc[3] -= length
                    if not doc[3]:
                        del held[key]
                made += 1
            return out if out["doc_id"] else None

        number = 0
        for part in parts:
            texts = part.column("text")
            if prompt:
                texts = texts.to_pylist()
                cuts = [min(max(n or 0, 0), len(t)) for n, t in zip(part.column("_prompt").to_pylist(), texts)]
                before = encode([t[:n] for t, n in zip(texts, cuts)])
                answers = encode([t[n:] for t, n in zip(texts, cuts)], end)
                encoded = [(a + b, len(a) // 4) for a, b in zip(before, answers)]
            else:
                encoded = [(ids, 0) for ids in encode(texts, end)]
            for doc_id, (ids, free) in zip(part.column("doc_id").to_pylist(), encoded):
                held[number] = [doc_id, ids, free, len(ids) // 4]
                if out := rows(packer.add(number, len(ids) // 4, free)):
                    yield out
                number += 1
        if out := rows(packer.finish()):
            yield out

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"] + ([F.col(prompt).cast("long").alias("_prompt")] if prompt else [])
    return map_texts(docs.select(*columns), pieces, PIECES)
