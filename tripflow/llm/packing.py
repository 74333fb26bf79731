"""Packing token ids into sequences of equal length.

Whole windows are cut off long documents first. What is left is packed by
solving for pattern counts: all combinations of up to four rounded lengths that
fill a window are enumerated, non-negative least squares finds how often to
repeat each so that the length histogram is used up, and the counts are rounded
down. Documents that no pattern takes fill the gaps of the other windows and
then windows of their own, cut where a window ends. The last rest of a task goes
to sequences whose lengths are powers of two, which need no padding.

Each task packs its own documents in one pass, holding a bounded number of ids.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tokenizing import BATCH, id_encoder
from tripflow.session import ship_package

WINDOW = 4096
#: Lengths are rounded up to one of so many steps of the window; patterns have up to so many lengths.
STEPS, DEPTH = 32, 4
#: Ids packed together.
BLOCK_IDS = 4_000_000

COLUMNS = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache
def patterns() -> np.ndarray:
    """A column per combination of rounded lengths that fills a window: how often it has each length."""
    found = [np.bincount(c, minlength=STEPS + 1)[1:] for depth in range(2, DEPTH + 1)
             for c in combinations_with_replacement(range(1, STEPS), depth) if sum(c) == STEPS]
    return np.array(found, float).T


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises ``|matrix @ x - target|``, by the active-set method."""
    x = np.zeros(matrix.shape[1])
    used = np.zeros(len(x), bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).sum()))
    for _ in range(3 * len(target)):
        gradient = matrix.T @ (target - matrix @ x)
        gradient[used] = -np.inf
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        used[best] = True
        while True:
            solution = np.zeros(len(x))
            solution[used] = np.linalg.lstsq(matrix[:, used], target, rcond=None)[0]
            below = used & (solution <= tolerance)
            if not below.any():
                x = solution
                break
            step = np.min(x[below] / np.maximum(x[below] - solution[below], 1e-300))
            x += step * (solution - x)
            used &= x > tolerance
            x[~used] = 0
    return x


class Piece:
    """Ids of one document from ``start`` on."""

    __slots__ = ("doc_id", "start", "ids", "total")

    def __init__(self, doc_id: int | None, start: int, ids: np.ndarray, total: int):
        self.doc_id, self.start, self.ids, self.total = doc_id, start, ids, total

    def cut(self, length: int) -> tuple[Piece, Piece | None]:
        if length >= len(self.ids):
            return self, None
        return (Piece(self.doc_id, self.start, self.ids[:length], self.total),
                Piece(self.doc_id, self.start + length, self.ids[length:], self.total))


def fill(sequence: list[Piece], room: int, rest: deque[Piece]) -> int:
    """Move ids from ``rest`` into a sequence until it has no room; the room that stays."""
    while room and rest:
        taken, left = rest.popleft().cut(room)
        sequence.append(taken)
        room -= len(taken.ids)
        if left:
            rest.appendleft(left)
    return room


def pack_block(pieces: list[Piece]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of pieces shorter than a window, and what is left for later."""
    step = WINDOW // STEPS
    bins: list[deque[Piece]] = [deque() for _ in range(STEPS)]
    for piece in pieces:
        bins[(len(piece.ids) - 1) // step].append(piece)
    histogram = np.array([len(b) for b in bins], float)
    counts = np.floor(non_negative_least_squares(patterns(), histogram) + 1e-6).astype(int)
    sequences = []
    for pattern in np.flatnonzero(counts):
        lengths = np.repeat(np.arange(STEPS), patterns()[:, pattern].astype(int))
        for _ in range(counts[pattern]):
            if any(len(bins[k]) < n for k, n in zip(*np.unique(lengths, return_counts=True))):
                break
            sequences.append([bins[k].popleft() for k in lengths])
    rest = deque(p for b in reversed(bins) for p in b)
    left = sum(len(p.ids) for p in rest)
    full: list[list[Piece]] = []
    while sequences:
        sequence = sequences.pop()
        room = WINDOW - sum(len(p.ids) for p in sequence)
        if left < room:
            # Too little is left to close this gap: the sequence itself closes the others.
            rest.extend(sequence)
            left += WINDOW - room
            continue
        fill(sequence, room, rest)
        left -= room
        full.append(sequence)
    while left >= WINDOW:
        full.append([])
        fill(full[-1], WINDOW, rest)
        left -= WINDOW
    return full, [*rest]


def power_of_two_sequences(rest: list[Piece]) -> Iterator[list[Piece]]:
    """Sequences for a rest shorter than a window, the longest first, without padding."""
    queue, left = deque(rest), sum(len(p.ids) for p in rest)
    while left:
        size = 1 << (left.bit_length() - 1)
        sequence: list[Piece] = []
        fill(sequence, size, queue)
        yield sequence
        left -= size


def pack(documents: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[list[Piece]]:
    """Pack documents (id, token ids) into sequences."""
    waiting: list[Piece] = []
    held = 0
    for doc_id, ids in documents:
        whole = len(ids) // WINDOW * WINDOW
        for start in range(0, whole, WINDOW):
            yield [Piece(doc_id, start, ids[start:start + WINDOW], len(ids))]
        if whole < len(ids):
            waiting.append(Piece(doc_id, whole, ids[whole:], len(ids)))
            held += len(ids) - whole
        if held >= BLOCK_IDS:
            full, waiting = pack_block(waiting)
            held = sum(len(p.ids) for p in waiting)
            yield from full
    full, waiting = pack_block(waiting)
    yield from full
    yield from power_of_two_sequences(waiting)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """One row per piece: where a run of a document's ids stands in which sequence.

    Every document is encoded and closed by ``end_id``; a null text is an empty
    one. ``sequence_id`` is unique over all tasks. Rows with equal or missing
    ids are packed like any others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = id_encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for at in range(0, len(batch), BATCH):
                    part = batch.iloc[at:at + BATCH]
                    for doc_id, ids in zip(part["doc_id"], encoder.encode([t or "" for t in part["text"]])):
                        yield (None if pd.isna(doc_id) else int(doc_id)), np.frombuffer(ids + end, encoder.dtype)

        sequence_id = TaskContext.get().partitionId() << 33
        rows = []
        for sequence in pack(documents()):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.total,
                             sequence_id, offset))
                offset += len(p.ids)
            sequence_id += 1
            if len(rows) >= 10_000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    return docs.select("doc_id", "text").mapInPandas(run, COLUMNS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")]).astype({"doc_id": "Int64"})
