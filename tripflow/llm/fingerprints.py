"""Context-triggered piecewise fingerprints.

A rolling hash over the last seven bytes cuts a text wherever its low bits are
zero, so cuts depend on nearby content only and survive edits elsewhere. Each
piece gives a 12-bit digest (two characters). A fingerprint reads
``level:pieces:pieces at twice the block size``; the block size is
``2 ** level`` bytes. Two fingerprints are compared by edit distance
(insertions and deletions of pieces) at a block size both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.hashing import BYTE_VALUES, span_hashes
from tripflow.llm.ordering import neighbour_slices
from tripflow.session import ship_package

WINDOW = 7
#: The block size is the smallest power of two that gives at most so many pieces on average.
PIECES = 64
#: A run of equal pieces counts as so many at most.
LONGEST_RUN = 3
#: A piece is cut off after so many blocks, so repetitive text without natural cuts gives pieces too.
LONGEST_PIECE = 4
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
DIGESTS = np.array([a + b for a in ALPHABET for b in ALPHABET])
ROLLING = BYTE_VALUES.astype(np.uint32)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; a null or empty text gives ``0::``."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return "0::"
    values = ROLLING[np.concatenate([np.zeros(WINDOW - 1, np.uint8), data])]
    rolling = np.zeros(len(data), np.uint32)
    for k in range(WINDOW):
        rolling = rolling * np.uint32(0x01000193) + values[k:k + len(data)]
    rolling ^= rolling >> np.uint32(15)
    level = (len(data) // PIECES).bit_length()
    return f"{level}:{_pieces(data, rolling, level)}:{_pieces(data, rolling, level + 1)}"


def _pieces(data: np.ndarray, rolling: np.ndarray, level: int) -> str:
    ends = np.flatnonzero(rolling & np.uint32((1 << level) - 1) == 0) + 1
    if not len(ends) or ends[-1] != len(data):
        ends = np.append(ends, len(data))
    gaps = np.diff(ends, prepend=0)
    extra = (gaps - 1) // (LONGEST_PIECE << level)
    if extra.any():
        step = np.arange(extra.sum()) - np.repeat(extra.cumsum() - extra, extra) + 1
        ends = np.sort(np.concatenate([ends, np.repeat(ends - gaps, extra) + step * (LONGEST_PIECE << level)]))
    starts = np.concatenate([[0], ends[:-1]])
    digests = span_hashes(data, starts, ends) >> np.uint64(52)
    fresh = np.ones(len(digests), bool)
    if len(digests) > LONGEST_RUN:
        same = digests[1:] == digests[:-1]
        fresh[LONGEST_RUN:] = ~(same[2:] & same[1:-1] & same[:-2])
    return "".join(DIGESTS[digests[fresh]].tolist())


def common_pieces(left: list[str], right: list[str]) -> int:
    """Length of the longest common subsequence, one bit per piece of ``left``."""
    places: dict[str, int] = {}
    for i, piece in enumerate(left):
        places[piece] = places.get(piece, 0) | 1 << i
    full = (1 << len(left)) - 1
    free = full
    for piece in right:
        hit = free & places.get(piece, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(left) - free.bit_count()


def likeness(left: str, right: str) -> float:
    """Share of pieces that two fingerprints keep in common order, 0 to 1.

    Equal fingerprints give 1; block sizes more than a factor of two apart, or
    one empty text, give 0.
    """
    if left == right:
        return 1.0
    a_level, *a = left.split(":")
    b_level, *b = right.split(":")
    apart = int(a_level) - int(b_level)
    pairs = {0: [(0, 0), (1, 1)], 1: [(0, 1)], -1: [(1, 0)]}.get(apart, [])
    best = 0.0
    for i, j in pairs:
        x, y = ([s[k:k + 2] for k in range(0, len(s), 2)] for s in (a[i], b[j]))
        if x and y:
            best = max(best, 2 * common_pieces(x, y) / (len(x) + len(y)))
    return best


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the following text's start."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    before = None
    for batch in batches:
        rows = []
        for part, borrowed, doc_id, text in zip(batch["part"], batch["borrowed"], batch["doc_id"], batch["text"]):
            now = (part, borrowed, doc_id, text, fingerprint(text))
            if before is not None and before[0] == part and not before[1]:
                edited = edited_text(before[3], text)
                print_ = fingerprint(edited)
                rows.append((before[2], len(before[3]), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                             before[4], print_, likeness(before[4], print_), likeness(before[4], now[4])))
            before = now
        yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                          "near_edited", "near_next"]).astype({"doc_id": "Int64"})


def compare_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, and compare it with both neighbours.

    ``docs`` has ``doc_id`` and ``text``. The next document is the one with the
    next smaller ``doc_id``; after the smallest comes the largest. Rows without
    an id come last, and rows that repeat an id follow each other in text
    order. A null text is an empty one. An empty table gives an empty result, a
    single document is its own neighbour.
    """
    ship_package(docs.sparkSession)
    return neighbour_slices(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).mapInPandas(
        _compare_neighbours, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double")
