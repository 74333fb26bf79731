"""Token pairs of two tokenizers that cover the same bytes, counted over a corpus.

1. Every text is encoded both ways, and the byte offsets where tokens end are
   aligned by diagonal run skipping: from a common end, growing blocks of both end
   arrays are compared at the current index shift, which jumps over stretches of
   one-to-one tokens. Where they differ, a local merge finds the next common end,
   and with it the new shift. The linked id pairs are written to the checkpoint folder.
2. Tasks add up their own pairs before Spark sums them over the corpus.
3. The counts go back to the documents in tables of bounded size, one pass each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import scratch_path, ship_package

#: How byte-level BPE of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts aligned at a time, pairs a task adds up before it passes them on, and pairs in one table of counts.
BATCH, HELD_PAIRS, TABLE_PAIRS = 500, 1 << 21, 1 << 22

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary, times binary"


def linked_runs(ends_a: list[int], ends_b: list[int]) -> list[int]:
    """All overlapping tokens, given where tokens end; both lists end with the same number.

    Returns triples in one flat list: the first positions of a run of linked
    tokens on both sides, and its length.
    """
    i, j, count = 0, 0, len(ends_a)
    runs: list[int] = []
    while i < count:
        start, block = i, 1
        while i < count and ends_a[i:i + block] == ends_b[j:j + block]:
            i, j, block = i + block, j + block, 2 * block
        while block > 1:
            block //= 2
            if ends_a[i:i + block] == ends_b[j:j + block]:
                i, j = i + block, j + block
        if i > count:
            i, j = count, len(ends_b)
        if i > start:
            runs += start, start + j - i, i - start
        while i < count:
            runs += i, j, 1
            a, b = ends_a[i], ends_b[j]
            if a <= b:
                i += 1
            if b <= a:
                j += 1
            if a == b:
                break
    return runs


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each pair of overlapping tokens."""
    first_a, first_b, length = np.array(linked_runs(ends_a.tolist(), ends_b.tolist()), np.int64).reshape(-1, 3).T
    left = np.arange(length.sum()) + np.repeat(first_a - length.cumsum() + length, length)
    return left, left + np.repeat(first_b - first_a, length)


class Aligner:
    """Encodes texts with byte-level ranks (A) and a SentencePiece model (B), which puts a space in front."""

    def __init__(self, ranks: str, model: bytes):
        import sentencepiece
        import tiktoken

        merges = {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        sizes_a = np.zeros(max(merges.values()) + 1, np.int64)
        sizes_a[list(merges.values())] = [len(piece) for piece in merges]
        names = self.b.id_to_piece(list(range(self.b.vocab_size())))
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        #: Words between single spaces encode on their own, unless a piece goes on after a space.
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)
        self.sizes = sizes_a, np.array([len(piece) for piece in self.bytes_b])
        numbers = [str(i) for i in range(max(map(len, self.sizes)))]
        #: Ids as text, before another id of the group, the other tokenizer's ids, or the next group.
        self.texts, self.width = [n + mark for mark in ",|;" for n in numbers], len(numbers)
        self.pair_type = np.min_scalar_type(len(sizes_a) * len(self.bytes_b))

    def pieces(self, texts: list[str]) -> list[np.ndarray | None]:
        """B's ids of each text, or None if they stand for other bytes than a space and the text.

        Equal words are encoded once.
        """
        split = [t.split(" ") if self.by_word else [""] for t in texts]
        parts = list({w for one in split for w in one if w} | {t for t, one in zip(texts, split) if "" in one})
        encoded = self.b.encode(parts)
        ids = np.array(list(chain.from_iterable(encoded)), np.uint32).tobytes()
        ends = (4 * np.array([0, *map(len, encoded)])).cumsum().tolist()
        known = {part: ids[start:end] for part, start, end in zip(parts, ends, ends[1:])}
        changed = {part for part, found in zip(parts, encoded)
                   if b"".join(map(self.bytes_b.__getitem__, found)) != f" {part}".encode("utf-8", "replace")}
        joined = [[text] if "" in one else one for text, one in zip(texts, split)]
        return [np.frombuffer(b"".join(map(known.__getitem__, one)), np.uint32).astype(np.int64) if changed.isdisjoint(one) else None
                for one in joined]

    def align(self, text: str, b: np.ndarray | None) -> tuple:
        """Counts, digest of the groups, and the distinct id pairs with how often each is linked."""
        if not text or b is None:
            return 0, 0, 0, 0, "", b"", b""
        a = self.a.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64)
        ends_a, ends_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        left, right = linked_tokens(ends_a, ends_b)
        closes = ends_a[left] == ends_b[right]
        # Each group's A ids come before its B ids; the last of either has another mark.
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[left[closes]], last_b[right[closes]] = 1, 2
        groups = np.concatenate([2 * (last_a.cumsum() - last_a), last_b.cumsum() - last_b + 1])
        marked = np.concatenate([a + last_a * self.width, b + last_b * self.width])[groups.argsort(kind="stable")]
        written = "".join(map(self.texts.__getitem__, marked.tolist()))[:-1]
        pairs, times = np.unique((a[left] * len(self.bytes_b) + b[right]).astype(self.pair_type), return_counts=True)
        return (len(a), len(b), int(closes.sum()), len(left), hashlib.sha256(written.encode()).hexdigest(),
                pairs.tobytes(), times.astype(np.uint32).tobytes())


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(place, times, len(distinct)).astype(np.int64)


def _joined(column: pd.Series, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def align_tokenizers(docs: DataFrame, ranks_file: str, piece_model: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how usual their pairs are in the corpus.

    A is byte-level BPE, given as ranks, and encodes a space and the text; B is a
    SentencePiece model, which adds that space. Ends they share cut the tokens
    into groups; tokens whose bytes overlap are linked. A null or empty text, or
    one that either tokenizer changes, has no tokens. Each row counts, repeated
    or without an id or not.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose id pair is the most frequent of its B id), ``count_sum`` (links of
    the same pair in the corpus, summed over links) and ``groups_sha256``.
    ``table_pairs`` bounds the counts a worker holds; more pairs take more passes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file, encoding="ascii") as ranks, open(piece_model, "rb") as model:
        definition = spark.sparkContext.broadcast((ranks.read(), model.read()))
    vocabularies = Aligner(*definition.value)
    pair_type, n_b = vocabularies.pair_type, len(vocabularies.bytes_b)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*definition.value)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                texts = [t or "" for t in batch["text"].iloc[at:at + BATCH]]
                rows = pd.DataFrame([aligner.align(t, ids) for t, ids in zip(texts, aligner.pieces(texts))],
                                    columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                yield rows.assign(doc_id=batch["doc_id"].iloc[at:at + BATCH].astype("Int64").to_numpy())

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(_summed(_joined(batch["pairs"], pair_type), _joined(batch["times"], np.uint32)))
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                held = [_summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if 2 * size > HELD_PAIRS:
                    yield pd.DataFrame({"pair": held[0][0], "links": held[0][1]})
                    held, size = [], 0
        if held:
            pairs, links = _summed(*map(np.concatenate, zip(*held)))
            yield pd.DataFrame({"pair": pairs, "links": links})

    folder = scratch_path(spark, "aligned-tokens")
    docs.select("doc_id", "text").mapInPandas(align, ALIGNED).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    of_piece = Window.partitionBy(F.col("pair") % n_b)
    counts = (aligned.select("pairs", "times").mapInPandas(add_up, "pair bigint, links bigint")
              .groupBy("pair").agg(F.sum("links").alias("links"))
              .withColumn("best", F.col("links") == F.max("links").over(of_piece)).checkpoint())
    tables = max(1, -(-counts.count() // table_pairs))

    def with_counts(part: int):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(tables)) == part).toPandas().sort_values("pair")
        table = spark.sparkContext.broadcast(tuple(rows[c].to_numpy() for c in ("pair", "links", "best")))

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, links, best = table.value
            for batch in batches:
                pairs = _joined(batch["pairs"], pair_type).astype(np.int64)
                times = _joined(batch["times"], np.uint32).astype(np.int64)
                place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                bounds = np.concatenate([[0], (batch["times"].map(len).to_numpy() // 4).cumsum()]).astype(int)
                for column, values in (("n_best", best), ("count_sum", links)):
                    sums = np.concatenate([[0], np.where(hit, times * (values[place] if len(known) else 0), 0).cumsum()])
                    batch[column] += sums[bounds[1:]] - sums[bounds[:-1]]
                yield batch

        return add

    scored = aligned.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for part in range(tables):
        scored = (scored.checkpoint() if part else scored).mapInPandas(with_counts(part), scored.schema)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
