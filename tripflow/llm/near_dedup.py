"""Near-duplicate documents by SetSketch registers.

1. Each text becomes the set of its word shingles, a digest of that set, and a
   SetSketch: exponentially distributed minima, truncated to exponentially
   spaced levels. One document stands for all that have the same set.
2. Registers are hashed in bands. Documents that share a band are compared with
   the smallest of them, and linked if the joint likelihood of both sketches
   doesn't rule out similar sets. Documents that are not close to it are compared
   with each other, as far as they are in different groups. This gives groups that
   hold every pair above the threshold that shares a band.
3. Within each group, links are confirmed on the full sets, in cells of bounded
   size. What the cells of a large group leave apart meets once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.hashing import mixed, shingle_set
from tripflow.session import ship_package

#: Words in a shingle, and the similarity (percent) from which documents are linked.
SHINGLE_WORDS, SIMILARITY = 5, 80
#: Registers of a sketch, most registers in a band, and the chance that a pair at the threshold shares no band.
REGISTERS, ROWS, MISSED = 240, 6, 6e-6
#: Ratio of neighbouring register levels, rate of the exponential values, and the highest level.
#: A register fits a byte for sets of one to a million shingles.
RATIO, RATE, TOP = 1.1, 8, 254
#: Pairs whose estimated similarity is so far below the threshold are unrelated; that is ten standard deviations at 80 percent.
UNRELATED = 0.35
#: From this estimate on, a document need only meet the smallest of its band: whatever is 80 percent like it
#: is at most 20 percent further from that one, which leaves 15 percent until it counts as unrelated. The
#: same holds for other thresholds.
CLOSE = 0.8
#: Documents of a group compared in one task, and shingles they may have in all, unless one has more.
CELL, CELL_SHINGLES = 2048, 1 << 21
#: Members of a group of several cells that go to each, about, so that copies of one text connect in one pass.
HUBS = 32
#: Shingles sketched at a time.
SLAB = 4096

_rng = np.random.Generator(np.random.PCG64(3))
FACTORS = _rng.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def band_rows(similarity: int) -> int:
    """Registers in a band: as many as still let pairs at ``similarity`` percent meet."""
    return next((r for r in range(ROWS, 1, -1) if (1 - (similarity / 100) ** r) ** (REGISTERS // r) < MISSED), 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of 64-bit hashes. The sketch of a union is the maximum of both."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), SLAB):
        np.minimum(least, (values[at:at + SLAB, None] * FACTORS + SHIFTS).min(0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(RATIO)), 0, TOP).astype(np.uint8)


def joint_estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from their sketches (rows) and sizes.

    The likelihood depends on how many registers are higher on the left, on the
    right, or equal; it is evaluated on a grid of similarities.
    """
    higher, lower = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (RATIO - 1) / RATIO) / np.log(RATIO)
    p, q = chance(u - v * similarity), chance(v - u * similarity)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    likelihood = higher * log(p) + lower * log(q) + (left.shape[1] - higher - lower) * log(1 - p - q)
    return np.take_along_axis(similarity, likelihood.argmax(1)[:, None], 1)[:, 0]


def linked(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each set, the position of the first set it is connected with by similar pairs.

    Works through an inverted index of the shingles: one count per visited set
    gives its exact overlap with all others.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], sizes.cumsum()])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner = np.repeat(np.arange(count), sizes)[order]
    begin = np.concatenate([[0], np.bincount(code).cumsum()])
    root = np.full(count, -1)
    for first in range(count):
        if root[first] >= 0:
            continue
        root[first] = first
        open_sets = [first]
        while open_sets and (root < 0).any():
            at = open_sets.pop()
            codes = code[bounds[at]:bounds[at + 1]]
            lengths = begin[codes + 1] - begin[codes]
            places = np.arange(lengths.sum()) + np.repeat(begin[codes] - lengths.cumsum() + lengths, lengths)
            both = np.bincount(owner[places], minlength=count)
            new = np.flatnonzero((100 * both >= similarity * (sizes[at] + sizes - both)) & (root < 0))
            root[new] = first
            open_sets.extend(new.tolist())
    return root


def _sketches(shingle_words: int, rows_per_band: int):
    @F.pandas_udf("n_shingles bigint, digest bigint, digest2 bigint, bands array<bigint>, registers binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text or "", shingle_words)
                if not len(shingles):
                    rows.append((0, 0, 0, None, None))
                    continue
                registers = sketch(shingles)
                key = np.arange(REGISTERS // rows_per_band, dtype=np.uint64)
                for column in registers.reshape(-1, rows_per_band).T:
                    key = mixed(key + column)
                digests = np.array([shingles.sum(), mixed(shingles).sum()], np.uint64).view(np.int64)
                rows.append((len(shingles), *digests.tolist(), key.view(np.int64), registers.tobytes()))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "digest2", "bands", "registers"])

    return describe


def _estimate(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.Series:
    if not len(left):
        return pd.Series([], dtype=float)
    rows = [np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (left, right)]
    return pd.Series(joint_estimate(*rows, n_left.to_numpy(float), n_right.to_numpy(float)))


def _confirm(shingle_words: int, similarity: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell; each cell is compared once it is complete."""
        current, ids, sets = None, [], []

        def links() -> list[tuple[int, int]]:
            return [(ids[i], ids[r]) for i, r in enumerate(linked(sets, similarity)) if i != r] if len(ids) > 1 else []

        for batch in batches:
            found = []
            for cell, doc_id, text in zip(zip(batch["cluster"], batch["low"], batch["high"]), batch["doc_id"], batch["text"]):
                if cell != current:
                    found += links()
                    current, ids, sets = cell, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text or "", shingle_words))
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(links(), columns=["a", "b"])

    return confirm


def _alike(least_alike: float):
    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell; each cell is compared once it is complete."""
        current, rows = None, []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row[:3] != current:
                    found += bridges(rows, least_alike)
                    current, rows = row[:3], []
                rows.append(row[3:])
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(bridges(rows, least_alike), columns=["a", "b"])

    return alike


def bridges(rows: list[tuple[int, int, int, bytes]], least_alike: float) -> list[tuple[int, int]]:
    """Links that join the groups of documents whose estimated similarity reaches ``least_alike``.

    ``rows`` has id, group, size and sketch of each document. Documents of the
    largest group are only compared with those of others, and no two of one group.
    """
    if len(rows) < 2:
        return []
    ids, groups, sizes, registers = zip(*rows)
    group, count = np.unique(groups, return_inverse=True, return_counts=True)[1:]
    sizes, registers = np.array(sizes, float), np.frombuffer(b"".join(registers), np.uint8).reshape(len(ids), -1)
    found = []
    for at in np.flatnonzero(group != count.argmax()):
        others = np.flatnonzero(group != group[at])
        # Sets have at least as large a share of equal registers as of common shingles, but for chance.
        others = others[(registers[others] == registers[at]).mean(1) >= least_alike * 0.65]
        if len(others):
            pair = np.broadcast_to(registers[at], (len(others), REGISTERS)), np.full(len(others), sizes[at])
            others = others[joint_estimate(pair[0], registers[others], pair[1], sizes[others]) >= least_alike]
            joined, first = np.unique(group[others], return_index=True)
            found += [(ids[at], ids[i]) for i in others[first]]
            group[np.isin(group, joined)] = group[at]
    return found


def _related(banded: DataFrame, sketches: DataFrame, least_alike: float) -> DataFrame:
    """Groups (``node``, ``component``) that hold all similar documents with a common band.

    ``banded`` has a row per ``doc_id`` and ``band``, ``sketches`` the registers
    and sizes; pairs estimated below ``least_alike`` are not linked. All documents
    of a band meet its smallest. Those that are not close to it meet each other in
    cells of bounded size, unless they are all in one group by then.
    """
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("registers").alias(f"{name}_r"), F.col("n_shingles").alias(f"{name}_n"))
    estimate = F.pandas_udf(_estimate, "double")
    led = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("documents")).where("documents > 1")
    met = banded.join(led, "band").where("doc_id != b").withColumnRenamed("doc_id", "a").checkpoint()
    found = (met.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
             .select("a", "b", estimate("a_r", "b_r", "a_n", "b_n").alias("alike")).where(F.col("alike") >= least_alike).checkpoint())
    groups = connected_components(found.select("a", "b"))
    # Sketches all take the same room, so they count as one shingle each.
    apart = (met.where("documents > 2").join(found.where(F.col("alike") >= CLOSE), ["a", "b"], "left_anti")
             .join(groups.withColumnRenamed("node", "a"), "a", "left")
             .select(F.col("a").alias("doc_id"), F.col("band").alias("cluster"), F.coalesce("component", "a").alias("component"),
                     F.lit(1).alias("n_shingles")).checkpoint())
    links = (_later_cells(apart).join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id")
             .select("cluster", "low", "high", "doc_id", "component", "n_shingles", "registers")
             .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "doc_id")
             .mapInPandas(_alike(least_alike), "a bigint, b bigint").distinct().checkpoint())
    return groups if links.isEmpty() else connected_components(links.union(groups))


def _parts(condition: Column | None = None) -> Column:
    """Number of cells that the members of a cluster fill, or those that meet ``condition``."""
    condition = F.lit(True) if condition is None else condition
    return F.ceil(F.greatest(F.count_if(condition) / CELL, F.sum(F.when(condition, F.col("n_shingles"))) / CELL_SHINGLES)).cast("int")


def _first_cells(members: DataFrame) -> DataFrame:
    """Deal the members (``doc_id``, ``cluster``, ``n_shingles``) of each cluster to parts, and some, the hubs, to every part."""
    sizes = members.groupBy("cluster").agg(_parts().alias("parts"), F.count(F.lit(1)).alias("members"))
    hub = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("members")) < HUBS
    own, every = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    return (members.join(sizes, "cluster")
            .select("doc_id", "cluster", F.explode(F.when(hub, every).otherwise(F.array(own))).alias("low"), F.lit(0).alias("high")))


def _later_cells(members: DataFrame) -> DataFrame:
    """Let all members of a cluster meet whose ``component`` differs.

    Those outside the largest component go to one row of cells each, and every
    member to one column, so a cluster with few of them is shipped about once.
    """
    largest = (members.groupBy("cluster", "component").count().groupBy("cluster")
               .agg(F.max(F.struct("count", "component")).alias("top"), F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("cluster", F.col("top.component").alias("largest")))
    apart = members.join(largest, "cluster").withColumn("other", F.col("component") != F.col("largest"))
    dealt = apart.join(apart.groupBy("cluster").agg(_parts(F.col("other")).alias("rows"), _parts().alias("columns")), "cluster")
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return (dealt.select("doc_id", "cluster", "component", every("rows").alias("low"), place("columns").alias("high"))
            .union(dealt.where("other").select("doc_id", "cluster", "component", place("rows").alias("low"), every("columns").alias("high"))).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The component of similar documents that each row of ``docs`` (``doc_id``, ``text``) belongs to.

    Documents are linked if their shingle sets have at least ``similarity``
    percent (5 to 100) of their union in common. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is the
    row's own id). Texts without words are linked with nothing. Rows without an
    id are left alone: no component, kept. Rows that repeat an id count as one
    document and share its component.
    """
    if not 5 <= similarity <= 100:
        raise ValueError(f"similarity must be 5 to 100 percent, not {similarity}")
    ship_package(docs.sparkSession)
    described = (docs.select("doc_id", _sketches(shingle_words, band_rows(similarity))("text").alias("d")).select("doc_id", "d.*").checkpoint())
    real = described.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "digest", "digest2"]
    first = real.groupBy(same).agg(F.min("doc_id").alias("first"))
    banded = (real.select("doc_id", *same, "bands").join(first.withColumnRenamed("first", "doc_id"), ["doc_id", *same], "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    groups = _related(banded, real, round(similarity / 100 - UNRELATED, 2))
    groups = groups.union(groups.select("component", "component").distinct())

    def confirmed(cells: DataFrame) -> DataFrame:
        return (docs.select("doc_id", "text").join(cells, "doc_id")
                .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "doc_id")
                .mapInPandas(_confirm(shingle_words, similarity), "a bigint, b bigint"))

    copies = real.join(first, same).select("doc_id", "first").where("doc_id != first").distinct()
    members = (groups.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
               .join(real.select("doc_id", "n_shingles").distinct(), "doc_id").checkpoint())
    components = connected_components(confirmed(_first_cells(members)).union(copies))

    # Only groups of more than one part can miss links now.
    split = members.groupBy("cluster").agg(_parts().alias("parts")).where("parts > 1").select("cluster")
    later = _later_cells(members.join(split, "cluster", "left_semi").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id"))).checkpoint()
    if not later.isEmpty():
        components = connected_components(confirmed(later).union(components))
    return (described.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
