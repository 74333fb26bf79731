"""Token ids in binary files with a shared compression dictionary.

A file holds the documents of one slice of ids, each compressed on its own
with a zstandard dictionary trained on serialized id arrays, so a short
document costs few bytes and can be read alone. Layout, little-endian:

    magic "TOKF", id width (1 byte), sha256 of the dictionary (32 bytes)
    frames, one after the other
    index: per document its id (int64; the missing-id value for null), end of
        its frame in the file (uint64), ids up to its end in the file (uint64)
    number of documents (uint64)

Files are written by the executors to any store that Arrow or a mounted folder
reaches. The manifest lists the files in id order with the number of ids before
each, and only files of successful tasks get into it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.ordering import NO_ID, id_key, slice_bounds, slice_of
from tripflow.llm.tokenizing import BATCH, id_encoder
from tripflow.session import ship_package

MAGIC = b"TOKF"
#: Documents the dictionary is trained on, ids taken from each, and the dictionary's size in bytes.
TRAINING_DOCUMENTS, TRAINING_IDS, DICTIONARY_BYTES = 2000, 2000, 64 * 1024
LEVEL = 3
INDEX = np.dtype([("doc_id", "<i8"), ("frame_end", "<u8"), ("ids_end", "<u8")])


def store(path: str):
    """The Arrow file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for short id arrays; empty if there is too little to learn from."""
    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES or len(samples) < 16:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


@dataclass(frozen=True)
class Codec:
    """Compresses and restores single documents."""

    dictionary: bytes

    @property
    def digest(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def _options(self) -> dict:
        return {"dict_data": zstandard.ZstdCompressionDict(self.dictionary)} if self.dictionary else {}

    def compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_dict_id=False, **self._options())

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(**self._options())


class FileWriter:
    """Writes one file document by document; memory holds the index only."""

    def __init__(self, path: str, width: int, codec: Codec):
        filesystem, inner = store(path)
        self.stream, self.press = filesystem.open_output_stream(inner), codec.compressor()
        self.index: list[tuple[int, int, int]] = []
        self.width, self.ids = width, 0
        self.at = self.stream.write(MAGIC + bytes([width]) + codec.digest)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.at += self.stream.write(self.press.compress(ids))
        self.ids += len(ids) // self.width
        self.index.append((doc_id, self.at, self.ids))

    def close(self) -> tuple[int, int]:
        """Finish the file; its number of documents and of ids."""
        self.stream.write(np.array(self.index, INDEX).tobytes() + np.uint64(len(self.index)).tobytes())
        self.stream.close()
        return len(self.index), self.ids


def read_file(path: str, codec: Codec, only: int | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Id, start and token ids of each document, or of document ``only``, whose frame alone is read."""
    filesystem, inner = store(path)
    with filesystem.open_input_file(inner) as file:
        header = len(MAGIC) + 1 + 32
        head = file.read(header)
        if head[:4] != MAGIC or head[5:] != codec.digest:
            raise ValueError(f"{path} isn't a token file of this dictionary")
        file.seek(file.size() - 8)
        count = int(np.frombuffer(file.read(8), "<u8")[0])
        file.seek(file.size() - 8 - count * INDEX.itemsize)
        index = np.frombuffer(file.read(count * INDEX.itemsize), INDEX)
        frames = np.concatenate([[header], index["frame_end"]]).astype(np.int64)
        starts = np.concatenate([[0], index["ids_end"]]).astype(np.int64)
        restore = codec.decompressor()
        for k in range(count) if only is None else np.flatnonzero(index["doc_id"] == only):
            file.seek(int(frames[k]))
            data = restore.decompress(file.read(int(frames[k + 1] - frames[k])))
            yield int(index["doc_id"][k]), int(starts[k]), np.frombuffer(data, f"<u{head[4]}")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> tuple[DataFrame, Codec]:
    """Write the ids of all documents, each closed by ``end_id``, in ascending ``doc_id`` order.

    Returns the manifest (``part``, ``path``, ``n_docs``, ``n_ids``, ``start``)
    and the codec to read the files with. Rows without an id come first; rows
    that repeat an id follow each other in order of their ids array. A null text
    is an empty one, whose only id is the end.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = id_encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        for texts in batches:
            # A slice at a time: the library's own results take far more room than the ids.
            yield pd.Series([ids + end for at in range(0, len(texts), BATCH)
                             for ids in encoder.encode([t or "" for t in texts.iloc[at:at + BATCH]])], dtype=object)

    width = 2 if _vocabulary_size(definition.value) <= 1 << 16 else 4
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).distinct()
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.substring(ids_of("text"), 1, width * TRAINING_IDS).alias("ids")).limit(TRAINING_DOCUMENTS).collect())
    codec = Codec(train_dictionary([bytes(r.ids) for r in sample]))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, writer, path, done = None, None, "", []
        for batch in batches:
            for part, key, ids in zip(batch["part"], batch["key"], batch["ids"]):
                if part != current:
                    if writer:
                        done.append((current, path, *writer.close()))
                    # A name of its own for each attempt: a repeated task never touches another's file.
                    current, path = part, f"{folder}/{part:06d}-{uuid.uuid4().hex}.tok"
                    writer = FileWriter(path, width, codec)
                writer.add(key, ids)
        if writer:
            done.append((current, path, *writer.close()))
        yield pd.DataFrame(done, columns=["part", "path", "n_docs", "n_ids"])

    bounds = slice_bounds(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    filesystem, inner = store(folder)
    filesystem.create_dir(inner, recursive=True)
    written = (docs.select((slice_of(id_key(), bounds) if bounds else F.lit(0)).alias("part"), id_key().alias("key"),
                           ids_of("text").alias("ids"))
               .repartition("part").sortWithinPartitions("part", "key", "ids")
               .mapInPandas(write, "part int, path string, n_docs bigint, n_ids bigint").checkpoint())
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return written.withColumn("start", F.coalesce(before, F.lit(0))), codec


def _vocabulary_size(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


def read_token_files(manifest: DataFrame, codec: Codec) -> DataFrame:
    """One row per document, read back from the files: start, count and checksum of its ids."""
    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows = [(None if key == NO_ID else key, start + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for key, at, ids in read_file(path, codec)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    return (manifest.select("path", "start").repartition("path")
            .mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
