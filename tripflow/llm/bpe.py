"""Streaming byte-pair encoding and decoding.

A merge list decides the tokens before a position by looking only a bounded
distance ahead. :class:`MergeList` computes that distance, and
:meth:`MergeList.tokens` uses it as a transducer: it holds a short window of a
word, emits each token as soon as no later symbol can change it, and so needs
constant memory however long the word is. Decoding keeps at most one unfinished
character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import ship_package

#: Symbols a word window grows by before stable tokens are emitted.
STRIDE = 64
#: Distinct words whose tokens a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000
#: Words encoded, and ids decoded, at a time.
BLOCK = 4096


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class MergeList:
    """Ranked merges over a vocabulary; ``end`` is what the last symbol of a word carries."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], end: str = ""):
        self.vocabulary, self.end = vocabulary, end
        self.merges = [tuple(m) for m in merges]
        self.ranks = {m: rank for rank, m in enumerate(self.merges)}

    @cached_property
    def lookahead(self) -> int:
        """Symbols after a position that can influence whether a token ends there.

        A merge across the position needs its right part to be whole, so no
        earlier merge may have taken the end of that part away. Such a merge
        starts with a token on the right edge of the part, and again reaches as
        far as its own right part and what can disturb that. Going through the
        merges by rank gives each one's reach from those before it.
        """
        symbols = {token: 1 for pair in self.merges for token in pair}
        parts: dict[str, str] = {}
        reach: dict[str, int] = {}
        longest = 0
        for left, right in self.merges:
            edge, disturbed = right, 0
            while True:
                disturbed = max(disturbed, reach.get(edge, 0))
                if edge not in parts:
                    break
                edge = parts[edge]
            own = symbols[right] + disturbed
            reach[left] = max(reach.get(left, 0), own)
            longest = max(longest, own)
            parts.setdefault(left + right, right)
            symbols[left + right] = symbols[left] + symbols[right]
        return longest

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a short list of symbols, lowest rank first, leftmost first."""
        rank_of, never, symbols = self.ranks.get, len(self.merges), list(symbols)
        order = [rank_of(pair, never) for pair in zip(symbols, symbols[1:])]
        while order and (rank := min(order)) < never:
            at = order.index(rank)
            symbols[at] += symbols.pop(at + 1)
            del order[at]
            if at < len(order):
                order[at] = rank_of((symbols[at], symbols[at + 1]), never)
            if at:
                order[at - 1] = rank_of((symbols[at - 1], symbols[at]), never)
        return symbols

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, each emitted as soon as no later symbol can change it."""
        window: list[str] = []
        held = None
        for symbol in symbols:
            if held is not None:
                window.append(held)
                if len(window) >= self.lookahead + STRIDE:
                    stable = len(window) - self.lookahead
                    done = 0
                    for token in self.merged(window):
                        size = len(token)
                        if done + size > stable:
                            break
                        yield token
                        done += size
                    window = window[done:]
            held = symbol
        if held is not None:
            yield from self.merged([*window, held + self.end])


class StreamingTokenizer:
    """Encodes and decodes as a tokenizer definition (JSON) of lower-case BPE with word ends does."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = MergeList(model["vocab"], pairs, model["end_of_word_suffix"] or "")
        self.specials = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.surfaces = {i: s for s, i in chain(model["vocab"].items(), self.specials.items())}
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.bytes = byte_characters()
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_words: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> Iterator[list[int]]:
        """Ids of a text, in blocks. What stands between spaces comes from a memory if it was met before."""
        chunks = text.replace("\n", " ").split(" ")
        known = self.known
        for at in range(0, len(chunks), BLOCK):
            block = chunks[at:at + BLOCK]
            new = set(block).difference(known)
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set(block)
            for chunk in new:
                known[chunk] = self._encode_chunk(chunk)
            yield list(chain.from_iterable(map(known.__getitem__, block)))

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        for part in self.special.split(chunk) if self.special and self.special.search(chunk) else [chunk]:
            if part in self.specials:
                ids.append(self.specials[part])
                continue
            # Lower case by character: no final sigma.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(part):
                ids += self.known_words.get(word) or self._encode_word(word)
        return tuple(ids)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        symbols = map(self.bytes.__getitem__, word.encode("utf-8", "replace"))
        ids = tuple(map(self.merges.vocabulary.__getitem__, self.merges.tokens(symbols)))
        if len(word) <= STRIDE:
            if len(self.known_words) >= REMEMBERED_WORDS:
                self.known_words.clear()
            self.known_words[word] = ids
        return ids

    def decode(self, blocks: Iterable[list[int]]) -> Iterator[str]:
        """The text of ids that arrive in blocks.

        The vocabulary has word ends and no decoder, so the text is the tokens
        parted by spaces. Bytes pass through an incremental UTF-8 decoder, which
        keeps an unfinished character until its other bytes arrive.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        first = True
        for ids in blocks:
            if ids:
                piece = " ".join(map(self.surfaces.__getitem__, ids))
                yield utf8.decode((piece if first else " " + piece).encode())
                first = False
        yield utf8.decode(b"", True)


_loaded: dict[str, StreamingTokenizer] = {}


def _tokenizer(definition: str) -> StreamingTokenizer:
    """The tokenizer of a definition, kept for the life of the Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = StreamingTokenizer(definition)
    return _loaded[key]


def round_trip(text: str, tokenizer: StreamingTokenizer) -> tuple[int, str, str]:
    """Number of ids, hash of the ids as decimal text, hash of the text decoded from them."""
    count, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()

    def passing() -> Iterator[list[int]]:
        nonlocal count
        for ids in tokenizer.encode(text):
            if ids:
                ids_hash.update(((" " if count else "") + " ".join(map(str, ids))).encode())
                count += len(ids)
            yield ids

    for piece in tokenizer.decode(passing()):
        text_hash.update(piece.encode())
    return count, ids_hash.hexdigest(), text_hash.hexdigest()


def encoded_and_decoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and return count and hashes.

    ``tokenizer_file`` is read on the driver. A null text is an empty one and
    has no ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for texts in batches:
            yield pd.DataFrame([round_trip(t or "", tokenizer) for t in texts],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("r")).select("doc_id", "r.*")


def encoded(text: Column, tokenizer_file: str) -> Column:
    """The ids of each whole text as an array."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(definition)
        return pd.Series([[*chain.from_iterable(tokenizer.encode(t or ""))] for t in texts], dtype=object)

    return ids(text)
