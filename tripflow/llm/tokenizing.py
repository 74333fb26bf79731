"""Token ids of many texts with the tokenizers library.

Between two single spaces a text tokenizes on its own, so each worker remembers
the ids of what stands there and asks the library only about new pieces. Arrow
splits the texts, finds their distinct pieces and joins the ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts to encode at a time, which bounds what the library holds at once.
BATCH = 1000
#: Distinct pieces after which a worker starts a new memory. It keeps the one before, to take over what is met again.
REMEMBERED_PIECES = 600_000
#: ASCII punctuation without the apostrophe, which may belong to a contraction, and line ends.
AFTER_WORDS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\n"
#: Where a line begins with a letter and the line before isn't empty.
LINE_START = re.compile(r"(?<=\S\n)(?=[^\W\d_])")


class IdEncoder:
    """Encodes texts to little-endian ids (``dtype``), without special tokens added."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        specials = [re.escape(token.content) for token in self.library.get_added_tokens_decoder().values()]
        self.specials = re.compile("|".join(specials)) if specials else None
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Texts with longer runs of white space go to the library whole."""
        if not texts:
            return []
        if len(self.known) > REMEMBERED_PIECES:
            self.known, self.known_before = {}, self.known
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds, pieces = split.offsets.to_numpy(), split.values.dictionary_encode()
        names, codes = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy().copy()
        # A piece that is empty or begins with white space may belong to what stands before.
        unsafe = np.array([not name or name[0].isspace() for name in names])
        whole = np.flatnonzero(np.logical_or.reduceat(unsafe[codes], bounds[:-1]))
        # All but the first piece of a text have a space before them.
        first = [names[code] for code in codes[bounds[:-1]]]
        codes[bounds[:-1]] = np.arange(len(names), len(names) + len(texts))
        ids = pa.array(self._ids([" " + name for name in names] + first), pa.large_binary()).take(pa.array(codes))
        ends, data = np.frombuffer(ids.buffers()[1], np.int64)[bounds], memoryview(ids.buffers()[2] or b"")
        joined = [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]
        for i, found in zip(whole, self._ask([texts[i] for i in whole])):
            joined[i] = found
        return joined

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            self._learn([pieces[i] for i in new])
            for i in new:
                found[i] = self.known[pieces[i]]
        return found

    def _learn(self, pieces: list[str]) -> None:
        known, before = self.known, self.known_before
        known.update((p, before[p]) for p in pieces if p in before)
        new = [p for p in pieces if p not in known]
        composed = {p: self._parts(p) for p in new if "\n" in p or not p[-1:].isalpha()}
        parts = {p for p in new if p not in composed}.union(*composed.values()).difference(known)
        known.update((p, before[p]) for p in parts if p in before)
        ask = list(parts.difference(before))
        known.update(zip(ask, self._ask(ask)))
        known.update((p, b"".join([known[part] for part in parts])) for p, parts in composed.items() if len(parts) > 1)

    def _parts(self, piece: str) -> tuple[str, ...]:
        """Words and what stands after them up to the next line, which tokenize on their own."""
        if self.specials and self.specials.search(piece):
            return (piece,)
        parts = []
        for line in LINE_START.split(piece) if "\n" in piece else (piece,):
            word = line.rstrip(AFTER_WORDS)
            parts += (word, line[len(word):]) if word != line and word[-1:].isalpha() else (line,)
        return tuple(parts)

    def _ask(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        kind = "H" if self.dtype.itemsize == 2 else "I"
        return [array(kind, f.ids).tobytes() for f in found]


_loaded: dict[str, IdEncoder] = {}


def id_encoder(definition: str) -> IdEncoder:
    """The encoder of a tokenizer definition, kept for the life of the Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = IdEncoder(definition)
    return _loaded[key]
