"""Token ids of whole texts by a tokenizer file, fast on prose.

Byte-level BPE first splits a text into words, marks and white space and
treats each on its own.  So texts are cut where such a split is certain, and
the ids of each distinct piece are worked out once per worker and remembered.
"""

from __future__ import annotations

import functools
import json
import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBER = 500_000  # pieces a worker keeps; beyond that it starts afresh

# Classes of bytes, one bit each: ASCII letters and digits, other printable
# ASCII marks, lead bytes of two-byte letters, space, line break.
_WORD, _MARK, _LEAD, _SPACE, _LINE = 1, 2, 4, 8, 16
_CLASSES = bytes(
    _SPACE if b == 32 else _LINE if b == 10 else _LEAD if 0xC3 <= b <= 0xDF
    else 0 if not 32 < b < 127 else _WORD if chr(b).isalnum() else _MARK for b in range(256))

# Byte-level BPE writes each byte as one printable character: itself where
# that is printable in Latin-1, else the next character from U+0100 on.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
_AS_CHARS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file as text, so that it travels to executors with the task.

    ``path`` is the file, or the folder holding ``name``; it defaults to the
    folder in the environment variable ``TOKENIZER_DIR``."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


def cuts(data: np.ndarray) -> np.ndarray:
    """Where the tokenizer is certain to split UTF-8 bytes: True at the first byte of a new piece.

    A piece starts at a space that leads a word, at a mark after a letter or
    digit, and after a single line break."""
    kind = np.frombuffer(b"\0\0" + data.tobytes().translate(_CLASSES) + b"\0", dtype=np.uint8)
    before, at, after = kind[1:-2], kind[2:-1], kind[3:]
    solid = before & (_WORD | _MARK)
    lead = (at & _SPACE).astype(bool) & (solid | after & (_WORD | _MARK | _LEAD)).astype(bool)
    mark = (at & _MARK).astype(bool) & (before & _WORD).astype(bool)
    line = (at & (_WORD | _MARK)).astype(bool) & (before & _LINE).astype(bool) & (kind[:-3] & (_WORD | _MARK)).astype(bool)
    return lead | mark | line


class Encoder:
    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.special = "|".join(re.escape(t["content"]) for t in parts.get("added_tokens", []))
        self.dtype = np.dtype(np.uint16 if max(self.tokenizer.get_vocab().values()) < 1 << 16 else np.uint32)
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}                 # slot of a piece
        self.ids = np.empty(1 << 16, dtype=self.dtype)  # the ids of all slots in a row
        self.ends = np.zeros(1 << 16, dtype=np.int64)   # slot s holds ids[ends[s]:ends[s + 1]]

    def _learn(self, pieces: list[str]) -> None:
        model, ids, sizes = self.tokenizer.model, [], []
        for p in pieces:
            word = p[1:] if p[0] == " " else p
            if self.by_piece and word.isalpha():  # one word: no further split
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(_AS_CHARS)
                found = [t.id for t in model.tokenize("\u0120" + word if p[0] == " " else word)]
            else:
                found = self.tokenizer.encode(p, add_special_tokens=False).ids
            ids += found
            sizes.append(len(found))
        start = len(self.known)
        ends = self.ends[start] + np.cumsum(sizes)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while start + len(sizes) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.ends[start]:ends[-1]] = ids
        self.ends[start + 1:start + len(sizes) + 1] = ends
        self.known.update(zip(pieces, range(start, start + len(sizes))))

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in a row, and how many each text has."""
        _, offsets, data = texts.buffers()
        borders = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        # A slice shares the buffer of the whole batch; only its own bytes are looked at.
        data = np.frombuffer(data or b"", dtype=np.uint8)[borders[0]:borders[-1]]
        borders = borders - borders[0]
        starts = cuts(data) if self.by_piece else np.zeros(len(data), dtype=bool)
        if self.special:
            for i in np.flatnonzero(pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)):
                starts[borders[i]:borders[i + 1]] = False
        full = borders[:-1][np.diff(borders) > 0]
        starts[full] = True
        at = np.append(np.flatnonzero(starts), len(data))
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
        return pieces, np.diff(np.searchsorted(at, borders))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; null counts as empty."""
        if len(self.known) > _REMEMBER:
            self._forget()
        pieces, counts = self._pieces(pc.fill_null(texts.cast(pa.large_string()), ""))
        found = pieces.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        slots = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        if (new := np.flatnonzero(slots < 0)).size:
            start = len(self.known)
            self._learn([distinct[i] for i in new])
            slots[new] = np.arange(start, len(self.known))
        slots = slots[found.indices.to_numpy()]
        sizes = self.ends[slots + 1] - self.ends[slots]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[slots] - ends + sizes, sizes) + np.arange(sizes.sum())]
        return ids, np.diff(np.append(0, ends)[np.append(0, np.cumsum(counts))])


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """The worker's own encoder, kept from task to task."""
    return Encoder(spec)


def text_runs(texts: pa.Array, size: int = 3_000_000):
    """Index ranges of neighbouring texts of about ``size`` bytes in all."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size)) + 1
        yield start, min(end, len(ends))
        start = end
