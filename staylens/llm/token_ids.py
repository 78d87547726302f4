"""Token ids of many texts at once with a byte-level BPE tokenizer.

Such a tokenizer first cuts a text at white space and encodes the parts one by
one, so equal parts always give equal ids.  Each distinct part is encoded once
by the tokenizer library and kept in a bounded table; the ids of a text are
then put together from that table.  Texts with white space beyond ASCII or
with a special token's name go to the library whole.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from staylens.llm import text_arrays as ta

#: Slots of the table of known parts, and ids that it holds before it starts anew.
SLOTS = 1 << 21
STORED_IDS = 1 << 23

_SPACE = ~ta.NON_SPACE
_BLANKS = tuple(" \t\n\v\f\r")
#: White space beyond ASCII.
_WIDE_SPACE = re.compile("[\u0085   -     　]")


#: How byte-level BPE cuts a text before it merges bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _fast_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same vocabulary for a faster library, if its merges come in the order of their ids."""
    model = json.loads(tokenizer.to_str())["model"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    # The vocabulary writes each byte as a printable character; blank and control bytes from U+0100 on.
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    if merged != sorted(merged):
        return None
    ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in to_byte for c in token) and not re.fullmatch(r"<\|.*\|>", token)}
    return tiktoken.Encoding("bytes", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})


class TokenEncoder:
    """Encodes slices of texts; equal to the library's own ``encode`` on each text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        self.fast = _fast_encoding(self.tokenizer)
        self.line_end = int(self.encode_text("\n")[0])
        self.keys = np.zeros(SLOTS, np.uint64)
        self.starts = np.zeros(SLOTS, np.int32)
        self.counts = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(STORED_IDS, np.uint32)
        self.used = 0

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts one after another, and how many each has.

        Parts joined by line ends are cut exactly there again, so one call does for all.
        """
        joined = "\n".join(parts)
        if self.fast and not _WIDE_SPACE.search(joined) and not any(x[-1] in _BLANKS for x in parts):
            ids = self.fast.encode_to_numpy(joined)
            ends = ids == self.line_end
            cuts = np.concatenate([[-1], np.flatnonzero(ends), [len(ids)]])
            return ids[~ends], np.diff(cuts) - 1
        found = [self.encode_text(x) for x in parts]
        return np.concatenate(found), np.array([len(x) for x in found])

    def _learn(self, ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> None:
        """Remember the ids of parts where the table has room."""
        total = len(ids)
        if self.used + total > STORED_IDS:
            self.keys[:] = 0
            self.used = 0
        if total <= STORED_IDS:
            slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
            self.ids[self.used : self.used + total] = ids
            free = self.keys[slots] == 0
            self.starts[slots[free]] = (self.used + np.cumsum(sizes) - sizes)[free]
            self.counts[slots[free]] = sizes[free]
            self.keys[slots[free]] = hashes[free]
            self.used += total

    def encode_slice(self, piece: ta.TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        data, n = piece.data, len(piece.starts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(n, np.int64)
        whole = data.tobytes()
        odd = self._odd_texts(piece, whole)
        # A part is a run of other characters with one blank before it, or the white space left over.
        space = _SPACE[data]
        head = np.zeros(len(data), bool)
        head[piece.starts[piece.ends > piece.starts]] = True
        tail = np.zeros(len(data), bool)
        tail[piece.ends[piece.ends > piece.starts] - 1] = True
        before, after = np.roll(space, 1), np.roll(space, -1)
        begins = head | (~space & before & (np.roll(data, 1) != 0x20)) | (space & (~before | (~after & ~tail)))
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(data)) - 1
        text = np.searchsorted(piece.starts, first, side="right") - 1
        hashes = ta.span_hashes(data, first, last) | np.uint64(1 << 63)  # 0 marks an empty slot
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        slots = (distinct & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.keys[slots] == distinct
        starts, counts = self.starts[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        source = self.ids
        if not known.all():
            # The table may start anew while it learns, so the ids in use are taken out first.
            kept = [self.ids[ta.ragged(starts[known], counts[known])]]
            order = [np.flatnonzero(known)]
            blank = space[last[at]]
            for missing in (np.flatnonzero(~known & ~blank), np.flatnonzero(~known & blank)):
                if len(missing):
                    parts = [whole[a : b + 1].decode("utf-8", "replace") for a, b in zip(first[at[missing]], last[at[missing]], strict=True)]
                    found, sizes = self._encode_parts(parts)
                    self._learn(found, sizes, distinct[missing])
                    counts[missing] = sizes
                    kept.append(found)
                    order.append(missing)
            source = np.concatenate(kept)
            sizes = counts[np.concatenate(order)]
            starts[np.concatenate(order)] = np.cumsum(sizes) - sizes
        ids = source[ta.ragged(starts[back], counts[back])]
        lengths = np.bincount(text, counts[back], n).astype(np.int64)
        if odd:
            pieces = np.split(ids, np.cumsum(lengths)[:-1])
            for i in odd:
                pieces[i] = self.encode_text(whole[piece.starts[i] : piece.ends[i]].decode("utf-8"))
            lengths = np.array([len(x) for x in pieces], dtype=np.int64)
            ids = np.concatenate(pieces)
        return ids, lengths

    def _odd_texts(self, piece: ta.TextSlice, whole: bytes) -> list[int]:
        """Texts whose parts can't be told at ASCII white space alone."""
        text = whole.decode("utf-8", "replace")
        if not _WIDE_SPACE.search(text) and not (self.special and self.special.search(text)):
            return []
        each = [whole[a:b].decode("utf-8", "replace") for a, b in zip(piece.starts, piece.ends, strict=True)]
        return [i for i, x in enumerate(each) if _WIDE_SPACE.search(x) or (self.special and self.special.search(x))]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return TokenEncoder(path)
