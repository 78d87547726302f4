"""Several different tokenisations of each text, drawn without replacement.

All ways to cut a text into pieces of a SentencePiece vocabulary form a
lattice.  Each way gets its log probability plus Gumbel noise, and the k largest
sums are k draws without replacement.  They are found without listing the ways:
the largest noise of a whole set of ways can be drawn at once, so an A* search
splits the set that holds the best one next, step by step.

No piece runs over the start of a word, so each distinct word's part of the
lattice is worked out once for many texts.  The noise comes from a hash of the
row's key: a row always gives the same result.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staylens.llm import text_arrays as ta
from staylens.llm.tables import read_table

#: Tokenisations per text.
SAMPLES = 2
#: A piece's probability follows its place in the vocabulary, which is sorted by merges (Zipf's law).
ZIPF = 20.0
#: Weight of a single byte's piece, used where no other piece fits, and a scale per byte that keeps sums in range.
BYTE_WEIGHT, SCALE = 1e-7, np.exp(3.0)
#: Bytes of text whose lattices are held at once.
SLICE_BYTES = 1 << 17
#: Places in the table of pieces.
_SLOTS = 1 << 22
#: Places of the lattice that are looked up at once.
_ROWS = 1 << 15
_STEP = np.uint64(0x8BB84B93962EACC9)


class Vocabulary:
    """Pieces by hash, with a weight each."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        texts = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in plain}
        self.ids = np.array(list(texts), np.int64)
        data = np.frombuffer(b"".join(texts.values()), np.uint8)
        sizes = np.array([len(x) for x in texts.values()])
        self.longest = int(sizes.max())
        if self.longest > 64:  # barred lengths are bits of one number
            raise ValueError(f"{path} has a piece of {self.longest} bytes; 64 are the most")
        last = np.cumsum(sizes) - 1
        self.hashes = ta.span_hashes(data, last - sizes + 1, last)
        self.weights = 1 / (ZIPF + np.arange(len(self.ids))) * SCALE**sizes
        self.slots = np.full(_SLOTS, -1, np.int32)
        self.slots[(self.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)] = np.arange(len(self.ids))
        hidden = np.flatnonzero(self._first(self.hashes) != np.arange(len(self.ids)))
        self.rest = hidden[np.argsort(self.hashes[hidden])]  # pieces whose place another one took

    def _first(self, hashes: np.ndarray) -> np.ndarray:
        return self.slots[(hashes & np.uint64(_SLOTS - 1)).astype(np.int64)]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or -1."""
        at = self._first(hashes)
        missed = np.flatnonzero((at >= 0) & (self.hashes[at] != hashes))
        if len(missed):
            at[missed] = -1
            if len(self.rest):
                near = self.rest[np.minimum(np.searchsorted(self.hashes[self.rest], hashes[missed]), len(self.rest) - 1)]
                at[missed] = np.where(self.hashes[near] == hashes[missed], near, -1)
        return at


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Lattice(NamedTuple):
    """For each word part and number of bytes left: the chance and id of each next piece, by its length."""

    base: np.ndarray
    chance: np.ndarray
    piece: np.ndarray


def build_lattice(data: np.ndarray, last: np.ndarray, sizes: np.ndarray, words: Vocabulary) -> Lattice:
    """Lattices of parts that end at ``last``, longest first, by sums from their ends."""
    longest = int(sizes.max(initial=0))
    many = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")
    base = np.concatenate([[0, 0], np.cumsum(many)])
    first = last[ta.ragged(np.zeros(longest, np.int64), many)] + 1 - np.repeat(np.arange(1, longest + 1), many)
    power, inverse = ta.powers(len(data)), ta.inverse_powers(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(ta.byte_values(data) * power, dtype=np.uint64)])
    found = np.full((len(first), words.longest), -1, np.int32)
    for low in range(0, len(first), _ROWS):
        for size in range(1, min(longest, words.longest) + 1):
            rows = slice(max(low, int(base[size])), low + _ROWS)  # those with so many bytes left
            at = first[rows]
            found[rows, size - 1] = words.find(ta.mix((sums[at + size] - sums[at]) * inverse[at] + np.uint64(size - 1)))
    found = found[:, : int(np.flatnonzero((found >= 0).any(axis=0)).max(initial=0)) + 1]
    alone = found[:, 0] < 0
    piece = words.ids.astype(np.int32)[found]
    piece[alone, 0] = words.byte_ids[data[first[alone]]]
    chance = np.zeros(found.shape, np.float32)
    weight = np.append(words.weights, 0.0)  # the last is that of no piece
    # Sums of what follows each length of piece, as shares of the latest: they stay in range however long a part is.
    below = np.zeros((len(sizes), found.shape[1]))
    below[:, 0] = 1
    for left in range(1, longest + 1):
        rows = slice(int(base[left]), int(base[left + 1]))
        below = below[: many[left - 1]]
        weights = weight[found[rows]] * below
        weights[alone[rows], 0] = BYTE_WEIGHT * SCALE
        total = weights.sum(axis=1, keepdims=True)
        chance[rows] = weights / total
        below = np.concatenate([np.ones_like(total), below[:, :-1] / total], axis=1)
    return Lattice(base, chance, piece)


class Steps(NamedTuple):
    """Chosen pieces: their word part, number in it, bytes left before, length, id, log chance before them, barred lengths."""

    part: np.ndarray
    number: np.ndarray
    left: np.ndarray
    size: np.ndarray
    piece: np.ndarray
    before: np.ndarray
    barred: np.ndarray

    def pick(self, which: np.ndarray) -> Steps:
        return Steps(*(x[which] for x in self))


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((ta.mix(seed) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _allowed(lattice: Lattice, rows: np.ndarray, barred: np.ndarray) -> np.ndarray:
    """Chances of the next piece, without the barred lengths (a bit each)."""
    chance = lattice.chance[rows]
    if barred.any():
        chance[(barred[:, None] >> np.arange(chance.shape[1])) & 1 == 1] = 0
    return chance


def walk(lattice: Lattice, kind: np.ndarray, seed: np.ndarray, part: np.ndarray, left: np.ndarray, number: np.ndarray, barred: np.ndarray) -> Steps:
    """Draw pieces from the given states to the ends of their word parts.

    ``before`` counts from the given state here.
    """
    found, before = [], np.zeros(len(part))
    while len(part):
        chance = _allowed(lattice, lattice.base[left] + kind[part], barred)
        sums = np.cumsum(chance, axis=1)
        drawn = _uniform(seed[part] + number.astype(np.uint64) * _STEP) * sums[:, -1]
        size = np.minimum((sums <= drawn[:, None]).sum(axis=1), chance.shape[1] - 1)
        row = lattice.base[left] + kind[part]
        found.append((part, number, left, size + 1, lattice.piece[row, size], before, barred))
        before = before + np.log(lattice.chance[row, size])
        left, number = left - size - 1, number + 1
        go = left > 0
        part, left, number, before = part[go], left[go], number[go], before[go]
        barred = np.zeros(len(part), np.int64)
    return Steps(*(np.concatenate(x) for x in zip(*found, strict=True))) if found else Steps(*(np.zeros(0, t) for t in (int, int, int, int, int, float, int)))


def draw(lattice: Lattice, kind: np.ndarray, sizes: np.ndarray, text: np.ndarray, keys: np.ndarray, samples: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, Steps]]:
    """Draws without replacement for many texts: texts, log probabilities, perturbed values and steps of each round.

    One more round follows with values only; they say how likely the others were to be drawn.
    """
    texts = len(keys)
    parts = np.arange(len(kind))
    place = (parts - np.searchsorted(text, text)).astype(np.uint64)  # in its own text: noise must not depend on the texts around
    noise = lambda turn, of: ta.mix(keys + np.uint64((turn + 1) * int(_STEP) % 2**64))[of]
    steps = walk(lattice, kind, noise(0, text) + ta.mix(place), parts, sizes, np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64))
    value = -np.log(-np.log(_uniform(noise(1, np.arange(texts)))))
    alive, path, own = np.arange(texts), steps, np.ones(len(steps.part), bool)
    rounds, frontier = [], []
    for turn in range(samples):
        # Log chance before each step, over all earlier parts of the text.
        row = lattice.base[path.left] + kind[path.part]
        log_chance = np.log(lattice.chance[row, path.size - 1].astype(np.float64))
        per_part = np.bincount(path.part, log_chance, len(kind))
        sums = np.concatenate([[0.0], np.cumsum(per_part)])
        first = np.searchsorted(text, np.arange(texts))
        order = np.lexsort((path.number, path.part))
        path, own, log_chance = path.pick(order), own[order], log_chance[order]
        running = np.cumsum(log_chance) - log_chance
        heads = np.searchsorted(text[path.part], np.arange(texts))
        before = running - np.append(running, 0.0)[heads][text[path.part]]
        total = sums[np.searchsorted(text, np.arange(texts), side="right")] - sums[first]
        rounds.append((alive, total[alive], value[alive], path))
        # What else could come at each step of this path that no other path owns: its best value, below this one's.
        mine = path._replace(before=before, barred=path.barred | (1 << (path.size - 1))).pick(own)
        rest = 1 - np.exp(log_chance[own])
        # Where little is left, or more than one length is barred, sum what is left instead.
        exact = np.flatnonzero((rest < 0.001) | (mine.barred & (mine.barred - 1) != 0))
        rest[exact] = _allowed(lattice, lattice.base[mine.left[exact]] + kind[mine.part[exact]], mine.barred[exact]).sum(axis=1)
        open_ = rest > 1e-12
        mine, rest = mine.pick(open_), rest[open_]
        location = mine.before + np.log(rest)
        bound = value[text[mine.part]]
        luck = _uniform(noise(turn + 2, text[mine.part]) + ta.mix(place[mine.part] * np.uint64(1 << 32) + mine.number.astype(np.uint64)))
        frontier.append([mine, location - np.log(np.exp(np.clip(location - bound, -700, 700)) - np.log(luck)), np.full(len(rest), turn)])
        # The best open set of each text is where its next path leaves an earlier one.
        every = Steps(*(np.concatenate(x) for x in zip(*(f[0] for f in frontier), strict=True)))
        best, source = np.concatenate([f[1] for f in frontier]), np.concatenate([f[2] for f in frontier])
        top = np.full(texts, -np.inf)
        np.maximum.at(top, text[every.part], best)
        chosen = np.flatnonzero(best == top[text[every.part]])
        chosen = chosen[np.unique(text[every.part[chosen]], return_index=True)[1]]
        leave, origin = every.pick(chosen), source[chosen]
        stay = np.ones(len(best), bool)
        stay[chosen] = False
        frontier = [[every.pick(stay), best[stay], source[stay]]]
        alive = text[leave.part]
        value = top
        if turn == samples - 1:  # only its value is asked for
            rounds.append((alive, None, value[alive], None))
            break
        at_part, at_number, from_turn = (np.full(texts, -1) for _ in range(3))
        at_part[alive], at_number[alive], from_turn[alive] = leave.part, leave.number, origin
        old = []
        for number, (_, _, _, earlier) in enumerate(rounds):
            of = text[earlier.part]
            kept = (from_turn[of] == number) & ((earlier.part < at_part[of]) | ((earlier.part == at_part[of]) & (earlier.number < at_number[of])))
            old.append(earlier.pick(kept))
        later = np.flatnonzero(parts > np.where(at_part[text] >= 0, at_part[text], len(parts)))
        start = np.concatenate([leave.part, later])
        none = np.zeros(len(later), np.int64)
        fresh = walk(lattice, kind, noise(turn + 100, text) + ta.mix(place), start, np.concatenate([leave.left, sizes[later]]), np.concatenate([leave.number, none]), np.concatenate([leave.barred, none]))
        own = np.concatenate([np.zeros(sum(len(x.part) for x in old), bool), np.ones(len(fresh.part), bool)])
        path = Steps(*(np.concatenate(x) for x in zip(*old, fresh, strict=True)))
    return rounds


def word_parts(piece: ta.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text with a blank before it, cut where no piece can run on: bytes, text, first byte and size."""
    lengths = piece.ends - piece.starts
    data = np.insert(piece.data, piece.starts, 0x20)
    starts = piece.starts + np.arange(len(lengths))
    blank, line = data == 0x20, data == 0x0A
    begins = np.zeros(len(data), bool)
    begins[1:] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
    begins[starts] = True
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, len(data)))
    return data, np.searchsorted(starts, first, side="right") - 1, first, sizes


def sample_segmentations(docs: DataFrame, model: str | None = None, samples: int = SAMPLES) -> DataFrame:
    """Up to ``samples`` different tokenisations of every whole text.

    ``model`` is the path of a SentencePiece file with byte pieces; the default
    is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.  Returns
    doc_id, sample (from 0, in the order drawn), ids, log_prob and inclusion:
    the chance that a draw of this size holds the tokenisation, estimated from
    the first value not drawn.  Decoding the ids gives the text again.  A null
    text counts as empty and has one tokenisation.  Rows with equal doc_id and
    text give equal results; an empty table gives an empty result.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def draws(piece: ta.TextSlice, doc_ids: pa.Array, words: Vocabulary) -> Iterator[pa.RecordBatch]:
        """Results of one slice; its lattice is freed before the next one is built."""
        data, text, first, sizes = word_parts(piece)
        _, at, kind = np.unique(ta.span_hashes(data, first, first + sizes - 1), return_index=True, return_inverse=True)
        order = np.argsort(-sizes[at], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at = at[order]
        lattice = build_lattice(data, first[at] + sizes[at] - 1, sizes[at], words)
        ids = doc_ids.slice(piece.first, len(piece.starts))
        keys = ta.mix(ids.to_numpy().astype(np.uint64))
        rounds = draw(lattice, place[kind], sizes, text, keys, samples)
        for number, (alive, log_prob, _, steps) in enumerate(rounds[:-1]):
            edge = np.full(len(keys), -np.inf)
            edge[rounds[-1][0]] = rounds[-1][2]
            inclusion = -np.expm1(-np.exp(np.clip(log_prob - edge[alive], -700, 700)))
            counts = np.bincount(text[steps.part], minlength=len(keys))[alive]
            pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(steps.piece.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(alive)), pa.array(np.full(len(alive), number, np.int32)), pieces, pa.array(log_prob), pa.array(inclusion)], ["doc_id", "sample", "ids", "log_prob", "inclusion"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for piece in ta.text_slices(batch["text"], SLICE_BYTES):
                yield from draws(piece, batch["doc_id"], words)

    return docs.select("doc_id", "text").mapInArrow(sample, "doc_id long, sample int, ids array<int>, log_prob double, inclusion double")


def decode_pieces(rows: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``text``, decoded from ``ids``."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in batches:
            texts = [pieces.decode(x.values.to_numpy().tolist()) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))


def document_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled tokenisations of all documents, with a digest of the text that each decodes to."""
    decoded = decode_pieces(sample_segmentations(read_table(spark, base_dir, "documents")))
    return decoded.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
