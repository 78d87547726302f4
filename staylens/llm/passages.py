"""Removing passages that already stand earlier, with FM-indexes over shards of text.

A window is 20 neighbouring words.  Searching every text in an index of all
others would grow with the square of the input, so windows are dealt to shards
first: each goes to the shard of its least common five-word run, the anchor,
and equal windows have equal anchors.  Anchors that occur once in the whole
input can't hold a repeat, so only the text around the others is indexed.
Copies of one stretch count as one there, with its first place.

Each shard builds a compressed FM-index (suffix order, Burrows-Wheeler
transform, wavelet matrix on packed bits) over its stretches, and streams their
windows through a backward search.  Its symbols are five-word runs taken every
five words, so four steps match 20 words.  The interval found holds all places
of the window, and the earliest of them tells which ones are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import text_arrays as ta
from staylens.llm.tables import read_table, saved

WINDOW = 20
#: Words of an anchor and of an index symbol; four of them make a window.
RUN = 5
#: Most windows in one stretch.
STRETCH = 64
#: Texts looked at to find very common runs, which make poor anchors, and how many of these are told to all tasks.
COMMON_TEXTS, COMMON_RUNS = 20_000, 1 << 16
#: Words indexed at once in a task, unless the windows of one anchor have more.
INDEX_WORDS = 600_000

_TOP = np.uint64(1 << 63)


def _runs_of(piece: ta.TextSlice) -> tuple[ta.Words, np.ndarray, np.ndarray]:
    """Words, hashes of all five-word runs (63 bits), and which runs lie within one text."""
    words = ta.words_of(piece)
    runs = ta.gram_hashes(words.hash, RUN) & ~_TOP
    return words, runs, words.text[: len(runs)] == words.text[RUN - 1 :][: len(runs)]


def common_runs(docs: DataFrame) -> np.ndarray:
    """Hashes of runs that a thousandth of the texts hold, from a bounded number of texts.

    They only decide to which shard a window goes, never whether it is a repeat.
    """
    texts = docs.count()
    every = max(1, texts // COMMON_TEXTS)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.text_slices(batch["text"]):
                words, found, whole = _runs_of(piece)
                own = found[whole] ^ ta.mix(words.text[: len(found)][whole].astype(np.uint64))
                once = found[whole][np.unique(own, return_index=True)[1]]
                hashes, counts = np.unique(once, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["run", "texts"])

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    counts = chosen.select("text").mapInArrow(runs, "run long, texts long").groupBy("run").agg(F.sum("texts").alias("texts"))
    top = counts.where(F.col("texts") >= max(8, texts / every / 1000)).orderBy(F.col("texts").desc(), "run").limit(COMMON_RUNS)
    return np.sort(np.array([r.run for r in top.select("run").collect()], dtype=np.int64).view(np.uint64))


def stretches(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Neighbouring windows with the same anchor: anchor, content, doc_id, start and windows.

    ``seen`` is 2 where the anchor may come again within the stretch, else 1.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.text_slices(batch["text"]):
                words, runs, _ = _runs_of(piece)
                if len(words.text) < WINDOW:
                    continue
                # A run that comes again within a window's reach: such text can repeat itself.
                echo = np.zeros(len(runs) + 1, np.int64)
                for back in range(1, WINDOW - RUN + 2):
                    echo[back + 1 :] |= runs[back:] == runs[:-back]
                echo = np.cumsum(echo)
                least = runs
                if len(common):
                    at = np.minimum(np.searchsorted(common, least), len(common) - 1)
                    least = np.where(common[at] == least, least | _TOP, least)
                for step in (1, 2, 4, 8):  # the least of 16 neighbouring runs: those of one window
                    least = np.minimum(least[:-step], least[step:])
                start = np.flatnonzero(words.text[: len(least)] == words.text[WINDOW - 1 :])
                if not len(start):
                    continue
                anchor, text = least[start], words.text[start]
                new = np.ones(len(start), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                heads = np.flatnonzero(new)
                sizes = np.diff(np.append(heads, len(start)))
                parts = -(-sizes // STRETCH)
                number = ta.ragged(np.zeros(len(parts), np.int64), parts)
                heads, sizes = np.repeat(heads, parts) + number * STRETCH, np.minimum(np.repeat(sizes, parts) - number * STRETCH, STRETCH)
                first = start[heads]
                sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * ta.powers(len(words.hash)), dtype=np.uint64)])
                content = ta.mix((sums[first + sizes + WINDOW - 1] - sums[first]) * ta.inverse_powers(len(words.hash))[first] + sizes.astype(np.uint64))
                word = first - np.searchsorted(words.text, text[heads])
                seen = 1 + (echo[first + sizes + WINDOW - RUN] > echo[first])
                ids = batch["doc_id"].take(pa.array(piece.first + text[heads]))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[heads].view(np.int64)), pa.array(content.view(np.int64)), ids, pa.array(word.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(seen.astype(np.int32))], ["anchor", "content", "doc_id", "start", "windows", "seen"])

    return docs.select("doc_id", "text").mapInArrow(find, "anchor long, content long, doc_id long, start int, windows int, seen int")


def compressed(docs: DataFrame) -> DataFrame:
    """Texts as compressed bytes, for joins that move them."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [packer.compress(x.as_buffer() or b"") if x.is_valid else None for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.select("doc_id", "text").mapInArrow(shrink, "doc_id long, packed binary")


def _texts(packed: pa.Array) -> list[bytes]:
    unpacker = zstandard.ZstdDecompressor()
    return [unpacker.decompress(x.as_buffer()) if x.is_valid else b"" for x in packed]


def stretch_words(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The words, as 32-bit hashes, of each stretch (anchor, doc_id, start, windows)."""
    wanted = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(_texts(batch["packed"])):
                hashes = np.concatenate([ta.words_of(p).hash for p in ta.text_slices(pa.array([text], pa.binary()).cast(pa.large_binary()).view(pa.large_string()))]).astype(np.uint32)
                rows = batch["wanted"][at].values
                start, windows = rows.field("start").to_numpy(), rows.field("windows").to_numpy()
                words = [hashes[a : a + n + WINDOW - 1].tobytes() for a, n in zip(start, windows, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.field("anchor"), pa.array(np.full(len(start), batch["doc_id"][at].as_py())), rows.field("start"), rows.field("windows"), pa.array(words, pa.binary())], ["anchor", "doc_id", "start", "windows", "words"])

    return compressed(docs).join(wanted, "doc_id").mapInArrow(cut, "anchor long, doc_id long, start int, windows int, words binary")


class WaveletMatrix:
    """Counts of a symbol before a position, on packed bits: one bit row per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.size, self.rows = len(symbols), []
        order = symbols
        for bit in range(bits - 1, -1, -1):
            ones = (order >> bit) & 1 == 1
            packed = np.zeros(len(order) // 64 * 8 + 8, np.uint8)
            raw = np.packbits(ones, bitorder="little")
            packed[: len(raw)] = raw
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            zeros = len(order) - int(np.count_nonzero(ones))
            self.rows.append((bit, words, before, zeros))
            order = np.concatenate([order[~ones], order[ones]])

    def follow(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where a position lands when the rows are sorted by the bits of its symbol."""
        for bit, words, before, zeros in self.rows:
            word = positions >> 6
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)))
            positions = np.where((symbols >> bit) & 1 == 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Backward search over many short sequences of symbols 1, 2, ...; 0 ends each sequence."""

    def __init__(self, text: np.ndarray):
        ends = text == 0
        # Ends sort by place, before all symbols, so every suffix is different.
        rank = np.where(ends, np.cumsum(ends) - 1, text + np.count_nonzero(ends))
        step = 1
        while True:
            following = np.zeros(len(text), np.int64)
            following[:-step] = rank[step:] + 1
            pair = rank * (int(rank.max(initial=0)) + 2) + following
            self.suffixes = np.argsort(pair, kind="stable")
            ordered = pair[self.suffixes]
            new = np.ones(len(text), np.int64)
            new[1:] = ordered[1:] != ordered[:-1]
            rank = np.empty(len(text), np.int64)
            rank[self.suffixes] = np.cumsum(new) - 1
            step *= 2
            if new.all() or step >= len(text):
                break
        symbols = int(text.max(initial=0)) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.matrix = WaveletMatrix(text[self.suffixes - 1], max(1, (symbols - 1).bit_length()))
        every = np.arange(symbols)
        self.base = self.matrix.follow(every, np.zeros(symbols, np.int64))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with each row of symbols."""
        last = patterns[:, -1]
        low, high = self.starts[last], self.starts[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, column]
            shift = self.starts[symbol] - self.base[symbol]
            low, high = self.matrix.follow(symbol, low) + shift, self.matrix.follow(symbol, high) + shift
        return low, high


def repeated_windows(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each window of each stretch, whether an equal one starts earlier in these stretches.

    ``words`` holds the hashes of all stretches one after another, 19 more than
    each has windows.
    """
    sizes = windows + WINDOW - 1
    runs = ta.gram_hashes(words.astype(np.uint64), RUN)
    _, symbols = np.unique(runs, return_inverse=True)
    symbols = np.append(symbols + 1, np.zeros(RUN, np.int64))
    first = np.cumsum(sizes) - sizes
    # One sequence for each stretch and remainder: its runs 5 words apart, then an end.
    kinds = np.minimum(windows, RUN)
    stretch = np.repeat(np.arange(len(windows)), kinds)
    remainder = ta.ragged(np.zeros(len(kinds), np.int64), kinds)
    matches = (windows[stretch] - remainder - 1) // RUN + 1
    lengths = matches + WINDOW // RUN  # the three symbols after the last window start, and the end
    ahead = ta.ragged(np.zeros(len(lengths), np.int64), lengths)
    place = np.repeat(first[stretch] + remainder, lengths) + ahead * RUN
    is_end = ahead == np.repeat(lengths, lengths) - 1
    text = np.where(is_end, 0, symbols[np.minimum(place, len(symbols) - 1)])
    index = FMIndex(text)
    begins = ahead < np.repeat(matches, lengths)
    at = np.flatnonzero(begins)
    low, high = index.search(np.stack([text[at + i] for i in range(WINDOW // RUN)], axis=1))
    # Rank all window starts by document and place, then take the first in each interval.
    owner = np.repeat(stretch, lengths)[at]
    offset = place[at] - first[owner]
    order = np.lexsort((start[owner] + offset, doc[owner]))
    when = np.full(len(text) + 1, len(text), np.int64)
    when[at[order]] = np.arange(len(order))
    by_suffix = np.append(when[index.suffixes], len(text))
    bounds, back = np.unique(low, return_inverse=True)
    upper = np.empty(len(bounds), np.int64)
    upper[back] = high
    earliest = np.minimum.reduceat(by_suffix, np.stack([bounds, upper], axis=1).reshape(-1))[::2]
    later = np.zeros(int(windows.sum()), bool)
    later[(np.cumsum(windows) - windows)[owner] + offset] = when[at] > earliest[back]
    return later


def search_shards(cut: DataFrame) -> DataFrame:
    """Ranges of words (doc_id, first, end) covered by windows that start earlier elsewhere."""

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        doc, start, windows = (rows[c].to_numpy().astype(np.int64) for c in ("doc_id", "start", "windows"))
        later = repeated_windows(doc, start, windows, np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint32))
        owner = np.repeat(np.arange(len(doc)), windows)
        word = start[owner] + ta.ragged(np.zeros(len(doc), np.int64), windows)
        hit = np.flatnonzero(later)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (owner[hit[1:]] != owner[hit[:-1]])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(hit))[: len(heads)] - 1
        return pa.RecordBatch.from_arrays([pa.array(doc[owner[hit[heads]]]), pa.array(word[hit[heads]]), pa.array(word[hit[tails]] + WINDOW)], ["doc_id", "first", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["words"].nbytes // 4
            anchors = batch["anchor"].to_numpy()
            if size > INDEX_WORDS and anchors[0] != anchors[-1]:
                cut_at = int(np.searchsorted(anchors, anchors[-1]))  # rows come sorted by anchor
                yield ranges(pa.Table.from_batches([*held[:-1], batch.slice(0, cut_at)]))
                held = [batch.slice(cut_at)]
                size = held[0]["words"].nbytes // 4
        if held and sum(map(len, held)):
            yield ranges(pa.Table.from_batches(held))

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "doc_id long, first long, end long")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of words to remove: doc_id, first, end (the word after the last)."""
    found = stretches(docs, common_runs(docs))
    again = found.groupBy("anchor").agg(F.sum("seen").alias("seen")).where("seen > 1").select("anchor")
    found = saved(found.drop("seen").join(again, "anchor"), "stretches")
    firsts = found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "windows")).alias("original"))
    firsts = saved(firsts.select("anchor", "content", "original.*"), "first-stretches")
    searched = search_shards(stretch_words(docs, firsts.drop("content")))
    originals = firsts.select("anchor", "content", F.struct("doc_id", "start").alias("original"))
    copies = found.join(originals, ["anchor", "content"]).where(F.struct("doc_id", "start") != F.col("original"))
    whole = copies.select("doc_id", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("windows") + WINDOW - 1).cast("long").alias("end"))
    return searched.unionByName(whole)


def without_words(text: bytes, covered: np.ndarray) -> bytes:
    """``text`` without the words that are ``covered``.

    Of the white space before and after words cut out, the one with more line breaks stays, or that at the text's edge.
    """
    inside = ta.NON_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    cuts = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    kept, at = [], 0
    for first, after in zip(cuts[::2].tolist(), cuts[1::2].tolist(), strict=True):
        start, stop = int(end[first - 1]) if first else 0, int(begin[after]) if after < len(begin) else len(text)
        before, behind = text[start : begin[first]], text[end[after - 1] : stop]
        breaks = before.count(b"\n") >= behind.count(b"\n") if first and after < len(begin) else not first
        kept += [text[at:start], before if breaks else behind]
        at = stop
    return b"".join([*kept, text[at:]])


def drop_repeated_passages(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove every word covered by a 20-word window that also starts earlier.

    Earlier means in a document of smaller id, or further up in the same one.
    Words are separated by ASCII white space and compared exactly as they are.
    Returns doc_id, n_words, n_removed and kept_sha256 (of the words left,
    joined by blanks); with ``keep_text`` also text: the text without the words
    removed, its line breaks and indentation as they were.  Null and empty texts have no
    words, and a null text stays null.  ``doc_id`` must be unique; other
    columns are not read.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    gone = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("gone"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, texts = [], [], []
            for at, text in enumerate(_texts(batch["packed"])):
                words, removed = text.split(), 0  # bytes split at ASCII white space only
                total, left = len(words), text
                if batch["gone"][at].is_valid:
                    ranges = batch["gone"][at].values
                    edges = np.zeros(total + 1, np.int64)
                    np.add.at(edges, ranges.field("first").to_numpy(), 1)
                    np.add.at(edges, ranges.field("end").to_numpy(), -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    removed = int(covered.sum())
                    left = without_words(text, covered) if keep_text else text
                    words = [w for w, out in zip(words, covered.tolist(), strict=True) if not out]
                kept = b" ".join(words)
                counts.append((total, removed))
                sums.append(hashlib.sha256(kept).hexdigest())
                if keep_text:
                    texts.append(left.decode() if batch["packed"][at].is_valid else None)
            numbers = np.array(counts, dtype=np.int64).reshape(-1, 2)
            columns = [batch["doc_id"], pa.array(numbers[:, 0]), pa.array(numbers[:, 1]), pa.array(sums, pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.string())] * keep_text, schema.replace(",", "").split()[::2])

    return compressed(docs).join(gone, "doc_id", "left").mapInArrow(remove, schema)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's word count, removed words and digest of what is left."""
    return drop_repeated_passages(read_table(spark, base_dir, "documents"))
