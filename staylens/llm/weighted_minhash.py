"""Near-duplicate documents by weighted MinHash over counted word shingles.

A text is a bag of five-word shingles with counts.  Each shingle sends points
at random times into the slots of a signature, the more the higher its count
(a Poisson process over time and weight).  The weight axis is cut at powers of
two, so a high count costs a few processes, not one per occurrence, and equal
parts of two bags always send the same points.  A slot keeps its earliest
point; the chance that two texts keep the same one is their weighted Jaccard
similarity.  Only points early enough to matter are drawn.

Texts that agree on a whole band of slots are compared exactly by the overlap
of their bags.  Within a band each text is first compared with one leader, then with
its likeliest partner.  Only what still stays apart is compared with everything
else in the band, in the tasks where its texts meet, which return no more than
the links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import text_arrays as ta
from staylens.llm.components import connected_components
from staylens.llm.tables import read_table, saved

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 4
SLOTS = BANDS * ROWS
#: Pairs whose signatures agree less are not compared exactly.  That is over seven standard errors below the
#: threshold: a pair at the threshold is far likelier to share no band at all.
AGREEMENT = 0.5
#: Texts of one band that are compared in one task at once, and the words they may have in all.
BLOCK, BLOCK_WORDS = 1024, 1 << 22

_STEP = np.uint64(0xA0761D6478BD642F)


def bags(piece: ta.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, by text: text index, shingle hash, count.

    A text of one to four words has a single shingle of all its words.
    """
    words = ta.words_of(piece)
    grams = ta.gram_hashes(words.hash, SHINGLE)
    text = words.text[: len(grams)]
    whole = text == words.text[SHINGLE - 1 :]
    text, grams = text[whole], grams[whole]
    sizes = np.bincount(words.text, minlength=len(piece.starts))
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        first = np.searchsorted(words.text, short)
        text = np.concatenate([text, short])
        grams = np.concatenate([grams, [ta.gram_hashes(words.hash[a : a + n], n)[0] for a, n in zip(first, sizes[short], strict=True)]])
    own = grams ^ ta.mix(text.astype(np.uint64) + np.uint64(1))
    _, at, counts = np.unique(own, return_index=True, return_counts=True)
    order = np.argsort(text[at], kind="stable")
    return text[at][order], grams[at][order], counts[order]


def signatures(text: np.ndarray, grams: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """One row per text: for each slot, 16 bits that name its earliest point."""
    # The time of a point with its name in the lowest bits; times are positive, so their bits sort as they do.
    kept = np.full(texts * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    weight = np.maximum(np.bincount(text, counts, texts), 1)
    if counts.max(initial=1) > 1:
        # Weight intervals [0,1), [1,2), [2,4), [4,8) and so on, up to the one that holds the count.
        intervals = 1 + np.ceil(np.log2(counts)).astype(np.int64)
        interval = ta.ragged(np.zeros(len(counts), np.int64), intervals)
        text, grams, counts = (np.repeat(x, intervals) for x in (text, grams, counts))
    else:
        interval = np.zeros(len(counts), np.int64)
    seed = ta.mix(grams + interval.astype(np.uint64) * _STEP)
    low = np.where(interval > 0, 2.0 ** (interval - 1), 0.0)
    size = np.maximum(low, 1.0)
    # By this time nearly every slot has a point; texts with an empty slot are drawn again for longer.
    horizon = (np.log(SLOTS) + 2.5) / weight
    at = np.arange(len(text))
    while len(at):
        time, number, again = np.zeros(len(at)), 0, at
        while len(at):
            number += 1
            draw = ta.mix(seed[at] + np.uint64(number * int(_STEP) % 2**64))
            time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / (SLOTS * size[at])
            early = time < horizon[text[at]]
            at, time, draw = at[early], time[early], draw[early]
            place = ta.mix(draw)
            inside = (interval[at] == 0) | (low[at] + (place >> np.uint64(32)) * 2.0**-32 * size[at] < counts[at])
            slot = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
            point = (time.view(np.uint64) & ~np.uint64(0xFFFF)) | (draw & np.uint64(0xFFFF))
            np.minimum.at(kept, (text[at] * SLOTS + slot)[inside], point[inside])
        empty = (kept.reshape(texts, SLOTS) == np.iinfo(np.uint64).max).any(axis=1)
        at = again[empty[text[again]]]
        horizon = horizon * 3
    return kept.reshape(texts, SLOTS).astype(np.uint16)


def document_signatures(docs: DataFrame) -> DataFrame:
    """doc_id, content (equal for equal bags), signature and size of bag of each text that has a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.text_slices(batch["text"]):
                text, grams, counts = bags(piece)
                n = len(piece.starts)
                if not len(text):
                    continue
                heads = np.flatnonzero(np.diff(text, prepend=-1))
                content = ta.mix(np.add.reduceat(ta.mix(grams) * counts.astype(np.uint64), heads))
                rows = signatures(text, grams, counts, n)[text[heads]]
                ids = batch["doc_id"].take(pa.array(piece.first + text[heads]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(content.view(np.int64)), pa.array([x.tobytes() for x in rows], pa.binary()), pa.array(np.add.reduceat(counts, heads))], ["doc_id", "content", "signature", "words"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, content long, signature binary, words long")


def band_members(signed: DataFrame) -> DataFrame:
    """One row per text and band: band (a hash of its slots, the band's number in the lowest five bits), id and words."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
                total = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(rows), 1), np.uint64)
                for i in range(ROWS):
                    total = ta.mix(total + rows[:, :, i] * _STEP)
                total = total & ~np.uint64(31) | np.arange(BANDS, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(total.reshape(-1).view(np.int64)), *(pa.array(np.repeat(batch[x].to_numpy(), BANDS)) for x in ("id", "words"))], ["band", "id", "words"])

    return signed.mapInArrow(bands, "band long, id long, words long")


def bag_elements(docs: DataFrame) -> DataFrame:
    """id and its bag as sorted 64-bit hashes; the n-th copy of a shingle is an element of its own."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.text_slices(batch["text"]):
                text, grams, counts = bags(piece)
                copies = ta.ragged(np.zeros(len(counts), np.int64), counts).astype(np.uint64)
                text, each = np.repeat(text, counts), np.repeat(grams, counts) + copies * _STEP
                each = each[np.lexsort((each, text))]
                cuts = np.searchsorted(text, np.arange(len(piece.starts) + 1))
                rows = [each[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(piece.first, len(rows)), pa.array(rows, pa.large_binary()).cast(pa.binary())], ["id", "bag"])

    return docs.select("doc_id", "text").mapInArrow(elements, "id long, bag binary")


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted bags overlap enough."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return common >= SIMILARITY * (len(a) + len(b) - common)


def similar(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bags overlap enough, compared exactly.

    Pairs with the same ``key`` are compared together, so that a bag travels
    once for all of them.
    """

    def compare(pairs: pa.Table, bags: pa.Table) -> pa.Table:
        bag = {i: np.frombuffer(x.as_buffer(), np.uint64) for i, x in zip(bags["id"].to_pylist(), bags["bag"], strict=True)}
        keep = [_alike(bag[a], bag[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True)]
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = saved(pairs.select("key", "a", "b"), "likely-pairs")
    wanted = pairs.select("key", F.explode(F.array("a", "b")).alias("id")).distinct()
    bags_ = wanted.join(elements, "id").select(F.col("key").alias("of"), "id", "bag")
    return pairs.groupBy("key").cogroup(bags_.groupBy("of")).applyInArrow(compare, "a long, b long")


def blocks_of(count: Column, words: Column) -> Column:
    """Number of blocks that so many texts with so many words are cut into."""
    return F.ceil(F.greatest(count / BLOCK, words / BLOCK_WORDS)).cast("int")


def _meetings(members: DataFrame, groups: DataFrame, signed: DataFrame) -> DataFrame:
    """Texts of bands that hold several groups so far, dealt to tasks (``key``) so that texts of different groups meet.

    In each band the largest group is only compared with the others: rows with
    ``stray`` are held against those without, in blocks of bounded size.
    """
    named = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component").join(signed, "id")
    sizes = named.groupBy("band", "group").agg(F.count("id").alias("count"), F.sum("words").alias("words"))
    mixed = sizes.groupBy("band").agg(F.count("group").alias("groups"), F.max(F.struct("count", "group", "words")).alias("main"), F.sum("count").alias("count"), F.sum("words").alias("words"))
    all_blocks = blocks_of(F.col("count"), F.col("words")).alias("blocks")
    stray_blocks = blocks_of(F.col("count") - F.col("main.count"), F.col("words") - F.col("main.words")).alias("stray_blocks")
    mixed = mixed.where("groups > 1").select("band", F.col("main.group").alias("main"), all_blocks, stray_blocks)
    named = saved(named.join(mixed, "band"), "mixed-bands")
    own, own_stray = (F.pmod(F.xxhash64("id"), F.col(x)).cast("int") for x in ("blocks", "stray_blocks"))
    as_any = named.withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1))).withColumn("stray", F.lit(False))
    as_stray = named.where("group != main").withColumn("with", own_stray).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("stray", F.lit(True))
    return as_any.unionByName(as_stray).select(F.xxhash64("band", "block", "with").alias("key"), "band", "id", "group", "signature", "words", "stray")


def _likely(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each stray row of a task: its place, those of the others that it may be linked to, and in how many slots they agree.

    Left out are texts of its own group, those whose size alone rules a link
    out, and those whose signatures agree too little.
    """
    stray, groups, words = (rows[x].to_numpy() for x in ("stray", "group", "words"))
    signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
    others = np.flatnonzero(~stray)
    other_signs = signs[others].T.copy()
    for i in np.flatnonzero(stray):
        agree = (other_signs == signs[i][:, None]).sum(axis=0, dtype=np.uint8)
        sizes = np.minimum(words[i], words[others]) >= SIMILARITY * np.maximum(words[i], words[others])
        which = np.flatnonzero((agree >= AGREEMENT * SLOTS) & (groups[others] != groups[i]) & sizes)
        yield i, others[which], agree[which]


def best_partners(meetings: DataFrame) -> DataFrame:
    """The likeliest partner of each stray text in each task: pairs a, b with the key of a task."""

    def choose(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        found = [(ids[i], ids[which[agree.argmax()]]) for i, which, agree in _likely(rows) if len(which)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "key": np.full(len(pairs), rows["key"][0].as_py())})

    pairs = meetings.groupBy("key").applyInArrow(choose, "a long, b long, key long")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("key").alias("key"))


def joining_links(meetings: DataFrame, elements: DataFrame) -> DataFrame:
    """Links (a, b) that join the groups of a task: all its likely pairs are compared exactly, where their texts meet.

    Bags are sent for texts that have a likely partner there.  A task returns
    fewer links than it has groups, however many pairs it compares.
    """

    def with_partner(rows: pa.Table) -> pa.Table:
        keep = np.zeros(rows.num_rows, bool)
        for i, which, _ in _likely(rows):
            keep[which] = True
            keep[i] = len(which) > 0
        return rows.filter(pa.array(keep))

    def join(rows: pa.Table) -> pa.Table:
        ids, group = rows["id"].to_numpy(), rows["group"].to_numpy().copy()
        bags = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["bag"]]
        size = np.array([len(x) for x in bags])
        start = np.cumsum(size) - size
        names, bag = np.unique(np.concatenate(bags), return_inverse=True)
        mine, found = np.zeros(len(names), bool), []
        for i, which, _ in _likely(rows):
            which = which[group[which] != group[i]]  # groups may have been joined since
            if len(which):
                mine[bag[start[i] : start[i] + size[i]]] = True
                ends = np.cumsum(size[which])
                common = np.add.reduceat(mine[bag[ta.ragged(start[which], size[which])]], ends - size[which], dtype=np.int64)
                mine[bag[start[i] : start[i] + size[i]]] = False
                for j in which[common >= SIMILARITY * (size[i] + size[which] - common)]:
                    if group[j] != group[i]:
                        group[group == group[j]] = group[i]
                        found.append((ids[i], ids[j]))
        links = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    met = saved(meetings.groupBy("key").applyInArrow(with_partner, meetings.schema), "likely-texts")
    return met.join(elements, "id").groupBy("key").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts: doc_id, group_id (smallest doc_id of the group), kept.

    Two texts are linked if their bags of five-word shingles have a weighted
    Jaccard similarity of 0.8 or more; a group is all that links reach, and its
    smallest doc_id is kept.  Texts without a word (null and empty ones too)
    are never linked and are kept.  ``doc_id`` must be unique; other columns
    are not read.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(document_signatures(docs), "signatures")
    same = signed.groupBy("content").agg(F.min("doc_id").alias("id"))
    signs = signed.select(F.col("doc_id").alias("id"), "signature", "words").join(same.select("id"), "id")
    members = band_members(signs)
    leaders = members.groupBy("band").agg(F.min("id").alias("leader"), F.count("id").alias("size"), blocks_of(F.count("id"), F.sum("words")).alias("blocks")).where("size > 1")
    members = saved(members.join(leaders.select("band", "leader", "blocks"), "band"), "bands")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    elements = saved(bag_elements(docs.join(wanted, "doc_id", "left_semi")), "bags")
    part = F.xxhash64("leader", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = members.where("id != leader").groupBy(F.col("leader").alias("a"), F.col("id").alias("b")).agg(F.min(part).alias("key"))
    links = saved(similar(pairs, elements), "near-links")
    groups = saved(connected_components(links), "near-groups")
    for compare in (lambda x: similar(best_partners(x), elements), lambda x: joining_links(x, elements)):
        more = saved(compare(_meetings(members.select("band", "id"), groups, signs)), "near-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = saved(connected_components(links), "near-groups")
    named = same.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("group_id"))
    found = signed.select("doc_id", "content").join(named, "content").select("doc_id", "group_id")
    grouped = docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    return grouped.withColumn("kept", F.col("group_id") == F.col("doc_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
