"""Finding short license notices in documents, also with small errors.

A notice of some words may be misspelt in a few characters.  If it is cut into
one piece more than the errors allowed, one piece at least is spelt right.
Those pieces are searched as plain bytes, which is fast, and only around their
places the regex library looks for the whole notice with a bounded number of
edits.  Words that name the license must be right.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from staylens.llm import text_arrays as ta
from staylens.llm.tables import read_table

#: Notices looked for word by word, exactly.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices; these and the ones above may hold errors.
NOTICES = PHRASES | {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "all-rights-reserved",
}
#: Words that tell one license from another; a notice with an error in one of them is another notice.
TELLING = {"mit", "apache", "gnu", "lesser", "2"}
#: Of licenses with one label for one version: a different number soon after the notice is another license.
VERSIONS = {"apache-2": b"2"}
#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 10

_CLEAN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if ta.ALPHANUMERIC[b] else 0x20 for b in range(256))


#: A version number of one digit as the next word, or the one after it.
_VERSION = regex.compile(rb" (?:[^\n\d ]+ )?v?(\d)(?= )")


class Notice:
    """A notice with its exact pieces (and their place in it) and its tolerant pattern."""

    def __init__(self, text: str, label: str):
        self.text, self.label = text.encode(), label
        self.errors = len(text) // CHARACTERS_PER_ERROR
        cuts = np.linspace(0, len(text), self.errors + 2).astype(int)
        self.pieces = [(int(a), self.text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        runs = itertools.groupby(text.split(), TELLING.__contains__)
        parts = [(b"%s" if exact else b"(?:%%s){e<=%d}" % self.errors) % " ".join(run).encode() for exact, run in runs]
        self.pattern = regex.compile(b"(?<= )%s(?= )" % b" ".join(parts), regex.BESTMATCH)

    def fits(self, match: regex.Match) -> bool:
        """Whether a match lies in one text, has few enough errors in all, and isn't about another version."""
        if b"\n" in match[0] or sum(match.fuzzy_counts) > self.errors:
            return False
        number = _VERSION.match(match.string, match.end()) if self.label in VERSIONS and not self.text.endswith(VERSIONS[self.label]) else None
        return number is None or number[1] == VERSIONS[self.label]


def _places(data: bytes, piece: bytes) -> Iterator[int]:
    at = data.find(piece)
    while at >= 0:
        yield at
        at = data.find(piece, at + 1)


def find_notices(data: bytes, notices: list[Notice]) -> list[tuple[int, int, int, Notice]]:
    """Spans in cleaned text (words between single blanks): first byte, end, errors, notice."""
    found = {}
    for notice in notices:
        size, slack, done = len(notice.text), notice.errors, -1
        # Places of any piece, as the places where the notice would begin.
        begins = sorted({at - offset for offset, piece in notice.pieces for at in _places(data, piece)})
        for begin in begins:
            if begin <= done:
                continue
            low = max(0, begin - slack - 1)
            match = notice.pattern.search(data, low, begin + size + 2 * slack + 1)
            if match and notice.fits(match):
                found[match.start(), notice.label] = (match.start(), match.end(), sum(match.fuzzy_counts), notice)
                done = match.start()
    return sorted(found.values(), key=lambda x: (x[0], x[3].label))


def scan_notices(docs: DataFrame) -> DataFrame:
    """License notices in every whole text.

    Letters A to Z are lower-cased; words are runs of ASCII letters, digits and
    everything beyond ASCII.  Returns doc_id, n_words, n_base, first_word and
    last_word (exact notices: how many, and where the first and last begin),
    base_labels, labels (with those of notices that hold errors), score (how
    well the best notice fits, 0 without any) and spans (label, first word,
    errors).  Null and empty texts have no words and no notices.  Repeated rows
    are scanned each; other columns are not read.
    """
    notices = [Notice(text, label) for text, label in NOTICES.items()]
    exact = [(regex.compile(rb"(?<= )%s(?= )" % text.encode()), text.encode(), label) for text, label in PHRASES.items()]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label: string, word: long, errors: int>>"
    names = [x.split()[0] for x in schema.split(", ")[:8]] + ["spans"]
    span = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("errors", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in ta.text_slices(batch["text"]):
                data = piece.data.tobytes().translate(_CLEAN)
                words = [data[a:b].split() for a, b in zip(piece.starts, piece.ends, strict=True)]
                texts = [b" %s " % b" ".join(x) for x in words]
                # All texts of the slice are searched at once; a line end keeps them apart.
                ends = np.cumsum([len(x) + 1 for x in texts])
                joined = b"\n".join(texts)
                base: list[list] = [[] for _ in texts]
                spans: list[list] = [[] for _ in texts]
                for pattern, text, label in exact:
                    if text in joined:
                        for match in pattern.finditer(joined, overlapped=True):
                            at = int(np.searchsorted(ends, match.start(), side="right"))
                            base[at].append((joined.count(b" ", ends[at] - len(texts[at]) - 1, match.start()) - 1, label))
                for first, _, errors, notice in find_notices(joined, notices):
                    at = int(np.searchsorted(ends, first, side="right"))
                    word = joined.count(b" ", ends[at] - len(texts[at]) - 1, first) - 1
                    spans[at].append({"label": notice.label, "word": word, "errors": errors, "fit": 1 - errors / len(notice.text)})
                for own, exactly, loosely in zip(words, base, spans, strict=True):
                    places, labels = [x[0] for x in exactly], {x[1] for x in exactly}
                    every = labels | {x["label"] for x in loosely}
                    score = max([float(bool(exactly)), *(x["fit"] for x in loosely)])
                    rows.append((len(own), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)), ",".join(sorted(every)), score, loosely))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), span]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(list(x), t) for x, t in zip(columns, types, strict=True))], names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def document_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_notices(read_table(spark, base_dir, "documents"))
