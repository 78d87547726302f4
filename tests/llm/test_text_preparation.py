"""Each operator against a plain rewrite of its rule, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm import license_notices, line_runs, near_vectors, packing, passages, quality_neighbours, robust_outliers, segmentations, toxicity_votes, weighted_minhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, rank int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages and lines, repeats, null, empty, one long text."""
    pick = random.Random(5)
    words = [a + b for a in "ka mo ri tu sel van".split() for b in "do pen lis gar mut fo".split()]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    base, passage, line = say(120), say(45), say(12)
    changed = base.split()
    changed[60] = "other"
    texts = [base, base, " ".join(changed), None, "", "  \n\n ", "one two", "one two", "same " * 90, say(30) + " " + passage + " " + say(30)]
    texts += [say(25) + " " + passage, f"{line}\n{say(20)}\n{line}\nshort\na\nb\nc", f"{line}\nx y\na\nb\nc\nshort", "a\nb\nc\nshort\na\nb\nc\nshort", say(4000), "café 中文  b <|endoftext|>\tq"]
    texts += [say(pick.randint(1, 80)) for _ in range(40)]
    return [(i * 3 + 1, x, "en" if i % 3 else None, f"s{i % 2}", None, "clash", 7) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words_of(text):
    return (text or "").encode().split()


def test_passages(docs, rows):
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs, keep_text=True).collect()}
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        words = words_of(text)
        gone = bytearray(len(words))
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = b"\1" * 20
            seen.add(window)
        kept = b" ".join(w for w, out in zip(words, gone, strict=True) if not out)
        row = got[doc_id]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
        assert row.text.encode().split() == kept.split() if any(gone) else row.text == text


def test_line_runs(docs, rows):
    got = {r.doc_id: r for r in line_runs.drop_repeated_lines(docs).collect()}
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        lines = [] if text is None else text.split("\n")
        gone = [False] * len(lines)
        for i in range(len(lines)):
            for n in range(1, len(lines) - i + 1):
                run = tuple(lines[i : i + n])
                if run in seen and len("".join(run)) >= 40:
                    gone[i : i + n] = [True] * n
                seen.add(run)
        assert (got[doc_id].n_lines, got[doc_id].n_removed) == (len(lines), sum(gone))
        if text is not None:
            assert got[doc_id].text == "\n".join(x for x, out in zip(lines, gone, strict=True) if not out)


def test_short_repeated_footers(spark):
    footer, pair = "Home and garden\nAbout the shop\nWrite to us today", "Opening hours of the shop\nMonday to Friday"
    texts = [(1, f"one\n{footer}"), (2, f"{footer}\ntwo"), (3, f"{pair}\nthree"), (4, f"four\n{pair}"), (5, "five\nHome and garden\nAbout the shop")]
    got = line_runs.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: texts[0][1], 2: "two", 3: texts[2][1], 4: "four", 5: texts[4][1]}


def test_ordinary_lines_stay_and_long_runs_of_short_ones_go(spark):
    code = "def f():\n    if x:\n        y()\n\n\n\n\n}\n}\n}\n}\n"
    menu = "\n".join(["Home", "Shop", "News", "Help", "Jobs", "Blog", "Login", "About", "Press", "Terms", "Legal", "Cart", "Map", "FAQ", "RSS", "Top"])
    texts = [(1, f"{code}one"), (2, f"two\n\n\n\n\n\n\n}}\n}}\n}}\n}}"), (3, f"{menu}\nthree"), (4, f"four\n{menu}")]
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == dict(texts) | {4: "four"}


def test_repeated_runs_of_every_length_go(spark):
    """Made-up texts of short lines, some blank, against all runs of all lengths."""
    pick = random.Random(11)
    parts = [[pick.choice(["", "}", "Home page", "Shops", "News of today", "x" * 25]) for _ in range(pick.randint(4, 14))] for _ in range(6)]
    texts = {i: [x for part in pick.choices(parts, k=3) for x in (*part, f"line {i}")] for i in range(40)}
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(spark.createDataFrame([(i, "\n".join(x)) for i, x in texts.items()], "doc_id long, text string")).collect()}
    seen, want = set(), {}
    for i, lines in texts.items():
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and len("".join(run)) >= 40:
                    gone.update(range(start, end))
                seen.add(run)
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert got == want


def test_passages_are_cut_out_of_the_text_as_it_stands(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    texts = [(1, f"a\n{passage}\n  b"), (2, f"x  y\n\n    {passage} z\n\tend"), (3, f"top {passage}\nbelow"), (4, passage), (5, f"line\n{passage}")]
    got = {r.doc_id: r.text for r in passages.drop_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), keep_text=True).collect()}
    assert got == {1: texts[0][1], 2: "x  y\n\n    z\n\tend", 3: "top\nbelow", 4: "", 5: "line"}


def test_near_duplicates(docs, rows):
    got = {r.doc_id: r.group_id for r in weighted_minhash.near_duplicates(docs).collect()}
    bags = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        bags[doc_id] = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    group = {i: i for i in bags}
    for a in sorted(bags):
        for b in sorted(bags):
            common = (bags[a] & bags[b]).total()
            if a < b and common and common >= 0.8 * (bags[a] | bags[b]).total():
                group[b] = min(group[b], group[a])
    assert got == group


def test_signature_is_unbiased():
    draw = np.random.default_rng(3)
    errors = []
    for _ in range(40):
        grams, one = draw.integers(0, 2**63, 300, dtype=np.uint64), draw.integers(1, 30, 300)
        other = np.where(draw.random(300) < 0.4, draw.integers(1, 30, 300), one)
        signs = weighted_minhash.signatures(np.repeat([0, 1], 300), np.tile(grams, 2), np.concatenate([one, other]), 2)
        errors.append((signs[0] == signs[1]).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum())
    assert abs(np.mean(errors)) < 0.03


def test_unlucky_signatures_are_compared(spark):
    """Signatures of two texts at the threshold may agree in far fewer slots than expected."""
    one = np.arange(weighted_minhash.SLOTS, dtype=np.uint16)
    other = np.where(one < 60, one, one + 1000).astype(np.uint16)
    signed = spark.createDataFrame([(1, bytearray(one.tobytes()), 50), (2, bytearray(other.tobytes()), 50)], "id long, signature binary, words long")
    members = weighted_minhash.band_members(signed).select("band", "id")
    meetings = weighted_minhash._meetings(members, spark.createDataFrame([], "id long, component long"), signed)
    assert [(r.a, r.b) for r in weighted_minhash.best_partners(meetings).collect()] == [(1, 2)]
    bags = [(i, bytearray(np.arange(i * 3, 50 + i * 3, dtype=np.uint64).tobytes())) for i in (1, 2)]
    assert {tuple(sorted(r)) for r in weighted_minhash.joining_links(meetings, spark.createDataFrame(bags, "id long, bag binary")).collect()} == {(1, 2)}


def test_a_crowd_of_texts_somewhat_alike(spark):
    """Made-up texts that share bands all over, most of them under the threshold, some pairs just above it."""
    pick = random.Random(8)
    base = [f"w{i}" for i in range(240)]
    texts = []
    for i in range(500):
        words = base.copy()
        for at in range(0, 240, 36) if i % 10 else range(0, 240, 60):
            words[at + pick.randint(0, 9)] = f"x{pick.randint(0, 3) if i % 3 else i}"
        texts.append((i, " ".join(words)))
    shingles = [{tuple(words[j : j + 5]) for j in range(len(words) - 4)} for words in (text.split() for _, text in texts)]
    names = {x: i for i, x in enumerate(set().union(*shingles))}
    bags = np.zeros((500, len(names)), np.float32)
    for i, found in enumerate(shingles):
        bags[i, [names[x] for x in found]] = 1
    common = bags @ bags.T
    size = bags.sum(axis=1)
    alike = common >= 0.8 * (size[:, None] + size - common)
    group = np.arange(500)
    while True:
        least = np.where(alike, group, 500).min(axis=1)
        if (least == group).all():
            break
        group = least
    assert 20 < len(set(group.tolist())) < 480 and np.median(common / (size[:, None] + size - common)) > 0.6
    got = {r.doc_id: r.group_id for r in weighted_minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(group.tolist()))


def test_packing(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack_documents(docs, path).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc_id, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids), 1024), len(ids)]
        want += [(doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got] == want
    sequences = {}
    for row in sorted(got, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= sum(r.length for r in got) / 1024 * 1.1 + 1


def test_segmentations_decode_to_the_text(docs, rows):
    found = segmentations.sample_segmentations(docs).cache()
    texts = {r[0]: r[1] or "" for r in rows}
    decoded = segmentations.decode_pieces(found).collect()
    assert {r.doc_id for r in decoded} == set(texts)
    assert all(r.text == texts[r.doc_id] for r in decoded)
    assert found.groupBy("doc_id", "ids").count().where("count > 1").isEmpty()
    assert found.where("inclusion < 0 or inclusion > 1 or log_prob > 1e-6").isEmpty()


def test_segmentations_do_not_depend_on_the_texts_around(spark, docs, monkeypatch):
    draws = lambda rows: {(r.doc_id, r.sample): r.ids for r in segmentations.sample_segmentations(rows).collect()}
    together = draws(docs.coalesce(1))
    monkeypatch.setattr(segmentations, "SLICE_BYTES", 256)
    assert draws(docs.repartition(5)) == together


def test_document_segmentations_tell_what_they_decode_to(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {r[0]: hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows}
    got = segmentations.document_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == set(want) and all(r.text_sha256 == want[r.doc_id] for r in got)


def test_long_pieces_and_long_words(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    long = max(range(model.get_piece_size()), key=lambda i: len(model.id_to_piece(i).replace("▁", " ").encode()))
    texts = [model.id_to_piece(long).replace("▁", " ").strip(), "example" * 300, "\U00013000" * 500]
    docs = spark.createDataFrame([(i, texts[i % 3]) for i in range(60)], "doc_id long, text string")
    got = segmentations.decode_pieces(segmentations.sample_segmentations(docs)).collect()
    assert len(got) >= 100 and all(r.text == texts[r.doc_id % 3] and np.isfinite(r.log_prob) for r in got)
    assert any(long in r.ids for r in got if r.doc_id % 3 == 0)
    # A long word is not cut anywhere: byte 45 lies within a word that is nearly always one piece.
    ends = [np.cumsum([len(model.id_to_piece(i)) for i in r.ids]).tolist() for r in got if r.doc_id % 3 == 1]
    assert any(45 not in x for x in ends)


def test_quality_rules(docs, rows):
    got = {r.doc_id: r for r in robust_outliers.quality_rules(docs).collect()}
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in words_of(text)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words)) and not (row.base_failed and row.kept)


def test_small_groups_keep_their_own_normal(spark):
    """Made-up texts: symbols are normal in one language and junk in the other, also in sources with few texts."""
    pick = random.Random(9)
    words = [a + b for a in "ka mo ri tu sel van".split() for b in "do pen lis gar mut fo".split()]
    say = lambda mark: " ".join(pick.choice(words) + mark for _ in range(pick.randint(30, 80)))
    kinds = [("en", "large", "")] * 60 + [("code", "large", "#")] * 60 + [("en", "small", "")] * 5 + [("code", "small", "#")] * 5
    kinds += [("en", "large", "#"), ("en", "small", "#")]
    docs = spark.createDataFrame([(i, say(mark), lang, source) for i, (lang, source, mark) in enumerate(kinds)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in robust_outliers.quality_rules(docs).where("not kept").collect()} == {130, 131}


def test_license_notices(spark):
    texts = [(1, "Released under the MIT License."), (2, "CC BY-NC 4.0, cc by nc"), (3, "released undr the mit licence"), (4, None), (5, "the mit"), (6, "x under the MIT\nlicense")]
    got = {r.doc_id: r for r in license_notices.scan_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].base_labels) == (1, 1, "mit")
    assert (got[2].n_base, got[2].first_word, got[2].last_word) == (2, 0, 5)
    assert (got[3].n_base, got[3].labels, got[3].first_word) == (0, "mit", None) and 0 < got[3].score < 1
    assert (got[4].n_words, got[4].score, got[5].labels, got[6].first_word) == (0, 0.0, "", 1)


def test_names_and_versions_of_licenses_are_exact(spark):
    want = {
        "under the MPL license": "", "apache license version 1 1": "", "licensed under the apache license version 1.0": "",
        "licensed under the apache license, version 2.0": "apache-2", "licenced under the apache license": "apache-2", "licensed under the apache license v1": "",
        "undr the mit licence": "mit", "undr teh mit licence": "", "gnu leser general public license": "", "gnu general publik license": "gpl", "mozila public license": "mpl",
    }
    got = license_notices.scan_notices(spark.createDataFrame([(i, f"Released {x} today.") for i, x in enumerate(want)], "doc_id long, text string"))
    assert [r.labels for r in got.orderBy("doc_id").collect()] == list(want.values())


def test_bounded_edits_equal_a_search_of_all_spans():
    """Made-up notices with random edits, against the edit distance of every span of words."""

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    pick = random.Random(4)
    notice = license_notices.Notice("mozilla public license", "mpl")
    for _ in range(300):
        text = list("mozilla public license")
        for _ in range(pick.randint(0, 4)):
            at = pick.randrange(len(text))
            text[at : at + 1] = pick.choice([[], [pick.choice("aeiou")], [text[at], pick.choice("xyz")]])
        words = ["some", *"".join(text).split(), "other"]
        least = min(distance(" ".join(words[i:j]), "mozilla public license") for i in range(len(words)) for j in range(i + 1, len(words) + 1))
        found = license_notices.find_notices(f" {' '.join(words)} ".encode(), [notice])
        assert [x[2] for x in found] == ([least] if least <= notice.errors else []), words


def test_near_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 16))
    vectors[100:140] = vectors[0] + draw.normal(size=(40, 16)) * 0.3
    vectors[200:220] = vectors[5]
    vectors[7] = 0
    rows = [(i * 2, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0] * 15 + [None]), (902, [float("nan")] * 16)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(unit))
    for _ in unit:
        group = np.array([min(group[i], group[near[i]].min(initial=len(unit))) for i in range(len(unit))])
    assert [(got[2 * i].n_links, got[2 * i].component_id) for i in range(len(unit))] == [(near[i].sum(), 2 * group[i]) for i in range(len(unit))]
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902))


def test_vectors_meet_once_per_group_however_many_cells(spark, monkeypatch):
    """Made-up vectors in several groups and cells; a huge table has no more cells, so its vectors are not copied more."""
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 64)
    draw = np.random.default_rng(9)
    vectors = (draw.normal(size=(40, 12))[draw.integers(40, size=400)] + draw.normal(size=(400, 12)) * 0.25).astype(np.float32)
    assert len(near_vectors.Subspaces(vectors, 10**9).pivots[0]) <= 8
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert got == dict(enumerate((unit @ unit.T >= 0.9).sum(axis=1) - 1))


def test_vectors_at_the_edge_of_a_block_are_linked_once():
    """Pairs that differ in the first block only, by its budget give or take a rounding error."""
    draw = np.random.default_rng(6)
    spaces = near_vectors.Subspaces(draw.normal(size=(2000, 16)), 2000)
    one = draw.normal(size=(1000, 16))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    first = spaces.blocks[0]
    one = one[(one[:, first] ** 2).sum(1) > 0.1]
    other, a, b = one.copy(), one[:, first[0]], one[:, first[1]]
    budget = spaces.budgets[0] * (1 + draw.normal(size=len(one)) * 1e-6)
    angle = np.arccos(np.clip(1 - budget / 2 / (a**2 + b**2), -1, 1))
    other[:, first[0]], other[:, first[1]] = a * np.cos(angle) - b * np.sin(angle), a * np.sin(angle) + b * np.cos(angle)
    vectors = (np.stack([one, other], axis=1).reshape(-1, 16) @ spaces.axes.T).astype(np.float32)
    rows = pd.DataFrame({"vector": [x.tobytes() for x in vectors], "id": np.arange(len(vectors)), "copies": 1, "home": True})
    both = pd.concat([rows.assign(owner=True), rows.assign(owner=False)])
    found = pd.concat([near_vectors._compare(both.assign(part=i), spaces) for i in range(len(spaces.blocks))])
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = np.bincount(found.a, found.links, len(vectors))
    assert (links == (unit @ unit.T >= 0.9).sum(axis=1) - 1).all()


def test_classifiers_on_held_out_rows(spark):
    """Made-up labels: insults make a text toxic, symbols after each word make it bad."""
    pick = random.Random(8)
    words = [a + b for a in "ka mo ri tu sel van".split() for b in "do pen lis gar mut fo".split()]
    rows, labels = [], []
    for i in range(900):
        text = [pick.choice(words) for _ in range(pick.randint(20, 80))]
        toxic, bad = i % 5 == 0, i % 7 == 0
        for word in pick.sample(["moron", "scum", "brukka", "idiot"], 3) * toxic:
            text[pick.randrange(len(text))] = word
        rows.append((i, " ".join(x + "%%%" * bad for x in text)))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000, None), (1001, "")]
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    toxicity = toxicity_votes.score_toxicity(docs, toxicity_votes.learn_toxicity(docs, known))
    quality = quality_neighbours.score_quality(docs, quality_neighbours.learn_quality(docs, known))
    for scored, target, parts, held in ((toxicity, "toxic", 5, 0), (quality, "quality", 3, 1)):
        assert scored.count() == 902 and scored.where("score is null or score < 0 or score > 1").isEmpty()
        out = scored.join(known, "doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held)
        assert out.where(F.col("predicted") == F.col(target)).count() >= 0.95 * out.count()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [passages.drop_repeated_passages(docs), line_runs.drop_repeated_lines(docs), weighted_minhash.near_duplicates(docs), packing.pack_documents(docs), segmentations.sample_segmentations(docs), robust_outliers.quality_rules(docs), license_notices.scan_notices(docs), near_vectors.near_vectors(vectors)]
    results += [toxicity_votes.score_toxicity(docs, toxicity_votes.learn_toxicity(docs, labels)), quality_neighbours.score_quality(docs, quality_neighbours.learn_quality(docs, labels))]
    assert all(x.isEmpty() for x in results)
