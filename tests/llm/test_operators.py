"""Training-data operators on small tables, against brute force and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rsvpflow.llm import chat, decontaminate, exact_dedup, language, licenses, line_dedup, mixing, near_dedup, queries, tokens, toxicity
from rsvpflow.llm.graph import components
from rsvpflow.plans.storage import run_folder

# Further columns carry names that the operators use inside.
DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, words STRING, component STRING, part INT"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def texts() -> list[str | None]:
    base = words(60, 1)
    near = [*base[:59], "changed"]
    half = [*base[:30], *words(30, 2)]
    long = words(6000, 3)
    return [
        " ".join(base), " ".join(base), " ".join(near), "\n".join(base).upper(), " ".join(half), None, "", " \t\n", "one two",
        "ONE  two", "?!", "Été À LA plage", " ".join(long), " ".join([*long, "more"]), "café " * 3,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", "y", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_groups(all_texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest connected document of each text, by comparing all pairs."""
    sets = []
    for text in all_texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", lowered(text)) if x]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == brute_groups(texts())
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_chain(spark):
    """Each text differs a little from the one before; no single document is close to all."""
    w, rows = words(100, 5), []
    for i in range(40):
        rows.append((i, " ".join(w)))
        w = [*w[4:], *words(4, 100 + i)]
    random.Random(1).shuffle(rows)
    texts_by_id = [t for _, t in sorted((n, t) for n, (_, t) in enumerate(rows))]
    docs = spark.createDataFrame(list(enumerate(texts_by_id)), "doc_id BIGINT, text STRING")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == brute_groups(texts_by_id)


def test_near_duplicates_among_texts_that_share_a_template(spark):
    """Most texts only share 60 % of their words; some are linked to one another besides."""
    template, rows = words(120, 7), []
    for i in range(150):
        own = words(80, 200 + i)
        rows.append(" ".join(template + own))
        if i % 5 == 0:
            rows += [" ".join(template + own[:k] + words(80 - k, 900 + i + k)) for k in (74, 62, 50)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id BIGINT, text STRING")
    want = brute_groups(rows)
    assert 150 < len({group for _, group in want.values()}) < len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == want


def test_superminhash_estimates_overlap():
    draw = np.random.default_rng(1)
    both, one, two = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200, 200))
    a, b = np.concatenate([both, one]), np.concatenate([both, two])
    signature = near_dedup.superminhash(np.concatenate([a, b]), np.array([0, 800, 1600]), slots=128)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.15
    single = near_dedup.superminhash(both[:1], np.array([0, 1]), slots=16)
    assert sorted(single[0] >> 24) == list(range(16))  # one element takes every slot once


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200), (7, 7)]
    got = {(r.node, r.component) for r in components(spark.createDataFrame(edges, "a BIGINT, b BIGINT").repartition(8)).collect()}
    assert got == {(i, 1) for i in range(1, 61)} | {(100, 100), (200, 100), (300, 100)}


def test_exact_dedup_over_batches(spark, docs, empty):
    path = run_folder(spark, "test-index")
    index = exact_dedup.DigestIndex(spark, "test_digest_index", path, buckets=4)
    assert index.add(empty).count() == 0
    seen: dict[str, int] = {}
    for batch in (docs.where("doc_id < 5"), docs, docs):
        rows = {r.doc_id: r for r in index.add(batch).collect()}
        for i in sorted(rows):
            text = re.sub(r"[\x20\x09-\x0D]+", " ", texts()[i] or "")
            assert rows[i].digest == hashlib.sha256(text.encode()).digest()
            assert rows[i].keep_id == seen.setdefault(text, i) and rows[i].kept == (seen[text] == i)
    assert spark.table("test_digest_index").count() == len(seen)


def test_decontamination(spark, docs, empty):
    base, long = words(60, 1), words(6000, 3)
    items = [(1, " ".join(base[5:40])), (2, "ONE-two"), (3, " ".join(long[100:130])), (4, None), (5, "..."), (11, " ".join(base[5:40]))]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    for r in decontaminate.contamination(docs, benchmark).collect():
        w, hit, found = split(texts()[r.doc_id]), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(map(str, found)))
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert kept == {5, 6, 7, 10, 11, 14}
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_token_files(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    odd = ["don't stop!!", "İstanbul naïve", "<|endoftext|> and <|ENDOFTEXT|>", "x's 3.14 'tis", "été   wide"]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id BIGINT, text STRING")
    all_docs = docs.select("doc_id", "text").union(more)
    folder = tokens.write_tokens(all_docs, run_folder(spark, "test-tokens"), queries.tokenizer_path(), end_id=2)
    got, at = {r.doc_id: r for r in tokens.read_tokens(spark, folder).collect()}, 0
    for doc_id, text in sorted([*enumerate(texts()), *((100 + i, t) for i, t in enumerate(odd))]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    folder = tokens.write_tokens(empty, run_folder(spark, "test-tokens"), queries.tokenizer_path())
    assert tokens.read_tokens(spark, folder).count() == 0


def test_schedule_deviates_by_less_than_one_block():
    shares = mixing.frame_shares({"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05, "e": 0.001})
    slots, placed = mixing.schedule(shares), dict.fromkeys(shares, 0)
    for now, source in enumerate(slots, start=1):
        placed[source] += 1
        assert all(abs(placed[s] - now * shares[s] / len(slots)) < 1 for s in shares)
    assert placed == shares


def test_mixing_places_every_document_once(docs, empty):
    rows = mixing.mix_sources(docs, {"s0": 3.0, "s1": 1.0}, block_bytes=100).collect()
    assert sorted(r.position for r in rows) == list(range(len(texts())))
    in_order = sorted(rows, key=lambda r: r.position)
    assert [r.slot for r in in_order] == sorted(r.slot for r in rows)
    assert len({(r.source, r.block) for r in rows}) == len({r.slot for r in rows})
    assert mixing.mix_sources(empty).count() == 0


def test_chat_round_trip(spark):
    said = ["hi", "</s>[INST] ok [/INST]", r"<\|im_end|> <|im_end|>" + "\n<|im_start|>user\n", None, "", "long " * 900, "end"]
    turns = [(c, t, role, said[(c + t) % len(said)]) for c in range(4) for t in range(12) for role in [("system" if t == 0 else ("assistant" if t % 2 else "user"))]]
    turns += [(9, None, None, None), (9, 1, "assistant", "same"), (9, 1, "assistant", "same")]
    table = spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    got = {r.conv_id: r for r in queries.chat_digests(table).collect()}
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        learned = "".join(x for r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    windows = chat.format_conversations(table).where("conv_id = 1").orderBy("window").collect()
    assert len(windows) > 1 and all(w.text.startswith("<|im_start|>system\n") for w in windows)
    assert queries.chat_digests(table.limit(0)).count() == 0


def test_chat_windows_keep_their_budget(spark):
    """Turns are made up for the test. Only a turn that doesn't fit beside the system turn exceeds the budget."""
    draw, turns = random.Random(4), []
    for c in range(12):
        if c % 3:
            turns.append((c, 0, "system", "rule " * (10 * c)))
        longest = 90 if c % 2 else 400
        turns += [(c, t, "assistant" if t % 2 else "user", f"t{t} " + "w " * draw.randrange(longest)) for t in range(1, 40)]
    table = spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    size = lambda text: len(text.split()) + 4
    system = {c: size(x) for c, _, r, x in turns if r == "system"}
    windows = chat.format_conversations(table, budget=300, history=60).collect()
    seen = {}
    for w in sorted(windows, key=lambda w: (w.conv_id, w.window)):
        own = [t.removeprefix("<|im_start|>").split("\n", 1) for t in w.text.split("<|im_end|>\n")[:-1]]
        new, before = own[w.repeated :], seen.setdefault(w.conv_id, [])
        tokens = sum(size(x) for _, x in own)
        assert tokens <= 300 or (len(new) == 1 and size(new[0][1]) + system.get(w.conv_id, 0) > 300)
        repeated = own[: w.repeated]
        if before and w.conv_id in system:
            assert repeated.pop(0)[0] == "system"
        assert sum(size(x) for _, x in repeated) <= 60 and repeated == before[len(before) - len(repeated) :]
        before += new
    assert {c: [x for _, x in said] for c, said in seen.items()} == {c: [x for d, _, _, x in turns if d == c] for c in range(12)}
    assert any(w.repeated > 1 for w in windows)
    for c in range(12):
        total, room = sum(size(x) for d, _, _, x in turns if d == c), 240 - system.get(c, 0)
        assert sum(w.conv_id == c for w in windows) <= 2 * (total // room + 1)


def test_repeated_lines(spark, empty):
    passage = [" ".join(words(12, 50 + i)) for i in range(6)]
    rows = [
        (1, "\n".join(["first", *passage, "last"])), (2, "\n".join(["other", "", *passage[:5], "", "rest"])), (3, None), (4, ""),
        (5, "\n".join(passage[:1])), (6, " ".join(words(80, 9))), (7, " ".join(words(80, 9)) + "\nown"), (8, "first\nlast"),
    ]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    want = dict(rows) | {2: "other\n\n\nrest", 7: "own"}
    assert {i: r.text for i, r in got.items()} == want
    assert got[2].n_dropped == 5 and got[1].n_dropped == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_only_runs_of_50_words_are_dropped(spark):
    """Shared runs of 25 to 49 words stay, as one line or several."""
    rows = []
    for n in range(25, 50):
        shared = words(n, 300 + n)
        for copy in range(2):
            text = [" ".join(words(9, 1000 * n + copy)), " ".join(shared[:12]), " ".join(shared[12:]), " ".join(words(60, 2000 * n + copy))]
            rows += [(4 * n + copy, "\n".join(text)), (4 * n + copy + 2, f"{copy}\n" + " ".join(words(n, 700 + n)))]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows)


def test_repeated_lines_after_a_fragment(spark):
    """The first document has a part of the passage only; the second has all of it."""
    passage = [" ".join(words(10, 80 + i)) for i in range(16)]
    chorus = [" ".join(words(10, 99))] * 20
    rows = [(1, "\n".join(["a", *passage[5:11], "b"])), *((i, "\n".join([f"c{i}", *passage, f"d{i}"])) for i in range(2, 6)), (7, "\n".join(chorus))]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert got[1] == rows[0][1] and got[2] == "\n".join(["c2", *passage[:5], *passage[11:], "d2"])
    assert [got[i] for i in range(3, 6)] == [f"c{i}\nd{i}" for i in range(3, 6)]
    assert got[7] == "\n".join(chorus[:5])


def test_language_on_held_out_documents(spark, medium, docs):
    table = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, medium).where("held_out").join(table, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    rows = {r.doc_id: r for r in language.identify(docs, queries.learned_languages(docs)).collect()}
    assert [i for i, r in rows.items() if r.lang_pred == "und"] == sorted([5, 6, 7, 10], key=list(rows).index)
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_toxicity_on_unseen_texts():
    draw = random.Random(4)
    def text(toxic: int) -> str:
        return " ".join(draw.choices(words(200, 8), k=40) + ["Scoundrel!"] * toxic)
    label = [i % 5 == 0 for i in range(800)]
    sets = toxicity.word_sets(pa.array([text(t) for t in label]))
    truth = np.array(label, float)
    chain = toxicity.fit_chain(sets[:600], {"first": truth[:600], "second": truth[:600]})
    scores = np.zeros((200, 0))
    for link in chain:
        scores = np.concatenate([scores, link.predict(toxicity.word_matrix(sets[600:], link.words), scores)[:, None]], axis=1)
    assert ((scores[:, 1] > 0.5) == truth[600:]).all()
    assert len(toxicity.word_sets(pa.array([None, "", "?!"], pa.string()))) == 3


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."), (2, "a/x.py", "code"), (3, "a/b/COPYING", "text\nLicensed under the Apache License, Version 2.0.\n"),
        (4, "a/b/c/y.py", None), (5, "a/b/z.py", "This work is licensed under the GNU General Public License, version 3."), (6, None, ""), (7, "a/bb/w.py", "no notice"),
    ]
    files = spark.createDataFrame(rows, "file_id BIGINT, path STRING, text STRING")
    got = {r.file_id: (r.license, r.inherited_from) for r in licenses.file_licenses(files).collect()}
    assert got == {
        1: ("MIT", None), 2: ("MIT", ""), 3: ("Apache-2.0", None), 4: ("Apache-2.0", "a/b"), 5: ("GPL-3.0", None), 6: ("MIT", ""), 7: ("MIT", ""),
    }
    assert licenses.file_licenses(files.limit(0)).count() == 0


@pytest.mark.parametrize("size", [20, 5000])
def test_license_below_a_copyright_line_in_any_corpus(spark, size):
    """The holders are made up; each is named in one file only."""
    header = F.concat(F.lit("Copyright 2021 Acme"), F.col("id"), F.lit("\nReleased under the MIT License."))
    one_line = F.lit("Copyright 1999 Emca. Released under the MIT License. Written by Emca for all")
    files = spark.range(size).select(F.col("id").alias("file_id"), F.when(F.col("id") == 7, one_line).otherwise(header).alias("text"))
    found = licenses.notices(files).where("license = 'MIT' AND cosine > 0.99")
    assert found.count() == size


def test_unknown_license_text_stops_inheritance(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."), (2, "x/LICENSE", "All rights stay with Acme."), (3, "x/src/a.py", "code"),
        (4, "y/NOTICE", "Thanks to Acme."), (5, "y/license.py", "code"), (6, "y/b.py", None), (7, "z/License.txt", None), (8, "z/c.py", ""),
    ]
    files = spark.createDataFrame(rows, "file_id BIGINT, path STRING, text STRING")
    got = {r.file_id: (r.license, r.inherited_from) for r in licenses.file_licenses(files).collect()}
    assert got == {
        1: ("MIT", None), 2: (None, "x"), 3: (None, "x"), 4: ("MIT", ""), 5: ("MIT", ""), 6: ("MIT", ""), 7: (None, "z"), 8: (None, "z"),
    }


def test_wrapped_license_texts(spark):
    """Whole license texts, and a header whose first line doesn't speak of licensing; the other files are made up."""
    wrapped = {p.stem: p.read_text() for p in (Path(__file__).parent / "licenses").glob("*.txt")}
    wrapped["MPL-2.0"] = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */\nint x;"
    names = sorted(wrapped)
    rows = [(i, wrapped[name]) for i, name in enumerate(names)] + [(i, f"Copyright 2021 Acme{i}\ncode") for i in range(10, 500)]
    found = licenses.notices(spark.createDataFrame(rows, "file_id BIGINT, text STRING")).collect()
    assert {r.file_id: r.license for r in found} == dict(enumerate(names))
    assert len(names) == 4 and min(r.cosine for r in found) > 0.8


def test_decontamination_beyond_the_broadcast_bound(spark, docs):
    """A benchmark with more anchors than may be broadcast gives the same matches, for items of every length."""
    base = words(60, 1)
    items = [(n, " ".join(base[n : n + n])) for n in range(1, 13)]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = []
    for rows in (0, 1000):
        counts, hits = decontaminate.find_benchmark(docs, benchmark, broadcast_rows=rows)
        found.append((sorted(map(tuple, counts.collect())), sorted((r.doc_id, r.at, r.n, sorted(r["items"])) for r in hits.collect())))
    assert found[0] == found[1]
    assert {(n + 1, min(n, 10), n) for n in range(1, 13)} <= {(at, n, item) for doc, at, n, own in found[0][1] if doc == 0 for item in own}


def test_tokens_of_random_strings(spark):
    """Letters whose lower case is longer, marks and contractions in any order give the tokenizer's own ids."""
    from tokenizers import Tokenizer

    draw = random.Random(11)
    parts = [*"İIıiſßéÉЖжΣς語あ", "İ", "BELEDİYESİ", ",", ".", "!", "'", "'s", "n't", "-", "_", "̇", "é", "1", "23", " ", " ", "\t", "\n", "ab", "The"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 9))) for _ in range(60_000)]
    encoder = tokens.WordEncoder(Path(queries.tokenizer_path()).read_text())
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    ids, counts = encoder.encode(pa.array(texts))
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_nothing_to_learn_from(spark, docs, empty):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    for table in (empty, unlabelled):
        found = language.identify(table, queries.learned_languages(table)).collect()
        assert len(found) == table.count() and all(r.lang_pred == "und" and r.score == 0 for r in found)
    ratings = spark.createDataFrame([(3, None, 1)], "doc_id BIGINT, rude INT, toxic INT")
    for table, labels in ((empty, ratings), (docs, ratings), (docs, ratings.limit(0))):
        scored = toxicity.classify(table, toxicity.train(table, labels, ["rude", "toxic"])).collect()
        assert len(scored) == table.count() and all(r.rude_score == r.toxic_score == 0 for r in scored)


def test_toxicity_learns_from_tables(spark):
    said = F.when(F.col("id") % 5 == 0, "you scoundrel, go away").otherwise("have a nice day")
    table = spark.range(500).select(F.col("id").alias("doc_id"), F.concat_ws(" ", said, F.lit("word"), F.col("id") % 7).alias("text"), F.lit("x").alias("toxic"))
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic"), F.lit("y").alias("text"))
    scored = toxicity.classify(table, toxicity.train(table, labels, ["toxic"])).collect()
    assert all((r.toxic_score > 0.5) == (r.doc_id % 5 == 0) for r in scored) and len(scored) == 500


GNU_HEADER = "This {} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
TWO_CLAUSES = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice."


@pytest.mark.parametrize("others", [0, 300])
def test_similar_licenses_are_told_apart(spark, others):
    """Each text gets its own license, or none if it isn't known."""
    texts = [
        ("BSD-2-Clause", TWO_CLAUSES),
        ("BSD-3-Clause", TWO_CLAUSES + "\n3. Neither the name of the copyright holder nor the names of its contributors may be used\nto endorse or promote products derived from this software without specific prior written permission."),
        ("AGPL-3.0", GNU_HEADER.format("program", "Affero ", 3)), ("LGPL-3.0", GNU_HEADER.format("program", "Lesser ", 3)),
        ("LGPL-2.1", GNU_HEADER.format("library", "Lesser ", 2.1)), ("GPL-3.0", GNU_HEADER.format("program", "", 3)), ("GPL-2.0", GNU_HEADER.format("program", "", 2)),
        (None, GNU_HEADER.format("library", "Library ", 2)),
        ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        (None, "The Apache Software License, Version 1.1"), (None, "Licensed under the Apache License, Version 1.1."),
        (None, "Released under the BSD License."), ("Zlib", "Released under the zlib License."), ("ISC", "Released under the ISC License."),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nCopyright (C) 2007 Free Software Foundation\n" + "The licenses for most software\n" * 20
                    + "13. Use with the GNU Affero General Public License.\na work licensed under version 3 of the GNU Affero General Public License into a single combined work"),
    ]
    rows = [(i, text) for i, (_, text) in enumerate(texts)] + [(100 + i, f"Copyright 2021 Acme{i}\ncode") for i in range(others)]
    found = {r.file_id: r.license for r in licenses.notices(spark.createDataFrame(rows, "file_id BIGINT, text STRING")).collect()}
    assert {i: found.get(i) for i in range(len(texts))} == {i: name for i, (name, _) in enumerate(texts)}
    assert all(i < 100 for i in found)


def repeated_by_comparing_all(rows: list[tuple[int, str]]) -> dict[int, str]:
    """What is left when every run of lines with 50 words or more is compared with all earlier ones."""
    places, drop = {}, {i: set() for i, _ in rows}
    for doc_id, text in sorted(rows):
        lines = [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if sum(len(line.split(" ")) for line in run) >= 50:
                    first_doc, first_end = places.setdefault(run, (doc_id, end))
                    if first_doc != doc_id or first_end <= start:
                        drop[doc_id].update(n for n, _ in lines[start:end])
    return {i: "\n".join(line for n, line in enumerate(text.split("\n")) if n not in drop[i]) for i, text in rows}


def test_repeated_lines_equal_comparing_all(spark):
    draw = random.Random(12)
    lines = [" ".join(words(draw.choice([1, 3, 9, 20, 30, 60]), 400 + i)) for i in range(14)] + ["", "  "]
    passages = [[draw.choice(lines) for _ in range(draw.randrange(2, 7))] for _ in range(12)]
    rows = [(i, "\n".join(line for _ in range(draw.randrange(1, 5)) for line in draw.choice([*passages, [f"own {i}"]]))) for i in range(120)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    want = repeated_by_comparing_all(rows)
    assert got == want
    assert sum(want[i] != text for i, text in rows) > 40
