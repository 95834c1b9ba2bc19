"""Corpus operators on small made-up texts, against plain Python versions of what they compute."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from refundlens.llm.chat import repaired_chats
from refundlens.llm.encoding import BATCH_CHARS, Encoder, Merging, SharedVocabulary, score_range, with_token_ids
from refundlens.llm.exact_duplicates import directory, drop_exact_duplicates, exact_duplicates
from refundlens.llm.fingerprints import edited_fingerprints
from refundlens.llm.licenses import LicenceModel, fit_licences, licence_notices
from refundlens.llm.mixing import mix_sources, mixture
from refundlens.llm.near_duplicates import near_duplicates
from refundlens.llm.personal_data import KINDS, personal_data, span_summary
from refundlens.llm.pipeline import without_near_copies
from refundlens.llm.token_counts import token_count
from refundlens.llm.toxicity import fit_toxicity, toxicity
from refundlens.llm.vocabulary import model_path, read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, id string, hash string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: chains of near copies, exact copies, short, empty and null ones."""
    pick = random.Random(3)
    base = [f"w{pick.randrange(500)}" for _ in range(80)]
    rows = [" ".join(base)]
    for _ in range(25):  # each differs from the one before in one word
        base[pick.randrange(80)] = f"n{pick.randrange(10**6)}"
        rows.append(" ".join(base))
    rows += [rows[3].upper(), rows[3], "one two", "One  two", "", None, None, "   ", "x" * 5000, "é ü 梦"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "ab"[i % 2] if i % 5 else None, "x", "y") for i, t in texts], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, parent = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=4).collect()}
    assert found == {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}


def test_a_shared_id_does_not_drop_a_unique_text(spark):
    # Made-up texts: the first two are near copies, the third only shares an id.
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (2, "a text of its own that nobody else wrote"), (None, " ".join([*words, "end"]))]
    kept = without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in kept) == sorted(t for i, t in rows if t != rows[1][1])


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault((t or "").lower(), []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    twice = drop_exact_duplicates(docs.union(docs))
    assert twice.columns == docs.columns
    assert sorted(r.doc_id for r in twice.collect()) == sorted(max(g) for g in groups.values())


def test_directory_splits_overfull_buckets(spark):
    hashes = spark.range(400).select(F.xxhash64("id").alias("hash"))
    slots, depth = directory(hashes, most=50)
    placed = hashes.withColumn("slot", F.shiftrightunsigned("hash", 64 - depth)).join(slots, "slot")
    counts = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert sum(counts) == 400 and max(counts) <= 50 and slots.count() == 2**depth


def test_mixture_keeps_targets_and_limits(docs):
    rows = mixture(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in rows)
    assert sorted(rows) == sorted(mixture(docs).collect())
    assert mix_sources(docs).columns == docs.columns
    assert mix_sources(docs).count() == sum(r.copies for r in rows)


def test_personal_data_equals_plain_search(spark):
    # Made-up addresses and numbers.
    texts = ["mail a.b@c.de,x@y.z_q@w.uk or 10.0.0.1 and 999.1.1.1", "card 4111 1111 1111 1111 tel +49 (30) 1234-5678", "a@b" + ".c" * 9000, "", None]
    texts += ["IBAN DE89370400440532013000", "1" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in span_summary(personal_data(docs)).collect()}
    assert found[0] == "email:5:13,email:14:19,email:19:26,ip:30:38"
    assert found[1] == "card:5:24,phone:29:47"
    assert found[2] == "email:0:18003" and found[3] == found[4] == found[6] == ""
    assert found[5] == "iban:5:27"
    assert [k.name for k in KINDS][:4] == ["email", "ip", "card", "phone"]


def test_edited_fingerprints(docs, texts):
    found = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert len(found) == len(texts)
    assert found[3].fingerprint == found[27].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found.values())


def test_toxicity_learns_held_out_words(spark):
    pick = random.Random(1)
    rows = []
    for i in range(400):
        words = [f"w{pick.randrange(60)}" for _ in range(30)]
        rows.append((i, " ".join(words + ["badword", "worseword"] * 3 * (i % 4 == 0)), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 200"))
    found = toxicity(table, model).where("doc_id >= 200").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.97
    assert fit_toxicity(table.limit(0), table.limit(0)).ids.size == 0


def test_licence_notices_in_usual_wordings(spark):
    # Made-up documents around the usual wordings of licence notices.
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    mit = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation files"
    notices = [
        ("GPL", gpl),
        ("GPL", "Licensed under the GNU General Public License v3.0"),
        ("Apache", "Licensed under the Apache License 2.0"),
        ("MIT", mit),
        ("BSD", " * Redistribution and use in source and binary forms, with or\n * without modification, are permitted provided that"),
        ("MPL", "This Source Code Form is subject to the terms of the Mozilla\nPublic License, v. 2.0."),
        ("CC", "This work is licensed under a Creative Commons\nAttribution 4.0 International License."),
    ]
    pick = random.Random(4)
    plain = lambda: " ".join(pick.choice(["the", "of", "under", "a", "license", "use"] + [f"w{i}" for i in range(60)]) for _ in range(40))
    rows = [(i, f"{plain()}\n \n{notice}\n\n{plain()}") for i, (_, notice) in enumerate(notices)]
    rows += [(100 + i, f"{plain()}\n{notice}\n{plain()}") for i, (_, notice) in enumerate(notices)]
    rows += [(1000 + i, f"{plain()}\n\n{plain()}") for i in range(200)] + [(2000, None), (2001, ""), (2002, " \n\n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in licence_notices(docs, fit_licences(docs)).collect()}
    expected = {i: [(1, family)] for i, (family, _) in enumerate(notices)} | {100 + i: [(0, family)] for i, (family, _) in enumerate(notices)}
    assert found == {i: expected.get(i, []) for i, _ in rows}


def test_licence_threshold_covers_all_paragraphs(spark):
    # Made-up texts: a few outside the fitted sample sound like licences without being notices.
    pick = random.Random(6)
    rows = [" ".join(f"w{pick.randrange(60)}" for _ in range(20)) for _ in range(380)]
    rows += [" ".join(pick.sample(["gnu", "general", "public", "gpl", "redistribute", "program", "w1", "w2"], 8)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = fit_licences(docs, fit_documents=5)
    lowest = LicenceModel(model.weights, 0.5)
    scores = np.concatenate(lowest.false_scores([np.frombuffer(t.encode(), np.uint8) for t in rows]))
    assert model.threshold == pytest.approx(max(0.5, np.quantile(scores, 0.999, method="inverted_cdf")))


def test_licences_in_wordings_without_a_template(spark):
    # Made-up documents; German ones hold the word "mit", which is no licence.
    notices = [
        (["Apache", "MIT"], "Dual licensed under MIT or Apache-2.0"),
        (["MIT"], 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED, INCLUDING BUT NOT LIMITED TO'),
        (["LGPL"], "This package is free software; redistribute it under the terms of the GNU Lesser General Public License, version 2.1"),
        (["LGPL"], "The library comes under the LGPL v3 license"),
        (["GPL"], "You can copy this tool under the GNU General Public License"),
        (["BSD"], "The code is made available under the new BSD license"),
        ([], "Er kam mit dem Hund unter die Brücke und ging mit ihm nach Hause"),
        ([], "Her driving license was renewed under the new terms of the city"),
    ]
    pick = random.Random(5)
    plain = lambda: " ".join(pick.choice(["the", "of", "a", "use", "mit", "und"] + [f"w{i}" for i in range(60)]) for _ in range(40))
    rows = [(i, f"{plain()}\n\n{notice}\n\n{plain()}") for i, (_, notice) in enumerate(notices)] + [(100 + i, plain()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: sorted(n.family for n in r.notices) for r in licence_notices(docs, fit_licences(docs)).collect()}
    assert found == {i: notices[i][0] if i < len(notices) else [] for i, _ in rows}
    assert licence_notices(docs.limit(0), fit_licences(docs.limit(0))).count() == 0


def test_encoding_equals_the_library():
    path = model_path()
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=path), Encoder(read_vocabulary(path))
    pick = random.Random(2)
    texts = ["".join(pick.choice(" aAeèthinr\n\t.,0梦🙂-") for _ in range(pick.randrange(60))) for _ in range(500)] + ["", "a" * 300]
    found = [ids.tolist() for ids in encoder.encode(texts)]
    assert found == library.encode(texts)
    assert [encoder.vocabulary.decode(ids) for ids in found] == library.decode(found)


def test_a_batch_may_end_with_the_last_text():
    encoder = Encoder(read_vocabulary(model_path()))
    filling = "two words " * (BATCH_CHARS // 10 + 1)
    for texts in ([filling], ["one", filling], [filling, "one"], [filling, filling], []):
        assert [len(ids) for ids in encoder.encode(texts)] == [len(encoder.encode([t, ""])[0]) for t in texts]


def test_documents_may_end_with_a_text_that_fills_a_batch(spark):
    rows = [(1, "one two"), (2, None), (3, "two words " * (BATCH_CHARS // 10 + 1))]
    docs, vocabulary = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), read_vocabulary(model_path())
    found = {r.doc_id: r.token_ids for r in with_token_ids(docs, vocabulary).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    assert found == {i: library.encode(text or "") for i, text in rows}


def test_neighbours_stay_apart_as_if_merged_together():
    vocabulary = read_vocabulary(model_path())
    pick, merging = random.Random(8), Merging(vocabulary)
    short = [i for p, i in vocabulary.ids.items() if len(p) < 4]
    pairs = [(pick.choice([-1, *short]), pick.choice(short)) for _ in range(3000)]

    def merged(text):
        """Merges the best pair of neighbours, the leftmost of equal ones, until none is a piece."""
        parts = list(text)
        while found := [(-vocabulary.scores[vocabulary.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in vocabulary.ids]:
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    names = [[vocabulary.pieces[i] for i in pair if i >= 0] for pair in pairs]
    found = merging.stay_apart(*np.array(pairs).T)
    assert found.tolist() == [merged("".join(wanted)) == wanted for wanted in names]
    assert 0 < found.sum() < len(found)


def test_repaired_chats_are_legal(spark):
    # Made-up chat turns.
    rows = [(1, i, r, f"t{i}") for i, r in enumerate(["assistant", "user", "user", "system", None, "user"])] + [(2, 0, "user", None), (None, None, "x", "")]
    rows += [(3, i, pick, "t") for i, pick in enumerate(["user", "assistant"] * 700)]
    found = repaired_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("position").collect()
    assert len(found) == len(rows)
    for chat in (1, 2, 3, None):
        text = "".join(r.rendered for r in found if r.conv_id == chat)
        assert re.fullmatch(r"(s)?(ua)+", "".join(m[0] for m in re.findall(r"<\|(\w+)\|>", text)))
    assert {r.repair for r in found if r.conv_id == 3} == {"keep"}


def test_empty_tables(docs):
    empty = docs.limit(0)
    for operator in (near_duplicates, exact_duplicates, drop_exact_duplicates, mixture, personal_data, edited_fingerprints):
        assert operator(empty).count() == 0
    assert "TOKENIZER_DIR" in os.environ


def test_token_counts_equal_the_best_path(spark):
    vocabulary = read_vocabulary(model_path())
    highest, lowest = score_range(vocabulary)
    pick = random.Random(13)
    texts = ["", None, "the cat", "   spaces  ", "é 梦 ​", *(" ".join("".join(pick.choice("abcdetion ") for _ in range(9)) for _ in range(5)) for _ in range(60))]

    def best(text):
        """Pieces of the best-scored way to cut the marked text; of equal ones that with the longest last piece."""
        total = 0
        for part in vocabulary.parts(text or ""):
            at = [(0.0, 0)] + [None] * len(part)
            for end in range(1, len(part) + 1):
                for start in range(end):
                    piece = vocabulary.ids.get(part[start:end])
                    if piece is None and end - start > 1:
                        continue
                    count = len(vocabulary.unknown_ids(part[start:end])) if piece is None else 1
                    score = lowest - 10 if piece is None else vocabulary.scores[piece]
                    option = (at[start][0] + score, at[start][1] + count)
                    if at[end] is None or option[0] > at[end][0]:
                        at[end] = option
            total += at[-1][1]
        return total

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = table.select("doc_id", token_count(F.col("text"), SharedVocabulary(spark, vocabulary)).alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {i: best(t) for i, t in enumerate(texts)}


def test_mixed_sources_come_near_their_targets(spark):
    # Made-up sources of many documents of very different lengths; one holds most of them.
    pick = random.Random(17)
    rows = [(i, " ".join(["w"] * int(pick.paretovariate(1.2) * 5)), pick.choice("aaaaaabcd")) for i in range(4000)]
    found = mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "abcd":
        own = [r for r in found if r.of_source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(0.05 * own[0].target, max(r.size for r in own))


def test_documents_that_share_an_id_are_mixed_by_source(spark):
    rows = [(1, "a b", "x"), (1, "a b c d e f g h", "y"), (2, "a b", "x"), (3, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {(r.doc_id, r.of_source): r.copies for r in mixture(docs).collect()}
    found = mix_sources(docs).groupBy("doc_id", "source").count().collect()
    assert {(r.doc_id, r.source): r["count"] for r in found} == {k: n for k, n in copies.items() if n}


def test_pipeline_on_small_and_empty_tables(spark, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words).upper(), " ".join([*words, "more"]), None, "", *(f"plain text number {i} of many" for i in range(30))]
    labels = [(i, 1, int(i % 9 == 5)) for i in range(35)]
    for name, keep in (("small", True), ("empty", False)):
        docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts) if keep]
        spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/{name}/documents.parquet")
        marks = spark.createDataFrame(labels if keep else [], "doc_id long, quality int, toxic int")
        marks.write.parquet(f"{scratch}/{name}/labels.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/small")
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    kept = {r.doc_id for r in found.collect()}
    assert len(kept & {0, 1, 2}) <= 1 and kept
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
