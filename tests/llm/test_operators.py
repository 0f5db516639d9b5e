"""Small tables with known answers, odd rows included, for the training-data operators."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import (language_id, license_scan, main_text, near_duplicates, quality_outliers, queries, repeated_lines,
                         repeated_passages, sentencepiece_codec, source_mix, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, kept string"


def docs(spark, *texts, lang="en"):
    """Documents 0, 1, ...; the last two columns have names that results use too."""
    return spark.createDataFrame([(k, t, lang, "web", "own", "own") for k, t in enumerate(texts)], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


OPERATORS = {
    "lines": repeated_lines.remove_repeated_lines,
    "passages": repeated_passages.remove_repeated_passages,
    "near duplicates": near_duplicates.near_duplicate_groups,
    "quality": quality_outliers.quality_verdicts,
    "licenses": license_scan.scan_licenses,
    "languages": lambda d: language_id.identify(d, language_id.train(d)),
    "tokens": lambda d: sentencepiece_codec.encode_documents(d, queries.model_path()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(spark, name):
    assert OPERATORS[name](docs(spark).limit(0)).count() == 0
    odd = [(None, "no id", "en", None, "x", "x"), (1, None, None, None, None, None), (2, "", "en", "web", "x", "x"), (2, "", "en", "web", "x", "x"),
           (3, " \n\n ", None, "web", "x", "x"), (4, "long " * 50_000, "en", "web", "x", "x")]
    result = OPERATORS[name](spark.createDataFrame(odd, SCHEMA))
    assert result.count() == len(odd)


def test_repeated_lines(spark):
    result = by_id(repeated_lines.remove_repeated_lines(docs(
        spark, "a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", "c\nd\ne", "m\nm\nm\nm",
    )), "text", "n_lines", "n_removed")
    assert result == {0: ("a\nb\nc\nd", 4, 0), 1: ("x\ny", 6, 4), 2: ("a\nb", 2, 0), 3: ("c\nd\ne", 3, 0), 4: ("m", 4, 3)} or result[4] == ("", 4, 4)
    # The second window m m m repeats the first and covers lines 2 to 4.
    assert result[4] == ("m", 4, 3)


@pytest.mark.parametrize("map_bits", [repeated_lines.MAP_BITS, 8])
def test_repeated_lines_match_brute_force(spark, monkeypatch, map_bits):
    monkeypatch.setattr(repeated_lines, "MAP_BITS", map_bits)  # 8 bits are soon full
    rng, texts = random.Random(5), []
    for _ in range(120):
        texts.append("\n".join(rng.choice("abcde" if rng.random() < 0.7 else words(rng.randrange(10**6), 4)) for _ in range(rng.randint(0, 12))))
    seen, want = set(), {}
    for k, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            gone |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        want[k] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    assert any(n for _, _, n in want.values()) and not all(n for _, _, n in want.values())
    assert by_id(repeated_lines.remove_repeated_lines(docs(spark, *texts)), "text", "n_lines", "n_removed") == want


def test_repeated_passages_match_brute_force(spark):
    shared, rng = words(1, 60), random.Random(2)
    texts = []
    for k in range(40):
        own = words(100 + k, rng.randint(0, 80))
        at, start = rng.randint(0, len(own)), rng.randint(0, 30)
        texts.append(" ".join(own[:at] + shared[start : start + rng.randint(15, 30)] + own[at:]))
    texts += [" ".join(shared[:25] * 3), " ".join(shared[:19]), "same " * 30]
    seen, want = set(), {}
    for k, text in enumerate(texts):
        w = text.split()
        gone = set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[k] = (len(w), len(gone), hashlib.sha256(" ".join(x for i, x in enumerate(w) if i not in gone).encode()).hexdigest())
    assert by_id(repeated_passages.remove_repeated_passages(docs(spark, *texts)), "n_words", "n_removed", "kept_sha256") == want


def test_block_index_is_built_from_packed_rows(spark):
    """One row for each block would cost Spark many times the memory of the blocks."""
    n_blocks = 10_000
    batch = pa.record_batch({"text": [" ".join(words(7, 5 * n_blocks))]})
    rows = list(repeated_passages._blocks(iter([batch])))
    assert sum(r.num_rows for r in rows) < n_blocks / 10 and sum(sum(r["n"].to_pylist()) for r in rows) == n_blocks
    a, b, c = (" ".join(words(k, 5)) for k in range(3))
    seen, again, n = repeated_passages._block_index(docs(spark, f"{a} {b}", a, f"{c} {c} {c}").repartition(3).select("text"))
    assert (np.unpackbits(seen).sum(), np.unpackbits(again).sum(), n) == (3, 2, 6)


@pytest.mark.parametrize("partitions", [1, 4])
def test_equal_rows_keep_their_passages(spark, partitions):
    text = " ".join(words(4, 25))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (3, text + " end")], "doc_id long, text string").repartition(partitions)
    result = repeated_passages.remove_repeated_passages(rows).collect()
    assert sorted((r["doc_id"], r["text"], r["n_removed"]) for r in result) == [(1, text, 0), (1, text, 0), (2, "", 25), (3, "end", 25)]


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(3), []
    for family in range(12):
        base = words(family, 120)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = words(rng.randrange(10**6), 1)[0]
            texts.append(" ".join(copy))
    texts += ["One two", "one TWO", "one", "", texts[0].upper()]
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    want = {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}
    assert by_id(near_duplicates.near_duplicate_groups(docs(spark, *texts)), "n_shingles", "component_id", "kept") == want


def test_pairs_just_below_the_least_similarity_stay_few(spark, monkeypatch):
    """Many documents that share two thirds of their text, and a chain of links among them."""
    tested = []
    confirm = near_duplicates._confirm
    monkeypatch.setattr(near_duplicates, "_confirm", lambda pairs, sets: (tested.append(pairs.count()), confirm(pairs, sets))[1])
    common, n = words(20, 150), 400
    texts = [" ".join(common + words(1000 + k, 50)) for k in range(n)]
    own = words(1000, 50)
    texts += [" ".join(common + own[: 50 - 9 * k] + words(3000 + k, 9 * k)) for k in range(1, 4)]
    result = by_id(near_duplicates.near_duplicate_groups(docs(spark, *texts)), "component_id")
    assert {k for k, (group,) in result.items() if group != k} == {n, n + 1, n + 2} and result[n] == (0,)
    assert sum(tested) < 20 * n  # all pairs would be about 200 * n


def test_text_statistics(spark):
    window = "a b c d e f g h"
    result = by_id(quality_outliers.text_statistics(docs(spark, f"{window} x {window} y", "é# &\n\né# &\n ", "a " * 10, None), "doc_id"),
                   "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert result == {0: (18, 18, 0, 0, 16), 1: (4, 6, 4, 1, 0), 2: (10, 10, 0, 0, 10), 3: (0, 0, 0, 0, 0)}


def test_quality_rejects_outliers_only(spark):
    plain = [" ".join(words(k, 60 + k)) for k in range(60)]
    noisy = [" ".join(w + "###$$$" for w in words(k, 80)) for k in range(5)]
    result = by_id(quality_outliers.quality_verdicts(docs(spark, *plain, *noisy, "too short")), "base_failed", "kept")
    assert [result[k] for k in range(66)] == [(False, True)] * 60 + [(False, False)] * 5 + [(True, False)]


def test_languages_of_unseen_texts(spark):
    # Invented words with letters that differ by language.
    def text(letters, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(k, text(letters, k), lang) for k in range(40) for lang, letters in (("aa", "abcde"), ("bb", "cdefg"))]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(1, text("abcde", 900)), (2, text("cdefg", 901)), (3, "123 !"), (4, None)], "doc_id long, text string")
    assert {k: v[0] for k, v in by_id(language_id.identify(unseen, model), "lang_pred").items()} == {1: "aa", 2: "bb", 3: "und", 4: "und"}


def test_languages_match_brute_force(spark, monkeypatch):
    import math
    from collections import Counter

    monkeypatch.setattr(language_id, "GROUP", 2)  # several groups of columns
    # Texts made up of letters that differ by language; one language has no letters to learn from.
    rng = random.Random(1)
    rows = [(k, " ".join("".join(rng.choices(letters, k=4)) for _ in range(9)), lang) for k in range(8) for lang, letters in zip("vwxyz", ("abc", "bcd", "cde", "def", "ab"), strict=True)]
    rows += [(90, "", "u"), (91, None, "t"), (92, "abc", None)]
    models = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [m.languages for m in models] == [["u", "v"], ["w", "x"], ["y", "z"]]
    grams = lambda text: Counter(int(g) for part in language_id._ngrams(text) for g in part)
    seen = {lang: sum((grams(t) for _, t, own in rows if own == lang), Counter()) for lang in "uvwxyz"}
    chance = lambda lang, g: math.log((seen[lang][g] + 0.5) / (seen[lang].total() + 0.5 * language_id.BUCKETS))
    texts = ["abcab", "ded fe", "½ ² ①", "漢", "A", "b"]
    found = by_id(language_id.identify(docs(spark, *texts), models), "lang_pred", "score")
    for k, text in enumerate(texts):
        likely = {lang: sum(n * chance(lang, g) for g, n in grams(text).items()) for lang in seen}
        best = max(likely, key=likely.get)
        want = ("und", 0.0) if k == 2 else (best, 1 / sum(math.exp(v - likely[best]) for v in likely.values()))
        assert found[k] == (want[0], pytest.approx(want[1]))


def test_quality_leaves_documents_of_a_large_group_in_place(spark):
    """Whatever size Spark expects the estimates to have, they travel to the documents."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality_outliers.quality_verdicts(docs(spark, *["word " * 30] * 5))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_held_out_languages_and_quality_of_given_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    given = spark.read.parquet(f"{tables}/documents.parquet")
    judged = queries.document_languages(spark, tables).join(given.select("doc_id", "lang"), "doc_id").where("held_out AND lang_pred != 'und'")
    right, n = judged.where("lang_pred = lang").count(), judged.where("lang IS NOT NULL").count()
    assert right >= 0.97 * n > 0
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    verdicts = queries.document_quality(spark, tables).join(labels, "doc_id").where("NOT base_failed")
    kept = {r["quality"]: (r["n"], r["kept"]) for r in verdicts.groupBy("quality").agg(F.count(F.lit(1)).alias("n"), F.count_if("kept").alias("kept")).collect()}
    assert kept[1][1] >= 0.99 * kept[1][0] and kept[0][1] <= 0.05 * kept[0][0]


def test_licenses(spark):
    result = by_id(license_scan.scan_licenses(docs(
        spark, "x. Released under the MIT License. Again: under the mit-license!", "Licensed under the GNU General Public License, version 3",
        "the gnu in the public park holds a general license", "CC BY-NC 4.0", "MIT",
    )), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert result == {0: (11, 2, 2, 7, "mit", "mit"), 1: (9, 0, None, None, "", "gpl-3"), 2: (10, 0, None, None, "", ""), 3: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), 4: (1, 0, None, None, "", "")}


def test_license_versions_are_told_apart(spark):
    from loglens.llm import license_texts as t

    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
    bsd = ["Copyright (c) 2020, Jane Doe. All rights reserved.", t.BSD_GRANT[0], "1. " + t.BSD_SOURCE[0], "2. " + t.BSD_BINARY[0]]
    endorse = "3. Neither the name of Jane Doe nor the names of its contributors " + t.BSD_ENDORSE[0]
    texts = {
        gnu.format("", 2): "gpl-2", gnu.format("", 3): "gpl-3", gnu.format("Lesser ", "2.1"): "lgpl-2.1", gnu.format("Affero ", 3): "agpl-3",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "gpl-2", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl-3", "See the GNU General Public License.": "gpl",
        "\n".join(bsd): "all-rights-reserved,bsd-2", "\n".join([*bsd, endorse]): "all-rights-reserved,bsd-3", t.BSD_GRANT[0]: "bsd",
        "\n".join(p for p, _ in (t.MIT_GRANT, t.MIT_NOTICE, t.MIT_WARRANTY)).replace("Software", "Program", 1): "mit",
        "general terms of the public license, gnu": "", "x " * 50_000 + gnu.format("", 3): "gpl-3",
    }
    assert by_id(license_scan.scan_licenses(docs(spark, *texts)), "labels") == {k: (label,) for k, label in enumerate(texts.values())}


def test_base_phrases_match_brute_force(spark):
    import re

    rng, vocabulary = random.Random(9), "under the mit license apache version 2 cc by nc x é".split()
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=60)).upper() for _ in range(40)]
    texts += ["Under the MIT-License. under THE mit license2", "cc by nc cc by nc", "É under the mit license"]
    want = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        want[k] = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found})))
    assert by_id(license_scan.scan_licenses(docs(spark, *texts)), "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_source_mix(spark):
    rows = [(k, "some text", "big" if k % 10 else "small") for k in range(20_000)]
    table = spark.createDataFrame([*rows, (-1, None, None)], "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(table, {"big": 1, "small": 1}).cache()
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts.keys() == {"big", "small"} and all(abs(n - 10_000) < 500 for n in counts.values())
    # Poisson with mean 5: the variance of the copies equals the mean.
    small = mixed.where("source = 'small'").groupBy("doc_id").count().toPandas()["count"]
    copies = np.concatenate([small, np.zeros(2000 - len(small))])
    assert abs(copies.mean() - 5) < 0.3 and abs(copies.var() - 5) < 0.7
    again = source_mix.mix_sources(table.repartition(7), {"big": 1, "small": 1})
    assert again.exceptAll(mixed).count() == 0
    assert source_mix.mix_sources(table.limit(0)).count() == 0


def test_sentencepiece_round_trip_and_reference(spark):
    table = docs(spark, "Hello  world\n\tnew <s> line ", "", None, "漢字 😀 é", "  two spaces")
    encoded = sentencepiece_codec.encode_documents(table, queries.model_path())
    assert encoded.where("same_as_reference AND decoded_equal").count() == 5
    back = sentencepiece_codec.decode_documents(encoded, queries.model_path())
    assert by_id(back, "text") == by_id(table, "text")


def test_new_words_are_encoded_as_few_texts():
    """A call for each word took most of the time."""
    with open(queries.model_path(), "rb") as f:
        codec = sentencepiece_codec.Codec(f.read())
    real, given = codec.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return real.encode_batch_fast(texts, **options)

    codec.tokenizer = Counting()
    # Made up for this test: runs of spaces, markers, control pieces and characters that no piece has.
    odd = [" ", "  ", "▁", "\n", "\t", "\0", "<s>", "<0x41>", "漢", "😀", "e\u0301", '"},', "1234"]
    rng = random.Random(3)
    texts = [" ".join(words(k, 50)) + "".join(rng.choices(odd, k=12)) for k in range(100)]
    encoded = codec.encode(texts)
    assert [ids.tolist() for ids, _ in encoded] == codec.reference.encode(texts) and all(same for _, same in encoded)
    assert len(codec.known) > 5000 and len(given) < 100


def test_only_texts_with_a_differing_word_are_told_apart():
    with open(queries.model_path(), "rb") as f:
        codec = sentencepiece_codec.Codec(f.read())
    real = codec.reference

    class Other:
        """Gives one word other ids than the model does."""

        def encode(self, texts):
            return [self.encode(t) for t in texts] if isinstance(texts, list) else real.encode(texts.replace("odd", "even"))

    codec.reference = Other()
    encoded = codec.encode(["one two", "two odd three", "three one"])
    assert [same for _, same in encoded] == [True, False, True]
    assert [ids.tolist() for ids, _ in encoded] == real.encode(["one two", "two odd three", "three one"])


def test_unigram_models_are_rebuilt():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    # A tiny model written by hand for this test.
    proto = pb.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3, 1), ("▁ab", -1, 1), ("a", -2, 1), ("b", -2.5, 1), ("ab", -4, 1), ("ba", -3.5, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = sentencepiece_codec.UNIGRAM
    proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces = True, False
    model = proto.SerializeToString()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = sentencepiece_codec.Codec(model)
    for text in ["ab ba", "aabb", " b  a", "abab ab"]:
        ids, same = codec.encode([text])[0]
        assert same and ids.tolist() == reference.encode(text) and codec.decode(ids) == text


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 8))
    x[40] = x[41] = x[42]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    want = {q: [k for k in np.lexsort((range(300), -np.round(x @ x[q], 12))) if k != q][:20] for q in range(0, 300, 20)}
    assert got == want
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_recall_of_a_partial_visit(spark):
    rng = np.random.default_rng(1)
    # Vectors in loose groups, one of which holds a third; a few are very long.
    centres = rng.normal(size=(40, 24))
    x = centres[np.where(rng.random(6000) < 1 / 3, 0, rng.integers(0, 40, 6000))] + rng.normal(size=(6000, 24))
    x[::997] *= 1e4
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert vector_search.SHARE * len(x) > vector_search.LEAST_ENTRIES  # so not all are visited
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    scores = x[::20] @ x.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    want = {(q * 20, int(k)) for q in range(300) for k in np.argsort(-scores[q], kind="stable")[:20]}
    assert len(found) == len(want) and len(want & set(zip(found["query_id"], found["vec_id"], strict=True))) >= 0.9 * len(want)
    assert np.allclose(found["score"], (x[found["query_id"]] * x[found["vec_id"]]).sum(axis=1), rtol=1e-12)


def test_traversal_visits_the_nearest_pairs_first():
    entries = np.ones((3, 3), int)
    visited = vector_search.traverse(np.array([1.0, 5.0, 3.0]), np.array([2.0, 0.0, 1.0]), entries, 4)
    assert visited == {1: 0.0, 2: 2.0} or visited == {1: 1.0, 2: 1.0}


def test_main_text(spark):
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">Cookies</div>
    <article><h1>A &amp; B</h1><p>one<br>two  <b>three</b><p>four<script>x("</p>")</script><form>mail</form><section id="comments"><p>me too</p></section></article>
    <footer>f</footer></body>"""
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (4, "http://a.example/2", "<p>open <b>end")]
    # A site without telling markup: what every page repeats is template.
    rows += [(10 + k, f"https://b.example/{k}", f"<div><div class=x>All pages say this</div><div class=y>Text {w}</div></div>") for k, w in enumerate(words(5, 12))]
    result = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [result[k] for k in (1, 2, 3, 4)] == ["A & B\none two three\nfour", "", "", "open end"]
    assert [result[10 + k] for k in range(12)] == [f"Text {w}" for w in words(5, 12)]


def main_texts(spark, *pages: tuple[str, str]) -> list[str]:
    """The main texts of pages given as host and body."""
    rows = [(k, f"https://{host}/{k}", f"<html><body>{body}</body></html>") for k, (host, body) in enumerate(pages)]
    return [r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copied_pages_do_not_make_text_template(spark):
    site = lambda w: f"<div><div class=x>All pages say this</div><div class=y>Text {w}</div></div>"
    many = ["copy"] * 30 + words(6, 8)
    pages = [("a.example", site(w)) for w in many] + [("b.example", f"<div><article><p>{w}</p></article></div>") for w in ("one", "two") * 2]
    assert main_texts(spark, *pages) == [f"Text {w}" for w in many] + ["one", "two"] * 2


def test_template_keeps_the_text_of_importance_in_it(spark):
    # The wrapper reads the same on all but four of 40 pages, which hold a part of their own.
    extra = words(7, 4)
    pages = [f"<p>{w}</p><div class=x>All pages say this{f'<div class=z>Only {extra[k]}</div>' if k < 4 else ''}</div>" for k, w in enumerate(words(8, 40))]
    result = main_texts(spark, *(("a.example", page) for page in pages))
    assert [f"Only {w}" in text for w, text in zip(extra, result[:4], strict=True)] == [True] * 4
    assert result[4:] == words(8, 40)[4:]


def test_template_of_a_small_section_of_a_large_site(spark):
    # Five of 300 pages are of a section with a template of its own.
    pages = [f"<p>{w}</p>{'<div class=x>All pages of the section say this</div>' if k < 5 else ''}" for k, w in enumerate(words(9, 300))]
    assert main_texts(spark, *(("a.example", page) for page in pages)) == words(9, 300)


def test_pipeline_runs(spark):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "same_as_reference", "decoded_equal"]
    assert result.count() > 0


@pytest.mark.parametrize("wrapper", ['<div class="content-sidebar-wrap">', '<div class="layout has-sidebar">', '<form action="/page">', '<div class="site comments-open has-ads">', "<div>"])
def test_wrappers_never_lose_an_article(spark, wrapper):
    end = "</form>" if wrapper.startswith("<form") else "</div>"
    article = '<article><h2 id="search-api">Search {0}</h2><p>Text {0}</p><h2 id="social-history">History</h2><div class="share">Share this</div></article>'
    pages = [f'{wrapper}<nav><a href="/">Home</a></nav>{article.format(w)}<aside><article>Another article</article></aside>{end}' for w in words(11, 6)]
    assert main_texts(spark, *((host, page) for host in ("a.example",) for page in pages), ("one.example", pages[0])) == [f"Search {w}\nText {w}\nHistory" for w in [*words(11, 6), words(11, 1)[0]]]


def test_style_tree_changes_what_markup_alone_would_keep(spark):
    # Nothing names the box that all articles repeat.
    pages = [f"<article><p>Text {w}</p><div class=box>Made with care in our town</div><p>Again {w}</p></article>" for w in words(12, 8)]
    assert main_text.main_text(pages[0]).count("\n") == 2
    assert main_texts(spark, *(("a.example", page) for page in pages)) == [f"Text {w}\nAgain {w}" for w in words(12, 8)]


def test_parts_named_like_furniture_go_unless_they_hold_the_page(spark):
    text = "It goes on for quite a while and says many things"
    cases = {
        f'<article><p>{text}</p><ol class="comment-list"><li><article class="comment-body">{text * 9}</article></li></ol></article>': text,
        f'<div><p>{text}</p></div><aside class="related"><article>A teaser</article></aside>': text,
        f'<form><div><p>{text}</p></div></form>': text,
        f'<article><p>{text}</p><form>Your mail</form></article>': text,
        '<div class="cookie-notice"><div class="content">We use cookies</div></div>': "",
    }
    assert [main_text.main_text(page) for page in cases] == list(cases.values())


def test_main_text_of_odd_tables(spark):
    schema = "page_id long, url string, html string, text string, host string, path string"
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0
    deep, long = "<div>" * 2000 + "deep", "<p>" + "word " * 400_000
    rows = [(1, None, deep, "", "", ""), (1, None, deep, "", "", ""), (None, "http://a.example", long, None, None, None), (3, "http://a.example", "<<a <b>x</b", "", "", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["n_chars"] for r in found)[1:] == [4, 4, 1_999_999]
