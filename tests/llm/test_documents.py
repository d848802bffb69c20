"""Operators over documents, compared with direct computations. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from agora.llm import byte_pairs, decontamination, licenses, line_dedup, quality, simhash, token_counts
from agora.llm.vocabulary import default_vocabulary, read_ranks
from agora.operators import components

WORDS = [f"w{i}" for i in range(400)] + ["Été", "x", "THE"]


def sentence(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


#: Columns named like those that operators add, to see that they don't clash.
SCHEMA = "doc_id bigint, text string, doc bigint, ranges string, _spans string, fingerprint int, print int, _digest int"


def table(spark, texts):
    rows = [(i, t, 0, None, "own", 1, None, 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\n ", "one", sentence(1, 30_000), sentence(2, 80), sentence(2, 80)]


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("ranks", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=read_ranks(default_vocabulary()), special_tokens={})


# --- benchmark passages ---


def test_contamination_equals_a_direct_search(spark):
    items = [(1, sentence(10, 25)), (2, sentence(11, 4)), (3, None), (4, "..."), (None, sentence(12, 12)), (5, sentence(10, 25))]
    texts = [*ODD, "a " + items[0][1].upper() + ", b", items[1][1] + "! " + sentence(13, 50) + " " + items[1][1], items[4][1], items[0][1][:60]]
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")
    pattern, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}
    for key, text in items:
        words = pattern.findall((text or "").lower())
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(key)
    for block_bytes in (decontamination.BLOCK_BYTES, 100):
        found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()}
        for i, text in enumerate(texts):
            words, hit, named = pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set(), set()
            for size in {len(w) for w in windows}:
                for at in range(len(words) - size + 1):
                    if keys := windows.get(tuple(words[at : at + size])):
                        hit.update(range(at, at + size))
                        named.update(str(k) for k in keys if k is not None)
            row = found[i]
            assert (row._words, row._items) == (len(words), sorted(named))
            assert {n for s in row._spans for n in range(s.start, s.end)} == hit
    kept = decontamination.decontaminate(docs, benchmark).collect()
    assert {r._spans for r in kept} == {"own"}
    cleaned = {r.doc_id: r.text for r in kept}
    assert cleaned[7] == "a , b" and cleaned[0] is None and cleaned[4] == texts[4]


def test_benchmark_words_that_share_a_hash(monkeypatch):
    whole = decontamination.find_words

    def weak(data, at):
        starts, ends, hashes = whole(data, at)
        return starts, ends, hashes % 3

    monkeypatch.setattr(decontamination, "find_words", weak)
    text, other = sentence(20, 40), sentence(21, 40)
    phrases = decontamination.phrases_of([("x", text), ("y", " ".join(text.split()[:15]))])
    assert phrases.twins
    data = decontamination.LOWER[np.frombuffer(f"{other} {text} {other}".encode(), np.uint8)]
    starts, ends, hashes = weak(data, np.array([0, len(data)]))
    first, number = decontamination.find_phrases(data, starts, ends, hashes, np.zeros(len(starts), int), phrases)
    assert sorted(first.tolist()) == list(range(40, 71))
    assert {i: phrases.items_of([p]) for i, p in zip(first.tolist(), number.tolist())} == {
        i: {"x", "y"} if i < 46 else {"x"} for i in range(40, 71)
    }


def test_no_documents_and_no_benchmark(spark):
    docs, benchmark = table(spark, ODD), spark.createDataFrame([], "item_id bigint, text string")
    assert {len(r._spans) for r in decontamination.find_contamination(docs, benchmark).collect()} == {0}
    assert decontamination.decontaminate(docs.limit(0), benchmark).count() == 0


# --- repeated lines ---


def test_repeated_runs_go_and_their_first_copy_stays(spark):
    passage, short = "\n".join(sentence(20 + i, 15) for i in range(5)), sentence(30, 20)
    texts = [*ODD[:5], f"new a\n{passage}\nend a", f"{short}\n  {passage}\nlast words", f"{short}\nother", passage, None]
    rows = table(spark, texts)
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(rows).collect()}
    assert kept[5] == texts[5] and kept[6] == f"{short}\nlast words" and kept[7] == texts[7]
    assert kept[8] == "" and kept[9] is None and [kept[i] for i in range(5)] == texts[:5]
    assert line_dedup.without_repeated_lines(rows.limit(0)).columns == rows.columns


def test_texts_under_one_id_are_documents_of_their_own(spark):
    copied, unique = "\n".join(sentence(60 + i, 20) for i in range(4)), "\n".join(sentence(70 + i, 20) for i in range(4))
    rows = [(1, copied), (2, copied), (2, unique), (2, copied), (3, unique)]
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, copied), (2, ""), (2, ""), (2, unique), (3, "")])


def test_every_repeated_run_of_enough_words_is_found(spark):
    rnd = random.Random(4)
    pool = [sentence(100 + i, rnd.choice([1, 3, 10, 30, 60])) for i in range(40)]
    texts = []
    for _ in range(60):
        start = rnd.randrange(30)
        texts.append("\n".join([*rnd.sample(pool, 2), *pool[start : start + rnd.randrange(2, 10)], rnd.choice(pool)]))
    kept = {r.doc_id: r.text.split("\n") for r in line_dedup.without_repeated_lines(table(spark, texts)).collect()}
    seen: set[tuple[str, ...]] = set()
    for i, text in enumerate(texts):
        lines, repeated = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(x.split()) for x in run) >= line_dedup.MIN_WORDS:
                    if run in seen:
                        repeated.update(range(a, b))
                    seen.add(run)
        assert len(kept[i]) <= max(1, len(lines) - len(repeated))
    assert {x for t in texts for x in t.split("\n")} == {x for lines in kept.values() for x in lines if x}


# --- near duplicates ---


def test_fingerprint_by_definition():
    for text in ("", "one", "A b", *(sentence(i, 40) for i in range(5))):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % (1 << 64) == bits


def test_all_fingerprints_within_three_bits_are_linked(spark):
    rnd, prints = random.Random(5), set()
    for _ in range(60):
        centre = rnd.getrandbits(64)
        prints.add(centre)
        for _ in range(6):
            near = centre
            for bit in rnd.sample(range(64), rnd.randrange(1, 6)):
                near ^= 1 << bit
            prints.add(near)
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    for most in (1, 3):
        found = {tuple(r) for r in simhash.near_fingerprints(spark.createDataFrame(signed, "id bigint, print bigint"), most).collect()}
        assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= most}


def plan_after_running(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_groups_are_joined_without_the_drivers_memory(spark):
    docs = table(spark, [sentence(i // 2, 60) for i in range(40)])
    assert "Broadcast" not in plan_after_running(simhash.near_duplicate_groups(docs))
    links = spark.createDataFrame([(2, 1), (3, 2)], "u bigint, v bigint")
    assert "Broadcast" not in plan_after_running(components._small_star(components._large_star(links)))


def test_first_documents_are_kept_without_the_drivers_memory(spark):
    docs = table(spark, [sentence(i // 2, 60) for i in range(40)])
    assert "Broadcast" not in plan_after_running(simhash.without_near_duplicates(docs))


def test_one_document_of_each_group_stays(spark):
    rows = table(spark, ODD)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5}
    kept = simhash.without_near_duplicates(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == {0, 3, 4, 5}
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


def test_one_of_repeated_rows_stays_and_other_texts_of_its_id_too(spark):
    a, b, c = sentence(50, 90), sentence(51, 90), sentence(52, 90)
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (3, c), (4, b), (5, c), (6, None), (6, ""), (0, b), (None, a), (None, a)]
    documents = spark.createDataFrame([(i, t, 7, 8) for i, t in rows], "doc_id bigint, text string, _print int, _digest int")
    kept = simhash.without_near_duplicates(documents)
    assert {(r._print, r._digest) for r in kept.collect()} == {(7, 8)}
    found = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert kept.columns == documents.columns
    assert sorted(found, key=str) == sorted([(0, b), (1, a), (3, c), (6, ""), (None, a), (None, a)], key=str)


# --- quality ---


def test_quality_learns_from_document_labels(spark):
    def junk(i):
        return sentence(i, 60) + " $$$ ***".join(sentence(i, 150).split())

    texts = [junk(i) if i % 2 else sentence(i, 200) for i in range(400)]
    docs = table(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(None, 1), (301, None)], "doc_id bigint, label int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400))
    assert right >= 98 and len(scores) == 407 and all(0 <= s <= 1 for s in scores.values())
    untrained = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.with_quality(docs, untrained).collect()} == {0.5}


def test_a_score_depends_on_one_text_only(spark):
    texts = [sentence(i, 90) for i in range(6)] + [sentence(3, 90), "", "a", "aaaaaaaaaaaaaaaaaaaaa" * 60]
    docs = table(spark, texts).withColumn("score", F.lit("replaced")).repartition(1)
    model = quality.train(docs, spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id bigint, label int"))
    together = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        assert model.score(*quality.encode_passages(data, np.array([0, len(data)])))[0] == pytest.approx(together[i], abs=1e-5)


def test_learning_stops_at_a_number_of_bytes(spark):
    docs = table(spark, [sentence(i, 90) for i in range(20)] + [sentence(99, 5000)] * 20)
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id bigint, label int")
    short = quality.train(docs.where("doc_id < 20"), labels)
    assert np.array_equal(quality.train(docs, labels, most_bytes=9_000).mean, short.mean)
    assert not np.array_equal(quality.train(docs, labels).mean, short.mean)


def test_attention_gradients_lower_the_loss():
    rng = np.random.default_rng(0)
    passages, first = rng.random((60, quality.FEATURES), np.float32), np.arange(0, 61, 3)
    labels = (np.maximum.reduceat(passages[:, 5], first[:-1]) > 0.8).astype(np.float32)
    assert ((quality.fit(passages, first, labels).score(passages, first) >= 0.5) == labels).mean() > 0.9


# --- tokens ---


def test_encoding_equals_the_tokenizer_library_and_decodes(spark, encoding):
    texts = [*ODD, "a" * 5000, " \n\t x\x85y  's 've Ⅷ²\x1c🎉漢字 　z", "<|endoftext|>"]
    encoded = byte_pairs.encode_texts(table(spark, texts), default_vocabulary())
    for row in byte_pairs.decode_ids(encoded, default_vocabulary()).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_counts_follow_edits(spark, encoding):
    rnd = random.Random(6)
    for text in ("", "a" * 2000, " \n" * 700 + "z", sentence(40, 900)):
        tree = token_counts.TokenTree(text, encoding)
        for _ in range(15):
            at, removed = rnd.randrange(len(text) + 2), rnd.choice([0, 1, 40, 900])
            new = rnd.choice(["", " ", "\n\n", "'s", sentence(41, 200)])
            tree.edit(at, removed, new)
            text = text[:at] + new + text[at + removed :]
            assert "".join(tree.segments) == text and tree.total == len(encoding.encode_ordinary(text))
    edits = [(4, 1, 5000, 3, "new"), (4, 2, 0, 0, "x "), (0, 1, 0, 5, None), (99, 1, 0, 0, "x"), (5, 1, None, 1, "x")]
    changed = spark.createDataFrame(edits, "doc_id bigint, step int, at int, removed int, inserted string")
    rows = {r.doc_id: r for r in token_counts.count_tokens_after_edits(table(spark, ODD), changed, default_vocabulary()).collect()}
    long = "x " + ODD[4][:5000] + "new" + ODD[4][5003:]
    assert rows[4].tokens_after == len(encoding.encode_ordinary(long)) and rows[4].encoded_chars < 5000
    assert len(rows) == len(ODD) and rows[5].tokens_after == rows[5].tokens_before and rows[0].n_chars == 0


# --- licences ---


def test_licences_match_whole_texts_in_any_typography(spark):
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    isc = next(t for name, t in licenses.KNOWN_LICENSES if name == "ISC")
    texts = [*ODD, "Copyright (c) 2020, Someone\n\n" + isc.upper().replace(" ", "  \n", 3), "text\n* released under the M.I.T. licence", "text\n** Released under the MIT Licence! **\nmore"]
    found = {r.doc_id: (r.whole_license, r.notices) for r in licenses.scan_licenses(table(spark, texts), known).collect()}
    assert found[7][0] == "ISC" and found[8] == (None, []) and found[9] == (None, ["MIT"])
    assert all(found[i] == (None, []) for i in range(7))


@pytest.mark.parametrize("words", ["Река поднималась три дня", "河水连续三天上涨"])
def test_articles_with_a_notice_are_no_licences(spark, words):
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    article = "\n".join([words] * 3 + ["© 2020 Someone", "Released under the MIT License."])
    long = "\n".join([words] * 100_000)
    found = {r.doc_id: (r.whole_license, r.notices) for r in licenses.scan_licenses(table(spark, [article, long]), known).collect()}
    assert found == {0: (None, ["MIT"]), 1: (None, [])}


def test_documents_that_are_whole_licences(spark):
    full = {file.stem: file.read_text("utf-8") for file in licenses.FULL_TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT", "MPL-2.0"} <= set(full)
    expected = sorted(full.items())
    expected += [
        ("MIT", "The MIT License (MIT)\n\nCopyright Someone, Inc.\n\n" + " ".join(full["MIT"].split())),
        ("BSD-3-Clause", "Copyright 2020 Someone\n" + full["BSD-3-Clause"].replace("the University", "Some Firm").replace("THE REGENTS", "SOME FIRM")),
        ("Apache-2.0", full["Apache-2.0"].split("   APPENDIX")[0]),
        ("Apache-2.0", full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone")),
        ("GPL-3.0", full["GPL-3.0"].replace("https:", "http:")),
        (None, "We chose this licence:\n" + full["MIT"]),
        (None, full["GPL-2.0"][:9000]),
    ]
    documents = table(spark, [text for _, text in expected])
    known = spark.createDataFrame(licenses.known_licenses(), "license string, text string")
    found = {r.doc_id: r.whole_license for r in licenses.scan_licenses(documents, known).collect()}
    assert [found[i] for i in range(len(expected))] == [name for name, _ in expected]
