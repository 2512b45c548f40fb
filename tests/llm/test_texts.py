"""Text operators against plain Python on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridstack import session
from gridstack.llm import (
    compression_quality,
    exact_copies,
    lattice_score,
    mixing,
    packed_ids,
    piece_ids,
    quality_rules,
    similar_texts,
    slots,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def made_up_rows():
    """Invented texts: copies, near copies, ties, nulls, an empty text, one very long text, repeated rows."""
    rng = random.Random(3)
    names = [a + b for a in ("ba", "Ko", "mi", "tü", "re") for b in ("lo", "na", "SK", "é", "ti", "ron")]
    say = lambda n: " ".join(rng.choice(names) for _ in range(n))
    base = say(120)
    words = base.split()
    near = [" ".join([*words[:i], "andere", *words[i + 1 :]]) for i in (10, 50, 90)]
    texts = [base, base.upper(), base, *near, say(3), say(3000), None, "", " \n\t", "É é", base + "\n" + base, *[say(60) for _ in range(30)]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, 1) for i, t in enumerate(texts)]
    return [*rows, rows[7]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def data_dir(spark, docs):
    """The rows without the repeated one, as a folder of tables."""
    path = session.work_dir(spark, "text-tests")
    docs.distinct().write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] for row in made_up_rows()}


def test_equal_texts_keep_the_largest_id(spark, data_dir, texts):
    rows = exact_copies.exact_copy_report(spark, data_dir).collect()
    groups = {}
    for i, text in texts.items():
        groups.setdefault(lower(text), []).append(i)
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[lower(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(lower(texts[row.doc_id]).encode()).hexdigest()


def test_block_size_does_not_change_copies(docs, texts):
    kept = exact_copies.drop_exact_copies(docs, block_bytes=16)
    assert kept.columns == docs.columns
    assert sorted(lower(row.text) for row in kept.collect()) == sorted({lower(t) for t in texts.values()})


def test_text_statistics_equal_a_plain_count(docs, texts):
    for row in quality_rules.text_statistics(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert covered is None or row.n_repeat_words == len(covered)


def test_outlier_is_dropped_and_usual_texts_stay(spark):
    rng = random.Random(1)
    say = lambda end: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 8))) + end for _ in range(80))
    rows = [(i, say("$$$" if i < 3 else ""), "en", "s", 1) for i in range(90)]
    kept = {row.doc_id for row in quality_rules.drop_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(3, 90))


def test_outliers_of_small_sources_and_rare_languages_are_dropped(spark):
    # Invented words; the first document of each group is full of symbols.
    rng = random.Random(1)
    say = lambda end: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 8))) + end for _ in range(80))
    groups = [("en", f"s{k}") for k in range(8)] + [("fo", "s0"), (None, None)]
    rows = [(10 * g + i, say("$$$" if i == 0 else ""), *group, 1) for g, group in enumerate(groups) for i in range(10)]
    kept = {row.doc_id for row in quality_rules.drop_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {row[0] for row in rows if row[0] % 10}


def test_many_bad_texts_do_not_pass_as_usual(spark):
    # Invented words; a third of one source are copies of one bad text, a third of the other are different bad texts.
    rng = random.Random(1)
    say = lambda end: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 8))) + end for _ in range(80))
    copy = say("$$$")
    rows = [(i, say("") if i % 3 else copy if i < 120 else say("$$$"), "en", f"s{i // 120}", 1) for i in range(240)]
    kept = {row.doc_id for row in quality_rules.drop_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i for i in range(240) if i % 3}


def test_mix_moves_texts_only_into_their_shards(docs):
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange rangepartitioning" in plan
    assert "Exchange hashpartitioning" not in plan


def test_mix_reaches_its_targets_and_repeats(spark, data_dir):
    rows = mixing.mixing_report(spark, data_dir).collect()
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert sorted(rows) == sorted(mixing.mixing_report(spark, data_dir).collect())


def test_shard_quotas_are_exact(spark):
    quotas = spark.createDataFrame([("a", 100), ("b", 7), (None, 1)], "source string, n int")
    rows = mixing.shard_quotas(quotas, levels=3).collect()
    total = {s: sum(r.n for r in rows if r.source == s) for s in ("a", "b", None)}
    shards = [sum(r.n for r in rows if r.shard == k) for k in range(8)]
    assert total == {"a": 100, "b": 7, None: 1} and max(shards) - min(shards) <= 1


def test_shards_hold_equal_bytes_and_gapless_places(spark, data_dir):
    rows = slots.shard_report(spark, data_dir, shards=4).collect()
    for k in range(4):
        own = sorted(r.slot for r in rows if r.shard == k)
        assert own == list(range(len(own)))


def test_new_shards_take_slots_and_the_rest_stay(spark):
    sizes = spark.createDataFrame([(i, 100 + i, 1) for i in range(200)], "slot int, bytes long, rows long")
    old = slots.assign_slots(sizes, 4)
    new = {r.slot: r for r in slots.assign_slots(sizes, 5, old).collect()}
    loads = [sum(r.bytes for r in new.values() if r.shard == k) for k in range(5)]
    assert len(new) == 200 and max(loads) < 1.05 * min(loads) and {r.version for r in new.values()} == {2}
    assert all(new[r.slot].shard in (r.shard, 4) for r in old.collect())


def test_a_map_made_from_some_documents_takes_all(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(1000)], "doc_id long, text string")
    sizes = slots.slot_sizes(slots.with_slot(docs.where("doc_id < 500")).withColumn("size", F.length("text")))
    shards = slots.shard(docs, slots.assign_slots(sizes, 4)).groupBy("shard").count().collect()
    assert sum(row["count"] for row in shards) == 1000 and len(shards) == 4 and min(row["count"] for row in shards) > 150


def test_texts_that_share_an_id_are_told_apart(spark):
    # Invented texts: row 2 is a near copy of row 1, and a clean text has the same id.
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "end"])), (2, "a clean text of its own that nobody else wrote"), (None, None)]
    kept = similar_texts.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.text for row in kept} == {rows[0][1], rows[2][1], None}


def test_columns_with_the_helpers_names_stay(docs):
    extra = ("row", "node", "other", "place", "shard", "pass", "_row")
    wide = docs.select("*", *(F.lit(name).alias(name) for name in extra))
    for f in (exact_copies.drop_exact_copies, quality_rules.drop_outliers, similar_texts.drop_similar, mixing.mix_sources):
        found = f(wide)
        assert found.columns == wide.columns, f
        assert all(row[name] == name for row in found.collect() for name in extra), f


def shingles(text, width=4):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def linked(texts):
    """All pairs of texts that have enough in common, and each text's group, by comparing every text with every other."""
    sets = {i: shingles(t) for i, t in texts.items()}
    pairs = {(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and y and 100 * len(x & y) >= 85 * len(x | y)}
    group = {i: i for i in sets}
    while any(group[a] != group[b] for a, b in pairs):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return pairs, {i: (len(s), group[i]) for i, s in sets.items()}


def families():
    """Invented texts: many distant copies of a short and a long text, and many texts around one passage."""
    rng, fresh = random.Random(8), (f"w{i}" for i in range(10**6))
    texts = []
    for size, most in ((60, 3), (300, 12)):
        base = [next(fresh) for _ in range(size)]
        for _ in range(90):
            copy = list(base)
            for at in rng.sample(range(size), rng.randint(1, most)):
                copy[at] = next(fresh)
            texts.append(copy[: size - rng.randint(0, size // 20)])
    passage = [next(fresh) for _ in range(50)]
    for _ in range(60):
        around = [next(fresh) for _ in range(rng.randint(4, 30))]
        texts.append(around + passage)
        if rng.random() < 0.3:
            texts.append([*around, *passage, next(fresh)])
    rng.shuffle(texts)
    return {i: " ".join(words) for i, words in enumerate(texts)}


def test_near_copies_equal_brute_force(docs, texts):
    found = similar_texts.similar_groups(docs.select(docs.doc_id.alias("node"), "text"), 4, 85).collect()
    assert {r.node: (r.n_shingles, r.component) for r in found} == linked(texts)[1]


def test_near_copies_in_long_lists_equal_brute_force(spark):
    texts = families()
    docs = spark.createDataFrame(list(texts.items()), "node long, text string").repartition(3)
    found = similar_texts.similar_groups(docs, 4, 85).collect()
    assert {r.node: (r.n_shingles, r.component) for r in found} == linked(texts)[1]


def test_rare_shingles_find_every_link_and_few_other_pairs(spark):
    texts = families()
    docs = spark.createDataFrame(list(texts.items()), "node long, text string")
    pairs = linked(texts)[0]
    found = {tuple(r) for r in similar_texts._across(docs, docs.selectExpr("node", "node AS component"), 4, 85).collect()}
    assert pairs <= found
    assert len(found) < len(pairs) + len(texts) * 20


def test_long_list_is_probed_once_for_each_member(spark):
    entries = spark.createDataFrame([(7, node) for node in range(60)], "key long, node long")
    rows = similar_texts._merged(entries).collect()
    assert sorted((r.a, r.b) for r in rows if r.b is not None) == [(0, node) for node in range(1, 60)]


def test_texts_that_share_only_a_passage_are_not_compared(spark):
    """Invented texts of 300 words, a third of them in common."""
    texts = [(i, " ".join([*(f"w{i}x{k}" for k in range(200)), *(f"p{k}" for k in range(100))])) for i in range(6)]
    near = [(9, texts[0][1] + " end")]
    docs = spark.createDataFrame(texts + near, "node long, text string")
    listed = similar_texts._listed(docs, 4, 85).cache()
    merged = similar_texts._merged(listed.selectExpr("explode(keys) AS key", "node")).cache()
    assert merged.where("b IS NOT NULL").select("a", "b").distinct().count() > 1
    lists = listed.selectExpr("node", "least", "0 AS long")
    assert [tuple(r) for r in similar_texts._promising(merged, lists).collect()] == [(0, 9)]


def test_piece_ids_equal_the_library_and_decode(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in piece_ids.with_piece_ids(docs).collect():
        assert row.piece_ids == library.encode(texts[row.doc_id] or "")
    for row in token_counts.with_token_counts(docs).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or ""))
    assert all(row.restored for row in piece_ids.encoded_documents(docs).collect())


def test_words_encoded_together_keep_their_ids():
    # Made-up texts; the bar also stands between words that are encoded together.
    texts = ["a|b | c||", None, "Café |", "", "don't x1 | \t\n y2|", "İz J̌ ½ x\u00a0y <|endoftext|>z", "|"]
    definition = packed_ids.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    found = packed_ids.text_ids(texts, packed_ids._word_ids(definition), 1)
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packed_ids_come_back(spark, data_dir, texts):
    ids = np.array([0, 1, 49_000, 2**60 - 1, 2**63 + 5, 15 << 60, 7] * 40, np.uint64)
    assert (packed_ids.unpack(packed_ids.pack(ids), len(ids)) == ids).all()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row in sorted(packed_ids.packed_id_report(spark, data_dir).collect()):
        own = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_added_tokens_keep_their_single_id():
    definition = packed_ids.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    words = [form.format(token) for token in ("<|startoftext|>", "<|endoftext|>") for form in ("{}", "end{}", "{}.", "end{}.", "{}end.", "{0}{0}")]
    for word, ids in zip(words, next(packed_ids._word_ids(definition).results([[word.encode() for word in words]]))):
        assert np.frombuffer(ids, np.uint32).tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_lattice_sums_over_all_ways_to_cut():
    keys = {p: lattice_score._hashes(lattice_score._codes([p]))[0, -1] for p in ("a", "b", "ab")}
    order = sorted(keys, key=keys.get)
    logs = {"a": 0.3, "b": 0.2, "ab": 0.1}
    model = lattice_score.PieceModel(np.array([keys[p] for p in order], np.uint64), 2, np.log([*(logs[p] for p in order), 1e-3]))
    assert np.exp(model.forward(["abb"]))[0] == pytest.approx(0.3 * 0.2 * 0.2 + 0.1 * 0.2)


def test_lattice_scores_count_training_words(docs, texts):
    rows = lattice_score.lattice_scores(docs.distinct(), docs.doc_id % 2 == 0).collect()
    assert all(r.n_tokens == len(WORD.findall(texts[r.doc_id] or "")) + 1 and r.score < 0 for r in rows)
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if r.learn)}


def test_compression_tells_kinds_apart(spark):
    rng = random.Random(2)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(60))
    rows = [(i, say("abcde") if i % 2 else say("XYZ!#"), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.learn_quality(table.where("doc_id < 120"), table)
    scores = compression_quality.with_quality_score(table.where("doc_id >= 120"), model).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scores)


def test_whole_of_a_long_text_is_judged(spark):
    # Invented texts of two kinds; the long ones start like good text and go on as bad text, or are bad throughout.
    rng = random.Random(2)
    say = lambda letters, n=60: " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(n))
    rows = [(i, say("abcde") if i % 2 else say("abXYZ"), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.learn_quality(table, table)
    good, bad = say("abcde", 50_000), say("abXYZ", 50_000)
    assert (model.scores([good, say("abcde", 2000) + bad, bad]) > 0.5).tolist() == [True, False, False]


def test_empty_table(spark, docs):
    none = docs.limit(0)
    for f in (exact_copies.drop_exact_copies, quality_rules.drop_outliers, similar_texts.drop_similar, mixing.mix_sources, piece_ids.encoded_documents, token_counts.with_token_counts):
        assert f(none).count() == 0
