"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from gridstack.llm.spelling_variants import Acceptor, count_words, letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("seed", range(40))
def test_every_pair_is_found_once(seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choices("abc"[: 2 + seed % 2], k=rng.randint(0, 6))) for _ in range(40)})
    found = [tuple(sorted(pair)) for pair in Acceptor(words).one_edit_apart()]
    assert sorted(found) == sorted(pair for pair in combinations(words, 2) if one_edit(*pair))


def test_an_acceptor_shares_its_endings():
    acceptor = Acceptor(["bake", "baking", "cake", "caking", "lake", "laking"])
    assert len({acceptor.arcs[acceptor.start][c] for c in "bcl"}) == 1


def test_near_words_of_a_vocabulary(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(400)} | {"x" * 3000, "x" * 3001}
    rows = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")).collect()
    pairs = {(a, b, len(b)) for a, b in combinations(sorted(words), 2) if one_edit(a, b)}
    assert sorted(map(tuple, rows)) == sorted(pairs | {(b, a, len(a)) for a, b, _ in pairs})


def test_forms_and_roots(spark):
    counts = {"believing": 500, "beleving": 50, "beleing": 5, "believin": 50, "believins": 2, "separate": 9, "seperate": 1, "alone": 7}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = {row.word: (row.form, row.root, row.n_near, row.form_n) for row in found.collect()}
    assert rows == {
        "believing": (None, "believing", 3, None),
        "beleving": ("believing", "believing", 2, 500),
        "beleing": ("beleving", "believing", 1, 50),
        "believin": ("believing", "believing", 2, 500),
        "believins": ("believing", "believing", 2, 500),
        "separate": (None, "separate", 1, None),
        "seperate": (None, "seperate", 1, None),
        "alone": (None, "alone", 0, None),
    }


def test_a_tie_goes_to_the_first_word(spark):
    rows = spelling_variants(spark.createDataFrame([("barn", 1), ("born", 30), ("burn", 30)], "word string, n long")).collect()
    assert {row.word: row.form for row in rows} == {"barn": "born", "born": None, "burn": None}


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Straße STRASSEN straßen"), (2, None), (3, ""), (3, "strassen1strassen"), (4, "Ärzteéß short")], "doc_id long, text string")
    runs = letter_runs(docs)
    assert sorted(row.word for row in runs.collect()) == ["strassen", "strassen", "strassen", "straßen", "Ärzteéß"]
    assert {tuple(row) for row in count_words(runs).collect()} == {("strassen", 3)}
    assert spelling_variants(count_words(runs.limit(0))).collect() == []
