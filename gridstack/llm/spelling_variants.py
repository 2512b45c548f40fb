"""Spelling variants: words that differ from a far more frequent word by one letter.

The vocabulary is an acceptor, a finite automaton that accepts its words.
Composed with a transducer that makes exactly one edit, and with the acceptor
again, it accepts every pair of words that are one inserted, deleted or
replaced letter apart.

The work is divided by initial states.  Two such words share their first half
or, read backwards, the rest; so each word goes to the state that its first
half leads to and to the one that its last half leads to when read backwards.
A state's words are a small acceptor of their own, minimised and composed in
one worker, and no pair of words is listed unless it is one edit apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstack.llm.columns import lower_ascii, stored, text_of

#: Words are runs of these letters; shorter ones have too many neighbours to tell variants from other words.
LETTERS, MIN_LENGTH = r"[A-Za-zÀ-ÿ]", 7
#: A word is a variant of a neighbour that occurs this many times as often.
RATIO = 10
MIN_COUNT = 2


class Acceptor:
    """The smallest automaton that accepts the given words, which are distinct and sorted.

    A state is a number; ``arcs[state]`` maps letters to states, and
    ``final[state]`` says whether a word may end there.
    """

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._common: dict[tuple[int, int], list[str]] = {}
        known: dict[tuple, int] = {}
        # The states along the last word, which later words may still extend.
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""

        def settle(length: int) -> None:
            while len(path) > length + 1:
                final, arcs = path.pop()
                key = (final, *arcs.items())
                state = known.get(key)
                if state is None:
                    state = known[key] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.final.append(final)
                path[-1][1][last[len(path) - 1]] = state

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            settle(shared)
            path.extend((False, {}) for _ in word[shared:])
            path[-1] = (True, path[-1][1])
            last = word
        settle(0)
        self.start = len(self.arcs)
        self.arcs.append(path[0][1])
        self.final.append(path[0][0])

    def common(self, left: int, right: int) -> list[str]:
        """Endings that both states accept."""
        found = self._common.get((left, right))
        if found is None:
            found, open_pairs = [], [(left, right, "")]
            while open_pairs:
                a, b, read = open_pairs.pop()
                if self.final[a] and self.final[b]:
                    found.append(read)
                others = self.arcs[b]
                open_pairs.extend((state, others[c], read + c) for c, state in self.arcs[a].items() if c in others)
            self._common[left, right] = found
        return found

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that one edit turns into each other, once.

        The edit is made where the words first differ: up to there both copies
        of the acceptor are in the same state, after it they read the same letters.
        """
        open_states = [(self.start, "")]
        while open_states:
            state, read = open_states.pop()
            arcs = list(self.arcs[state].items())
            for i, (c, after) in enumerate(arcs):
                open_states.append((after, read + c))
                if self.final[state] and self.final[after]:
                    yield read, read + c
                for d, other in arcs[:i]:
                    for rest in self.common(after, other):
                        yield read + c + rest, read + d + rest
                # One word has an additional c here, and the other goes on with d.
                for d, other in arcs:
                    if d != c and d in self.arcs[after]:
                        for rest in self.common(other, self.arcs[after][d]):
                            yield read + d + rest, read + c + d + rest


def _compose(rows: Iterator[tuple[bool, str, str, int]]) -> Iterator[tuple[str, str, int]]:
    """(word, near word, its count) in both directions, from rows sorted by initial state.

    A row holds whether the word is read backwards, the letters that lead to
    the initial state, the letters after them, and the word's count.
    """
    for (backwards, half), group in groupby(rows, key=lambda row: row[:2]):
        counts = {row[2]: row[3] for row in group}
        if len(counts) < 2:
            continue
        for pair in Acceptor(sorted(counts)).one_edit_apart():
            a, b = ((half + rest)[::-1] if backwards else half + rest for rest in pair)
            # The shorter word's halves say where two words meet, and the first half goes before the last.
            shorter = min(len(a), len(b))
            first = shorter // 2
            if len(half) == (shorter - first if backwards else first) and not (backwards and a[:first] == b[:first]):
                yield a, b, counts[pair[1]]
                yield b, a, counts[pair[0]]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words one edit apart, in both directions, from distinct (word, n)."""

    def states(backwards: bool) -> DataFrame:
        """The word under its own half, and under that of a word shorter by a letter."""
        word = F.reverse("word") if backwards else F.col("word")
        longer = F.length("word") + int(backwards)
        sizes = F.array_distinct(F.array(F.floor(longer / 2).cast("int"), F.floor((longer - 1) / 2).cast("int")))
        cut = vocabulary.select(word.alias("read"), "n", F.explode(sizes).alias("size"))
        rest = F.substring("read", F.col("size") + 1, F.length("read"))
        return cut.select(F.lit(backwards).alias("backwards"), F.left("read", "size").alias("half"), rest.alias("rest"), "n")

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch)))
        for found in batched(_compose(rows), 10_000):
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    state = ["backwards", "half"]
    read = states(False).union(states(True)).repartition(*state).sortWithinPartitions(*state)
    return read.mapInPandas(compose, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead from each word, for (word, form).

    A form is ten times as frequent as its word, so chains are short; each
    round doubles the steps taken.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word of a vocabulary of distinct (word, n) with the form that it is a variant of.

    ``n_near`` counts its near words.  ``form`` is the most frequent of them, or
    the first in code-point order of several, if it occurs at least ``ratio``
    times as often as the word; else it is null.  ``root`` follows forms to the
    last, and is the word itself where it has no form.  Words without letters
    in common with others, and an empty vocabulary, are fine.  Other columns
    are not kept.
    """
    words = stored(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words in rows (word) that are long and frequent enough; nulls don't count."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every run of at least ``min_length`` letters in the texts, with A to Z lower-cased."""
    runs = F.regexp_extract_all(lower_ascii(text_of()), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))
