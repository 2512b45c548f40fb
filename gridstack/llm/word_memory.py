"""Results for distinct words, worked out once and kept between the tasks of a Python worker."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

#: Characters of text that are worked on at a time, beside one longest text.
SLICE = 1 << 21
#: Distinct words that a worker keeps, about.
REMEMBERED = 500_000


def slices(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts that hold about ``SLICE`` characters."""
    start, held = 0, 0
    for end, text in enumerate(texts, 1):
        held += len(text or "") + 100
        if held >= SLICE or end == len(texts):
            yield slice(start, end)
            start, held = end, 0


class WordMemory:
    """Results of words.  When half the memory is full, what wasn't asked for since the other half was filled is forgotten."""

    def __init__(self, compute: Callable[[set[str]], dict]):
        self.compute = compute
        self.recent: dict = {}
        self.earlier: dict = {}

    def learned(self, words: set) -> dict:
        """A table with the results of ``words`` and maybe others."""
        found = self.recent
        new = words.difference(found)
        known = new.intersection(self.earlier)
        found.update((word, self.earlier[word]) for word in known)
        found.update(self.compute(new.difference(known)))
        if len(found) > REMEMBERED // 2:
            self.recent, self.earlier = {}, found
        return found

    def results(self, texts: list[list]) -> Iterator[Iterator]:
        """For each text, the results of its words in order; new words of all texts are worked out together."""
        found = self.learned(set().union(*texts))
        for text in texts:
            yield map(found.__getitem__, text)


def in_parts(compute: Callable[[set[str]], dict], apart: Callable[[str, str], bool], units: tuple[str, ...] = ()) -> Callable[[set[str]], dict]:
    """``compute`` for words that end in punctuation: the word before it and the punctuation are worked out alone.

    So "end", "end," and "end." take one piece of work.  ``apart`` tells
    whether a tokenizer never joins a word's last character with the mark after it.
    Results of the two parts are added up.  Words that contain one of ``units`` are never cut.
    """
    memory = WordMemory(compute)

    def computed(words: set[str]) -> dict:
        cut, text = {}, "\n".join(words)
        present = [unit for unit in units if unit in text]  # hardly ever any
        for word in words:
            head = word.rstrip(string.punctuation)
            if head and head != word and apart(head[-1], word[len(head)]) and not (present and any(unit in word for unit in present)):
                cut[word] = head, word[len(head) :]
        whole = words.difference(cut)
        found = memory.learned(whole.union(*cut.values()))
        return {word: found[word] for word in whole} | {word: found[head] + found[mark] for word, (head, mark) in cut.items()}

    return computed
