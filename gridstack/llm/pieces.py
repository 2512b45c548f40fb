"""Subword pieces of a SentencePiece model, encoded over a trie of distinct words.

Distinct words are sorted, so that walking through them is a depth-first walk
through their trie.  For every prefix the walk keeps its best segmentation: the
length of its last piece and the number of ids so far.  A word starts from the
table of the prefix that it shares with the word before it.

The models at hand are byte-pair models.  The segmentation of a prefix under
such a model ends in the one piece that also stays whole next to the last piece
of the shorter prefix, so one forward pass gives the model's own ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import sentencepiece

from gridstack.llm.word_memory import WordMemory, in_parts

SPACE = "▁"
#: No piece spans a line break, or has a space after another character.
WORD = re.compile(r" *[^ \n]+| +|\n")


def model_bytes(path: str | None = None) -> bytes:
    """The model file, read once where the job is planned and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def spaced_words(text: str | None) -> list[str]:
    """The text with one more space in front and marks as spaces, cut where no piece can cross."""
    return WORD.findall(" " + text.replace(SPACE, " ")) if text else []


class PieceEncoder:
    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(source.get_piece_size())
        special = {i for i in size if source.is_control(i) or source.is_unknown(i)}
        self.byte_ids = {int(source.id_to_piece(i)[3:5], 16): i for i in size if source.is_byte(i)}
        plain = [i for i in size if i not in special and not source.is_byte(i)]
        self.ids = {source.id_to_piece(i): i for i in plain}
        self.rank = {source.id_to_piece(i): -source.get_score(i) for i in plain}
        ends: dict[str, set[int]] = {}
        for piece in self.ids:
            ends.setdefault(piece[-2:], {1}).add(len(piece))
        #: Lengths of the pieces that end in two given characters, longest first.
        self.lengths = {end: sorted(lengths, reverse=True) for end, lengths in ends.items()}
        self.spelled = [b""] * len(size)
        for i in plain:
            self.spelled[i] = source.id_to_piece(i).replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.spelled[i] = bytes([byte])
        #: For each piece, whether it stays whole after a given one; filled as pairs are met.
        self.beside: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        #: Characters that follow each other in some piece.
        self.pairs = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.known_ids = WordMemory(in_parts(self.encodings, self.apart))
        self.known_counts = WordMemory(in_parts(self.counts, self.apart))

    def apart(self, left: str, right: str) -> bool:
        """Whether no piece spans these neighbours."""
        return (left + right).replace(" ", SPACE) not in self.pairs

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging of a short text, best piece first and leftmost on ties."""
        parts = list(text)
        while True:
            ranks = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not ranks:
                return parts
            i = min(ranks)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stays(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays whole after ``before``; the answer is remembered."""
        answer = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.beside.setdefault(piece, {})[before] = answer
        return answer

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[int], list[int]]]:
        """Words in sorted order with the forward table of each: last piece's length and number of ids by prefix."""
        last, total, previous = [0], [0], ""
        beside, lengths, ids = self.beside, self.lengths, self.ids
        for word in sorted(word.replace(" ", SPACE) for word in words):
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1 :], total[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[end - 2 : end] if end > 1 else word[0], (1,)):
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    answers = beside.get(piece)
                    if answers is None and length > 1:
                        continue
                    before = word[start - last[start] : start]
                    answer = answers.get(before) if answers else None
                    if answer or answer is None and self.stays(before, piece):
                        break
                last.append(length)
                total.append(total[start] + (1 if piece in ids else len(piece.encode())))
            previous = word
            yield word.replace(SPACE, " "), last, total

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of ids of each distinct word, read where it ends in the trie."""
        return {word: total[-1] for word, _, total in self.walk(words)}

    def encodings(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word as packed 32-bit integers."""
        found = {}
        for word, last, _ in self.walk(words):
            marked, end, pieces = word.replace(" ", SPACE), len(word), []
            while end:
                piece = marked[end - last[end] : end]
                end -= last[end]
                if piece in self.ids:
                    pieces.append(self.ids[piece])
                else:
                    pieces.extend(self.byte_ids[b] for b in reversed(piece.encode()))
            pieces.reverse()
            found[word] = array("i", pieces).tobytes()
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the mark that encoding puts in front."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model and worker."""
    return PieceEncoder(model)
