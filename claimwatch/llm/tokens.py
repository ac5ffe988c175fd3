"""Token ids of many texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, small enough to travel with a task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The letter that stands for each byte in byte-level vocabularies: itself if it can be printed.
BYTE_LETTERS = dict(zip(PLAIN, map(chr, PLAIN))) | {b: chr(256 + k) for k, b in enumerate(x for x in range(256) if x not in PLAIN)}


WITH_SPACE = re.compile("[ \n]*[^ \n]+|[ \n]+")


class ByteLetters(dict):
    """For ``str.translate``: the letters that stand for a character's bytes."""

    def __missing__(self, code: int) -> str:
        self[code] = letters = "".join(BYTE_LETTERS[b] for b in chr(code).encode())
        return letters


class WordTokenizer:
    """A ``tokenizers`` tokenizer that remembers the ids of words.

    Works for tokenizers that never join characters across a space: those that drop white space and
    those that put one space in front of the word after it. Gives the ids that the tokenizer gives
    for the whole text. A word is remembered with the spaces and line ends before it, but for a
    single space, which goes without saying. A new word of Latin letters goes straight to the
    vocabulary's model, apart from marks behind it, if a trial shows that this gives the same ids.
    """

    def __init__(self, definition: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.model, self.letters = self.tokenizer.model, ByteLetters()
        self.spaced = self.encode(["a a"])[0] != self.encode(["a"])[0] * 2
        self.folded = self.encode(["ABC"]) == self.encode(["abc"])
        self.known: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {"": b""}
        trial = ["The", "of", "unenthralled", "Ünströung", "élevé", "Ñandú", "theory"]
        self.direct = [self.letter_word(x) for x in trial] == self.encode([" " * self.spaced + x for x in trial])
        self.line_end = self.encode(["\n"])[0]
        self.direct_lines = self.direct and [self.line_end + self.letter_word(x, False) for x in trial] == self.encode(["\n" + x for x in trial])

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def letter_word(self, word: str, after_space: bool = True) -> bytes:
        word = (" " * (self.spaced and after_space) + (word.lower() if self.folded else word)).translate(self.letters)
        return array("I", [x.id for x in self.model.tokenize(word)]).tobytes()

    def learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.most:
            self.known.clear()
        others = []
        for word in words:
            core = word.rstrip(punctuation)
            letters = core[1:] if self.direct_lines and core[:1] == "\n" else core
            if not (self.direct and letters.isalpha() and max(letters) < "\u0250"):
                others.append(word)
                continue
            ids = self.known.get(core)
            if ids is None:
                ids = self.known[core] = self.letter_word(core) if letters is core else self.line_end + self.letter_word(letters, False)
            if core != word:
                tail = word[len(core):]
                if tail not in self.tails:
                    self.tails[tail] = self.encode([tail])[0]
                self.known[word] = ids + self.tails[tail]
        self.known.update(zip(others, self.encode([x if x[:1] in (" ", "\n") else " " + x for x in others] if self.spaced else others)))

    def split(self, text: str) -> list[str]:
        if not self.spaced:
            return text.replace("\n", " ").split(" ")
        words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words:  # longer white space stays whole, as it is cut by its own rules
            words = [x[1:] if x[0] == " " and x[1:2] not in ("", " ", "\n") else x for x in WITH_SPACE.findall(text)] or [""]
            if text[:1] == " ":
                words.insert(0, "")
        return words

    def ids(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        words = self.split(text)
        first = self.encode([words.pop(0)]) if self.spaced else []
        found = list(map(self.known.get, words))
        if None in found:
            new = {x for x, y in zip(words, found) if y is None}
            if self.spaced and any(x.strip(" \n") != x.strip() for x in new):
                return self.encode([text])[0]  # other white space may belong to the spaces next to it
            self.learn(new)
            found = [y or self.known.get(x) for x, y in zip(words, found)]
            if None in found:  # the memory was full and began anew
                return self.encode([text])[0]
        return b"".join(first + found)


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process, kept for later tasks."""
    return WordTokenizer(definition)
