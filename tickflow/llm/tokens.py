"""Token ids of whole texts, with each different word tokenized once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"

#: A worker that remembers more words than this starts anew.
REMEMBERED = 300_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition at ``path``, by default in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


class WordTokens:
    """Tokenizes texts word by word.

    Made for tokenizers that drop white space, ignore case and never join tokens
    across white space: the ids of a text are then those of its words in turn.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # The tokenizer writes each byte as a character; letters take those of their UTF-8 bytes.
        names = ["".join(p for p, _ in self.split(c)) for c in map(chr, range(0xC0, 0x100))]
        self.byte_names = {ord(x): y for c, n in zip(map(chr, range(0xC0, 0x100)), names) for x, y in zip(c.encode().decode("latin-1"), n)}
        self._forget()

    def _forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _parts(self, word: str) -> list[str]:
        """What the tokenizer makes of a word before it looks up tokens; plain letters take a short way."""
        letters = word.rstrip(".,")
        if letters.isalpha() and letters.islower() and (letters.isascii() or is_normalized("NFC", letters)):
            if not letters.isascii():
                letters_as_bytes = letters.encode().decode("latin-1").translate(self.byte_names)
                return [letters_as_bytes, word[len(letters) :]] if len(letters) < len(word) else [letters_as_bytes]
            return [letters, word[len(letters) :]] if len(letters) < len(word) else [word]
        return [p for p, _ in self.split(self.normalize(word))]

    def _learn(self, words: list[bytes]) -> None:
        ids, ends = [], []
        for word in words:
            word = word.decode()
            if "<|" in word:
                ids += self.tokenizer.encode(word, add_special_tokens=False).ids
            else:
                for part in self._parts(word):
                    ids += [token.id for token in self.model.tokenize(part)]
            ends.append(len(ids))
        length = np.diff(np.array([0, *ends]))
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.start = np.r_[self.start, len(self.ids) + np.cumsum(length) - length]
        self.length = np.r_[self.length, length]
        self.ids = np.r_[self.ids, np.array(ids, np.uint32)]

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each UTF-8 text; null texts have none."""
        # Words are kept in lower case, but not where that could make a special token.
        split = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = list(chain.from_iterable(split))
        if len(self.index) > REMEMBERED:
            self._forget()
        index = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(index < 0).tolist()
        if unknown:
            self._learn(list({words[i] for i in unknown}))
            index[unknown] = [self.index[words[i]] for i in unknown]
        length = self.length[index]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.start[index] - ends + length, length) + np.arange(total)]
        return np.split(ids, np.r_[0, ends][np.cumsum(counts)[:-1]]) if texts else []


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The worker's own tokenizer, with the words that it has met."""
    return WordTokens(definition)
