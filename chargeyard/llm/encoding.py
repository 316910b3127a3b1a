"""Token ids of whole texts, looked up word by word.

The vocabulary this serves drops white space and never joins what white space separates. A text's ids are therefore
those of its words in order, and each distinct word goes through the tokenizer once per worker process.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer

MARKS = tuple(".,;:!?")
MAX_KNOWN_WORDS = 1_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Maps a word to its ids as little-endian 32-bit integers; forgets all words when it holds too many."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.pack = [i.to_bytes(4, "little") for i in range(len(self.ends_word))]
        self.marks = {mark: b"".join(self.pack[i] for i in self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in MARKS}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL reads as empty."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
        self._learn({word for words in split for word in words if word not in self})
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        """Words of ASCII letters skip normalising. Other plain words are encoded together as one text.

        A final mark is encoded apart from its word, as the vocabulary does if the normalised word ends in a letter. Some
        letters, such as a capital dotted I, leave a combining sign there, which belongs together with the mark.
        """
        known, pack, tokenize = self, self.pack, self.tokenizer.model.tokenize
        marked = [word for word in words if word[-1:] in MARKS and word[:-1].isalpha() and normalize("NFC", word[:-1]).lower()[-1].isalpha()]
        parts = words.union(word[:-1] for word in marked).difference(marked)
        foreign, rest = [], []
        for word in parts:
            if word.isalpha():
                if word.isascii():
                    known[word] = b"".join([pack[token.id] for token in tokenize(word.lower())])
                elif word not in known:
                    foreign.append(word)
            else:
                rest.append(word)
        for first in range(0, len(foreign), 5000):
            some = foreign[first: first + 5000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                data, ends = ids.tobytes(), (4 * ends).tolist()
                known.update(zip(some, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
            else:
                rest += some
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            known[word] = b"".join([pack[i] for i in found.ids])
        for word in marked:
            known[word] = known[word[:-1]] + self.marks[word[-1]]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
