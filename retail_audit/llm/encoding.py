"""Fast token ids for whole texts, equal to the tokenizer's own encoding."""

from __future__ import annotations

import os
import re
from functools import cached_property, lru_cache

import numpy as np

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A single space between two words always starts a new piece.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# White space other than spaces and line ends.
_RARE_SPACE = re.compile(r"[^\S \n]")


def tokenizer_path(folder: str | None = None, name: str = DEFAULT_TOKENIZER) -> str:
    """Path of a tokenizer file in `folder`, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_chars() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


_BYTE_CHARS = _byte_chars()


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers the ids of words.

    A byte-level BPE tokenizer never joins bytes across the space before a
    word, so a text's ids are those of its words one after the other.  Words
    repeat far more often than texts; each distinct one is encoded once, until
    `max_words` are held and the memory starts anew.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.max_words = max_words
        self._model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._first, self._rest = _WordIds(self, ""), _WordIds(self, " ")

    def encode_alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode_letters(self, word: str) -> bytes:
        """The ids of letters after at most one space, which the tokenizer never cuts before merging."""
        shown = "".join(map(_BYTE_CHARS.__getitem__, word.encode()))
        return np.array([t.id for t in self._model.tokenize(shown)], self.dtype).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of `text`, as unsigned integers of the smallest width that holds the vocabulary."""
        if not text:
            return np.empty(0, self.dtype)
        if any(s in text for s in self.special):
            return np.frombuffer(self.encode_alone(text), self.dtype)
        for words in (self._first, self._rest):
            if len(words) > self.max_words:
                words.clear()
        first, *rest = text.replace("\n", " \n").split(" ")
        if "" in rest or "\n" in rest or "\n " in text or _RARE_SPACE.search(text):
            return np.frombuffer(b"".join(map(self._first.__getitem__, _WORD_START.split(text))), self.dtype)
        return np.frombuffer(self._first[first] + b"".join(map(self._rest.__getitem__, rest)), self.dtype)



class _WordIds(dict):
    """Word -> id bytes, filled on first use."""

    def __init__(self, encoder: TextEncoder, prefix: str):
        super().__init__()
        self.encoder, self.prefix = encoder, prefix

    @cached_property
    def stops(self) -> dict[str, bytes]:
        return {c: self.encoder.encode_alone(c) for c in ".,"}

    def __missing__(self, word: str) -> bytes:
        if self.prefix and word[:1] == "\n":  # the line end stands in place of the space
            ids = self.encoder.encode_alone("\n") + self.encoder._first[word[1:]]
        elif word.isalpha():
            ids = self.encoder.encode_letters(self.prefix + word)
        elif word[-1:] in self.stops and word[:-1].isalpha():
            ids = self[word[:-1]] + self.stops[word[-1]]
        else:
            ids = self.encoder.encode_alone(self.prefix + word)
        self[word] = ids
        return ids


@lru_cache(1)
def shared_encoder(path: str) -> TextEncoder:
    """The process' encoder: the tasks that a worker runs one after the other share its words."""
    return TextEncoder(path)
