"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import string
import unicodedata

import numpy as np

from postline.llm.worker import kept

#: The vocabulary file used when the caller names none, in the folder that the
#: environment variable TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Encoded words that came up again are kept for reuse up to this many, then
#: forgotten together; words seen once wait in a smaller store of their own.
#: Longer words than ``LONGEST_KEPT`` are never kept, so both take about 60 MB at most.
MOST_WORDS = 150_000
MOST_NEW_WORDS = 100_000
LONGEST_KEPT = 40


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> dict[int, str]:
    """The characters by which byte-level vocabularies show bytes.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from 256 on.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255) or b == 173]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Encodes texts word by word, each distinct word once.

    This suits vocabularies that ignore letter case, give white space no token,
    and never join letters with punctuation: the ids of a text are then those of
    its words in order, and a word's are those of its letters and then those of
    the punctuation after them. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; the tokenizer's own threads would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self._new: dict[str, bytes] = {}
        self._whole = Tokenizer.from_file(path)
        # Letters in normal form need no normaliser and no splitting.
        self._letters = self._whole.model
        self._shown = byte_characters()

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        lowered = stem[:1].lower() + stem[1:]
        # Some capitals lower to a letter and a mark, which may join the punctuation.
        if len(lowered) == len(stem) and (stem != word or lowered != stem) and stem.isalpha() and stem.lower().isalpha():
            return self[lowered] + (self[word[len(stem) :]] if stem != word else b"")
        if stem == word and stem.isalpha() and stem == stem.lower() and unicodedata.is_normalized("NFC", stem):
            shown = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self._shown)
            ids = [token.id for token in self._letters.tokenize(shown)]
        else:
            ids = self._whole.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._new.pop(word, None)
        if ids is not None:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
            return ids
        ids = self._word(word)
        if len(word) > LONGEST_KEPT:
            return ids
        if len(self._new) >= MOST_NEW_WORDS:
            self._new.clear()
        self._new[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.split(" "))) if text else b""


def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    return kept(("encoder", path), lambda: WordEncoder(path))
