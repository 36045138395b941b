"""Token ids of whole texts, with the ids of repeated words remembered.

A byte-pair tokenizer never joins text across the start of a white-space run, so the
ids of a text are the ids of its words (each with the space before it) in a row.
Most words of a corpus repeat; each process encodes a word once and then looks it up.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

# Unicode's White_Space characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[^{_SPACE}]+")
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class _WordIds(dict):
    """Maps a word to the bytes of its ids, asking the tokenizer for new words.

    A stop or comma after letters is a token of its own in byte-pair vocabularies, and
    some ignore the case of A-Z; such words are looked up in their plain form first.
    Words of the letters A to Z are never split or changed before the byte-pair model sees
    them, so they go to it directly, which takes a third of the time.
    """

    def __init__(self, tokenizer, longest: int):
        super().__init__()
        self._encode = tokenizer.encode
        self._longest = longest
        self._plain_case = self._ids("A") == self._ids("a")
        self.drops_space = self._ids("\n a ") == self._ids("a")
        self._merge = tokenizer.model.tokenize
        added = tokenizer.get_added_tokens_decoder().values()
        # What the model sees in place of the space before a word; None: words take the long way.
        self._space = next((mark for mark in (" ", "\u0120", "\u2581") if not self.drops_space
                            and self._letters(mark + "ab") == self._ids(" ab")), None)
        if self.drops_space and self._letters("ab") == self._ids("ab"):
            self._space = ""
        if any(token.content.strip().isalpha() for token in added):
            self._space = None

    def _ids(self, word: str) -> bytes:
        return array("I", self._encode(word, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        return array("I", [token.id for token in self._merge(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and word[:-1].lstrip(" ").isalnum():
            ids = self[word[:-1]] + self[word[-1]]
        elif self._plain_case and word.isalpha() and "A" <= word[0] <= "Z":
            ids = self[word[0].lower() + word[1:]]
        elif self._space is not None and word.isascii() and word.lstrip(" ").isalpha() and (
                not self._plain_case or word.islower()):
            ids = self._letters(self._space + word[1:] if word[0] == " " else word)
        else:
            ids = self._ids(word)
        if len(word) <= self._longest:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a tokenizer file; ids are little-endian unsigned 32-bit.

    The strings of special tokens count as ordinary text.  Memory is bounded: at
    most about max_words words are remembered, and only words of up to 64 characters.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._known = _WordIds(tokenizer, longest=64)
        self._split = (_WORDS if self._known.drops_space else _PIECES).findall
        self._max_words = max_words

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; null is the empty text."""
        if len(self._known) > self._max_words:
            self._known.clear()
        return b"".join(map(self._known.__getitem__, self._split(text or "")))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)
