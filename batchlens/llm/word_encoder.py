"""Token ids of texts, word by word, through a bounded cache.

For a tokenizer whose splitting rule drops white space, the tokens of a text
are the tokens of its words one after another. Natural text repeats its words,
so most words come from a cache. A word that is new is cut into its parts by
the file's own splitting rule and each part goes straight to the library's BPE
model; the library's full encoder, which also tracks where each token came
from, takes three times as long and is kept for words that hold the string of
an added token.
"""

from __future__ import annotations

import functools
import json
from array import array

import regex
from tokenizers import Tokenizer

CACHED = 1_000_000     # entries; about 170 MB for words of usual length
LONGEST_CACHED = 64    # characters or bytes; longer pieces are encoded each time
CLOSING = ".,;:!?"     # after a letter or digit these always start a part of their own


class IdCache(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit
    integers. New pieces are encoded by `_ids`; closing punctuation is looked
    up apart from the word before it."""

    def _ids(self, piece: str) -> list[int]:
        raise NotImplementedError

    def _ends_part(self, word: str) -> bool:
        """Whether closing punctuation after `word` starts a part of its own."""
        return word[-1:].lower().isalnum()

    def __missing__(self, piece: bytes | str) -> bytes:
        text = piece if isinstance(piece, str) else piece.decode()
        word = text.rstrip(CLOSING)
        if len(word) < len(text) and self._ends_part(word):
            rest = text[len(word):]
            ids = self[word] + self[rest] if text is piece else self[word.encode()] + self[rest.encode()]
        else:
            ids = array("I", self._ids(text)).tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED:
                self.clear()
            self[piece] = ids
        return ids


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte:
    printable bytes as themselves, the others in order from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder(IdCache):
    """Ids of words, given as UTF-8 bytes, for tokenizers that drop white space."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        try:
            split, to_bytes = spec["pre_tokenizer"]["pretokenizers"]
            fits = (split["behavior"], split["invert"], to_bytes["type"], to_bytes["use_regex"],
                    to_bytes["add_prefix_space"]) == ("Removed", True, "ByteLevel", False, False)
            self.parts = regex.compile(split["pattern"]["Regex"]).findall
        except (KeyError, TypeError, ValueError):
            fits = False
        if not fits or self._full("a b") != self._full("a") + self._full("b") or self._full(" \n"):
            raise ValueError(f"{tokenizer_path} does not encode word by word")
        self.added = [t["content"].encode() for t in spec["added_tokens"]]
        self.normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        ascii_text = "".join(map(chr, range(33, 127)))
        self.lowers = self.normal(ascii_text) == ascii_text.lower()
        self.characters = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        self.model = self.tokenizer.model

    def _full(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids(self, piece: str) -> list[int]:
        if "<" in piece and any(t in piece.encode() for t in self.added):
            return self._full(piece)
        text = piece.lower() if self.lowers and piece.isascii() else self.normal(piece)
        parts = [text] if text.isalpha() else self.parts(text)
        if not text.isascii() or not text.isprintable():
            parts = [p.encode().decode("latin-1").translate(self.characters) for p in parts]
        return [t.id for p in parts for t in self.model.tokenize(p)]

    def _ends_part(self, word: str) -> bool:
        # Normalising can take a letter apart, so that a mark comes last.
        return self.normal(word)[-1:].isalnum()

    def words(self, text: bytes) -> list[bytes]:
        """The words to look up; in lower case where that cannot matter. Words with
        other than ASCII characters stay as they are: normalising composes
        characters first and lower-cases them afterwards."""
        if not self.lowers:
            return text.split()
        lower = text.lower()
        if any(t in lower for t in self.added):
            return text.split()
        if text.isascii():
            return lower.split()
        return [w.lower() if w.isascii() else w for w in text.split()]

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, self.words(text)))


@functools.cache
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(tokenizer_path)
