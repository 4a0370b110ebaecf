"""Pre-tokens of byte-level BPE tokenizers, so that each distinct one need be encoded only once."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable

import regex
from tokenizers import Tokenizer

# The split of byte-level BPE: English contractions, then runs of letters, digits, other signs and white space.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_sign() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE tokenizer file (.json) that is asked about pre-tokens instead of whole texts.

    With `plain`, the strings of special tokens inside texts are ordinary text;
    otherwise each is one token, as the library has it by default.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        added = self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values()):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        strings = sorted((t.content for t in added.values()), key=len, reverse=True)
        self.special = None if plain or not strings else regex.compile("(" + "|".join(map(regex.escape, strings)) + ")")

        signs = _byte_of_sign()
        self.bytes_of = {
            i: piece.encode() if i in added else bytes(signs[c] for c in piece) for piece, i in self.tokenizer.get_vocab().items()
        }
        texts = {}
        for i, data in self.bytes_of.items():
            try:
                texts[data.decode()] = i
            except UnicodeDecodeError:
                pass  # part of a character; such an entry is no pre-token
        # Pre-tokens that are one vocabulary entry: most of any text, in a table as large as the vocabulary.
        self.whole = {t: i for (t, i), ids in zip(texts.items(), self.encoded(texts), strict=True) if ids == [i]}

    def encoded(self, pre_tokens: Iterable[str]) -> list[list[int]]:
        """The ids of each pre-token."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(list(pre_tokens), add_special_tokens=False)]

    def _by_library(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    @functools.cache
    def _agreed(self, char: str) -> bool:
        """Whether the pattern and the library put a character into the same class; recent ones may differ."""
        sample = f"a{char}1{char}!{char} {char}"
        return PRE_TOKEN.findall(sample) == self._by_library(sample)

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text, in order; joined they are the text."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)  # texts and special strings in turn
            return [t for n, part in enumerate(parts) for t in ([part] if n % 2 else self._split_plain(part))]
        return self._split_plain(text)

    def _split_plain(self, text: str) -> list[str]:
        if text.isascii() or all(map(self._agreed, set(text))):
            return PRE_TOKEN.findall(text)
        return self._by_library(text)


@functools.cache
def byte_pairs(path: str, plain: bool = False) -> BytePairs:
    """The tokenizer of a file, loaded once in each Python process."""
    return BytePairs(path, plain)
