"""Token ids of whole texts by a tokenizer file, with the ids of repeated words remembered.

The ``tokenizers`` library takes about a microsecond a byte. Most of a text is words seen before, and both
supported kinds of file (byte-level BPE that keeps spaces, lower-case BPE that drops them) split a text at the
borders used here before they merge anything, so a text's ids are those of its pieces, one after another.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

#: White space as tokenizer files define it; Python's own \s has four more characters.
_WS = "\t-\r \x85\xa0  -     　"
#: A word before white space or plain punctuation; else everything up to the next white space.
_WORD = rf"[^\W\d_]+(?=[{_WS}.,;:!?|]|\Z)"
_KEEPING = re.compile(rf"\n(?=[^\W\d_])| ?{_WORD}|[{_WS}]*[^{_WS}]+|[{_WS}]+")
_DROPPING = re.compile(rf"{_WORD}|[^{_WS}]+".replace("_]", "_İ]"))  # lower-casing İ adds a mark that is no letter

#: A space after other white space merges with it, so a text with one is not cut at its spaces.
_SPACE_RUN = re.compile(f"[{_WS}] ")


class _Ids(dict):
    """Piece of text -> its ids as little-endian 32-bit bytes; at most ``most`` pieces are kept."""

    def __init__(self, tokenizer: Tokenizer, keeps_spaces: bool, most: int):
        super().__init__()
        self.tokenizer, self.keeps_spaces, self.most = tokenizer, keeps_spaces, most
        # A byte-level file spells each byte as one printable character.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spell = lambda s: level.pre_tokenize_str(s)[0][0]

    def merged(self, word: str | bytes) -> bytes:
        """The ids of one word of letters alone: straight to the merges, with the space before it if kept."""
        if self.keeps_spaces:
            spelled = "Ġ" + (word if word.isascii() else self.spell(word))
        else:
            spelled = word.decode()
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.removeprefix(" ") if self.keeps_spaces else piece
        plain = word.isalpha() and (self.keeps_spaces or word.isascii() or (
            unicodedata.is_normalized("NFC", word) and word == word.lower()))
        if plain:  # one word: straight to the merges
            spelled = piece.replace(" ", "Ġ") if piece.isascii() else self.spell(piece)
            ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        if len(self) >= self.most:
            self.clear()
        self[piece] = found = array("I", ids).tobytes()
        return found


class _Words(dict):
    """What stands between two spaces -> its ids (with the space before it, where the file keeps spaces)."""

    def __init__(self, find, ids: _Ids):
        super().__init__()
        self.find, self.ids = find, ids
        self.marks = {".": ".", ",": ",", b".": ".", b",": ","}

    def __missing__(self, word: str | bytes) -> bytes:
        mark = word[-1:]
        if word.isalpha() and (self.ids.keeps_spaces or word.isascii()):
            found = self.ids.merged(word)
        elif mark in self.marks and word[:-1].isalpha():
            found = self[word[:-1]] + self.ids[self.marks[mark]]
        else:
            found = b"".join(map(self.ids.__getitem__, self.find(word)))
        if len(self) >= self.ids.most:
            self.clear()
        self[word] = found
        return found


class TokenIds:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str, most_remembered: int = 1_000_000):
        tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = tokenizer.normalizer is None
        self.ids = _Ids(tokenizer, self.keeps_spaces, most_remembered)
        keeping, dropping = (lambda word: _KEEPING.findall(" " + word)), (lambda word: _DROPPING.findall(word.decode()))
        self.words = _Words(keeping if self.keeps_spaces else dropping, self.ids)

    def __call__(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers, without special tokens around it."""
        if not self.keeps_spaces:  # bytes.lower() changes A-Z alone
            return b"".join(map(self.words.__getitem__, text.lower().split()))
        string = text.decode()
        if _SPACE_RUN.search(string):
            return b"".join(map(self.ids.__getitem__, _KEEPING.findall(string)))
        first, *rest = string.split(" ")
        return b"".join(map(self.ids.__getitem__, _KEEPING.findall(first))) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder for a file, kept by the worker process from task to task."""
    return TokenIds(path)
