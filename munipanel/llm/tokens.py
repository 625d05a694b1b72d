"""Token ids of whole texts with a tokenizer file, one lookup per word.

Both encoders return exactly what the tokenizers library returns for the whole
text. They cut a text where the tokenizer itself always cuts, and keep the ids
of each distinct word in the Python worker, so frequent words are encoded once.
Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

from tokenizers import Tokenizer

#: Words kept per worker; beyond it the words not used since the last half are let go.
CACHED_WORDS = 800_000

#: Characters that byte-level vocabularies use for the 256 bytes: printable Latin-1 stands for
#: itself, the others follow from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)
}
_UNICODE_SPACE = "\t-\r \x85\xa0  -     　"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Little-endian 32-bit ids by word, for one tokenizer file."""

    #: Words for which ``pieces`` cuts as the tokenizer's own pattern does.
    plain: re.Pattern
    pieces: re.Pattern

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.older: dict = {}

    def __missing__(self, word) -> bytes:
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode_word(word if isinstance(word, str) else word.decode())
        self[word] = ids
        return ids

    def encode_word(self, word: str) -> bytes:
        if not self.plain.fullmatch(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        ids = array("I")
        for piece in self.pieces.findall(word):
            chars = piece.encode().decode("latin-1").translate(_BYTE_CHARS)
            ids.extend([x.id for x in self.model.tokenize(chars)])
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        raise NotImplementedError


class FoldedWordIds(WordIds):
    """For vocabularies of lower-case words that drop white space (``word_bpe_*``)."""

    plain = re.compile("[\x21-\x7eß-öø-ÿ]*")
    pieces = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


class SpacedWordIds(WordIds):
    """For byte-level vocabularies whose words carry the space before them (``byte_bpe_*``)."""

    plain = re.compile("[\n\x20-\x7eÀ-ÖØ-öø-ÿ]*")
    pieces = re.compile(
        "'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^ \nA-Za-z0-9À-ÖØ-öø-ÿ]+|[ \n]+(?![^ \n])|[ \n]+"
    )
    words = re.compile(f" ?[^{_UNICODE_SPACE}]+|[{_UNICODE_SPACE}]+(?![^{_UNICODE_SPACE}])|[{_UNICODE_SPACE}]")

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words.findall(text)))


@cache
def word_ids(kind: type[WordIds], path: str) -> WordIds:
    """One encoder per file and Python worker, kept between tasks."""
    return kind(path)
