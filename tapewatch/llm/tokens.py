"""Tokenising whole texts with a pretrained tokenizer, word by word.

The tokenizers library spends most of its time on words that it has just met.
Its result for a text is the join of its results for the pieces between blanks
whenever the tokenizer never merges across white space and drops it, which
`BlankSplitting` checks for; so each piece is encoded once per worker and then
looked up.
"""

from __future__ import annotations

import os
import re
from array import array

from pyspark.sql import SparkSession

#: Pieces that a worker remembers; beyond that it starts again.
REMEMBERED = 800_000
#: A word of Latin letters that case folding and composition map one to one, and signs behind it.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#*$%&)]*)")
PROBES = ("Word", "antionedble,", "Éeauxré.", "größte!!", "çÿ###", "I", "Cióníja", "ÀÖØÞß")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, to be sent to executors that don't have it."""
    return "\n".join(row.value for row in spark.read.text(path, wholetext=True).collect())


def id_kind(vocabulary: int) -> str:
    """The narrower of two integer types that holds ids below `vocabulary`."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def byte_letter(byte: int) -> str:
    """The letter that stands for a byte in byte-level vocabularies: its Latin-1
    character, or one from 289 on for those without a visible one."""
    return chr(323) if byte == 173 else chr(289 + byte - 127) if 127 <= byte <= 160 else chr(byte)


BYTE_LETTERS = {code: "".join(map(byte_letter, chr(code).encode())) for code in range(0xC0, 0x100)}


class Pieces(dict):
    """Ids by piece, worked out when a piece is first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids


class BlankSplitting:
    """Encodes texts as the tokenizer in `definition` does with
    add_special_tokens=False; ids come as little-endian integers of `kind`."""

    _shared: dict[int, BlankSplitting] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = id_kind(self.tokenizer.get_vocab_size())
        self.code = "H" if self.kind == "<u2" else "I"
        if self.whole("a b") != self.whole("a") + self.whole("b") or self.whole(" \n"):
            raise ValueError("this tokenizer doesn't treat the words between blanks on their own")
        self.words, self.signs = Pieces(self.word), Pieces(self.whole)
        # The model alone spares the steps that don't change a plain word; it must agree with the whole tokenizer.
        agreed = all(self.plain(piece) == self.whole(piece) for piece in PROBES)
        self.known = Pieces(self.plain if agreed else self.whole)

    @classmethod
    def shared(cls, definition: str) -> BlankSplitting:
        """One per worker process, so that tasks share what is remembered."""
        key = hash(definition)
        if key not in cls._shared:
            cls._shared[key] = cls(definition)
        return cls._shared[key]

    def whole(self, piece: str) -> bytes:
        return array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        return array(self.code, [token.id for token in self.tokenizer.model.tokenize(word.translate(BYTE_LETTERS))]).tobytes()

    def plain(self, piece: str) -> bytes:
        if not (match := PLAIN.fullmatch(piece)):
            return self.whole(piece)
        word, signs = match.groups()
        return self.words[word.lower()] + self.signs[signs] if signs else self.words[word.lower()]

    def encode(self, texts: list[str | None], end: int | None = None) -> list[bytes]:
        """The ids of each text, with `end` behind them if given; null is empty."""
        tail = b"" if end is None else array(self.code, [end]).tobytes()
        out = []
        for text in texts:
            out.append(b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" "))) + tail if text else tail)
            if len(self.known) + len(self.words) > REMEMBERED:
                for remembered in (self.known, self.words, self.signs):
                    remembered.clear()
        return out
