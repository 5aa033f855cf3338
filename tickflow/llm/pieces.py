"""SentencePiece tokens of whole texts, exactly as merging gives them, and texts from tokens.

Merging joins the best-scored pair of neighbours again and again.  Its result is
found here without merging whole texts: an Aho-Corasick automaton lists the pieces
that begin at each character, and the longest is taken that stays apart from the
piece before it when the two are merged on their own.  Where no piece fits, the
position is marked as failed and the search steps back.  A sequence in which all
neighbours stay apart is the one that merging ends with, so a position fails for
good.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickflow.llm.tables import table

MODEL_FILE = "piece_bpe_32k.model"

#: How the model writes a space.
SPACE = "▁"

#: A worker that remembers more words or pairs of pieces than this starts anew.
REMEMBERED = 600_000
#: Longer words are not worth remembering.
LONGEST = 64

_NEVER = float("-inf")


def piece_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def _one_for_each(error: UnicodeError) -> tuple[str, int]:
    """Bytes that are no text become one replacement sign each."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("tickflow-replace-bytes", _one_for_each)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Known(dict):
    """What ``learn`` gives for each key; keys up to a length are remembered."""

    def __init__(self, learn, longest: int | None = None):
        super().__init__()
        self.learn, self.longest = learn, longest

    def __missing__(self, key):
        value = self.learn(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PieceTokenizer:
    """Encodes and decodes with a merge-type model that writes unknown characters as bytes.

    Models with pieces that are unused or defined by the user are not supported.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        self.normalize = library.normalize
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        self.controls = {i for i in range(library.get_piece_size()) if library.is_control(i)}
        for i, piece in enumerate(self.names):
            if library.is_unused(i):
                raise ValueError(f"the model has an unused piece, {piece!r}")
            if i in self.controls:
                self.surfaces.append(b"")
            elif library.is_unknown(i):
                self.surfaces.append(" ⁇ ".encode())
            elif library.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.spaced = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        longer = [p for p in self.ids if len(p) > 1]
        self.matches = ahocorasick.Automaton()
        for piece in longer:
            self.matches.add_word(piece, (len(piece), self.ids[piece]))
        self.matches.make_automaton()
        self.words = _word_pattern(longer).findall
        self.known = Known(lambda word: packed(self.word_ids(word)), LONGEST)
        self.apart = Known(self._stay_apart)
        # A character that is no piece has a number past all ids.
        self.single = Known(lambda c: self.ids.get(c, len(self.names) + ord(c)))

    def as_bytes(self, number: int) -> list[int]:
        return [self.byte_ids[b] for b in chr(number - len(self.names)).encode()]

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging two neighbours on their own gives them again; -1 stands for no neighbour."""
        pieces = [self.names[i] if i < len(self.names) else chr(i - len(self.names)) for i in (pair >> 32, pair & 0xFFFFFFFF) if i >= 0]
        return self.merged("".join(pieces)) == pieces

    def merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the first of equals, until none are a piece."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, _NEVER) for a, b in pairwise(parts)]
            best = max(scores)
            if best == _NEVER:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def word_ids(self, word: str) -> list[int]:
        """The ids of a normalized word."""
        apart, size = self.apart, len(word)
        choices = [[(at, piece)] for at, piece in enumerate(map(self.single.__getitem__, word), 1)]
        if size > 1:
            for last, (length, piece) in self.matches.iter(word):
                choices[last + 1 - length].append((last + 1, piece))
        choices.append([])
        failed = bytearray(size // 8 + 1)
        taken: list[int] = []
        way: list[tuple[int, int]] = []  # where each taken piece begins, and how many shorter ones were not tried there
        at, before, untried = 0, -1, len(choices[0])
        while at < size:
            while untried:
                untried -= 1
                end, piece = choices[at][untried]
                if apart[before << 32 | piece] and not failed[end >> 3] >> (end & 7) & 1:
                    taken.append(piece)
                    way.append((at, untried))
                    at, before, untried = end, piece, len(choices[end])
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at, untried = way.pop()
                taken.pop()
                before = taken[-1] if taken else -1
        if max(taken, default=0) < len(self.names):
            return taken
        # Numbers past the pieces stand for characters that are written as bytes.
        return [i for piece in taken for i in (self.as_bytes(piece) if piece >= len(self.names) else [piece])]

    def encode(self, text: str | None) -> bytes:
        """A text's ids between the begin and end ids, as little-endian unsigned 32-bit numbers."""
        ids = b"".join(map(self.known.__getitem__, self.words(self.normalize(text or ""))))
        return packed([self.begin]) + ids + packed([self.end])

    def decode(self, ids: bytes | None) -> str:
        """The text of ids as ``encode`` writes them, without the space that encoding puts first."""
        ids = np.frombuffer(ids or b"", "<u4").tolist()
        text = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if i not in self.controls), None)
        if first in self.spaced:
            text = text[1:]
        return text.decode(errors="tickflow-replace-bytes")


def _word_pattern(longer: list[str]) -> re.Pattern:
    """Cuts normalized texts where no piece of several characters reaches across."""
    joined = set("".join(longer))
    if any(SPACE in p.lstrip(SPACE) for p in longer):
        return re.compile(f"[{re.escape(''.join(sorted(joined)))}]+|.", re.DOTALL)
    letters = re.escape("".join(sorted(joined - {SPACE})))
    return re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|.", re.DOTALL)


@lru_cache(maxsize=1)
def piece_tokenizer(model: bytes) -> PieceTokenizer:
    """The worker's own tokenizer, with the words that it has met."""
    return PieceTokenizer(model)


def encoded(model: bytes, text):
    """Column with a text's ``ids``, begin and end ids included, and the ``text`` that they decode to.

    The ids are little-endian unsigned 32-bit numbers.  Null texts count as empty: they
    have the begin and end ids alone.
    """

    def encode(texts: pa.Array) -> pa.Array:
        tokens = piece_tokenizer(model)
        ids = [tokens.encode(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(tokens.decode, ids), pa.string())], ["ids", "text"])

    return F.arrow_udf(encode, "struct<ids: binary, text: string>")(text)


def decoded(model: bytes, ids):
    """Column with the text of ids as ``encoded`` writes them; null gives an empty text."""

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(map(piece_tokenizer(model).decode, ids.to_pylist()), pa.string())

    return F.arrow_udf(decode, "string")(ids)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again; ids and texts are given by their SHA-256.

    Returns ``doc_id``, ``n_tokens`` (begin and end ids included), ``ids_sha256`` and
    ``decoded_sha256``.
    """
    tokens = table(spark, folder, "documents").select("doc_id", encoded(piece_model(), "text").alias("tokens"))
    return tokens.select(
        "doc_id",
        (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.text").cast("binary"), 256).alias("decoded_sha256"),
    )
