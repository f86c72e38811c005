"""Tokenizer files as every Python worker reads them once: ids of a text, and the bytes of each id."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np

from cinemetry.llm.common import worker_memory

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelVocabulary:
    """A byte-level tokenizer file (.json), whose ids are those that the ``tokenizers`` library gives.

    With ``special`` the strings of special tokens inside a text become those tokens; otherwise they are plain text.
    """

    def __init__(self, path: str, special: bool = False):
        import tiktoken

        stored = json.loads(Path(path).read_text(encoding="utf-8"))
        letters = byte_of_letter()
        added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ids = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in added}
        merges = [bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" "))) for m in stored["model"]["merges"]]
        places = [ids[m] for m in merges]
        if places != sorted(places) or any(ids[bytes([b])] >= places[0] for b in range(256)):
            raise ValueError(f"{path} numbers its tokens in another order than it merges them")
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ids, special_tokens=added if special else {})
        self.tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
        for token, i in ids.items():
            self.tokens[i] = token
        self.path, self.special = path, special

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # a million blanks in a row are too many for the split pattern
            from tokenizers import Tokenizer

            patient = Tokenizer.from_file(self.path)
            patient.encode_special_tokens = not self.special
            return np.array(patient.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceVocabulary:
    """A sentence-piece file (.model); special strings inside a text are plain text."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(i) for i in range(self.processor.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_all(self, texts: Sequence[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def worker_vocabulary(kind: Callable, path: str, **options):
    """The Python worker's copy of a tokenizer file, read by its first task."""
    known = worker_memory("vocabularies")
    key = (kind.__name__, path, os.path.getmtime(path), *options.items())
    if key not in known:
        known[key] = kind(path, **options)
    return known[key]
