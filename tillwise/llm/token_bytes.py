"""Tokenizers seen as ways to cut one string of bytes: a space and the text after it."""

import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.errors import SettingsError
from tillwise.llm.tokenizer import TokenizerFile
from tillwise.llm.word_cache import WordCache

PIECE_SPACE = "\u2581"
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 32

_SPACED_WORD = re.compile(rb" ++[^ ]*+(?: ++\Z)?")


@dataclass(frozen=True)
class ByteTokenizer:
    """``encode`` gives the ids of UTF-8 texts, each after a space, and ``spellings`` the bytes of each id.

    The strings of special tokens are ordinary text.
    """

    encode: Callable[[list[bytes]], list[np.ndarray]]
    spellings: pa.LargeBinaryArray


@lru_cache(maxsize=2)
def byte_cutter(file: TokenizerFile) -> ByteTokenizer:
    """The cutter of a byte-level BPE or a SentencePiece model, made once per process."""
    return (
        _load_sentencepiece_tokenizer
        if file.library == "sentencepiece"
        else _load_byte_level_tokenizer
    )(file.content)


def _load_sentencepiece_tokenizer(content: bytes) -> ByteTokenizer:
    processor = SentencePieceProcessor(model_proto=content)
    if processor.normalize(" a") != f"{2 * PIECE_SPACE}a":
        raise SettingsError(
            "only a SentencePiece model that keeps spaces and adds one in front can be aligned"
        )

    def spelling(token: int) -> bytes:
        piece = processor.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token)
            else piece.replace(PIECE_SPACE, " ").encode()
        )

    spellings = list(map(spelling, range(processor.get_piece_size())))
    words = _WordIdCache(processor)
    # If no piece reaches from a word into the spaces after it, the ids of a text are those of its words.
    is_by_words = not any(b" " in piece.lstrip(b" ") for piece in spellings)

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        parts = (
            _SPACED_WORD.findall(b" " + text) if is_by_words else [b" " + text]
            for text in texts
        )
        return [
            np.frombuffer(b"".join(map(words.__getitem__, part)), np.int32)
            for part in parts
        ]

    return ByteTokenizer(encode, pa.array(spellings, pa.large_binary()))


class _WordIdCache(dict):
    """The packed ids of texts that begin with a space. Short ones are remembered, until there are too many."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._processor = processor

    def __missing__(self, word: bytes) -> bytes:
        # The model puts the first space back.
        ids = array("i", self._processor.encode(word[1:])).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _load_byte_level_tokenizer(content: bytes) -> ByteTokenizer:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    if not WordCache.suits(tokenizer):
        raise SettingsError(
            "only a byte-level BPE that keeps its text as it is can be aligned by bytes"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    words = WordCache(tokenizer)
    byte_of = _bytes_by_character()

    def spelling(token: int) -> bytes:
        return b"".join(
            byte_of.get(letter) or letter.encode()
            for letter in tokenizer.id_to_token(token) or ""
        )

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        return [
            ids.astype(np.int32)
            for ids in words.encode([b" " + text for text in texts])
        ]

    n_ids = max(tokenizer.get_vocab().values()) + 1
    return ByteTokenizer(
        encode, pa.array(map(spelling, range(n_ids)), pa.large_binary())
    )


def _bytes_by_character() -> dict[str, bytes]:
    """A byte-level vocabulary writes a visible Latin-1 byte as itself, and the others in order from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    others = sorted(set(range(256)).difference(visible))
    return {
        chr(code): bytes([byte])
        for code, byte in [*zip(visible, visible), *enumerate(others, start=256)]
    }
