"""Encoding texts with a ready-made tokenizer inside tasks."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.errors import SettingsError
from tillwise.llm.tasks import slice_batches
from tillwise.llm.word_cache import WordCache

ID_TYPE = np.dtype("<u4")
LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer's file. It travels with the tasks, so executors need no copy of their own.

    ``version`` is a digest of the file and of the library release that reads it.
    """

    library: str
    version: str
    content: bytes = field(repr=False, compare=False)

    @classmethod
    def read(cls, path: str | os.PathLike) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file. A relative path starts at ``$TOKENIZER_DIR``, if that is set."""
        file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        if file.suffix not in LIBRARY_BY_SUFFIX or not file.is_file():
            raise SettingsError(f"{file} is not a tokenizer's .json or .model file")
        library = LIBRARY_BY_SUFFIX[file.suffix]
        content = file.read_bytes()
        return cls(
            library,
            hashlib.sha256(
                f"{library} {version(library)}\n".encode() + content
            ).hexdigest(),
            content,
        )

    @property
    def n_ids(self) -> int:
        """The size of the vocabulary."""
        return _get_encoder(self).n_ids

    def spellings(self) -> list[str]:
        """The text that each id stands for."""
        return _get_encoder(self).spellings()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of whole UTF-8 texts, without begin, end or padding ids."""
        return _get_encoder(self).encode(texts)

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """The ``doc_id`` of each row with the ids of its ``text``, followed by ``end_id``."""
        end = np.array([end_id], ID_TYPE)
        for rows in slice_batches(batches):
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(),
                self.encode(rows["text"].to_pylist()),
                strict=True,
            ):
                yield doc_id, np.concatenate([ids, end])


class _SentencePieceEncoder:
    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        self.n_ids = self._processor.get_piece_size()

    def spellings(self) -> list[str]:
        return self._processor.decode(
            [[token] for token in range(self.n_ids)], num_threads=1
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.array(self._processor.encode(text.decode()), ID_TYPE) for text in texts
        ]


class _JsonEncoder:
    def __init__(self, content: bytes) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            WordCache(self._tokenizer) if WordCache.suits(self._tokenizer) else None
        )
        self.n_ids = self._tokenizer.get_vocab_size()

    def spellings(self) -> list[str]:
        return self._tokenizer.decode_batch(
            [[token] for token in range(self.n_ids)], skip_special_tokens=False
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._words:
            return [ids.astype(ID_TYPE) for ids in self._words.encode(texts)]
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]


@lru_cache(maxsize=2)
def _get_encoder(file: TokenizerFile) -> _SentencePieceEncoder | _JsonEncoder:
    """One encoder per process, so that what it remembers outlasts a task."""
    return (_SentencePieceEncoder if file.library == "sentencepiece" else _JsonEncoder)(
        file.content
    )
