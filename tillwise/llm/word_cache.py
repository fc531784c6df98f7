"""A word-level cache that returns the same token ids as the tokenizers library at a fraction of the cost.

A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each piece independently. A text can therefore
be encoded word by word, provided it is split only where that regex always splits, regardless of context.
"""

import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tillwise.llm.tasks import lengths_to_offsets

SLOT_BITS = 21
KEY_BYTES = 24
IDS_PER_SLOT = 12
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Keys are words padded with 0xFF, which never occurs in UTF-8. Row n is the padding mask for an n-byte word.
_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=KEY_BYTES // 8, dtype=np.uint64
) | np.uint64(1)


class WordCache:
    """A fixed-size, direct-mapped cache in which a hash collision evicts the older word. Keys are compared in full."""

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = SLOT_BITS) -> None:
        self._tokenizer = tokenizer
        self._shift = np.uint64(64 - slot_bits)
        self._special = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # The vocabulary represents each byte as one character.
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        self._n_bytes_of_id = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

        self._keys = np.zeros((2**slot_bits, KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (2**slot_bits, IDS_PER_SLOT), np.min_scalar_type(max(id_to_token))
        )
        self._n_ids = np.zeros(2**slot_bits, np.uint8)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer splits only on the byte-level regex and has a token for every byte."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and isinstance(model, models.BPE)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode UTF-8 texts as token ids. Texts that contain a special token bypass the cache."""
        has_special = [any(token in text for token in self._special) for text in texts]
        plain_ids = iter(
            self._encode_plain(
                [
                    text
                    for text, special in zip(texts, has_special, strict=True)
                    if not special
                ]
            )
        )
        return [
            (
                np.array(
                    self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
                )
                if special
                else next(plain_ids)
            )
            for text, special in zip(texts, has_special, strict=True)
        ]

    def _encode_plain(self, texts: list[bytes]) -> list[np.ndarray]:
        buffer = b"".join([*texts, bytes(KEY_BYTES)])
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = _find_word_boundaries(buffer, text_offsets)
        lengths = np.diff(word_offsets)
        windows = np.ndarray(text_offsets[-1], f"V{KEY_BYTES}", buffer, strides=(1,))
        keys = windows[word_offsets[:-1]].view(np.uint64).reshape(
            -1, KEY_BYTES // 8
        ) | _PADDING_MASKS.take(lengths, 0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> self._shift).astype(np.int64)

        cached_ids = self._ids.take(slots, 0).ravel()
        n_ids = self._n_ids.take(slots).astype(np.int64)
        key_mismatch = (
            np.bitwise_or.reduce(list((self._keys.take(slots, 0) ^ keys).T)) != 0
        )
        misses = np.flatnonzero(key_mismatch | (n_ids == 0) | (lengths > KEY_BYTES))
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(slots),
            [None, pa.py_buffer(word_offsets), pa.py_buffer(buffer)],
        )
        miss_ids, miss_starts, n_ids[misses] = self._ask_library(words.take(misses))

        id_pool = np.concatenate([cached_ids, miss_ids])
        starts = np.arange(len(slots)) * IDS_PER_SLOT
        starts[misses] = len(cached_ids) + miss_starts
        cacheable = misses[
            (lengths[misses] <= KEY_BYTES) & (n_ids[misses] <= IDS_PER_SLOT)
        ]
        target_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_idx]
        self._keys[target_slots], self._n_ids[target_slots] = (
            keys[to_insert],
            n_ids[to_insert],
        )
        self._ids[target_slots] = id_pool.take(
            starts[to_insert, None] + np.arange(IDS_PER_SLOT), mode="clip"
        )

        id_offsets = lengths_to_offsets(n_ids)
        ids = id_pool.take(
            np.repeat(starts - id_offsets[:-1], n_ids) + np.arange(id_offsets[-1])
        )
        return np.split(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])[
            1:-1
        ]

    def _ask_library(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize the distinct words and return a flat id array, plus each input word's offset and token count."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [unique_words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._ids.dtype)
        word_offsets = lengths_to_offsets([len(word.encode()) for word in unique_words])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._n_bytes_of_id[ids]), word_offsets
        )
        indices = dict_encoded.indices.to_numpy()
        return ids, id_offsets[indices], np.diff(id_offsets)[indices]


def _byte_class(members: bytes | set[int]) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTER = _byte_class(string.ascii_letters.encode())
_PUNCTUATION = _byte_class(string.punctuation.encode())
_VISIBLE = _byte_class(
    set(range(ord(" ") + 1, 256)).difference(UNICODE_SPACE_LEAD_BYTES)
)


def _find_word_boundaries(buffer: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the pre-tokenizer regex always ends one match and starts the next.

    Boundaries fall between a letter and punctuation, before a space followed by a visible character, and on both sides
    of a newline followed by a visible character.
    """
    n_bytes = text_offsets[-1]
    data = np.frombuffer(buffer, np.uint8, n_bytes)
    is_letter, is_punctuation, is_visible = (
        np.frombuffer(buffer.translate(table), bool, n_bytes + 1)
        for table in (_LETTER, _PUNCTUATION, _VISIBLE)
    )
    is_boundary = np.zeros(n_bytes + 1, bool)
    is_boundary[text_offsets] = True
    precedes_visible = is_visible[1:] & ~is_boundary[1:]
    is_last_newline = (data == ord("\n")) & precedes_visible
    is_boundary[:-1] |= is_last_newline | ((data == ord(" ")) & precedes_visible)
    is_boundary[1:] |= is_last_newline | (is_letter[:-1] & is_punctuation[1:])
    return np.flatnonzero(is_boundary)
