"""Batch tokenization that produces the same token ids as the ``tokenizers`` library.

A byte-level BPE never merges across the space that starts a word, so each distinct word in a
batch is encoded only once. Ordinary words take a fast path through ``tiktoken``, which is loaded with
the same vocabulary and is about eight times faster. Edge cases and other tokenizer types fall back
to ``tokenizers``.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

# The regex a byte-level BPE uses to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE = ord(" ")
# tiktoken takes quadratic time in the length of a word.
_LONG_WORD_THRESHOLD = 256
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BatchEncoder:
    """Encodes batches of text using a JSON tokenizer definition, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        ranks = _byte_ranks(config) if _is_plain_byte_bpe(config) else None
        self._ordinary = ranks and Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        if ranks:
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._starts_word = np.array(
            [
                byte > _SPACE and byte not in _UNICODE_SPACE_LEAD_BYTES
                for byte in range(256)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.string())
        if not self._ordinary:
            return self._encode_each(texts)
        text_offsets = _offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]
        space_offsets = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = self._starts_word[data[space_offsets + 1]]
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(text_offsets)), ids.values
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(list(encoded), _TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Fast-path words are encoded as one string, then split by byte length."""
        offsets = _offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        fast_mask = (lengths > 1) & (lengths <= _LONG_WORD_THRESHOLD)
        fast_mask[fast_mask] = (data[starts[fast_mask]] == _SPACE) & self._starts_word[
            data[starts[fast_mask] + 1]
        ]
        for token in self._added:
            fast_mask &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )
        joined = data[: offsets[-1]][fast_mask.repeat(lengths)].tobytes().decode()
        ids = self._ordinary.encode_to_numpy(joined, disallowed_special=()).astype(
            np.int32
        )
        ends = (
            self._token_bytes[ids]
            .cumsum()
            .searchsorted(lengths[fast_mask].cumsum(), "right")
        )
        fast_encoded = pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), ids
        )
        all_encoded = pa.concat_arrays(
            [fast_encoded, self._encode_each(words.filter(~fast_mask))]
        )
        return all_encoded.take(
            np.where(
                fast_mask, fast_mask.cumsum(), len(fast_encoded) + (~fast_mask).cumsum()
            )
            - 1
        )


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether words can be encoded independently and token ids follow merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ranks. The tokenizer file encodes unprintable bytes as code points from 256 up."""
    unprintable = (
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    )
    byte_decoder = dict(enumerate(unprintable, 256))
    added_ids = {token["id"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab
        if rank not in added_ids
    }
