"""Load and apply byte-level BPE tokenizers stored in the `tokenizers` library's JSON format."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import from_byte_buffers, to_byte_buffers

# Capped because the definition is sent to every executor.
MAX_DEFINITION_BYTES = 64 * 2**20
MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 256

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON definition, rejecting unsupported tokenizers. Only the driver needs the file."""
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "no normalizer": not config["normalizer"],
        "the byte-level split pattern": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no prefix space": not pre_tokenizer.get("add_prefix_space"),
        "plain added tokens": not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        f"at most {MAX_DEFINITION_BYTES} bytes": os.path.getsize(path)
        <= MAX_DEFINITION_BYTES,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer in {path} must have {', '.join(unmet)}")
    return definition


class Encoder:
    """Encodes text with a per-word cache, producing the same token ids as `tokenizers` does for the full text.

    The split pattern always starts a new piece at a space followed by non-whitespace, and at the end of a run of
    letters. Text can safely be split at these boundaries, unless an added token might start or continue there.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        added_token_bytes = [token.content.encode() for token in added_tokens.values()]
        self._opens_word = np.full(
            256, not any(b" " in token for token in added_token_bytes)
        )
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_token_bytes)]
        ] = False
        is_ascii = np.arange(256) < 0x80
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        self._ends_letters = np.outer(is_letter, is_ascii & ~is_letter)
        for token in added_token_bytes:
            self._ends_letters[list(token[:-1]), list(token[1:])] = False
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_lengths |= dict(
            zip(added_tokens, map(len, added_token_bytes), strict=True)
        )
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts for non-null texts. No special tokens are added."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_offsets] = self._opens_word[data[space_offsets + 1]]
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= self._ends_letters.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = (
            from_byte_buffers(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids, id_offsets = to_byte_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            np.diff(id_offsets[np.searchsorted(word_offsets, offsets)]) // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct word. Cache eviction is LIFO, as frequent words appear early."""
        cache_keys = words.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, cache_keys), object, len(cache_keys)
        )
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        if len(cache_misses):
            packed_ids[cache_misses] = self._ask_library(
                words.take(cache_misses)
            ).to_numpy(zero_copy_only=False)
            self._known.update(
                zip(cache_keys[cache_misses], packed_ids[cache_misses], strict=True)
            )
        if len(self._known) > MAX_CACHED_WORDS:
            for _ in range(len(self._known) - MAX_CACHED_WORDS * 3 // 4):
                self._known.popitem()
        return pa.array(packed_ids, pa.large_binary())

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Encode words, joining them at safe boundaries to reduce call overhead, then split the ids by byte length."""
        data, offsets = to_byte_buffers(words)
        starts = offsets[:-1]
        first_bytes = data[starts]
        second_bytes = data.take(starts + 1, mode="clip")
        joins_previous = (
            (np.diff(offsets) > 1)
            & (first_bytes == ord(" "))
            & self._opens_word[second_bytes]
        )
        joins_previous[::_WORDS_PER_CALL] = False
        chunks = (
            from_byte_buffers(data, np.append(starts[~joins_previous], len(data)))
            .view(pa.string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        return from_byte_buffers(
            ids,
            4 * np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"),
        )
