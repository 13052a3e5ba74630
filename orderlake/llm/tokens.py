"""Text tokenization using a `tokenizers` vocabulary file."""

import json
import os
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlake.llm.batches import iter_text_slices

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ID_BYTES = 4

_SLICE_BYTES = 8 << 20
_MAX_CACHED_RUNS = 500_000
_MAX_CACHED_RUN_LENGTH = 32

# Pipeline config of a tokenizer that lowercases, drops whitespace, and then encodes each run of
# letters or punctuation independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation.replace("'", "")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes text to the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    The vocabulary file is read at construction time, by default from the directory in the
    TOKENIZER_DIR environment variable. Texts are never truncated or padded, and null is treated
    as empty. With `specials_as_text`, special token strings are encoded as ordinary text.

    If the tokenizer encodes words independently, each distinct word is encoded only once, which
    produces the same ids about ten times faster.
    """

    def __init__(self, path: str | None = None, specials_as_text: bool = False):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        self._known_runs: dict[str, bytes] = {}
        config = json.loads(self._definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self._by_word = (normalizers, pre_tokenizers) == (
            _WORD_NORMALIZERS,
            _WORD_PRE_TOKENIZERS,
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the packed token ids of each text, in chunks of a few megabytes of input."""
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            yield (
                self._encode_by_word(chunk)
                if self._by_word
                else self._encode_whole(chunk)
            )

    def __getstate__(self) -> dict:
        """Omit the cached tokenizer so it is reloaded: pickling loses its special token setting."""
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_spellings(self) -> dict[int, str]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text], add_special_tokens=False)[0] for text in texts.to_pylist()
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_deduplicated(words.values, self._encode_words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing Latin letters and trailing punctuation directly to BPE as two runs."""
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        combined_length = pc.add(
            pc.binary_length(letters), pc.binary_length(punctuation)
        )
        needs_fallback = pc.not_equal(combined_length, pc.binary_length(words))
        runs = [
            pc.if_else(needs_fallback, "", run)
            for run in (pc.utf8_lower(letters), punctuation)
        ]
        ids = pc.binary_join_element_wise(
            *[_encode_deduplicated(run, self._merge) for run in runs], b""
        )
        return pc.replace_with_mask(
            ids, needs_fallback, self._encode_whole(words.filter(needs_fallback))
        )

    def _merge(self, runs: pa.Array) -> pa.Array:
        cache = self._known_runs
        byte_level_table = self._byte_spellings
        tokenize = self._tokenizer.model.tokenize

        def encode_run(run: str) -> bytes:
            byte_level_run = run if run.isascii() else run.translate(byte_level_table)
            ids = pack_ids([token.id for token in tokenize(byte_level_run)])
            if len(cache) < _MAX_CACHED_RUNS and len(run) <= _MAX_CACHED_RUN_LENGTH:
                cache[run] = ids
            return ids

        texts = runs.to_numpy(zero_copy_only=False)
        return pa.array(
            [cache.get(run) or encode_run(run) for run in texts], pa.binary()
        )


def _encode_deduplicated(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)
