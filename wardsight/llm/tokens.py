"""Encode texts as token ids using a ``tokenizers`` file.

Tokenization dominates the cost of processing the ids, and most words in a corpus repeat. Texts are therefore split
into fragments at guaranteed token boundaries, and each worker caches the ids of every distinct fragment. The output
is identical to ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardsight.llm.ragged import chunks, lengths_to_offsets, ranges
from wardsight.llm.strings import SPACE, Strings

SLICE_BYTES = 4 << 20
"""Recommended number of bytes of text per ``Encoder.encode`` call."""

MEMORY_BYTES = 48 << 20
"""Size limit of a worker's cache of fragments and token ids. The cache is cleared once it exceeds this."""

# Configs of the two tokenizer families whose pre-tokens never cross the boundaries from `_fragment_offsets`:
# byte-level BPE, and lowercased BPE with end-of-word suffixes. Any other tokenizer receives unsplit texts.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLITTABLE_CONFIGS = (
    (None, _BYTE_LEVEL),
    (
        {"type": "Sequence", "normalizers": _NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
)
_IS_FRAGMENT_START = bytes(code in b' \t\r\n.,;:!?"#$%&*()' for code in range(256))
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
# Both families treat a word of Latin letters as a single pre-token, so it can be passed directly to the model.
# They map non-printable bytes to code points starting at 256.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_BYTE_TO_UNICODE = {
    code: 256 + index for index, code in enumerate([*range(33), *range(127, 161), 173])
}


class TokenIds(NamedTuple):
    """Token ids for a batch of texts, stored as a flat array with per-text offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def ended_with(self, end_id: int) -> TokenIds:
        """Append ``end_id`` to the ids of every text."""
        return TokenIds(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each text's ids as little-endian unsigned 32-bit integers."""
        return Strings(
            self.ids.astype("<u4", copy=False).view(np.uint8), 4 * self.offsets
        ).to_arrow()


class Encoder:
    """A tokenizer with a size-bounded cache of tokenized fragments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._model, self._folds_case = (
            self._tokenizer.model,
            self._tokenizer.normalizer is not None,
        )
        self._cuttable = _is_splittable(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text. Nulls are treated as empty, and invalid UTF-8 is decoded as U+FFFD."""
        data, text_offsets = Strings.from_arrow(texts)
        offsets = (
            _fragment_offsets(data, text_offsets)
            if self._cuttable
            else np.unique(text_offsets)
        )
        fragments = Strings(data, offsets).to_arrow().dictionary_encode()
        slots = self._slots(fragments.dictionary)
        indices = fragments.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[indices]
        id_offsets = lengths_to_offsets(lengths)
        parts = [
            self._ids[ranges(starts[indices[chunk]], lengths[chunk])]
            for chunk in chunks(id_offsets, 1 << 16)
        ]
        return TokenIds(
            np.concatenate([self._ids[:0], *parts]),
            id_offsets[np.searchsorted(offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _slots(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct fragment, tokenizing and caching any misses."""
        if self._known.nbytes + self._ids.nbytes + self._offsets.nbytes > MEMORY_BYTES:
            self._forget()
        matches = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        slots = np.full(len(fragments), -1)
        slots[matches[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._known) + np.arange(len(misses))
        self._learn(fragments.take(misses))
        return slots

    def _learn(self, fragments: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for chunk in chunks(Strings.from_arrow(fragments).offsets, 1 << 12):
            id_lists = list(
                map(self._tokenize, fragments[chunk].to_numpy(zero_copy_only=False))
            )
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        self._known = pa.concat_arrays([self._known, fragments])
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate(ids)

    def _tokenize(self, fragment: bytes) -> list[int]:
        text = fragment.decode(errors="replace")
        if not (self._cuttable and _PLAIN_WORD.fullmatch(text)):
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        word = text.lstrip().lower().encode() if self._folds_case else fragment
        return [
            token.id
            for token in self._model.tokenize(
                word.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
        ]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's encoder for this job."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            # Disable tokenizer threading, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _is_splittable(config: dict) -> bool:
    added_tokens = Strings.from_arrow(
        pa.array([token["content"] for token in config["added_tokens"]], pa.string())
    )
    flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        (config["normalizer"], config["pre_tokenizer"]) in _SPLITTABLE_CONFIGS
        and len(_fragment_offsets(*added_tokens)) == len(added_tokens.offsets)
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, at the start of whitespace runs, and at punctuation after alphanumerics."""
    is_boundary = np.append(
        np.frombuffer(data.tobytes().translate(_IS_FRAGMENT_START), bool), True
    )
    candidates = np.flatnonzero(is_boundary[:-1])
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace starts with C2, E1 or E2, or ends with 80.
    maybe_space = (
        (prev1 <= SPACE)
        | (prev2 == 0xC2)
        | (prev3 == 0xE1)
        | (prev3 == 0xE2)
        | (prev1 == 0x80)
    )
    # C3 is the lead byte of accented Latin letters, but also of the multiplication and division signs.
    after_alnum = _IS_ALPHANUMERIC[prev1] | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7) & (prev1 >> 6 == 2)
    )
    is_boundary[candidates] = np.where(
        data[candidates] <= SPACE, ~maybe_space, after_alnum
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
