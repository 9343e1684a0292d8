"""Byte-pair encoding (BPE) with end-of-word suffixes, loaded from a `tokenizers` vocabulary file."""

import json
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyhouse.llm.arrays import (
    Texts,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin letters and common punctuation are classified identically in all Unicode versions, so they can use Python's
# faster routines. All other text is normalised and split with the Unicode tables used to build the vocabulary.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")
_LATIN_SPACES = "\t\n\v\f\r\x85\xa0"
# Vocabulary files map these bytes to their own code points, and all other bytes to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """A byte-level BPE tokenizer that lower-cases text, drops whitespace and marks the last token of each word."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        suffix = config["model"].get("end_of_word_suffix")
        if (
            model["type"] != "BPE"
            or not suffix
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                "expected a lower-casing BPE vocabulary with an end-of-word suffix"
            )
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, self.special)) or '(?!)'})"
        )
        self._normalizer = normalizers.Sequence(
            [
                normalizers.NFC(),
                normalizers.Replace(Regex(r"\s+"), " "),
                normalizers.Lowercase(),
            ]
        )
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._latin_word = regex.compile(pattern)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

        token_to_id = model["vocab"] | self.special
        tokens = sorted(token_to_id, key=token_to_id.get)
        self._tokens = pa.array(tokens)
        self.id_type = np.min_scalar_type(len(tokens) - 1).newbyteorder("<")
        self.ends_word = np.array([token.endswith(suffix) for token in tokens])
        self.token_bytes = np.array(
            [len(token.removesuffix(suffix)) for token in tokens]
        )
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_chars = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        self._inner_ids = np.array([token_to_id[char] for char in byte_chars])
        self._final_ids = np.array([token_to_id[char + suffix] for char in byte_chars])
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges]
        )

    def split_special(self, text: str) -> list[str]:
        """Split into alternating ordinary text and special tokens, starting and ending with ordinary text."""
        return self._specials.split(text)

    def normalise(self, text: str) -> str:
        """Normalise to NFC, lower-case the text and replace whitespace with U+0020."""
        if _NON_LATIN_PATTERN.search(text):
            return self._normalizer.normalize_str(text)
        for space in _LATIN_SPACES:
            text = text.replace(space, " ")
        return text.lower()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode normalised texts as token ids. The tokens cover every non-space byte, in order."""
        words = [self._words(text) for text in texts]
        encoded_words = pa.array(
            list(chain.from_iterable(words)), pa.string()
        ).dictionary_encode()
        ids, offsets = self._merge(Texts.of(encoded_words.dictionary))
        word_indices = encoded_words.indices.to_numpy()
        lengths = np.diff(offsets)[word_indices]
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets([len(text_words) for text_words in words])
        ]
        return to_list_array(
            text_offsets, ids[concat_ranges(offsets[word_indices], lengths)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to raw vocabulary tokens joined by spaces, as `tokenizers` does when no decoder is configured."""
        offsets = ids.offsets.to_numpy()
        return pc.binary_join(
            to_list_array(offsets - offsets[0], self._tokens.take(ids.flatten())), " "
        )

    def _words(self, text: str) -> list[str]:
        if _NON_LATIN_PATTERN.search(text):
            return [word for word, _ in self._splitter.pre_tokenize_str(text)]
        return self._latin_word.findall(text)

    def _merge(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return BPE token ids and per-word offsets. Each pass applies the lowest-rank merge in every unfinished word."""
        ids = self._inner_ids[words.data]
        positions = np.arange(len(words.data))
        word_ids = offsets_to_run_ids(words.offsets)
        ids[words.offsets[1:] - 1] = self._final_ids[words.data[words.offsets[1:] - 1]]
        # No merge starts with an end-of-word token, so merges never cross word boundaries.
        ranks = self._ranks(ids, np.roll(ids, -1))
        output_ids = np.full(len(ids), -1, np.int32)
        while len(ids):
            word_offsets = run_offsets(run_start_mask(word_ids[positions]))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks < len(self._pairs)
            finished_indices = np.flatnonzero(~is_active)
            output_ids[positions[finished_indices]] = ids[finished_indices]
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # When pairs overlap, as in "aaa", merge every other pair starting from the left.
            chain_starts = np.maximum.accumulate(
                merge_indices
                * run_start_mask(merge_indices - np.arange(len(merge_indices)))
            )
            merge_indices = merge_indices[(merge_indices - chain_starts) & 1 == 0]
            ids[merge_indices] = self._merged_ids[ranks[merge_indices]]
            ranks[merge_indices] = self._ranks(
                ids[merge_indices], ids[(merge_indices + 2) % len(ids)]
            )
            ranks[merge_indices - 1] = self._ranks(
                ids[merge_indices - 1], ids[merge_indices]
            )
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            ids = ids[active_indices]
            positions = positions[active_indices]
            ranks = ranks[active_indices]
        token_positions = np.flatnonzero(output_ids >= 0)
        return output_ids[token_positions], np.searchsorted(
            token_positions, words.offsets
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or a sentinel above all valid ranks if the pair has no merge."""
        return self._pairs.get_indexer(left << 32 | right).astype(np.uint32)
