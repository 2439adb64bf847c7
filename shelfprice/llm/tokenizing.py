"""Encode texts as token ids with a pretrained tokenizer."""

import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfprice.llm.arrays import (
    pack_runs,
    run_offsets,
    run_ranges,
    run_sums,
    unpack_runs,
)

# An encoder clears its word cache above this many entries. That affects speed, never the output.
WORD_CACHE_SIZE = 1 << 20

# Latin and Cyrillic letters, except the dotted capital I, whose lowercase ends in a combining mark.
_CHARACTERS = map(chr, [*range(0x41, 0x180), *range(0x400, 0x460)])
_LETTERS = "".join(
    character for character in _CHARACTERS if character.lower().isalpha()
)

_LETTER, _SIGN, _GAP = 1, 2, 3
_CHARACTER_CLASSES = np.zeros(0x800, np.uint8)
_CHARACTER_CLASSES[ord("!") : ord("~") + 1] = _SIGN
_CHARACTER_CLASSES[[*map(ord, _LETTERS)]] = _LETTER
_CHARACTER_CLASSES[[*map(ord, " \t\r\n")]] = _GAP

# Synthetic text with whitespace and punctuation edge cases that could break per-word encoding.
_PROBE_TEXT = (
    "It's  a test,of 12.5 words. \n\n Don't\tstop ,  Éa ΟΔΟΣ. é ́x  y 字 z...\nEnd#1 "
)


class TextEncoder:
    """Caching tokenizer wrapper that returns the same ids but encodes each distinct word only once.

    Texts are split where a pre-tokenizer would end a token anyway: after a word's letters, before
    whitespace, and between a single line feed and a letter. Normalization and pre-tokenization cost
    far more than the tokenizer's model, and for a word of plain letters they reduce to a
    per-character mapping. Such words are translated with a lookup table and passed directly to the
    model.

    If per-word encoding of a probe text differs from the tokenizer's own output, the encoder falls
    back to encoding whole texts. Special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spellings = self._tokenizer.model, _spellings(
            self._tokenizer
        )
        letters = "".join(map(chr, self._spellings)).strip()
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, _LETTERS, letters, *letters, *added_tokens])
        self.by_word = self._encode_words(pa.array([probe]))[
            0
        ].tolist() == self._text_ids(probe)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``eos_id`` after each text, and the count per text."""
        if self.by_word:
            ids, lengths = self._encode_words(texts)
        else:
            ids, lengths = _flatten_ids(map(self._text_ids, texts.to_pylist()))
        return np.insert(ids, np.cumsum(lengths), eos_id), lengths + 1

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, word: str) -> list[int]:
        if self._is_plain(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._text_ids(word)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        words, words_per_text = _pretokenize(texts)
        n_cached = len(self._words)
        # Cached words come first so that their dictionary indices stay stable.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = (
            encoded.dictionary[n_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        new_ids, new_lengths = _flatten_ids(map(self._word_ids, new_words))
        self._words = encoded.dictionary
        self._ids = np.concatenate([self._ids, new_ids])
        self._lengths = np.concatenate([self._lengths, new_lengths])

        word_indices = encoded.indices.to_numpy()[n_cached:]
        lengths = self._lengths[word_indices]
        token_indices = run_ranges(run_offsets(self._lengths)[word_indices], lengths)
        return self._ids[token_indices], run_sums(lengths, words_per_text)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._lengths = np.zeros(0, "<u4"), np.zeros(0, np.int64)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast a local ``tokenizer.json`` and return an encoder factory for tasks to call."""
    with open(tokenizer_file, encoding="utf-8") as file:
        json_broadcast = spark.sparkContext.broadcast(file.read())
    return lambda: TextEncoder(json_broadcast.value)


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its model input form."""

    def normalize_and_split(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    translation_table = {}
    for letter in _LETTERS:
        if match := re.fullmatch(
            "a(.*)a", "\n".join(normalize_and_split(f"a{letter}a"))
        ):
            translation_table[ord(letter)] = match[1]
    return translation_table | {
        ord(" "): "".join(normalize_and_split(" a")).removesuffix("a")
    }


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for id_list in id_lists:
        ids += id_list
        lengths.append(len(id_list))
    return np.array(ids, "<u4"), np.array(lengths, np.int64)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, sizes = unpack_runs(texts, np.uint8)
    # Both bytes of a two-byte UTF-8 sequence get its class; code points above U+07FF get none.
    classes = _CHARACTER_CLASSES[np.minimum(data, 0x80)]
    lead_offsets = np.flatnonzero(data[:-1] >> 5 == 0b110)
    two_byte_classes = _CHARACTER_CLASSES[
        (data[lead_offsets] & 0x1F).astype(int) << 6 | data[lead_offsets + 1] & 0x3F
    ]
    classes[lead_offsets], classes[lead_offsets + 1] = (
        two_byte_classes,
        two_byte_classes,
    )

    is_letter = classes == _LETTER
    is_whitespace = classes == _GAP
    text_offsets = run_offsets(sizes)
    is_boundary = np.zeros(len(data) + 2, bool)
    is_boundary[1:-2] = (
        is_letter[:-1] & (classes[1:] >= _SIGN)
        | (classes[:-1] == _SIGN) & is_whitespace[1:]
    )
    is_boundary[1:-2] |= is_boundary[:-3] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_runs(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )
