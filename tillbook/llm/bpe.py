"""Byte-pair encoding (BPE) and decoding of text.

Vocabularies are loaded from ``tokenizers`` JSON files in one of two layouts:

- *byte-level*: whitespace is part of the tokens, and decoding is lossless;
- *end-of-word*: text is NFC-normalised and lowercased, whitespace is dropped and the last token of
  each word has a suffix. Decoding joins the tokens with spaces.

All merging and decoding is implemented here. Recently added Unicode characters are classified
differently across versions, so the rare words containing one are pre-tokenized by ``tokenizers``.
"""

import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.merge_tree import MergeRules
from tillbook.llm.tables import text_or_empty, with_computed_columns
from tillbook.llm.words import (
    to_list_array,
    lengths_to_offsets,
    split_words,
    utf8_bytes,
)
from tillbook.operators.reshape import with_pushdown_barrier

# Pre-tokenization pattern for byte-level vocabularies, whose files do not include it.
_BYTE_LEVEL_PIECE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pipeline steps of each layout: normalizers, pre-tokenizers and decoders.
_BYTE_LEVEL_LAYOUT = ([], ["ByteLevel"], ["ByteLevel"])
_END_OF_WORD_LAYOUT = (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"], [])
_LINE = re.compile(".*")


class Tokenizer:
    """A BPE tokenizer that encodes and decodes Arrow batches."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        splitters = _steps(spec["pre_tokenizer"])
        self._word_ends = _uses_end_of_word_layout(spec)
        # Words are pre-tokenized as a single string, each terminated by a newline.
        pattern = (
            splitters[0]["pattern"]["Regex"] + r"|\n"
            if self._word_ends
            else _BYTE_LEVEL_PIECE
        )
        self._piece = regex.compile(pattern)
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._recent = _newer_unicode_pattern()
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

        vocab = model["vocab"]
        alphabet = _byte_level_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._rules = MergeRules(np.array(merges, np.int64).reshape(-1, 3))

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | self._special_ids).items()
        }
        if not self._word_ends:
            for token in vocab.keys() - self._special_ids.keys():
                id_to_bytes[vocab[token]] = token.translate(byte_decoder).encode(
                    "latin-1"
                )
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @property
    def size(self) -> int:
        """The vocabulary size, defined as the highest token ID plus one."""
        return len(self._spellings)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token IDs, merging each distinct word and piece only once."""
        if not self._word_ends:
            pieces, special_by_index, ends = [], {}, []
            for text in texts.to_pylist():
                self._split(text, pieces, special_by_index)
                ends.append(len(pieces))
            return _concat_lists(
                self._piece_ids(pieces, special_by_index), np.array([0, *ends])
            )

        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        pieces, special_by_index = [], {}
        self._split(
            "\n".join([*words.dictionary.to_pylist(), ""]), pieces, special_by_index
        )
        pieces = pa.array(pieces, pa.string())
        is_end = pc.equal(pieces, "\n")
        ends = np.flatnonzero(is_end.to_numpy(zero_copy_only=False)) + 1
        piece_ids = self._piece_ids(pc.if_else(is_end, "", pieces), special_by_index)
        word_ids = _concat_lists(piece_ids, np.append(0, ends))
        return _concat_lists(word_ids.take(words.indices), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and out-of-vocabulary IDs."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), b" " * self._word_ends
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(
        self, text: str, pieces: list[str], special_by_index: dict[int, int]
    ) -> None:
        """Pre-tokenize ``text`` and append the result to ``pieces``.

        Each special token adds an empty placeholder and records its ID in ``special_by_index``.
        """
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                special_by_index[len(pieces)] = self._special_ids[part]
                pieces.append("")
            else:
                pieces += self._pieces(part)

    def _pieces(self, text: str) -> list[str]:
        if not self._word_ends:
            split = (
                self._rare_pieces if self._recent.search(text) else self._piece.findall
            )
            return split(text)
        pieces, pos = [], 0
        while match := self._recent.search(text, pos):
            start = text.rfind("\n", 0, match.start()) + 1
            pieces += self._piece.findall(_normalize_and_lowercase(text[pos:start]))
            pos = _LINE.match(text, start).end()
            pieces += self._rare_pieces(self._normalizer.normalize_str(text[start:pos]))
        return pieces + self._piece.findall(_normalize_and_lowercase(text[pos:]))

    def _rare_pieces(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def _piece_ids(
        self, pieces: pa.Array | list[str], special_by_index: dict[int, int]
    ) -> pa.ListArray:
        dict_encoded = pa.array(pieces, pa.string()).dictionary_encode()
        data, offsets = utf8_bytes(dict_encoded.dictionary)
        symbols = self._byte_ids[data]
        last_byte_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_byte_indices] = self._last_byte_ids[data[last_byte_indices]]
        merged = to_list_array(*self._rules.apply(symbols, offsets))

        indices = dict_encoded.indices.to_numpy().copy()
        indices[list(special_by_index)] = len(merged) + np.arange(len(special_by_index))
        special_ids = pa.array(
            [[token_id] for token_id in special_by_index.values()], merged.type
        )
        return pa.concat_arrays([merged, special_ids]).take(indices)


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens``.

    Null text is treated as empty and has no tokens. Special tokens in the text map to their IDs,
    and none are added. Rows are encoded independently, regardless of document IDs or duplicates.
    """
    # Transfer IDs from Python as 16-bit values if they fit, so the output is smaller than the text.
    fits_16_bits = tokenizer.size <= 2**16
    sql_type, dtype = ("smallint", np.int16) if fits_16_bits else ("int", np.int32)

    def encode(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [
            to_list_array(ids.values.to_numpy().astype(dtype), ids.offsets),
            ids.value_lengths(),
        ]

    encoded = with_computed_columns(
        docs, text_or_empty(), encode, f"token_ids array<{sql_type}>, n_tokens long"
    )
    widened = F.transform(
        "token_ids", lambda token_id: token_id.cast("int").bitwiseAND(0xFFFF)
    )
    return (
        encoded.withColumn("token_ids", with_pushdown_barrier(widened))
        if fits_16_bits
        else encoded
    )


def decoded_text(tokenizer: Tokenizer, token_ids_col: str = "token_ids") -> Column:
    """Decode a column of token IDs to text. A null or empty list gives an empty string."""

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return F.arrow_udf(decode, "string")(token_ids_col)


def _steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _uses_end_of_word_layout(spec: dict) -> bool:
    """Return whether the layout is end-of-word; raise if the spec would be encoded incorrectly."""
    components = [
        _steps(spec[name]) for name in ("normalizer", "pre_tokenizer", "decoder")
    ]
    layout = tuple([step["type"] for step in steps] for steps in components)
    if spec["model"]["type"] != "BPE" or layout not in (
        _BYTE_LEVEL_LAYOUT,
        _END_OF_WORD_LAYOUT,
    ):
        raise ValueError(
            f"Unsupported tokenizer: {spec['model']['type']} with the steps {layout}"
        )
    if options := list(_unsupported_options(spec)):
        raise ValueError(f"Unsupported tokenizer options: {', '.join(options)}")
    return layout == _END_OF_WORD_LAYOUT


def _unsupported_options(spec: dict) -> Iterator[str]:
    for configs, options in (
        ([spec["model"]], ("dropout", "continuing_subword_prefix", "ignore_merges")),
        (_steps(spec["pre_tokenizer"]), ("add_prefix_space",)),
        (spec["added_tokens"], ("single_word", "lstrip", "rstrip")),
    ):
        yield from (
            option
            for option in options
            if any(config.get(option) for config in configs)
        )


def _byte_level_alphabet() -> list[str]:
    """Map each byte to a character: printable bytes to themselves, the rest to U+0100 onwards."""
    extra_code_points = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return [
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(256)
    ]


def _newer_unicode_pattern() -> re.Pattern:
    """Build a regex matching characters not in the Basic Multilingual Plane of Unicode 3.2."""
    bmp_chars = map(chr, range(0x10000))
    assigned = "".join(
        char for char in bmp_chars if unicodedata.ucd_3_2_0.category(char) != "Cn"
    )
    return re.compile(f"[^{re.escape(assigned)}]")


def _normalize_and_lowercase(text: str) -> str:
    """Apply NFC and lowercase per character, so a capital sigma never becomes a final sigma."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
