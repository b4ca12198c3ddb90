"""Column expressions that encode text and decode token ids with a byte-level BPE tokenizer file.

Text is normalised and pre-tokenized according to the tokenizer config, then encoded by an automaton
compiled from the BPE merges. The automaton is broadcast, and its size depends only on the
tokenizer. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8
from tokenizers import Tokenizer

from cohortmart.llm.batches import list_array, map_texts, lengths_to_offsets, slices
from cohortmart.llm.bpe_automaton import Automaton, compile_merges
from cohortmart.llm.rows import to_utf8_bytes

# Words are deduplicated within each slice of this size before encoding.
SLICE_BYTES = 8 * 2**20
# Size of each batch of words passed to the automaton.
WALK_BYTES = 2**18
DECODE_BATCH_SIZE = 256
WORDS = pa.list_(pa.binary())
# Prefix that distinguishes added tokens from regular words. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# Byte-level tokenizers map these bytes to the same code point, and all others to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_OF_SYMBOL = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}
# Text within the Latin blocks is already in NFC and behaves the same in all Unicode versions.
LATIN_TEXT = re.compile(r"[\x00-\u024f]*")


class BpeCodec:
    """BPE encoder and decoder that matches the `tokenizers` library for a `tokenizer.json` file.

    Special tokens are neither added nor skipped, and no truncation or padding is applied. Configs
    with features the automaton does not support, such as dropout, are rejected. Encoding and
    decoding are column expressions, so duplicate rows, extra columns and empty DataFrames need no
    special handling.
    """

    def __init__(self, spark: SparkSession, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _require_supported(config)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        suffixes = sorted({"", model.get("end_of_word_suffix") or ""})
        byte_symbols = sorted(BYTE_OF_SYMBOL, key=BYTE_OF_SYMBOL.get)
        alphabet = [symbol + suffix for symbol in byte_symbols for suffix in suffixes]
        if not model["vocab"].keys() >= set(alphabet):
            raise ValueError("the tokenizer must have a token for every byte")
        self._symbols_per_byte = len(suffixes)
        self._joins_bytes = config["decoder"] is not None
        self._splitter = _WordSplitter(config, tokenizer)
        broadcast = spark.sparkContext.broadcast
        self._tables = broadcast(
            tuple(compile_merges(model["vocab"], alphabet, merges))
        )
        self._labels = broadcast(self._arc_labels(model["vocab"] | self.added_tokens))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        An added token in the text, such as `<|endoftext|>`, is encoded as that token's id.
        """
        return map_texts(
            to_utf8_bytes(text), self.batch_encoder(), "array<int>", SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping null and unknown ids. A null array yields an empty string."""
        # If applied directly to `encode`, Spark would chain the two UDFs and encode a second time.
        decoded = arrow_udf(self._decoder(), "binary")(coalesce(ids, array()))
        return make_valid_utf8(decoded.cast("string"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded`."""
        encode = self.batch_encoder()
        decode = self._decoder()

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        schema = "ids array<int>, decoded binary"
        result = map_texts(to_utf8_bytes(text), encode_and_decode, schema, SLICE_BYTES)
        return result.withField(
            "decoded", make_valid_utf8(result["decoded"].cast("string"))
        )

    def batch_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return the function that `encode` applies to each slice of non-null binary texts.

        Calling it from a custom UDF avoids starting a second Python worker per task and
        serializing the ids to the JVM.
        """
        tables = self._tables
        splitter = self._splitter
        symbols_per_byte = self._symbols_per_byte
        added_tokens = pa.array(
            [ADDED_TOKEN_MARKER + token.encode() for token in self.added_tokens],
            pa.binary(),
        )
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()],
            pa.list_(pa.int32()),
        )

        def run_automaton(words: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
            data = pc.binary_join(list_array([len(words)], words), b"")[0].as_py()
            symbols = np.frombuffer(data, np.uint8).astype(np.int16) * symbols_per_byte
            symbols[offsets[1:] - 1] += symbols_per_byte - 1
            ids, offsets = Automaton(*tables.value).walk(symbols, offsets)
            return list_array(np.diff(offsets), ids)

        def encode_words(words: pa.Array) -> pa.Array:
            id_batches = [
                run_automaton(words[batch]) for batch in slices(words, WALK_BYTES)
            ]
            word_indices = pa.array(
                np.arange(len(words), dtype=np.int32) + len(added_tokens)
            )
            indices = pc.index_in(words, added_tokens).fill_null(word_indices)
            return pa.concat_arrays([added_ids, *id_batches]).take(indices)

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            words = pa.array(
                map(splitter.words, chunks.to_pylist()), WORDS, size=len(chunks)
            )
            return _encode_with_dedup(words, encode_words)

        def encode_texts(texts: pa.Array) -> pa.Array:
            return _encode_with_dedup(splitter.chunks(texts), encode_chunks)

        return encode_texts

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        labels = self._labels
        separator = b"" if self._joins_bytes else b" "

        def decode_batch(sequences: pa.Array) -> pa.Array:
            token_ids = sequences.flatten().fill_null(-1).to_numpy()
            token_bytes = labels.value.take(
                np.clip(token_ids, -1, len(labels.value) - 2) + 1
            )
            row_indices = pc.list_parent_indices(sequences).filter(
                token_bytes.is_valid()
            )
            lengths = np.bincount(row_indices.to_numpy(), minlength=len(sequences))
            return pc.binary_join(
                list_array(lengths, token_bytes.drop_null()), separator
            )

        def decode_sequences(sequences: pa.Array) -> pa.Array:
            starts = range(0, len(sequences) or 1, DECODE_BATCH_SIZE)
            return pa.concat_arrays(
                [decode_batch(sequences.slice(i, DECODE_BATCH_SIZE)) for i in starts]
            )

        return decode_sequences

    def _arc_labels(self, vocabulary: dict[str, int]) -> pa.Array:
        """Build the id-to-bytes lookup array, with a null at each end for out-of-range ids."""
        labels = [None] * (max(vocabulary.values()) + 3)
        for token, token_id in vocabulary.items():
            is_byte_level = self._joins_bytes and BYTE_OF_SYMBOL.keys() >= set(token)
            labels[token_id + 1] = (
                bytes(map(BYTE_OF_SYMBOL.get, token))
                if is_byte_level
                else token.encode()
            )
        return pa.array(labels, pa.binary())


def _encode_with_dedup(
    lists: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct item once, then concatenate the token ids of each list's items."""
    dict_array = lists.flatten().dictionary_encode()
    item_ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        item_ids.offsets.take(lists.offsets), item_ids.values
    )


class _WordSplitter:
    """Applies added-token splitting, normalisation and pre-tokenization before the BPE merges."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )[::-1]
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_space = all(
            token.split() == [token] for token in added_tokens
        ) and all(
            self._by_library(f".{space}.") == [b".", b"."] for space in " \t\n\v\f\r"
        )
        self._latin_word = _lower_case_pattern(config) if self._drops_space else None

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Split texts into independently tokenizable chunks. Short chunks deduplicate well."""
        if not self._drops_space:
            return list_array([1] * len(texts), texts)
        return pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False)).cast(
            WORDS
        )

    def words(self, chunk: bytes) -> list[str | bytes]:
        """Split a chunk into normalised words and marker-prefixed added tokens."""
        text = chunk.decode(errors="replace")
        if (
            self._latin_word
            and LATIN_TEXT.fullmatch(text)
            and not self._added.search(text)
        ):
            return self._latin_word.findall(text.lower())
        words = []
        for i, part in enumerate(self._added.split(text)):
            words += (
                [ADDED_TOKEN_MARKER + part.encode()]
                if i % 2
                else self._by_library(part)
            )
        return words

    def _by_library(self, text: str) -> list[bytes]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [bytes(map(BYTE_OF_SYMBOL.get, symbols)) for symbols, _ in pre_tokens]


def _lower_case_pattern(config: dict) -> regex.Pattern | None:
    """Return the word regex if pre-tokenizing Latin text reduces to lowercasing and matching it.

    This enables a fast path: the `tokenizers` library also tracks offsets through every step,
    which is several times slower.
    """
    expected_steps = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]
    match config["normalizer"], config["pre_tokenizer"].get("pretokenizers"):
        case {"normalizers": steps}, [
            {
                "type": "Split",
                "pattern": {"Regex": word_regex},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            steps == expected_steps
            and not (pattern := regex.compile(word_regex)).groups
        ):
            return pattern
    return None


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    if model["type"] != "BPE" or decoder["type"] != "ByteLevel":
        raise ValueError(
            "only BPE models with a byte-level decoder or none are supported"
        )
    if '"ByteLevel"' not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the tokenizer must split words into bytes")
    options = [
        (model, key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for key in ("single_word", "lstrip", "rstrip", "normalized"):
        options += [(token, key) for token in config["added_tokens"]]
    if unsupported := sorted({key for section, key in options if section.get(key)}):
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
