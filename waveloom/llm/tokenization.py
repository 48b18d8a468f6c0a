"""Encode and decode a text column using a byte-level BPE vocabulary with end-of-word suffixes.

Token IDs are packed as little-endian uint32 values, the format that training jobs memory-map. They match the output
of the ``tokenizers`` library with ``add_special_tokens=False``.
"""

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from waveloom.errors import RequestError
from waveloom.llm.bpe import TextDecoder, WordEncoder
from waveloom.llm.columns import map_texts

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

# Outside Latin, Greek, Cyrillic and common punctuation, Unicode versions differ on casing, composition and letter
# categories. Normalize and split such text with the ``tokenizers`` library so that its Unicode tables apply.
_UNSTABLE_CHAR_PATTERN = re.compile(r"[^\x00-\u052f\u2010-\u2027]")

_CACHED_CHUNKS = 600_000
_LONGEST_CACHED_CHUNK = 48
_CHARACTERS_PER_BATCH = _IDS_AT_ONCE = 1 << 16


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(fallback_chars)
        for byte in range(256)
    ]


class Tokenizer:
    """BPE tokenizer created by :func:`load_tokenizer`. Each task keeps a bounded cache of space-delimited chunks."""

    def __init__(self, config: dict, words: WordEncoder) -> None:
        model, self.words = config["model"], words
        empty_vocab_overrides = {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._unicode_rules = tokenizers.Tokenizer.from_str(
            json.dumps(config | empty_vocab_overrides)
        )
        self._byte_of = {char: byte for byte, char in enumerate(_byte_alphabet())}
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        )
        self._cache: dict[str, bytes] = {}

        suffix = model["end_of_word_suffix"]
        raw_by_id = {
            token_id: f" {token}".encode()
            for token, token_id in (model["vocab"] | self._special).items()
        }
        readable_by_id = {
            token_id: f"{token} ".encode() for token, token_id in self._special.items()
        } | {
            token_id: self._bytes(token.removesuffix(suffix))
            + b" " * token.endswith(suffix)
            for token, token_id in model["vocab"].items()
        }
        self._spelled, self._readable = (
            pa.array([table.get(i, b"") for i in range(max(table) + 1)])
            for table in (raw_by_id, readable_by_id)
        )

    def _bytes(self, token: str) -> bytes:
        return bytes(map(self._byte_of.__getitem__, token))

    def _normalized(self, text: str) -> str:
        """Apply NFC normalization and lowercase. Whitespace needs no normalization because words never contain it."""
        if _UNSTABLE_CHAR_PATTERN.search(text):
            return self._unicode_rules.normalizer.normalize_str(text)
        # Match per-character lowercasing, which never converts a capital sigma to its word-final form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _split(self, chunk: str) -> list[str]:
        if not chunk.isascii() and _UNSTABLE_CHAR_PATTERN.search(chunk):
            return [
                chunk[start:end]
                for _, (
                    start,
                    end,
                ) in self._unicode_rules.pre_tokenizer.pre_tokenize_str(chunk)
            ]
        return [chunk] if chunk.isalpha() else _WORD.findall(chunk)

    def _remembered(self, chunk: str, packed: bytes) -> bytes:
        if len(chunk) <= _LONGEST_CACHED_CHUNK:
            if len(self._cache) == _CACHED_CHUNKS:
                # Evict the newest half of the cache, since frequent chunks tend to be cached early.
                for _ in range(_CACHED_CHUNKS // 2):
                    self._cache.popitem()
            self._cache[chunk] = packed
        return packed

    def _encode_word(self, word: str) -> bytes:
        ids = tuple(self.words.encode(word.encode()))
        return self._remembered(word, struct.pack(f"<{len(ids)}I", *ids))

    def _encode_chunk(self, chunk: str) -> bytes:
        words = self._split(chunk)
        if words == [chunk]:
            return self._encode_word(chunk)
        return self._remembered(
            chunk,
            b"".join(
                [self._cache.get(word) or self._encode_word(word) for word in words]
            ),
        )

    def _encode_range(self, text: str, start: int, end: int) -> Iterator[bytes]:
        get_cached = self._cache.get
        while start < end:
            space_index = text.find(" ", start + _CHARACTERS_PER_BATCH, end)
            batch_end = end if space_index < 0 else space_index
            chunks = (
                self._normalized(text[start:batch_end]).replace("\n", " ").split(" ")
            )
            yield b"".join(
                [
                    get_cached(chunk) or self._encode_chunk(chunk)
                    for chunk in chunks
                    if chunk
                ]
            )
            start = batch_end

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs. Special tokens that appear literally in the text map to their own IDs."""
        parts, offset = [], 0
        for match in self._special_pattern.finditer(text) if self._special else []:
            parts += [
                *self._encode_range(text, offset, match.start()),
                struct.pack("<I", self._special[match[0]]),
            ]
            offset = match.end()
        return b"".join([*parts, *self._encode_range(text, offset, len(text))])

    def decoder(self, readable: bool = False) -> TextDecoder:
        """Return a decoder that joins the raw tokens with spaces, as the tokenizer file specifies.

        With ``readable``, it reconstructs the normalized text instead, with a space after every word.
        """
        return (
            TextDecoder(self._readable)
            if readable
            else TextDecoder(self._spelled, separator_length=1)
        )

    def decode(self, packed: bytes, readable: bool = False) -> str:
        ids = np.frombuffer(packed, "<u4")
        decoder = self.decoder(readable)
        parts = [
            decoder.feed(ids[offset : offset + _IDS_AT_ONCE])
            for offset in range(0, len(ids), _IDS_AT_ONCE)
        ]
        return "".join([*parts, decoder.finish()])


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file on the driver. Raise ``RequestError`` if its configuration is unsupported."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    match config:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": _WORD.pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "vocab": vocabulary,
                "merges": merges,
                "end_of_word_suffix": str(suffix),
            },
            "decoder": None,
        } if (
            suffix and normalizers == _NORMALIZERS
        ):
            inner_ids, final_ids = (
                [vocabulary[char + ending] for char in _byte_alphabet()]
                for ending in ("", suffix)
            )
            return Tokenizer(
                config, WordEncoder(vocabulary, merges, inner_ids, final_ids)
            )
    raise RequestError(
        f"{path} is not a lower-casing byte-level BPE tokenizer with word ends"
    )


def encode_texts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Add packed ``token_ids`` and ``n_tokens``. With ``decoded``, also add the decoded text in the same pass.

    Rows are encoded independently and without truncation, with one output row per input row. Null, empty or blank
    text has no tokens and decodes to an empty string. Existing columns with the output names are overwritten.
    """

    def encode(value: str) -> tuple:
        packed = tokenizer.encode(value)
        return (
            (packed, len(packed) // 4, tokenizer.decode(packed))
            if decoded
            else (packed, len(packed) // 4)
        )

    return map_texts(
        documents,
        text,
        "token_ids binary, n_tokens bigint" + ", decoded string" * decoded,
        encode,
    )


def decode_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Add or replace the ``decoded`` column; see :meth:`Tokenizer.decoder`. Null IDs decode to an empty string."""

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            (tokenizer.decode(packed.as_py() or b"", readable) for packed in batch),
            pa.string(),
        )

    return df.withColumn("decoded", decode(ids_col))
