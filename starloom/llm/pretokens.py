"""Load byte-level BPE tokenizer definitions and split text into pre-tokens."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.arrays import values_of
from starloom.sources import filesystem

# The built-in split pattern of the ByteLevel pre-tokenizer, applied when use_regex is enabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _build_byte_symbols() -> str:
    """Build the byte-to-symbol table: visible bytes map to themselves, the rest above U+00FF."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped.index(b)) if b in remapped else chr(b) for b in range(256)
    )


BYTE_SYMBOLS = _build_byte_symbols()
_SYMBOL_BYTES = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def to_symbols(word: str) -> str:
    return word.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def from_symbols(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_BYTES).encode("latin-1")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the local TOKENIZER_DIR."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read a ``tokenizers`` JSON file. Raises ValueError unless it is a plain byte-level BPE."""
    definition = filesystem.read_bytes(spark, path).decode()
    PreTokenizer(definition)
    return definition


class PreTokenizer:
    """Extracts added tokens, then normalises and splits the text between them.

    The Python implementation is many times faster than the ``tokenizers`` library, which tracks
    offsets, but may use a different Unicode version. Each new character is therefore checked once
    against both, and texts containing a character on which they differ fall back to the library.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _check_supported(config)
        self.library = Tokenizer.from_str(definition)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = map(regex.escape, sorted(self.added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalizers = list(
            map(_build_normalizer, _get_steps(config["normalizer"], "normalizers"))
        )
        self._pattern = _split_pattern(
            _get_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._agreed: set[str] = set()
        self._disputed: set[str] = set()

    def split(self, text: str) -> list[str]:
        split_words = self._own_words if self._agrees_on(text) else self._library_words
        pretokens = []
        for index, segment in enumerate(self._added_pattern.split(text)):
            pretokens += [segment] if index % 2 else split_words(segment)
        return pretokens

    def split_all(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the pre-token dictionary, each occurrence's index in it, and per-text offsets."""
        pretokens, offsets = [], [0]
        for text in values_of(texts):
            pretokens += self.split(text)
            offsets.append(len(pretokens))
        encoded = pa.array(pretokens, pa.large_string()).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), np.array(offsets)

    def _own_words(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text, concurrent=False)

    def _library_words(self, text: str) -> list[str]:
        if self._normalizers:
            text = self.library.normalizer.normalize_str(text)
        pretokens = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [from_symbols(symbols).decode() for symbols, _ in pretokens]

    def _agrees_on(self, text: str) -> bool:
        if self._agreed.issuperset(text):
            return True
        for character in set(text) - self._agreed - self._disputed:
            probe = character.join(["a", "a 1", "1 !", "! ", " A", ""])
            # Composition is context-dependent, so only trust combining marks present in Unicode 3.2.
            is_recent_mark = unicodedata.category(character).startswith("M") and (
                unicodedata.ucd_3_2_0.category(character) == "Cn"
            )
            is_consistent = not is_recent_mark and self._own_words(
                probe
            ) == self._library_words(probe)
            (self._agreed if is_consistent else self._disputed).add(character)
        return self._disputed.isdisjoint(text)


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported = [model["type"]] if model["type"] != "BPE" else []
    unsupported += filter(
        model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    for token in config["added_tokens"]:
        unsupported += filter(
            token.get, ("single_word", "lstrip", "rstrip", "normalized")
        )
    if unsupported:
        raise ValueError(f"Unsupported tokenizer features: {sorted(set(unsupported))}")


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            replacement = content.replace("\\", r"\\")
            return partial(regex.compile(pattern).sub, replacement, concurrent=False)
    raise ValueError(f"Unsupported normalizer: {step}")


def _split_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
