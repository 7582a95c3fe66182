"""A byte-level BPE vocabulary, loaded from a ``tokenizer.json`` into arrays."""

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daybrief.llm.arrays import to_lists
from daybrief.llm.texts import WHITE_SPACE, Texts

NO_MERGE = np.iinfo(np.int32).max

# Pre-tokenization pattern used by vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Cyrillic and CJK letters that are precomposed and have a one-to-one lowercase mapping.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-ſЀ-ѿぁ-ゖァ-ヺ一-龥가-힣"
_ASCII_LETTERS = string.ascii_letters.encode()
# Two-byte characters with these lead bytes are letters in either case, except ×, ÷ and İ.
_LETTER_LEADS = b"\xc3\xc4\xc5\xd0\xd1"
_OTHER_ENDS = b"\x97\xb7\xb0"
# The last UTF-8 byte of every whitespace character.
_WHITESPACE_LAST_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)
_SLOT_BITS = 19


def byte_characters() -> list[str]:
    """Return the byte-to-character table: visible bytes map to themselves, others to U+0100 up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(substitutes)) for byte in range(256)]


class Vocabulary:
    """The tokens and merges of one tokenizer file. Memory use scales with the file size.

    Supports the two common byte-level BPE variants: words that include their leading space, and
    words with an end-of-word suffix where whitespace is dropped. Others raise ``ValueError``.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain byte-level BPE models are supported")
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.splitter = PreTokenizer(config, Tokenizer.from_str(content))

        characters = byte_characters()
        self.byte_ids = np.array([ids[character] for character in characters], np.int32)
        self.last_byte_ids = np.array(
            [ids[character + suffix] for character in characters]
        )

        token_bytes = {
            token: _token_to_bytes(token.removesuffix(suffix)) for token in ids
        }
        self.joinable = np.zeros((256, 256), bool)
        for token in token_bytes.keys() - self.special_ids.keys():
            self.joinable[
                list(token_bytes[token][:-1]), list(token_bytes[token][1:])
            ] = True

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merged_ids = np.array(
            [ids[left + right] for left, right in pairs], np.int32
        )
        self.ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._index_ranks()

        decoder = (config["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"a {decoder} decoder is not supported")
        id_to_token = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        to_bytes = _token_to_bytes if decoder else str.encode
        decoded = [
            to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
        self.spellings = pa.array(decoded, pa.binary())
        self.separator = b"" if decoder else b" "

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if it has none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = _slots(keys)
        ranks = self._rank_at[slots]
        pending = np.flatnonzero(ranks != NO_MERGE)
        while len(pending := pending[self._pair_of[ranks[pending]] != keys[pending]]):
            slots[pending] += 1
            ranks[pending] = self._rank_at[slots[pending]]
            pending = pending[ranks[pending] != NO_MERGE]
        return ranks.reshape(left.shape)

    def _index_ranks(self) -> None:
        """Build a linear-probing hash table for vectorised lookups of merge ranks."""
        self._pair_of = np.zeros(len(self.merged_ids), np.int64)
        self._pair_of[list(self.ranks.values())] = [a << 32 | b for a, b in self.ranks]
        self._rank_at = np.full((1 << _SLOT_BITS) + len(self.ranks), NO_MERGE, np.int32)
        slots = _slots(self._pair_of).tolist()
        for rank in self.ranks.values():
            slot = slots[rank]
            while self._rank_at[slot] != NO_MERGE:
                slot += 1
            self._rank_at[slot] = rank


class PreTokenizer:
    """Normalises text and splits it into special tokens and the words that BPE merges apply to."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in config["added_tokens"] for flag in flags):
            raise ValueError("added tokens must be matched literally")
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )[::-1]
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        special_bytes = set("".join(special_tokens).encode())
        self._gaps = bytes(set(WHITE_SPACE) - special_bytes)
        self._non_letters = bytes(set(range(128)) - set(_ASCII_LETTERS) - special_bytes)
        self._drops_space = _drops_space(config["pre_tokenizer"] or {})
        self._lowers = _lowers(config["normalizer"], self._drops_space)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def certain_word_ends(self, texts: Texts) -> np.ndarray:
        """Return a mask, over all bytes but the last, of those that end a word in any context.

        Such a boundary occurs where whitespace starts and between a letter and an ASCII non-letter.
        """
        ends_letter = texts.is_any_of(_ASCII_LETTERS).copy()
        ends_letter[1:] |= (
            texts.is_any_of(_LETTER_LEADS)[:-1] & ~texts.is_any_of(_OTHER_ENDS)[1:]
        )
        before_space = (
            ~texts.is_any_of(_WHITESPACE_LAST_BYTES)[:-1]
            & texts.is_any_of(self._gaps)[1:]
        )
        return before_space | ends_letter[:-1] & texts.is_any_of(self._non_letters)[1:]

    def words(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split chunks delimited by ``certain_word_ends``; return the words and chunk offsets."""
        space_pattern = "[ \n]*" if self._drops_space else " ?"
        is_one_word = pc.match_substring_regex(
            chunks, f"^{space_pattern}[{_PLAIN_LETTERS}]+$"
        )
        plain_words = chunks.filter(is_one_word)
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words
        plain_words = (
            pc.ascii_ltrim_whitespace(plain_words) if self._drops_space else plain_words
        )
        split_chunks = list(
            map(self._split, chunks.filter(pc.invert(is_one_word)).to_pylist())
        )
        word_lists = to_lists(plain_words, np.arange(len(plain_words) + 1))
        word_lists = pa.concat_arrays(
            [word_lists, pa.array(split_chunks, word_lists.type)]
        )
        source_indices = np.argsort(~np.asarray(is_one_word), kind="stable")
        word_lists = word_lists.take(np.argsort(source_indices, kind="stable"))
        return word_lists.flatten(), word_lists.offsets.to_numpy()

    def _split(self, text: str) -> list[str]:
        """Split text that is not a plain word using the tokenizer's own normalizer and pattern."""
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                spans = self._pre_tokenizer.pre_tokenize_str(normalized)
                words += [normalized[start:end] for _, (start, end) in spans]
        return words


_CHAR_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(byte_characters())
}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _slots(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _SLOT_BITS
    ).view(np.int64)


def _drops_space(pre_tokenizer: dict) -> bool:
    """Return whether the pre-tokenizer drops whitespace instead of including it in words."""
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return False
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            return True
    raise ValueError(f"this pre-tokenizer is not supported: {pre_tokenizer}")


def _lowers(normalizer: dict | None, drops_space: bool) -> bool:
    """Return whether the normalizer lowercases text. It must not otherwise change plain words."""
    match normalizer:
        case None | {"type": "NFC"}:
            return False
        case {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        } if drops_space:
            return False
        case {"type": "Lowercase"}:
            return True
        case {"type": "Sequence", "normalizers": steps}:
            return any([_lowers(step, drops_space) for step in steps])
    raise ValueError(f"this normalizer is not supported: {normalizer}")
