"""Document-level text features that measure character composition and repetition."""

import string

import numpy as np

from daybrief.llm.arrays import parent_indices, run_offsets, splitmix64, segment_sums
from daybrief.llm.texts import WHITE_SPACE, Parts, Texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Continuation bytes do not start a code point, so they are excluded from character counts.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHARACTER_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": SYMBOLS,
    "punctuation_share": string.punctuation.encode(),
    "exclamation_share": b"!?",
    "stop_share": b".,;:",
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeat_word_share",
    "duplicate_line_share",
)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the following counts for each text, splitting words on ASCII whitespace:

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.
    """
    return _compute_counts(texts, texts.split(), texts.byte_counts())


def feature_matrix(texts: Texts) -> np.ndarray:
    """Return one row of ``FEATURES`` values per text. All values are 0 for an empty text."""
    words = texts.split()
    byte_counts = texts.byte_counts()
    counts = _compute_counts(texts, words, byte_counts)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = byte_counts[:, ord("\n")] + 1
    byte_probs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)

    text_idx = parent_indices(words.offsets)
    # Pack the text index above the low 32 bits of the word hash so words sort within each text.
    keys = text_idx << 32 | words.hashes() & 0xFFFFFFFF
    n_adjacent_repeats = np.bincount(
        text_idx[1:][keys[1:] == keys[:-1]], minlength=len(texts)
    )
    word_runs = run_offsets(np.sort(keys))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_idx[word_runs[:-1]], np.diff(word_runs))

    features = {
        name: byte_counts[:, list(class_bytes)].sum(axis=1) / n_chars
        for name, class_bytes in _CHARACTER_CLASSES.items()
    } | {
        "byte_entropy": -(
            byte_probs * np.log2(np.where(byte_counts, byte_probs, 1))
        ).sum(axis=1),
        "log_words": np.log1p(words.counts),
        "mean_word_length": counts["word_chars"] / n_words,
        "words_per_line": words.counts / n_lines,
        "distinct_word_share": np.diff(np.searchsorted(word_runs, words.offsets))
        / n_words,
        "top_word_share": top_word_counts / n_words,
        "doubled_word_share": n_adjacent_repeats / n_words,
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _compute_counts(
    texts: Texts, words: Parts, byte_counts: np.ndarray
) -> dict[str, np.ndarray]:
    word_char_bytes = sorted(
        set(range(256)) - set(WHITE_SPACE + _UTF8_CONTINUATION_BYTES)
    )
    return {
        "n_words": words.counts,
        "word_chars": byte_counts[:, word_char_bytes].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": _count_duplicate_lines(texts.split(b"\n"), words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(lines: Parts, words: Parts) -> np.ndarray:
    start_word_idx, end_word_idx = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    is_duplicate = end_word_idx > start_word_idx
    _, first_seen = np.unique(
        _text_scoped_hashes(lines.hashes(), lines.offsets), return_index=True
    )
    is_duplicate[first_seen] = False
    return segment_sums(is_duplicate, lines.offsets)


def _count_repeated_words(words: Parts) -> np.ndarray:
    ngrams, offsets = words.grams(REPEAT_WINDOW)
    keys = _text_scoped_hashes(ngrams, offsets)
    order = np.argsort(keys)
    occurrences = np.diff(run_offsets(keys[order]))
    repeated_idx = np.sort(order[np.repeat(occurrences > 1, occurrences)])
    # Each repeated n-gram contributes only the words not already covered by the previous one.
    text_offsets = np.searchsorted(repeated_idx, offsets)
    gaps = np.diff(
        repeated_idx + REPEAT_WINDOW * parent_indices(text_offsets),
        prepend=-REPEAT_WINDOW,
    )
    return segment_sums(np.minimum(gaps, REPEAT_WINDOW), text_offsets)


def _text_scoped_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt the hashes per text so that identical parts match only within the same text."""
    salts = splitmix64(np.arange(len(offsets) - 1)).view(np.int64)
    return hashes ^ np.repeat(salts, np.diff(offsets))
