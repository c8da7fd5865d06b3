"""Language-agnostic character, word and repetition statistics for separating prose from low-quality text."""

import numpy as np

from cropstar.llm.words import Words, ngram_hashes

_SENTENCE_PUNCTUATION = ".,;:'’\"()-?。，、"
_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL, _LINE_BREAK, _SPACE = _KINDS = range(7)
_SHORT_WORD_LENGTH = 3

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "wordless_words",
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "repeated_words",
    "stutter",
    "repeated_trigrams",
)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    return (
        _DIGIT
        if character.isdigit()
        else _MARK if character in _SENTENCE_PUNCTUATION else _SYMBOL
    )


def text_statistics(texts: list[str]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, without truncation. All but the first two are ratios in [0, 1]."""
    words = Words(texts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    kinds = words.map_characters(_classify_character, np.uint8)
    char_counts = np.array(
        [
            np.add.reduceat(kinds == kind, words.text_starts[:-1], dtype=np.int32)
            for kind in _KINDS
        ]
    )
    char_counts[_LINE_BREAK] -= 1
    char_ratios = char_counts / np.maximum(char_counts.sum(axis=0), 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    def compute_repeat_ratio(values: np.ndarray, consecutive_only: bool) -> np.ndarray:
        # The text index is in the high bits, so sorting only reorders words within each text.
        keys = words.owners.astype(np.uint64) << 44 | values >> 20
        keys = keys if consecutive_only else np.sort(keys)
        return average_over_words(np.append(keys[1:] == keys[:-1], False)[: len(keys)])

    padded_hashes, positions = words.spaced_hashes(2)
    begins_with_letter = kinds[words.starts] <= _UPPER
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(average_over_words(lengths)),
            average_over_words(begins_with_letter & (lengths <= _SHORT_WORD_LENGTH)),
            average_over_words(~begins_with_letter),
            *char_ratios[[_UPPER, _DIGIT, _MARK, _SYMBOL, _LINE_BREAK]],
            compute_repeat_ratio(hashes, consecutive_only=False),
            compute_repeat_ratio(hashes, consecutive_only=True),
            compute_repeat_ratio(
                ngram_hashes(padded_hashes, 3)[positions], consecutive_only=False
            ),
        ]
    )
