"""Approximate substring matching by edit distance, using Myers' bit-vector algorithm (1999)."""

from collections.abc import Hashable, Sequence


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring, and the end offset of the first such match."""
    symbol_masks: dict[Hashable, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def find_closest_substring(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the closest substring, or None if its edit distance exceeds ``max_edits``.

    Ties are broken by earliest end, then by shortest length.
    """
    edits, end = _find_best_match_end(pattern, text)
    if edits > max_edits:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - edits) : end][::-1]
    )
    return edits, end - length, end
