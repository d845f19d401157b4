r"""Split texts into pretokens for byte-level BPE without a regex engine.

BPE merges apply only within a pretoken. The pretokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, and each class defines a transition function of a small
finite-state machine. Function composition is associative, so a prefix scan computes the state at
every character in a logarithmic number of array operations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekbeat.llm.arrays import SPACE, code_points, flatten_bytes, map_code_points

# The last four classes require lookahead: whitespace directly before non-whitespace, and an
# apostrophe before a one- or two-letter contraction suffix.
LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, SHORT_QUOTE, LONG_QUOTE = (
    _CLASSES
) = range(8)
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, SPACED, FRESH, ONE_LEFT, TWO_LEFT = (
    _STATES
) = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats the four information separators as whitespace, but Unicode does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a character of this class starts a new pretoken."""
    if char_class == LETTER and state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else FRESH), False
    if char_class in (SHORT_QUOTE, LONG_QUOTE) and state not in (IN_OTHERS, SPACED):
        return (ONE_LEFT if char_class == SHORT_QUOTE else TWO_LEFT), True
    if char_class in (LAST_SPACE, LAST_BLANK):
        return (SPACED if char_class == LAST_SPACE else FRESH), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, BLANK: IN_BLANKS}.get(
        char_class, IN_OTHERS
    )
    return next_state, state not in (next_state, SPACED)


def _transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all compositions of transition functions, so composing two is a table lookup."""
    steps_within = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    steps_at_start = [(function[FRESH],) * len(_STATES) for function in steps_within]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = {*steps_within, *steps_at_start}
    while (
        new_functions := {
            compose(first, second) for first in functions for second in functions
        }
        - functions
    ):
        functions |= new_functions
    function_ids = {function: i for i, function in enumerate(sorted(functions))}
    composed = [
        [function_ids[compose(first, second)] for second in function_ids]
        for first in function_ids
    ]
    tables = (
        list(function_ids),
        composed,
        [*map(function_ids.get, steps_within)],
        [*map(function_ids.get, steps_at_start)],
    )
    return tuple(np.array(table, np.uint8) for table in tables)


_FUNCTIONS, _COMPOSED, _STEP_WITHIN, _STEP_AT_START = _transition_tables()
_STARTS_PRETOKEN = np.array(
    [
        [_transition(state, char_class)[1] for char_class in _CLASSES]
        for state in _STATES
    ]
)


def pretoken_offsets(texts: pa.Array) -> np.ndarray:
    """Return the byte offsets of all pretokens in the buffer from ``flatten_bytes(texts)``."""
    codes, offsets = code_points(texts)
    char_classes = _classify_code_points(codes, offsets)
    text_starts = offsets[offsets < len(codes)]

    steps = _STEP_WITHIN[char_classes]
    steps[text_starts] = _STEP_AT_START[char_classes[text_starts]]
    prev_states = np.roll(_FUNCTIONS[:, FRESH][_prefix_scan(steps)], 1)
    prev_states[text_starts] = FRESH

    data, _ = flatten_bytes(texts)
    lead_bytes = np.flatnonzero(data & 0xC0 != 0x80)
    return np.append(lead_bytes[_STARTS_PRETOKEN[prev_states, char_classes]], len(data))


def _prefix_scan(steps: np.ndarray) -> np.ndarray:
    """Return the composed transition of every prefix by recursively scanning adjacent pairs."""
    if len(steps) < 2:
        return steps
    pair_prefixes = _prefix_scan(_COMPOSED[steps[:-1:2], steps[1::2]])
    prefixes = steps.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = _COMPOSED[pair_prefixes[: (len(steps) - 1) // 2], steps[2::2]]
    return prefixes


def _base_character_classes(characters: pa.Array) -> np.ndarray:
    is_whitespace = pc.and_not(
        pc.utf8_is_space(characters), pc.is_in(characters, pa.array(_SEPARATORS))
    )
    masks = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        is_whitespace,
    ]
    return np.select([*map(np.asarray, masks)], [LETTER, NUMBER, BLANK], OTHER).astype(
        np.uint8
    )


def _classify_code_points(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    char_classes = map_code_points(codes, _base_character_classes)

    is_last_blank = (char_classes == BLANK) & (np.roll(char_classes, -1) != BLANK)
    is_last_blank[offsets[offsets > 0] - 1] = False
    char_classes[is_last_blank] = np.where(
        codes[is_last_blank] == SPACE, LAST_SPACE, LAST_BLANK
    )

    apostrophes = np.flatnonzero(codes == ord("'"))
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for distance, letter in enumerate(suffix, 1):
            matches = matches[codes[matches + distance] == ord(letter)]
        char_classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
    return char_classes
