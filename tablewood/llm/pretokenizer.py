r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

Texts are split into the pieces matched by

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class defines a transition function of a small
finite automaton (DFA). Function composition is associative, so a prefix scan computes the state at
every position in a logarithmic number of array operations. Piece boundaries are then determined
from the previous, current and next states.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewood.llm.batches import binary_array

# Character classes. The four after LETTER cover the letters used in contractions,
# and EDGE marks the boundary between two texts.
EDGE, SPACE, OTHER_SPACE, DIGIT, APOSTROPHE, SYMBOL, LETTER, STMD, RV, E, L = (
    CLASSES
) = range(11)
# DFA states. QUOTE is an apostrophe that starts a piece; QUOTE_RV and QUOTE_L add one letter.
IDLE, BLANK, BREAK, NUMBER, SYMBOLS, WORD, QUOTE, QUOTE_RV, QUOTE_L, SUFFIX = STATES = (
    range(10)
)

# Characters with the Unicode White_Space property, excluding the ASCII space.
_OTHER_SPACES = "\t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
_NAMED_CLASSES = {
    " ": SPACE,
    _OTHER_SPACES: OTHER_SPACE,
    "'": APOSTROPHE,
    "stmd": STMD,
    "rv": RV,
    "e": E,
    "l": L,
}


class Pretokenizer:
    """A table-driven DFA pre-tokenizer. Reuse instances, since the tables take time to build."""

    def __init__(self):
        self._class_of = _build_code_point_classes()
        transitions = list(_enumerate_transition_functions())
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._function_of = np.array(
            [transition_ids[_function_of(char_class)] for char_class in CLASSES],
            np.int32,
        )
        composed = [
            [
                transition_ids[_compose_transitions(first, second)]
                for second in transitions
            ]
            for first in transitions
        ]
        self._composed = np.array(composed, np.int32)
        self._state_of = np.array(
            [transition[IDLE] for transition in transitions], np.int32
        )
        self._starts = np.array(
            [_starts_piece(*states) for states in product(STATES, repeat=3)]
        )

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each piece in the UTF-8 texts delimited by ``offsets``."""
        positions, code_points = _decode_utf8(data, offsets)
        classes = np.insert(
            self._class_of[code_points], np.searchsorted(positions, offsets), EDGE
        )
        states = self._state_of[self._scan(self._function_of[classes])]
        context = (states[:-2] * len(STATES) + states[1:-1]) * len(STATES) + states[2:]
        return positions[self._starts[context][classes[1:-1] != EDGE]]

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill even indices."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._compose(transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _next_state(state: int, char_class: int) -> int:
    if char_class < APOSTROPHE:
        return {EDGE: IDLE, SPACE: BLANK, OTHER_SPACE: BREAK, DIGIT: NUMBER}[char_class]
    if char_class == APOSTROPHE and state not in (BLANK, SYMBOLS, QUOTE):
        return QUOTE
    if char_class in (APOSTROPHE, SYMBOL):
        return SYMBOLS
    contractions = {
        (QUOTE, STMD): SUFFIX,
        (QUOTE, RV): QUOTE_RV,
        (QUOTE, L): QUOTE_L,
        (QUOTE_RV, E): SUFFIX,
        (QUOTE_L, L): SUFFIX,
    }
    return contractions.get((state, char_class), WORD)


def _starts_piece(prev_state: int, state: int, next_state: int) -> bool:
    whitespace_states = (BLANK, BREAK)
    if state in whitespace_states:
        # The last character of a whitespace run starts a new piece if more text follows.
        return prev_state not in whitespace_states or next_state not in (
            *whitespace_states,
            IDLE,
        )
    if state in (QUOTE_RV, QUOTE_L):
        return next_state != SUFFIX
    if state == SUFFIX or prev_state == BLANK:
        return False
    return state != {QUOTE: SYMBOLS, QUOTE_RV: WORD, QUOTE_L: WORD}.get(
        prev_state, prev_state
    )


def _function_of(char_class: int) -> tuple[int, ...]:
    return tuple(_next_state(state, char_class) for state in STATES)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _enumerate_transition_functions() -> Iterator[tuple[int, ...]]:
    """Yield every transition function that an input can produce; there are only a few dozen."""
    base_transitions = [_function_of(char_class) for char_class in CLASSES]
    seen, pending = set(), list(base_transitions)
    while pending:
        transition = pending.pop()
        if transition not in seen:
            seen.add(transition)
            pending.extend(
                _compose_transitions(transition, step) for step in base_transitions
            )
            yield transition


def _build_code_point_classes() -> np.ndarray:
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = binary_array(data, offsets).view(pa.string())
    classes = np.full(len(code_points), SYMBOL, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = DIGIT
    for members, char_class in _NAMED_CLASSES.items():
        classes[[ord(character) for character in members]] = char_class
    return classes


def _decode_utf8(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's byte offset and value. Invalid UTF-8 yields arbitrary values."""
    is_lead = np.append(data & 0xC0 != 0x80, False)
    is_lead[offsets] = True
    positions = np.flatnonzero(is_lead[:-1])
    code_points = data[positions].astype(np.int32)
    multibyte_indices = np.flatnonzero(code_points >= 0xC0)
    lead_bytes = code_points[multibyte_indices]
    lead_offsets = positions[multibyte_indices]
    num_continuation_bytes = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    value = lead_bytes & (0x3F >> num_continuation_bytes)
    for step in (1, 2, 3):
        next_value = value << 6 | data.take(lead_offsets + step, mode="clip") & 0x3F
        value = np.where(num_continuation_bytes >= step, next_value, value)
    code_points[multibyte_indices] = np.minimum(value, 0x10FFFF)
    return positions, code_points
