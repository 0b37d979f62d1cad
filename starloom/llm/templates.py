"""Text templates with optional sections and placeholders, compiled into word-level automata.

In a template, ``[...]`` is optional and may be nested, ``{name:5}`` matches any one to five words,
and all other words are mandatory. Matching ignores case, punctuation and line breaks: a word is a
run of digits, ASCII letters and non-ASCII characters, with ASCII letters lowercased.
"""

import re
from collections.abc import Iterator, Sequence

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_MARKUP = re.compile(r"(\[|\]|\{\w+:[1-9]\d*\})")
_START_STATE = 0


def tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class Automaton:
    """Position (Glushkov) automaton for a template, with one state per word position.

    State sets are stored as integer bitmasks, so each step follows all possible transitions at
    once without backtracking.
    """

    def __init__(self, template: str):
        self.mandatory: set[bytes] = set()
        self._entered_by: dict[bytes | None, int] = {None: 0}
        self._successors = [0]
        end_states, optional_stack = [_START_STATE], []
        for part in _MARKUP.split(template):
            if part == "[":
                optional_stack.append(end_states)
            elif part == "]" and optional_stack:
                end_states = end_states + optional_stack.pop()
            elif part.startswith("{") and _MARKUP.fullmatch(part):
                wildcard_states = [self._add_state(None, end_states)]
                for _ in range(1, int(part[1:-1].partition(":")[2])):
                    wildcard_states.append(self._add_state(None, wildcard_states[-1:]))
                end_states = wildcard_states
            elif set(part) & set("]{}"):
                raise ValueError(f"Broken markup at {part!r} in {template!r}")
            else:
                for word in tokenize_words(part.encode()):
                    end_states = [self._add_state(word, end_states)]
                    self.mandatory |= set() if optional_stack else {word}
        first_states = self._successors[_START_STATE]
        if (
            optional_stack
            or not self.mandatory
            or first_states & self._entered_by[None]
        ):
            raise ValueError(
                f"{template!r} must have closed brackets, a mandatory word and a fixed start"
            )
        self._accepting = sum(1 << state for state in set(end_states))
        self._openers = {
            word for word, states in self._entered_by.items() if states & first_states
        }

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the longest match at each start position as a ``(start, end)`` word span.

        Matches contained in an earlier match are skipped.
        """
        max_end = 0
        for start in [i for i, word in enumerate(words) if word in self._openers]:
            end = self._longest_match(words, start)
            if end > max_end:
                max_end = end
                yield start, end

    def _longest_match(self, words: Sequence[bytes], start: int) -> int:
        end = 0
        reachable = self._successors[_START_STATE]
        wildcard_mask = self._entered_by[None]
        for i in range(start, len(words)):
            states = reachable & (self._entered_by.get(words[i], 0) | wildcard_mask)
            if not states:
                break
            if states & self._accepting:
                end = i + 1
            reachable = 0
            while states:
                state = states.bit_length() - 1
                reachable |= self._successors[state]
                states ^= 1 << state
        return end

    def _add_state(self, word: bytes | None, predecessors: list[int]) -> int:
        """Add and return a state reached from ``predecessors`` on ``word`` (None is a wildcard)."""
        state = len(self._successors)
        self._successors.append(0)
        self._entered_by[word] = self._entered_by.get(word, 0) | 1 << state
        for predecessor in predecessors:
            self._successors[predecessor] |= 1 << state
        return state
