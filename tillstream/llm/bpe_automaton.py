"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
Construction starts from a single state with a self-loop for each base symbol. Each merge ``(u, v)``
adds an arc ``uv`` parallel to every path ``u v`` and redirects the ``u`` arcs to a new state, a
copy of their previous target without the arc ``v``. Each word matches exactly one path in the
resulting DFA, and the labels on that path are its tokens.

Two properties keep the transition table small. First, all arcs with the same label share a target
state. Second, a state has the arc ``uv`` only if it had ``u`` when that merge was applied, so a
merge removes the arcs for ``v`` and its later descendants (tokens built by extending it on the
right). Columns are ordered so that these arcs form a contiguous range.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Automaton(NamedTuple):
    """DFA transition table. A state is stored as the sorted bounds of its excluded column ranges.

    ``arcs`` is a character trie of arc labels. At each terminal node, the key ``""`` maps to the
    arc's token id, column and target state.
    """

    arcs: dict
    word_end: str

    def encode(self, word: str) -> list[int]:
        """Return the token ids on the unique path matching ``word``, trying longer arcs first.

        Each prefix also matches only one path, so no position is reached twice and the running
        time is linear in the word length.
        """
        symbols = [*word[:-1], word[-1] + self.word_end]
        num_symbols, token_ids = len(symbols), []
        pos, state, stack = 0, (), []
        while pos < num_symbols:
            node, depth = self.arcs, len(token_ids)
            while pos < num_symbols and (node := node.get(symbols[pos])):
                pos += 1
                if (arc := node.get("")) and not bisect_right(state, arc[1]) & 1:
                    stack.append((depth, pos, arc))
            if not stack:
                raise ValueError(f"The vocabulary cannot spell {word!r}")
            depth, pos, (token_id, _, state) = stack.pop()
            token_ids[depth:] = [token_id]
        return token_ids


def compile_merges(
    vocabulary: Mapping[str, int],
    merges: Sequence[Sequence[str]],
    end_of_word_suffix: str = "",
) -> Automaton:
    """Compile ordered merge rules into a DFA. ``end_of_word_suffix`` marks a word's last symbol.

    Each merge must combine two existing tokens into a new one, as trained merge rules do.
    """
    symbols = [
        token
        for token in vocabulary
        if len(token.removesuffix(end_of_word_suffix)) == 1
    ]
    columns, range_ends = _assign_columns(symbols, merges)
    # columns[token]:range_ends[token] spans a token and its descendants from the remaining merges.
    target_states = dict.fromkeys(symbols, array("I"))
    for left, right in merges:
        has_arcs = left in target_states and right in target_states
        if has_arcs and bisect_right(target_states[left], columns[right]) % 2 == 0:
            target_states[left + right] = target_states[right]
            target_states[left] = _remove_arcs(
                target_states[left], columns[right], range_ends[right]
            )
        range_ends[left] = columns[left + right]

    trie: dict = {}
    for token, target_state in target_states.items():
        stem = token.removesuffix(end_of_word_suffix)
        node = trie
        for symbol in [*stem[:-1], token[len(stem) - 1 :]]:
            node = node.setdefault(symbol, {})
        node[""] = (vocabulary[token], columns[token], target_state)
    return Automaton(trie, end_of_word_suffix)


def _assign_columns(
    symbols: Sequence[str], merges: Sequence[Sequence[str]]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each token's column index and the exclusive end of its descendants' column range.

    Descendants extend a token on the right. Within the range, tokens from later merges come first.
    """
    subtree_sizes = dict.fromkeys(symbols, 1)
    for left, right in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or left + right in subtree_sizes
        ):
            raise ValueError(
                f"The merge {left!r} + {right!r} is out of order or repeats a token"
            )
        subtree_sizes[left + right] = 1
    for left, right in reversed(merges):
        subtree_sizes[left] += subtree_sizes[left + right]

    free_ends, offset = {}, 0
    for symbol in symbols:
        offset = free_ends[symbol] = offset + subtree_sizes[symbol]
    range_ends = dict(free_ends)
    for left, right in merges:
        range_ends[left + right] = free_ends[left + right] = free_ends[left]
        free_ends[left] -= subtree_sizes[left + right]
    return {
        token: end - subtree_sizes[token] for token, end in range_ends.items()
    }, range_ends


def _remove_arcs(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` that also excludes the arcs in columns ``start:end``."""
    lo = bisect_left(state, start)
    hi = bisect_right(state, end)
    bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return state[:lo] + array("I", bounds) + state[hi:]
