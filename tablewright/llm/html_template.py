"""Per-host templates, and matching them against a page to locate its content slots."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

from tablewright.llm.html_tokens import Token

# Template text must appear on at least these fractions of the host's pages and of the pages containing its element.
TEMPLATE_SHARE, SHARE_OF_ELEMENT = 2 / 3, 0.9


@dataclass(frozen=True, eq=False)
class TokenClass:
    """An equivalence class of tokens that occur equally often on every page of a host, implying one template fragment.

    The class appears on ``pages`` pages, a fraction ``share`` of the host's total. ``roles`` lists the tokens in
    their typical order, and ``prose`` gives the average prose length of each container among them.
    """

    pages: int
    share: float
    repeats: bool
    roles: list[int]
    prose: list[float]


@dataclass(frozen=True, eq=False)
class Slot:
    """The gap between two consecutive tokens in one ``occurrence`` of a class, nested in the parent slot ``outer``."""

    of: TokenClass | None
    occurrence: tuple[int, ...]
    outer: Slot | None


class Template:
    """The equivalence classes of one host. An empty template treats the whole page as a single slot."""

    def __init__(self, classes: Iterable[TokenClass] = ()):
        self._class_of: dict[int, TokenClass] = {}
        self.usual_prose: dict[int, float] = {}
        for token_class in classes:
            self._class_of |= dict.fromkeys(token_class.roles, token_class)
            self.usual_prose |= zip(token_class.roles, token_class.prose, strict=True)

    def makes(self, token: Token) -> bool:
        """Return whether a token is template text, as opposed to frequent content such as a duplicated article."""
        text_class = self._class_of.get(token.role)
        element_class = self._class_of.get(token.element.role)
        return text_class is not None and text_class.share >= max(
            TEMPLATE_SHARE, SHARE_OF_ELEMENT * element_class.share
        )

    def nest(self, tokens: Sequence[Token]) -> tuple[list[Slot], dict[int, TokenClass]]:
        """Return the innermost slot of each position and the class of each position matched by the template.

        A class is valid on a page if it is *ordered* (each occurrence has its tokens in the typical order) and
        *nested* (each occurrence falls within a single slot of the classes that span more of the page).
        """
        positions_by_class = defaultdict(list)
        for pos, token in enumerate(tokens):
            if token.role in self._class_of:
                positions_by_class[self._class_of[token.role]].append(pos)
        slots = [Slot(None, (), None)] * len(tokens)
        class_by_position = {}
        for token_class, positions in sorted(
            positions_by_class.items(), key=lambda item: item[1][0] - item[1][-1]
        ):
            occurrences = _split_occurrences(
                token_class, positions, [tokens[pos].role for pos in positions]
            )
            if all(
                slots[pos] is slots[occurrence[0]]
                for occurrence in occurrences
                for pos in occurrence
            ):
                for occurrence in occurrences:
                    class_by_position |= dict.fromkeys(occurrence, token_class)
                    for left, right in pairwise(occurrence):
                        slots[left + 1 : right] = [
                            Slot(token_class, occurrence, slots[left])
                        ] * (right - left - 1)
        return slots, class_by_position


def _split_occurrences(
    token_class: TokenClass, positions: list[int], roles: list[int]
) -> list[tuple[int, ...]]:
    """Split a class's positions into occurrences. If there is only one, drop its out-of-order tokens."""
    class_size = len(token_class.roles)
    if roles == token_class.roles * (len(roles) // class_size):
        return list(batched(positions, class_size))
    if len(roles) > class_size:
        return []
    rank_by_role = {role: rank for rank, role in enumerate(token_class.roles)}
    # Longest increasing subsequence: tails[n] is the best one of length n + 1, as a linked list from its last token.
    tails: list[tuple] = []
    for pos, role in zip(positions, roles, strict=True):
        length = bisect_left(tails, rank_by_role[role], key=lambda node: node[0])
        tails[length : length + 1] = [
            (rank_by_role[role], pos, tails[length - 1] if length else None)
        ]
    subsequence, node = [], tails[-1]
    while node:
        _, pos, node = node
        subsequence.append(pos)
    return [tuple(reversed(subsequence))]
