"""Article extraction from the content slots of a page matched against its template."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

from tablewright.llm.html_template import Template
from tablewright.llm.html_tokens import HEADING_TAGS, Element, Token

# An article paragraph counts as template text only if it appears on at least this fraction and number of pages.
NOTICE_SHARE, NOTICE_PAGES = 0.9, 10

# Boosts to a container's prose score: a multiplier for being in an <article>, and a bonus for following a headline.
_ARTICLE_FACTOR, _HEADLINE_PROSE = 4, 300
# Below these ratios of prose (non-link text), a text token or a whole container is treated as links.
_MIN_PROSE_OF_TEXT = 0.25
_MIN_PROSE_OF_CONTAINER = 0.7
_BYLINE_LENGTH = 40


def extract_article_text(template: Template, tokens: Sequence[Token]) -> str:
    """Return the text blocks of a page's article, one per line."""
    return "\n".join(
        tokens[pos].text for pos in _TemplatedPage(template, tokens).article()
    )


class _TemplatedPage:
    """A page matched against its template. Text tokens are referenced by position in the token sequence."""

    def __init__(self, template: Template, tokens: Sequence[Token]):
        self._tokens = tokens
        self._usual_prose = template.usual_prose
        self._slots, self._class_at = template.nest(tokens)
        self._texts = [
            pos
            for pos, token in enumerate(tokens)
            if token.text and not token.element.is_furniture
        ]
        template_texts = {
            pos
            for pos in self._texts
            if pos in self._class_at and template.makes(tokens[pos])
        }
        # If all text matches the template, the pages are duplicates and no template can be inferred from them.
        self._fixed = (
            template_texts if len(template_texts) < len(self._texts) else set()
        )

    def article(self) -> list[int]:
        """Return the positions of the article's text tokens, excluding embedded boilerplate.

        The article spans an ``<article>`` element, or else runs from the headline to the end of the main container.
        """
        tokens = self._tokens
        container = self._main_holder()
        roles = {container.role, *(box.role for box in self._continuations(container))}
        main_texts = [pos for pos in self._texts if tokens[pos].holder.role in roles]
        template_texts = self._fixed - self._shared_paragraphs(main_texts)
        body = [
            pos
            for pos in main_texts
            if pos not in template_texts and self._is_prose(pos)
        ]
        first, last = _find_article_bounds(container, body)

        headlines = [
            pos
            for pos in self._texts
            if pos <= last
            and pos not in template_texts
            and tokens[pos].element.tag == "h1"
        ]
        longest = max(body, key=lambda pos: tokens[pos].prose, default=first)
        inner_headlines = [pos for pos in headlines if first <= pos <= longest]
        headline = inner_headlines[:1] or [pos for pos in headlines if pos < first][-1:]
        if headline and not container.article:
            first = headline[0]
        span = [pos for pos in self._texts if first <= pos <= last]

        trailing = [pos for pos in span if body and pos > body[-1]]
        excluded = (
            template_texts
            | self._widgets(span, [*headline, *main_texts])
            | self._records(trailing)
        )
        paragraph_roles = {tokens[pos].element.role for pos in body}
        content = {
            pos
            for pos in span
            if self._is_prose(pos) or tokens[pos].element.role in paragraph_roles
        } - excluded
        return sorted(content.union(headline)) if content else []

    def _is_prose(self, pos: int) -> bool:
        token = self._tokens[pos]
        return (
            token.prose >= _MIN_PROSE_OF_TEXT * len(token.text)
            or token.element.tag in HEADING_TAGS
        )

    def _prose_in(self, positions: Sequence[int] | set[int]) -> int:
        return sum(self._tokens[pos].prose for pos in positions)

    def _is_widget(self, positions: Sequence[int]) -> bool:
        """Return whether a container with these text tokens is labelled by template text or has high link density."""
        text_length = sum(len(self._tokens[pos].text) for pos in positions)
        is_labelled = positions[0] in self._fixed or 4 * len(
            self._fixed.intersection(positions)
        ) >= len(positions)
        return (
            is_labelled
            or self._prose_in(positions) < _MIN_PROSE_OF_CONTAINER * text_length
        )

    def _main_holder(self) -> Element:
        """Return the container whose slots have the most prose, combining this page with the host's average."""
        tokens = self._tokens
        content_prose = Counter()
        template_prose = Counter()
        for pos in self._texts:
            is_template = pos in self._fixed and not tokens[pos].element.article
            (template_prose if is_template else content_prose)[
                tokens[pos].holder
            ] += tokens[pos].prose
        content = [
            tokens[pos]
            for pos in self._texts
            if pos not in self._fixed and self._is_prose(pos)
        ]
        after_headline = {
            curr.holder
            for prev, curr in pairwise(content + content[-1:])
            if prev.element.tag == "h1"
        }

        def score(container: Element) -> float:
            avg_prose = (
                self._usual_prose.get(
                    container.role, content_prose[container] + template_prose[container]
                )
                - template_prose[container]
            )
            base_score = (
                content_prose[container]
                + avg_prose
                + _HEADLINE_PROSE * (container in after_headline)
            )
            return base_score * (_ARTICLE_FACTOR if container.article else 1)

        return max(
            dict.fromkeys(
                token.element.holder
                for token in tokens
                if not token.element.is_furniture
            ),
            key=score,
        )

    def _continuations(self, container: Element) -> list[Element]:
        """Return the paragraph-only sibling boxes that directly follow a layout box and continue its text."""
        tokens = self._tokens
        text_positions = set(self._texts)
        boxes = [container]
        while (
            boxes[-1].is_box
            and (box := tokens[boxes[-1].end + 1].element).parent is container.parent
        ):
            box_texts = [
                pos for pos in range(box.start, box.end) if pos in text_positions
            ]
            has_paragraph = any(tokens[pos].element.tag == "p" for pos in box_texts)
            is_flat_box = box.is_box and all(
                tokens[pos].holder is box for pos in box_texts
            )
            if not (has_paragraph and is_flat_box) or self._is_widget(box_texts):
                break
            boxes.append(box)
        return boxes[1:]

    def _shared_paragraphs(self, main_texts: Sequence[int]) -> set[int]:
        """Return article text to keep even if other pages repeat it, excluding short notices on nearly all pages."""
        elements = {
            pos: self._tokens[pos].element
            for pos in self._fixed.intersection(main_texts)
        }
        shared = {
            pos: self._class_at[pos]
            for pos, elem in elements.items()
            if elem.article or elem.tag in ("h1", "p")
        }
        notices = {
            pos
            for pos, cls in shared.items()
            if cls.share >= NOTICE_SHARE and cls.pages >= NOTICE_PAGES
        }
        return (
            shared.keys() - notices
            if 2 * self._prose_in(notices) < self._prose_in(main_texts)
            else set(shared)
        )

    def _widgets(self, span: Sequence[int], main_texts: Sequence[int]) -> set[int]:
        """Return the text positions of widgets in the subtrees alongside the article's main text."""
        ancestors: set[Element] = set()
        for element in (self._tokens[pos].element for pos in main_texts):
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        texts_by_subtree = defaultdict(list)
        subtree = None
        for pos in (
            pos
            for pos in span
            if ancestors and self._tokens[pos].element not in ancestors
        ):
            if subtree is None or pos > subtree.end:
                subtree = self._tokens[pos].element
                while subtree.parent not in ancestors:
                    subtree = subtree.parent
            texts_by_subtree[subtree].append(pos)
        return {
            pos
            for texts in texts_by_subtree.values()
            if self._is_widget(texts)
            for pos in texts
        }

    def _records(self, trailing: Sequence[int]) -> set[int]:
        """Return the text positions of repeated records, such as comments, after the last paragraph.

        A record is an occurrence of a repeating class that contains a byline and at least one other text token.
        """
        tokens, records = self._tokens, defaultdict(list)
        for pos in trailing:
            slot, outermost = self._slots[pos], ()
            while slot.of:
                if slot.of.repeats and tokens[slot.occurrence[0]].element.tag in (
                    "article",
                    "div",
                    "li",
                ):
                    outermost = slot.occurrence
                slot = slot.outer
            if len(outermost) > 2:
                records[outermost].append(pos)

        def is_byline(pos: int) -> bool:
            return (
                len(tokens[pos].text) <= _BYLINE_LENGTH
                and tokens[pos].element.tag not in HEADING_TAGS
            )

        return {
            pos
            for texts in records.values()
            if len(texts) > 1 and any(map(is_byline, texts))
            for pos in texts
        }


def _find_article_bounds(container: Element, body: Sequence[int]) -> tuple[int, int]:
    """Return the article's start and end positions.

    Unlike a named container, a layout box or the page root may hold unrelated content, so its tags are not used.
    """
    if container.article:
        return container.article.start, container.article.end
    bounds = (
        body
        if container.is_box or not container.parent
        else [container.start, *body, container.end]
    )
    return min(bounds, default=0), max(bounds, default=0)
