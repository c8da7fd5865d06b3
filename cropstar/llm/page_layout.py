"""Page layout analysis: classifies elements as boilerplate, and as inside or outside the main article.

Tags and class names are unreliable hints: a wrapper may be named "sidebar-left", a menu left unclosed, or teasers
marked up as articles. They are therefore weighed against the headline position and the distribution of words.
"""

from enum import IntEnum
from typing import NamedTuple

_CONTAINERS = ("div", "td")


class Mark(IntEnum):
    """Strength of an element's article markup, in ascending order: none, a name hint, <main> or <article>."""

    NONE = 0
    NAMED = 1
    MAIN = 2
    ARTICLE = 3


class Element(NamedTuple):
    """An HTML element and its markup hints. Elements are indexed in document order, with the page root at 0."""

    tag: str = ""
    parent: int = 0
    furniture: bool = False
    mark: Mark = Mark.NONE
    in_headline: bool = False


class Layout:
    """Classifies a page's elements in linear time from ``words``, the count of non-link words directly in each.

    ``furniture`` (boilerplate), ``in_form`` and ``inside`` hold one flag per element. If no article can be located,
    ``has_article`` and all ``inside`` flags are false.
    """

    def __init__(self, elements: list[Element], words: list[int]):
        self._elements, self._words = elements, words
        self._add_up_words()
        self._inherit_hints()
        self.inside = (
            self._marked_article()
            or self._unmarked_article()
            or [False] * len(elements)
        )
        self.has_article = any(self.inside)

    def _add_up_words(self) -> None:
        """Count each element's subtree words, headline words and non-empty children, excluding nested boilerplate."""
        self._held, self._parts = self._words.copy(), [0] * len(self._elements)
        self._headline = [
            count * element.in_headline
            for element, count in zip(self._elements, self._words)
        ]
        for index in range(len(self._elements) - 1, 0, -1):
            element = self._elements[index]
            if self._held[index] and not (element.furniture or self._is_form(index)):
                self._held[element.parent] += self._held[index]
                self._headline[element.parent] += self._headline[index]
                self._parts[element.parent] += 1

    def _is_form(self, index: int) -> bool:
        """Return whether the element is a form. Forms containing the headline are page wrappers and don't count."""
        return self._elements[index].tag == "form" and not self._headline[index]

    def _could_lead(self, index: int) -> bool:
        element = self._elements[index]
        has_article_hint = (
            element.mark == Mark.ARTICLE
            or element.mark == Mark.NAMED
            and not element.furniture
        )
        return (
            index == 0
            or element.mark == Mark.MAIN
            or has_article_hint
            and self._headline[index] > 0
        )

    def _inherit_hints(self) -> None:
        """Propagate markup hints from parents to children.

        The boilerplate flag resets at <main>, and at a marked element that contains a headline and has more words
        than the rest of the page.
        """
        content_root = max(
            filter(self._could_lead, range(len(self._elements))),
            key=self._held.__getitem__,
        )
        self.furniture, self.in_form, self._marks = [False], [False], [Mark.NONE]
        for index, element in enumerate(self._elements[1:], start=1):
            resets_boilerplate = index == content_root or element.mark == Mark.MAIN
            self.furniture.append(
                not resets_boilerplate
                and (element.furniture or self.furniture[element.parent])
            )
            self.in_form.append(
                self._is_form(index)
                or self.in_form[element.parent]
                and not element.mark
            )
            self._marks.append(max(element.mark, self._marks[element.parent]))

    def _is_content(self, index: int) -> bool:
        return not (self.furniture[index] or self.in_form[index])

    def _marked_article(self) -> list[bool] | None:
        """Return an article mask based on markup, or None if no content is marked.

        Selects the headline and all elements under the strongest mark, or under the headline's mark if that covers
        more than twice as many words.
        """
        text_indices = [
            index
            for index, count in enumerate(self._words)
            if count and self._is_content(index)
        ]
        min_mark = max(
            (self._marks[index] for index in text_indices), default=Mark.NONE
        )
        if not min_mark:
            return None

        def count_words_at_or_above(mark: Mark) -> int:
            return sum(
                self._words[index]
                for index in text_indices
                if self._marks[index] >= mark
            )

        headline_marks = (
            self._marks[index]
            for index in text_indices
            if self._elements[index].in_headline
        )
        headline_mark = max(headline_marks, default=Mark.NONE) or min_mark
        if count_words_at_or_above(headline_mark) > 2 * count_words_at_or_above(
            min_mark
        ):
            min_mark = headline_mark
        return [
            mark >= (headline_mark if element.in_headline else min_mark)
            for element, mark in zip(self._elements, self._marks)
        ]

    def _unmarked_article(self) -> list[bool] | None:
        """Return an article mask based on word counts, or None if no distinct article is found.

        Selects the innermost container with the headline and at least a third of the words, falling back to the
        innermost with multiple non-empty children and at least two thirds of the words.
        """
        word_counts = self._held
        headline_counts = self._headline
        containers = [
            i
            for i, element in enumerate(self._elements)
            if element.tag in _CONTAINERS and self._is_content(i)
        ]
        headline_containers = [
            i
            for i in containers
            if 0 < headline_counts[i] < word_counts[i]
            and 3 * word_counts[i] >= word_counts[0]
        ]
        large_containers = [
            i
            for i in containers
            if self._parts[i] > 1 and 3 * word_counts[i] >= 2 * word_counts[0]
        ]
        article_index = max(headline_containers or large_containers, default=0)
        if word_counts[article_index] == word_counts[0]:
            return None
        in_article = [False]
        for index, element in enumerate(self._elements[1:], start=1):
            in_article.append(
                index == article_index
                or in_article[element.parent]
                or element.in_headline
                and not headline_containers
            )
        return in_article
