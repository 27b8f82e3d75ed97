"""Extract a page's main text, given the subtrees that recur across its site.

Template detection cannot find boilerplate that varies between pages, such as reader comments, and
does not work on single-page sites. Those cases rely on markup heuristics, with safeguards against
removing the elements that contain the main text.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from copy import copy
from itertools import accumulate, groupby

from lanetrust.llm.html_tree import HEADING_TAGS, INLINE_TAGS, Element, Page

# Tags, ARIA roles, and class/id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments replies reply".split())
# Tokens that only describe an element's position or structure, such as "left" in "sidebar-left".
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons container form global icons inner item"
    " items left link links list main outer page panel posts primary right secondary section site"
    " slot top wrap wrapper".split()
)
# Class name prefixes that describe the page rather than the element, as in "has-sidebar".
QUALIFIERS = frozenset("category has is no tag with without".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dt figcaption li p pre td th thead tr".split()
)
# Tags whose text often repeats across similar articles: "Ingredients", "Serves", "a pinch of salt".
LABEL_TAGS = HEADING_TAGS | frozenset(
    "caption dd dl dt li ol table tbody td th thead tr ul".split()
)

_TEXT_TAGS = PROSE_TAGS | INLINE_TAGS
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(reader )?(comments?|replies|responses|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_COUNT_PATTERN = re.compile(r"^\s*\d+\s+\w|\(\d+\)")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _tokenize_class_and_id(attributes: dict[str, str]) -> list[set[str]]:
    """Return a set of lowercase tokens for each class name and the id, skipping qualified names."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenized = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    return [set(words) for words in tokenized if QUALIFIERS.isdisjoint(words[:-1])]


def _is_main(element: Element) -> bool:
    return element.tag == "main" or (
        "main" in element.markup and element.attributes.get("role") == "main"
    )


def _is_text_element(element: Element) -> bool:
    """Return whether an element is a heading, a table cell, or inline within a sentence."""
    in_sentence = element.tag in INLINE_TAGS and element.parent.tag in _TEXT_TAGS
    return in_sentence or element.tag in HEADING_TAGS or element.tag in ("td", "th")


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def _with_descendants(
    elements: Iterable[Element], candidates: Iterable[Element]
) -> set[Element]:
    result = set(elements)
    for element in candidates if result else ():
        if element.parent in result:
            result.add(element)
    return result


class Article:
    """Track a page's remaining content as boilerplate is removed."""

    def __init__(self, page: Page):
        self.page = page
        self.runs = list(page.runs)
        self._measure()
        self._in_article, self._in_main = set(), set()
        for element in self.elements:
            if element.tag == "article" or element.parent in self._in_article:
                self._in_article.add(element)
            if _is_main(element) or element.parent in self._in_main:
                self._in_main.add(element)

    def _measure(self) -> None:
        self._sizes = [
            0,
            *accumulate(len(run.strip()) if run else 0 for run in self.runs),
        ]
        self.elements = [
            element for element in self.page.elements[1:] if self.size(element)
        ]

    def size(self, element: Element) -> int:
        """Return the number of characters remaining in an element."""
        return self._sizes[element.last] - self._sizes[element.first]

    def delete(self, elements: Iterable[Element]) -> None:
        """Clear the text of elements given in document order, preserving block boundaries."""
        cleared_end = 0
        for element in elements:
            for i in range(max(element.first, cleared_end), element.last):
                self.runs[i] = self.runs[i] and ""
            cleared_end = max(cleared_end, element.last)
        if cleared_end:
            self._measure()

    def _tagged(self, *tags: str) -> list[Element]:
        return [element for element in self.elements if element.tag in tags]

    def _blocks(self) -> list[Element]:
        return [element for element in self.elements if element.tag not in INLINE_TAGS]

    def _opens(self, element: Element, container: Element) -> bool:
        return self._sizes[element.first] == self._sizes[container.first]

    def _mostly_links(self) -> set[Element]:
        link_chars = Counter()
        for el in reversed(self.elements):
            link_chars[el.parent] += self.size(el) if el.tag == "a" else link_chars[el]
        return {el for el, size in link_chars.items() if 2 * size > self.size(el)}

    def template(
        self, site_wide: Collection[int], recurring: Collection[int]
    ) -> list[Element]:
        """Return the subtrees that belong to the site template.

        Subtrees found on nearly all pages count as template regardless of position, unless they
        make up most of the ``<article>``, which indicates a site of near-duplicates. Subtrees found
        on many pages (e.g. a rotating ad), or site-wide only by pattern (e.g. a dynamic menu),
        could also be sentences shared between articles. These are kept if they are inside the
        ``<article>``, contain the headline, or are one of several sibling paragraphs. The article's
        own headings, lists, cells and lines with page-specific values are always kept.
        """
        blocks = self._blocks()
        content = _with_ancestors(
            [*self._in_article, *filter(_is_main, blocks), *self._tagged("h1")]
        )
        leaves = set(blocks) - {block.parent for block in blocks}
        paragraph_kinds = {
            leaf.kind for leaf in leaves if leaf.subtree not in recurring
        }
        prose = [leaf for leaf in leaves & self._in_article if leaf.tag in PROSE_TAGS]
        repeated = (
            leaf for leaf in prose if leaf.subtree in site_wide and not leaf.markup
        )
        is_near_duplicate = 2 * sum(map(self.size, repeated)) > sum(
            map(self.size, prose)
        )
        protected = _with_ancestors(prose) if is_near_duplicate else ()

        menus = self._mostly_links()
        unique_leaves = [
            el for el in blocks if el in leaves and el.subtree not in recurring
        ]
        text_leaves = [leaf for leaf in unique_leaves if leaf not in menus]
        longest = max(text_leaves, key=self.size, default=self.page.root)
        unique_prose = (
            el for el in text_leaves if el.tag in PROSE_TAGS or el.kind == longest.kind
        )
        dynamic_candidates = (leaves | menus) - _with_ancestors(unique_prose)

        def is_template(block: Element) -> bool:
            if block.subtree in site_wide:
                return block not in protected
            if block in content or block.tag in PROSE_TAGS:
                return False
            if block.subtree in recurring:
                return not (block in leaves and block.kind in paragraph_kinds)
            return block.pattern in site_wide and block in dynamic_candidates

        template = list(filter(is_template, blocks))
        labels = {
            el for el in template if el.tag in LABEL_TAGS or el.subtree not in recurring
        }
        site_names = set(self._tagged("h1")) - self._in_article
        return self._without_labels(template, labels - menus - site_names)

    def _without_labels(
        self, template: list[Element], labels: set[Element]
    ) -> list[Element]:
        """Exclude in-article labels, and wrappers containing only a label, from the template."""
        if not labels:
            return template
        for element in reversed(template):
            if element in labels and self.size(element) == self.size(element.parent):
                labels.add(element.parent)
        stripped = copy(self)
        stripped.runs = list(self.runs)
        stripped.delete(template)
        content = _with_descendants(stripped.main_parts(), self.elements)
        protected = _with_descendants(labels & content, self.elements)
        return [element for element in template if element not in protected]

    def _frames(self) -> list[Element]:
        return [
            element
            for element in self.elements
            if element.tag == "body" or _is_main(element)
        ]

    def _described(self) -> Iterator[tuple[Element, dict[str, str]]]:
        return ((el, el.attributes if el.markup else {}) for el in self.elements)

    def furniture(self) -> list[Element]:
        """Return the elements whose markup clearly identifies them as boilerplate.

        Class names, ids and styles are ignored on elements that wrap the article itself.
        """
        total_chars = self.size(self.page.root)
        with_h1, with_heading = (
            _with_ancestors(self._tagged(*tags)) for tags in (["h1"], HEADING_TAGS)
        )

        def is_article(el: Element) -> bool:
            tagged = el.tag == "article"
            large = 2 * self.size(el) > total_chars
            return (
                tagged or large
                if el in with_h1
                else tagged and large and el in with_heading
            )

        wrappers = _with_ancestors(
            [*self._frames(), *filter(is_article, self.elements)]
        )
        in_code = _with_descendants(self._tagged("code", "pre"), self.elements)

        def is_boilerplate(element: Element, attributes: dict[str, str]) -> bool:
            if element.tag in BOILERPLATE_TAGS:
                return True
            if "hidden" in attributes or attributes.get("role") in BOILERPLATE_ROLES:
                return True
            if element in wrappers or element in in_code:
                return False
            if _HIDDEN_STYLE.search(attributes.get("style", "")):
                return True
            in_content = element in self._in_article or element in self._in_main
            if in_content and _is_text_element(element):
                return False
            token_sets = _tokenize_class_and_id(attributes)
            words = {element.tag}.union(*token_sets)
            if (
                "header" in words
                and not in_content
                and words.isdisjoint(("article", "entry", "post"))
            ):
                return True
            return any(
                set() < tokens - LAYOUT_WORDS <= BOILERPLATE_WORDS
                for tokens in token_sets
            )

        return [
            element
            for element, attrs in self._described()
            if is_boilerplate(element, attrs)
        ]

    def suspects(self) -> list[Element]:
        """Return forms and elements whose class or id suggests boilerplate ("user-comment-body").

        Names like "content-sidebar-wrap" and "social-impact" also match. To avoid false positives,
        elements containing the semantic article or most of the main text are kept, as are the
        article's sections and text elements. Comments can be longer than the article, so an element
        that looks like comments is treated as the main text only if no other text remains.
        """
        matches = {}
        for element, attributes in self._described():
            words = BOILERPLATE_WORDS & set().union(*_tokenize_class_and_id(attributes))
            if words or element.tag == "form":
                matches[element] = words
        if not matches:
            return []
        roots = self._marked_parts()
        title_chars = Counter()
        for element in reversed(self.elements):
            title_chars[element] = (
                self.size(element)
                if element.tag in HEADING_TAGS
                else title_chars[element]
            )
            title_chars[element.parent] += title_chars[element]
        body_chars = sum(
            self.size(root) - title_chars[root] for root in roots or [self.page.root]
        )
        in_roots = _with_descendants(roots or [self.page.root], self.elements)

        def contains_main_text(element: Element) -> bool:
            size = self.size(element) - title_chars[element]
            return (
                size == body_chars
                if matches[element] & COMMENT_WORDS
                else 2 * size > body_chars
            )

        text_containers = filter(contains_main_text, matches.keys() & in_roots)
        wrappers = _with_ancestors([*roots, *text_containers, *self._frames()])
        in_code = _with_descendants(self._tagged("code", "pre"), self.elements)
        content = (self._in_article | self._in_main) - self._mostly_links()
        with_heading = _with_ancestors(self._tagged(*HEADING_TAGS))

        def is_article_content(element: Element) -> bool:
            is_titled_section = element.tag == "section" and element in with_heading
            return element in content and (
                is_titled_section or _is_text_element(element)
            )

        protected = wrappers | in_code
        return [
            el for el in matches if el not in protected and not is_article_content(el)
        ]

    def comment_boxes(self) -> list[Element]:
        """Return the containers that start with a heading such as "3 comments".

        Inside an ``<article>`` the heading must include a count, since "Responses" could be an
        ordinary section title.
        """
        articles = (
            el for el in self._tagged("article") if el.parent not in self._in_article
        )
        protected = _with_ancestors([*self._tagged("h1", "body"), *articles])
        return [
            heading.parent
            for heading in self._tagged(*HEADING_TAGS)
            if heading.parent not in protected
            and self._opens(heading, heading.parent)
            and _COMMENTS_HEADING.fullmatch(title := self.runs[heading.first] or "")
            and (heading not in self._in_article or _COUNT_PATTERN.search(title))
        ]

    def link_lists(self) -> list[Element]:
        """Return containers outside any ``<article>`` with high link density (unlabeled menus).

        Containers are evaluated bottom-up, and a removed one does not count toward the link density
        of its ancestors.
        """
        link_chars = Counter()
        removed_chars = Counter()
        menus = []
        for element in reversed(self.elements):
            if element.tag == "h1" or element in self._in_article:
                continue
            remaining_chars = self.size(element) - removed_chars[element]
            if element.tag == "a":
                link_chars[element] = remaining_chars
            is_container = (
                element.tag not in INLINE_TAGS and element.tag not in PROSE_TAGS
            )
            if is_container and 4 * link_chars[element] > 3 * remaining_chars:
                menus.append(element)
                removed_chars[element.parent] += self.size(element)
            else:
                removed_chars[element.parent] += removed_chars[element]
                link_chars[element.parent] += link_chars[element]
        return menus[::-1]

    def _marked_parts(self) -> list[Element]:
        """Return the outermost articles, or the main element if they are only teasers inside it."""
        articles = [
            el for el in self._tagged("article") if el.parent not in self._in_article
        ]
        with_h1 = _with_ancestors(self._tagged("h1"))
        if articles_with_h1 := [article for article in articles if article in with_h1]:
            return articles_with_h1
        main = next(filter(_is_main, self.elements), None)
        if 2 * sum(map(self.size, articles)) > self.size(main or self.page.root):
            preceding_h1s = [
                el for el in self._tagged("h1") if el.last <= articles[0].first
            ]
            has_title = any(
                self._opens(el, articles[0]) for el in self._tagged(*HEADING_TAGS)
            )
            return articles if has_title else preceding_h1s[-1:] + articles
        return [main] if main else []

    def _containers(self) -> set[Element]:
        return _with_ancestors(block.parent for block in self._blocks())

    def _core(self, containers: set[Element]) -> Element:
        """Return the container with the most text, excluding text in nested containers."""
        root = self.page.root
        direct_chars = {
            el: self.size(el) for el in (root, *self.elements) if el in containers
        }
        for container in containers - {root}:
            direct_chars[container.parent] -= self.size(container)
        return max(direct_chars, key=direct_chars.get, default=root)

    def _headline_part(self) -> Element:
        """Return the lowest common ancestor of the largest paragraph group and its headline.

        A container with siblings of the same kind is only a section, so the search continues
        upward. A ``div`` without attributes counts as a section only if it also contains blocks.
        """
        root = self.page.root
        containers = self._containers()
        container = self._core(containers)
        headlines = self._tagged("h1") or self._tagged("h2")[:1]
        preceding = [
            headline for headline in headlines if headline.first < container.last
        ]
        with_headline = _with_ancestors(preceding[-1:] or [root])
        bare_divs = {el for el in self._tagged("div") if not el.markup} - containers
        kind_counts = Counter(el.kind for el in self.elements if el not in bare_divs)
        while container not in with_headline or kind_counts[container.kind] > 1:
            container = container.parent
        return container

    def main_parts(self) -> list[Element]:
        return self._marked_parts() or [self._headline_part()]

    def text(self, elements: Iterable[Element]) -> str:
        """Return the remaining text blocks of the given elements, separated by blank lines."""
        runs = (
            run for el in elements for run in (*self.runs[el.first : el.last], None)
        )
        blocks = (
            "".join(block)
            for is_boundary, block in groupby(runs, _is_block_boundary)
            if not is_boundary
        )
        return "\n\n".join(
            filter(None, (re.sub("  +", " ", block).strip() for block in blocks))
        )


def _is_block_boundary(run: str | None) -> bool:
    return run is None


def extract_article_text(
    page: Page,
    site_wide: Collection[int] = (),
    recurring: Collection[int] = (),
    use_markup: bool = True,
) -> tuple[str, int]:
    """Return a page's article text and the number of characters removed as site template."""
    article = Article(page)
    if use_markup:
        article.delete(
            article.comment_boxes()
        )  # Run before template removal drops their headings.
    chars_before = article.size(page.root)
    if recurring:
        article.delete(article.template(site_wide, recurring))
    template_chars = chars_before - article.size(page.root)
    if not use_markup:
        return article.text([page.root]), template_chars
    article.delete(article.furniture())
    article.delete(article.suspects())
    article.delete(article.link_lists())
    return article.text(article.main_parts()), template_chars
