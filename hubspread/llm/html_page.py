"""Parse an HTML page into text blocks and scored containers, identified by their tag-class paths."""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser

import xxhash

from hubspread.llm.html_hints import (
    NON_CONTENT_TAGS,
    BoilerplateHint,
    drop_modifier_classes,
    read_hints,
)

# Void elements, elements that hold one text block, and elements that hold other blocks.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th".split()
)
_GROUPING_TAGS = set(
    "blockquote details dl fieldset figure hgroup ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | {"br", "hr"}
# Maps each start tag to the open elements it implicitly closes. Any block tag also closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Score multiplier that each hint applies to its element and all descendants.
_HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1,
    BoilerplateHint.SUSPECT: 1,
    BoilerplateHint.LAYOUT: 0.1,
    BoilerplateHint.FURNITURE: 0.0001,
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INCOMPLETE_TAG_PATTERN = re.compile(r"<[A-Za-z!/?]")
# Browsers parse the content of these elements as plain text, so an apparent comment cannot extend past their end tag.
_PLAIN_TEXT_TAGS = ("iframe", "textarea", "title")
# Numeric character references too long for `int` to parse. They are not valid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Only containers have `steps`, their segments in the exact and generalised paths."""

    tag: str
    parent: "Element | None"
    # Hashes of the exact and generalised paths to this element, or to its nearest enclosing container.
    paths: tuple[int, int]
    steps: tuple[str, ...] = ()
    hint: BoilerplateHint = BoilerplateHint.NONE
    names_article: bool = False
    in_article: bool = False
    in_link: bool = False
    textless: bool = False
    # Tag of the highest-level heading in this element, if any.
    heading: str = ""
    score: float = 0
    # Score multiplier combining the hints of this element and its ancestors.
    weight: float = 1

    def spelled_paths(self) -> list[str]:
        """Return the exact and generalised paths as strings, like `body > div.page > article`."""
        element, segments = self, []
        while element:
            segments.append(element.steps)
            element = element.parent
        return [" > ".join(path) for path in zip(*filter(None, reversed(segments)))]


class Page(HTMLParser):
    """A parsed HTML page.

    A container's exact path consists of the tags, classes and ids from the root down. Its generalised path omits
    classes and ids that contain digits, since those are often page-specific.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self._elements = [Element("", None, (0, 1), ("body", "body"))]
        self._open = self._elements[:]
        self._depths = defaultdict(list)
        self._block_depths = [0]
        # (element, text) pairs, where a text of None marks a block boundary.
        self._pieces: list[tuple[Element, str | None]] = []
        self.feed(
            _OVERLONG_CHARREF_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
            )
        )
        # Browsers drop an unterminated tag or comment. The base class would retry at every `<`, taking quadratic time.
        if not _INCOMPLETE_TAG_PATTERN.match(self.rawdata):
            self.close()
        self._mark_menus()
        self._score()
        if self._clear_wrappers():
            self._score()

    def containers(self) -> list[Element]:
        """Return all containers outside non-content elements in document order, regardless of hints."""
        return [
            element
            for element in self._elements
            if element.steps and not element.textless
        ]

    def main_container(self, votes: Mapping[int, int]) -> Element:
        """Return the container whose paths have the most `votes`, breaking ties by weighted score, then depth.

        Falls back to the page root if no container has a vote or a weighted score of at least 1 (one character).
        """

        def rank_key(element: Element) -> tuple[int, float]:
            return (
                sum(votes.get(path_hash, 0) for path_hash in element.paths),
                element.score * element.weight,
            )

        best_container = max(reversed(self.containers()), key=rank_key)
        return (
            best_container if rank_key(best_container) >= (0, 1) else self._elements[0]
        )

    def text_of(self, container: Element, repeated_hashes: Container[int] = ()) -> str:
        """Return the text blocks of a container and its siblings with matching tag, classes and id, in order.

        Ancestors' hints are ignored. Boilerplate inside the container is excluded, but suspect elements are excluded
        only if they are mostly links or their hash from `suspect_blocks` is in `repeated_hashes`.
        """
        content_elements = self._inside(container)
        excluded_blocks = {
            element
            for element, digest in self.suspect_blocks(container).items()
            if digest in repeated_hashes
        }
        blocks = [[]]
        for element, text in self._pieces:
            if text is None:
                blocks.append([])
            elif (
                element in content_elements
                and content_elements[element] not in excluded_blocks
            ):
                blocks[-1].append(text)
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def suspect_blocks(self, container: Element) -> dict[Element, int]:
        """Map each suspect element with fewer than half of the container's words to a hash of its text."""
        content_elements = self._inside(container)
        words_by_block = defaultdict(list)
        for element, text in self._pieces if any(content_elements.values()) else ():
            if text and element in content_elements:
                words_by_block[content_elements[element]] += text.split()
        total_words = sum(map(len, words_by_block.values()))
        small_blocks = {
            element: words
            for element, words in words_by_block.items()
            if element and 0 < 2 * len(words) < total_words
        }
        return {
            element: xxhash.xxh64_intdigest(" ".join(words)) >> 1
            for element, words in small_blocks.items()
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_block_tag := self._open[self._block_depths[-1]].tag
            ) == "p" or open_block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_block_tag)
            self._pieces.append((self._open[-1], None))
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        element = Element(tag, parent, parent.paths)
        element.in_article = parent.in_article or tag == "article"
        element.in_link = parent.in_link or tag == "a"
        element.textless = parent.textless or tag in NON_CONTENT_TAGS
        attributes = {name: value or "" for name, value in attrs}
        # Skip hints inside code, where classes like `comment` are used for syntax highlighting.
        if not self._depths["pre"] and not self._depths["code"]:
            _apply_hints(element, attributes)
        if tag in _CONTAINER_TAGS:
            element.steps = _build_path_segments(tag, attributes)
            element.paths = tuple(
                xxhash.xxh64_intdigest(*segment_and_seed) >> 1
                for segment_and_seed in zip(element.steps, parent.paths)
            )
        if tag in _BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self._elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        """Close the element and its descendants. Unmatched tags close nothing, and inline tags never close a block."""
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self._pieces.append((self._open[-1], None))
        if depths and (
            tag in _BLOCK_TAGS
            or tag in NON_CONTENT_TAGS
            or depths[-1] > self._block_depths[-1]
        ):
            for _ in range(len(self._open) - depths[-1]):
                self._depths[self._open.pop().tag].pop()
            while self._block_depths[-1] >= len(self._open):
                self._block_depths.pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].textless:
            self._pieces.append((self._open[-1], data))

    def parse_comment(self, start: int, report: int = 1) -> int:
        """Skip a comment as browsers do: `<!-->` and `<!--->` are complete, and others end at `-->` or `--!>`."""
        end_pattern = "|".join(
            [
                "--!?>",
                *(
                    rf"(?=</{tag}[\s/>])"
                    for tag in _PLAIN_TEXT_TAGS
                    if self._depths[tag]
                ),
            ]
        )
        comment_match = re.compile(
            f"<!--(?:-?>|.*?(?:{end_pattern}))", re.DOTALL | re.IGNORECASE
        ).match(self.rawdata, start)
        return comment_match.end() if comment_match else -1

    def set_cdata_mode(self, tag: str, **options: bool) -> None:
        """Also recognise script and style end tags with attributes or a slash, which the base class misses."""
        super().set_cdata_mode(tag, **options)
        self.interesting = re.compile(rf"</(?:{tag}[\s/]|\s*{tag}\s*>)", re.IGNORECASE)

    def parse_endtag(self, start: int) -> int:
        """Exit CDATA mode even on a malformed end tag. Inside a script or style, only its own end tag is parsed."""
        if self.cdata_elem:
            self.clear_cdata_mode()
        return super().parse_endtag(start)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _inside(self, container: Element) -> dict[Element, Element | None]:
        """Map each element that contributes to a container's text to its nearest enclosing suspect element, if any."""
        content_elements = {container: None}
        has_class_or_id = container.steps[0] != container.tag
        for element in self._elements:
            if (
                has_class_or_id
                and element.parent is container.parent
                and element.steps == container.steps
            ):
                if element.hint <= container.hint:
                    content_elements[element] = None
            elif (
                element.parent in content_elements
                and element.hint < BoilerplateHint.LAYOUT
            ):
                content_elements[element] = (
                    element if element.hint else content_elements[element.parent]
                )
        return content_elements

    def _mark_menus(self) -> None:
        """Mark as boilerplate any container with multiple links and no other text, or suspect that is mostly links."""
        link_counts = Counter()
        link_chars = Counter()
        non_link_chars = Counter()
        for element, text in self._pieces:
            if text and any(map(str.isalnum, text)):
                (link_chars if element.in_link else non_link_chars)[element] += len(
                    text.strip()
                )
        for element in reversed(self._elements[1:]):
            has_only_links = (
                element.steps
                and link_counts[element] > 1
                and not non_link_chars[element]
            )
            # Exempt headers, since an article's title is often a link.
            is_suspect = (
                element.hint == BoilerplateHint.SUSPECT
                and element.tag in _BLOCK_TAGS
                and element.tag != "header"
            )
            if (
                has_only_links
                or is_suspect
                and link_chars[element] > non_link_chars[element]
            ):
                element.hint = BoilerplateHint.FURNITURE
            if element.hint < BoilerplateHint.FURNITURE:
                link_counts[element.parent] += link_counts[element] + (
                    element.tag == "a"
                )
                link_chars[element.parent] += link_chars[element]
                non_link_chars[element.parent] += non_link_chars[element]

    def _score(self) -> None:
        """Score containers by non-link text length, discounted by nesting depth, and compute their hint weights.

        A container propagates half of its score to its parent. The full score propagates inside an `article`, or when
        the parent has an article keyword and the child does not. Elements excluded from the parent's text add nothing.
        """
        for element in self._elements:
            element.score, element.heading = 0, (
                element.tag if element.tag in _HEADING_TAGS else ""
            )
        for element, text in self._pieces:
            if text and not element.in_link:
                element.score += len(text.strip())
        for element in reversed(self._elements[1:]):
            if element.hint < BoilerplateHint.LAYOUT:
                parent = element.parent
                use_full_score = (
                    not element.steps
                    or parent.in_article
                    or parent.names_article > element.names_article
                )
                parent.score += element.score if use_full_score else element.score / 2
                if element.heading:
                    parent.heading = min(
                        parent.heading or element.heading, element.heading
                    )
        for element in self._elements[1:]:
            element.weight = element.parent.weight * _HINT_WEIGHTS[element.hint]

    def _clear_wrappers(self) -> bool:
        """Clear the hints on the most likely article and its ancestors, and return whether rescoring is needed.

        Hints on these wrappers describe the page, not the element. A candidate has an article keyword, or has a
        heading and is in a layout element. Inside boilerplate, it must be `main` or have both a keyword and an `h1`.
        """

        def is_article_candidate(element: Element) -> bool:
            if element.parent.in_article and element.weight < 1:
                return False
            if element.weight > _HINT_WEIGHTS[BoilerplateHint.FURNITURE]:
                return (
                    element.names_article
                    or element.weight < 1
                    and bool(element.heading)
                )
            return (
                element.tag == "main"
                or element.names_article
                and element.heading == "h1"
            )

        def rank_key(element: Element) -> tuple[bool, float]:
            return element.names_article, element.score * element.weight

        scored_containers = [
            element for element in self.containers()[1:] if element.score
        ]
        article = max(
            filter(is_article_candidate, scored_containers), key=rank_key, default=None
        )
        if (
            article
            and not article.names_article
            and any(
                other.score * other.weight > rank_key(article)[1]
                for other in scored_containers
            )
        ):
            article = None
        changed = False
        # If an article was found, layout elements that don't wrap it are boilerplate. Otherwise, penalise their own text.
        for element in self._elements:
            if element.hint == BoilerplateHint.LAYOUT and article:
                element.hint, changed = BoilerplateHint.FURNITURE, True
            elif element.hint == BoilerplateHint.LAYOUT:
                element.weight *= _HINT_WEIGHTS[BoilerplateHint.FURNITURE]
        while article:
            changed |= article.hint >= BoilerplateHint.LAYOUT
            article.hint, article = BoilerplateHint.NONE, article.parent
        return changed


def _build_path_segments(tag: str, attributes: dict[str, str]) -> tuple[str, str]:
    selectors = sorted(
        {f".{name}" for name in drop_modifier_classes(attributes.get("class", ""))}
    )
    selectors += [f"#{name}" for name in attributes.get("id", "").split()]
    return tag + "".join(selectors), tag + "".join(
        selector for selector in selectors if not any(map(str.isdigit, selector))
    )


def _apply_hints(element: Element, attributes: dict[str, str]) -> None:
    classes = f"{attributes.get('class', '')} {attributes.get('role', '')}"
    # Ignore ids on headings and similar elements, since they are generated from the element's text.
    identifier = (
        ""
        if element.tag != "p" and element.tag in _PARAGRAPH_TAGS
        else attributes.get("id", "")
    )
    in_article = (
        element.parent.in_article
        or element.parent.tag == "main"
        and element.tag == "header"
    )
    element.hint, element.names_article = read_hints(
        element.tag, classes, identifier, in_article
    )
    if (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    ):
        element.hint = BoilerplateHint.FURNITURE
