"""Boilerplate heuristics based on an element's tag, class, id and role. No single hint decides the main container."""

import re
from enum import IntEnum
from functools import lru_cache


class BoilerplateHint(IntEnum):
    """How likely an element is to be boilerplate rather than main content."""

    NONE = 0
    # An ambiguous name like `social-history` or `widget`, which also appears in article content.
    SUSPECT = 1
    # A form, or a name like `right-sidebar`, which may be a wrapper around the whole page.
    LAYOUT = 2
    FURNITURE = 3


# Tags that render no body text, and tags that indicate boilerplate.
NON_CONTENT_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())

# Keywords in a class, id or role: boilerplate, page regions, and ambiguous terms that content also uses.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "newsletter pagination popup promo replies signup sponsored subscribe".split()
)
_REGION_WORDS = set("footer header masthead nav navbar sidebar toolbar topbar".split())
_AMBIGUOUS_WORDS = set(
    "advertising alert banner cookie cookies copyright dialog discussion menu modal navigation notice related reply "
    "search share sharing social sponsor".split()
)
# Keywords that indicate the article, and neutral keywords that say nothing about an element's content.
_ARTICLE_WORDS = set("article content entry main post story".split())
_NEUTRAL_WORDS = set(
    "area articles bar block bottom box button buttons container form icons inner item items left link links list "
    "page panel posts primary right section site slot stories tools top widget wrap wrapper".split()
)
_KNOWN_WORDS = (
    _BOILERPLATE_WORDS
    | _REGION_WORDS
    | _AMBIGUOUS_WORDS
    | _ARTICLE_WORDS
    | _NEUTRAL_WORDS
)

# Modifier classes like `has-sidebar`, `tag-cookies` or `comments-open` describe the page rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"^(?:has|no|with|without|tag|category)[-_].*|^.*[-_](?:enabled|open|closed)$|[-_]with[-_].*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def drop_modifier_classes(classes: str) -> list[str]:
    """Return the class names with modifier classes and `-with-*` suffixes removed."""
    return list(
        filter(
            None, (_MODIFIER_CLASS_PATTERN.sub("", name) for name in classes.split())
        )
    )


@lru_cache(4096)
def read_hints(
    tag: str, classes: str, identifier: str, in_article: bool
) -> tuple[BoilerplateHint, bool]:
    """Return an element's boilerplate hint and whether it has an article keyword. `classes` includes its role."""
    tokenized_names = [_words(name) for name in drop_modifier_classes(classes)]
    # A section's id is usually generated from its heading, so use it only if all its words are unambiguous keywords.
    if identifier and (
        tag != "section" or _words(identifier) <= _KNOWN_WORDS - _AMBIGUOUS_WORDS
    ):
        tokenized_names.append(_words(identifier))
    hints = [
        _classify_name(words, len(tokenized_names) == 1, in_article)
        for words in tokenized_names
    ]
    unflagged_words = {tag}.union(
        *(words for hint, words in zip(hints, tokenized_names) if not hint)
    )
    if in_article and tag in ("article", "header"):
        hints.append(BoilerplateHint.SUSPECT)
    elif tag in _BOILERPLATE_TAGS or tag == "form":
        hints.append(
            BoilerplateHint.LAYOUT if tag == "form" else BoilerplateHint.FURNITURE
        )
    return max(hints, default=BoilerplateHint.NONE), bool(
        unflagged_words & _ARTICLE_WORDS
    )


def _words(name: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(name)}


def _classify_name(
    words: set[str], is_only_name: bool, in_article: bool
) -> BoilerplateHint:
    if words & _BOILERPLATE_WORDS or words & _AMBIGUOUS_WORDS and words <= _KNOWN_WORDS:
        return BoilerplateHint.FURNITURE
    # A header inside an article holds its title and lead paragraph, so it is not a page region.
    if (region_words := words & _REGION_WORDS) - ({"header"} if in_article else set()):
        return (
            BoilerplateHint.FURNITURE
            if is_only_name and words == region_words
            else BoilerplateHint.LAYOUT
        )
    return (
        BoilerplateHint.SUSPECT
        if region_words or words & _AMBIGUOUS_WORDS or "widget" in words
        else BoilerplateHint.NONE
    )
