"""Extract the main text of web pages by scoring the element tree.

Elements explicitly marked as boilerplate are dropped first; an ambiguous class or id only lowers
the score. Each remaining paragraph is scored by its length and comma count, and the score is
propagated to its ancestors with decreasing weight. A container's score is discounted by its link
density. The highest-scoring container is kept, along with any siblings and cousins that also look
like article content.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_texts
from creaseline.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    ParsedPage,
)

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """script style title noscript template svg canvas iframe object audio video nav menu aside
    footer dialog button select textarea""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "banner navigation menu menubar complementary contentinfo search form dialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer sidebar aside
    widget related recommended share sharing social cookie cookies consent gdpr notice newsletter
    subscribe signup login popup modal comment comments commentlist reply replies respond
    discussion copyright adsbygoogle adsense""".split()
)
# Boilerplate tokens that indicate reader comments, and those that can also be a section's topic.
_COMMENT_WORDS = frozenset(
    "comment comments commentlist reply replies respond discussion".split()
)
_TOPIC_WORDS = frozenset(
    "related discussion sharing social consent navigation copyright".split()
)
# Class or id tokens that indicate article content, and those that mark a name as a layout state.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_STATE_WORDS = frozenset("has with without no tag topic category open enabled".split())
# Tokens that indicate a page layout wrapper, and those that indicate an article title.
_WRAPPER_WORDS = _ARTICLE_WORDS | set("wrap wrapper container layout page".split())
_TITLE_WORDS = _ARTICLE_WORDS | {"title", "headline"}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TEXT_STRUCTURE_TAGS = frozenset(
    "ul ol dl blockquote figure table thead tbody tfoot tr".split()
)

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SHORT_PARAGRAPH_LENGTH = 25
SIBLING_SCORE_RATIO = 0.2
COUSIN_SCORE_RATIO = 0.4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article from each row's full `html`, blocks joined by a blank line.

    Character references are decoded and whitespace within a block is collapsed. A single line break
    counts as whitespace, while two end a block. Null, empty and boilerplate-only pages produce an
    empty string; unclosed tags, stray tags and arbitrary nesting are tolerated. Rows are processed
    independently, including duplicates. Columns are preserved, but an existing `text` is replaced.
    """

    def extract_batch(htmls: list[bytes]) -> list[str]:
        return [
            extract_article_text(html.decode("utf-8-sig", "replace")) for html in htmls
        ]

    return pages.withColumn("text", map_texts(F.col("html"), extract_batch, "string"))


def extract_article_text(html: str) -> str:
    page = ParsedPage(html)
    _mark_boilerplate(page)
    paragraphs = _score_paragraphs(page)
    if not paragraphs:
        return ""
    scores = {
        element: _score_element(element) for element in page.elements if element.points
    }
    best = max(scores, key=scores.get)
    for ancestor in _iter_self_and_ancestors(best):
        ancestor.doubted = False
    selected = {
        element
        for element in _select_article_elements(page, best, scores)
        if not element.doubted
    }
    for element in page.elements:
        if (
            element.parent in selected
            and not element.doubted
            and not _is_link_list(element)
        ):
            selected.add(element)
    return "\n\n".join(text for element, text in paragraphs if element in selected)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _get_name_tokens(element: Element) -> set[str]:
    """Tokenize class, itemprop and id. Heading ids are skipped, as they only repeat the heading text."""
    is_anchor = (
        element.tag in HEADING_TAGS
        or element.parent
        and element.parent.tag in HEADING_TAGS
    )
    name_attributes = (
        ("class", "itemprop") if is_anchor else ("class", "itemprop", "id")
    )
    names = " ".join(
        element.attributes.get(attribute) or "" for attribute in name_attributes
    )
    token_lists = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
        for name in names.split()
    )
    return {
        token
        for tokens in token_lists
        if _STATE_WORDS.isdisjoint(tokens)
        for token in tokens
    }


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in _BOILERPLATE_TAGS or bool(
        not _BOILERPLATE_ROLES.isdisjoint((attributes.get("role") or "").split())
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _mark_boilerplate(page: ParsedPage) -> None:
    """Flag elements that are not article content.

    A nested article is treated as a reader comment unless it contains the title or most of the
    outer article's text. Inline elements within a sentence are never dropped based on their name.
    """
    inline_elements = _prune_and_measure(page)
    root, article_by_element = page.elements[0], {}
    for element in page.elements[1:]:
        element.dropped |= element.parent.dropped
        if element.dropped:
            continue
        element.trust, outer_article = element.parent.trust, article_by_element.get(
            element.parent
        )
        article_by_element[element] = (
            element if element.tag == "article" else outer_article
        )
        if outer_article and element.tag == "article" and not element.has_landmark:
            element.dropped = 2 * element.size < outer_article.size
        if not element.dropped and element not in inline_elements:
            _flag_boilerplate_by_name(element, root, article_by_element[element])


def _prune_and_measure(page: ParsedPage) -> set[Element]:
    """Drop explicit boilerplate, compute text sizes and return the inline elements within sentences."""
    inline_elements = set()
    for block in page.blocks:
        for text, element, _ in block.runs:
            element.size += len(text)
        text_elements = {
            element for text, element, _ in block.runs if not text.isspace()
        }
        if len(text_elements) > 1:
            inline_elements |= text_elements - {block.holder}
    for element in reversed(page.elements[1:]):
        parent, element.dropped = element.parent, _is_boilerplate(element)
        if not element.dropped:
            element.has_landmark |= element.tag == "h1" or _is_main(element)
            element.has_article |= element.tag == "article"
            parent.size += element.size
            parent.has_landmark |= element.has_landmark
            parent.has_article |= element.has_article
    return inline_elements


def _flag_boilerplate_by_name(
    element: Element, root: Element, article: Element | None
) -> None:
    """Drop or down-weight a form, a header or an element with a boilerplate token in its name.

    Some sites wrap the whole page in such elements. A possible wrapper remains a candidate for best
    container, with its score scaled by its fraction of the page, and is excluded if not selected.
    """
    # In code listings, names such as "comment" are only used for syntax highlighting.
    should_check_name = element.attributes and element.parent.tag not in ("pre", "code")
    tokens = _get_name_tokens(element) if should_check_name else set()
    if article and element.tag == "section" and "class" not in element.attributes:
        tokens -= _TOPIC_WORDS
    is_header = (
        element.tag == "header"
        or "header" in tokens
        and element.tag not in HEADING_TAGS
    )
    is_page_header = is_header and not article and tokens.isdisjoint(_ARTICLE_WORDS)
    has_boilerplate_hint = (
        is_page_header
        or element.tag == "form"
        or not tokens.isdisjoint(_BOILERPLATE_WORDS)
    )
    if not has_boilerplate_hint or element.tag in ("html", "body"):
        return
    page_fraction = element.size / max(root.size, 1)
    if element.tag != "header" and element.has_landmark and page_fraction > 0.5:
        return
    is_wrapper = (
        not tokens.isdisjoint(_WRAPPER_WORDS)
        or element.tag == "form"
        and page_fraction > 0.5
    )
    may_contain_article = element.has_article if root.has_article else is_wrapper
    element.doubted = (
        may_contain_article and not is_page_header and tokens.isdisjoint(_COMMENT_WORDS)
    )
    element.dropped, element.trust = not element.doubted, min(
        element.trust, page_fraction
    )


def _score_paragraphs(page: ParsedPage) -> list[tuple[Element, str]]:
    """Accumulate paragraph scores and text counts up the tree, and return the remaining blocks."""
    paragraphs = []
    for block in page.blocks:
        runs = [
            (text, is_link)
            for text, element, is_link in block.runs
            if not element.dropped
        ]
        if not runs or not (text := " ".join("".join(run for run, _ in runs).split())):
            continue
        paragraphs.append((block.holder, text))
        link_lengths = [len(" ".join(run.split())) for run, is_link in runs if is_link]
        block.holder.chars += len(text)
        block.holder.link_chars += sum(link_lengths)
        block.holder.links += len(link_lengths)
        block.holder.prose_chars += (
            len(text) if 2 * sum(link_lengths) < len(text) else 0
        )

        comma_count = text.count(",") + text.count("，") + text.count("、")
        score = (
            min(len(text) / SHORT_PARAGRAPH_LENGTH, 1)
            + comma_count
            + min(len(text) / 100, 3)
        )
        ancestor = _find_container(block.holder)
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                ancestor.points += weight * score
                ancestor = ancestor.parent
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.links += element.links
        element.parent.prose_chars += element.prose_chars
    return paragraphs


def _find_container(element: Element) -> Element:
    """Return the element or its nearest ancestor that is not a paragraph, list, quotation or similar."""
    while element.tag in PARAGRAPH_TAGS or element.tag in _TEXT_STRUCTURE_TAGS:
        element = element.parent
    return element


def _score_element(element: Element) -> float:
    is_article_or_main = element.tag == "article" or _is_main(element)
    boost = (
        3
        if is_article_or_main
        else 1 if _get_name_tokens(element).isdisjoint(_ARTICLE_WORDS) else 1.5
    )
    return boost * element.trust * element.points * (1 - element.link_density)


def _is_link_list(element: Element) -> bool:
    """Return whether a container is mostly links, with no more prose than a typical heading."""
    is_link_heavy = element.links > 1 and element.link_density > 0.6
    return (
        is_link_heavy
        and element.tag in CONTAINER_TAGS
        and element.prose_chars < 2 * SHORT_PARAGRAPH_LENGTH
    )


def _select_article_elements(
    page: ParsedPage, best: Element, scores: dict[Element, float]
) -> set[Element]:
    """Select the best container with its qualifying siblings and cousins, or its enclosing `article`."""
    if _is_link_list(best):
        return set()
    article = next(
        (
            element
            for element in _iter_self_and_ancestors(best)
            if element.tag == "article"
        ),
        None,
    )
    if article or _is_main(best):
        return {article or best}

    best_points = best.points
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    grandparent = best.parent and best.parent.parent

    def is_comparable_to_best(candidate: Element, min_score_ratio: float) -> bool:
        css_class = candidate.attributes.get("class")
        same_tag_and_class = (
            css_class
            and candidate.tag == best.tag
            and css_class == best.attributes.get("class")
        )
        meets_threshold = (
            scores.get(candidate, 0)
            >= max(min_score_ratio * best_points, 4) * best.trust
        )
        return candidate.link_density < 0.3 and (same_tag_and_class or meets_threshold)

    def is_article_content(candidate: Element) -> bool:
        if candidate.parent is not best.parent:
            is_cousin = grandparent and candidate.parent.parent is grandparent
            return (
                is_cousin
                and not candidate.parent.doubted
                and is_comparable_to_best(candidate, COUSIN_SCORE_RATIO)
            )
        is_title = candidate.has_landmark and not _get_name_tokens(
            candidate
        ).isdisjoint(_TITLE_WORDS)
        if (
            candidate.tag in PARAGRAPH_TAGS
            or candidate.tag in _TEXT_STRUCTURE_TAGS
            or is_title
        ):
            return candidate.link_density < 0.5
        return is_comparable_to_best(candidate, SIBLING_SCORE_RATIO)

    return {
        best,
        *filter(is_article_content, (e for e in page.elements[1:] if e.chars)),
    }
