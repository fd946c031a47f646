"""Extract the main content of an HTML page by scoring its tag paths on text and punctuation ratios."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd section hgroup header caption figcaption".split()
)
CONTAINER_TAGS = frozenset("div td th center".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
OTHER_BLOCK_TAGS = frozenset(
    "main article form fieldset address figure details summary table thead tbody tfoot tr".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | OTHER_BLOCK_TAGS | {"hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object video audio select textarea button".split()
)
# Start tag -> (open tags that it implicitly closes, tags that limit the scope of that rule).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Keywords in class, id, role or itemprop that indicate boilerplate, except in names for a state, topic or article header.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead topbar footer copyright "
    "contentinfo sidebar aside complementary widget related recommended share sharing social notice cookie cookies "
    "consent popup modal dialog newsletter subscribe signup login search comment comments reply replies".split()
)
HEADER_WORDS = frozenset({"header"})
IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|(?:entry|post|article|story)[-_]+header)"
)
ARTICLE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:entry|post|article|story)[-_]*(?:body|content|text)(?!\S)",
    re.IGNORECASE,
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Python raises an error when parsing an integer with thousands of digits.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

SMOOTHING_DECAY = 0.25
# Weight multiplier, applied once for each enclosing landmark type: article, container with a headline, and main.
LANDMARK_WEIGHT = 8.0
# Baseline punctuation marks per character, so that unpunctuated text still gets a score.
PUNCTUATION_FLOOR = 0.002
MAX_LINK_DENSITY = 0.8
MAX_BYLINE_LENGTH = 60


class TagPath:
    """A sequence of block elements from the root, with aggregate statistics for the text blocks directly under it.

    Inline markup does not extend a path, so a paragraph is kept or dropped as a whole.
    ``first`` and ``last`` are the number of text blocks that precede the path's first and last element.
    """

    def __init__(
        self,
        parent: "TagPath | None",
        tag: str,
        hints: frozenset[str],
        named: bool,
        first: int,
    ) -> None:
        self.parent = parent
        self.tag = tag
        self.hints = hints
        self.named = named
        self.first = self.last = first
        self.children: dict[tuple, TagPath] = {}
        self.elements = self.blocks = self.length = self.linked = self.punctuation = 0


class Element(NamedTuple):
    """An open element on the parser stack, with the path, visibility and link state of its text."""

    tag: str
    path: TagPath
    unseen: bool
    linked: bool


class Page(HTMLParser):
    """A parsed page. ``blocks`` holds ``(path, text)`` pairs in document order; ``paths`` lists parents first."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.paths = [TagPath(None, "body", frozenset(), False, 0)]
        self.blocks: list[tuple[TagPath, str]] = []
        self._open = [Element("", self.paths[0], False, False)]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._linked = 0
        self.feed(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = self._open[-1].path
            self.blocks.append((path, text))
            link_length = min(self._linked, len(text))
            path.blocks += 1
            path.linked += link_length
            path.length += len(text) - link_length
            path.punctuation += len(PUNCTUATION_PATTERN.findall(text))
        self._parts, self._linked = [], 0

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unseen:
                self._end_block()
            self._depths[self._open.pop().tag].pop()

    def _step(
        self, parent: TagPath, tag: str, names: str, hints: frozenset[str]
    ) -> TagPath:
        """Get or create an element's child path. Containers are keyed by their names, or by position if unnamed."""
        container_key = (
            (re.sub(r"\d+", "", names) or len(parent.children))
            if tag in CONTAINER_TAGS
            else None
        )
        if (tag, container_key, hints) not in parent.children:
            self.paths.append(
                TagPath(parent, tag, hints, bool(names), len(self.blocks))
            )
            parent.children[tag, container_key, hints] = self.paths[-1]
        path = parent.children[tag, container_key, hints]
        path.elements += 1
        path.last = len(self.blocks)
        return path

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self._depths.get("p"):
            self._close_from(
                self._innermost({"p"})
                * (self._innermost({"p"}) > self._innermost(IGNORED_TAGS))
            )
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            self._close_from(close_depth * (close_depth > scope_depth))
        parent = self._open[-1]
        if (tag in BLOCK_TAGS or tag == "br") and not parent.unseen:
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        hints = _find_boilerplate_words(names) if names else frozenset()
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_ignored = (
            tag in IGNORED_TAGS
            or is_hidden
            or tag not in BLOCK_TAGS
            and bool(hints & ADVERT_WORDS)
        )
        is_main = (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        counts_as_link = tag not in BLOCK_TAGS and bool(
            hints or tag == "a" and "href" in attributes
        )
        path = (
            self._step(parent.path, "main" if is_main else tag, names, hints)
            if tag in BLOCK_TAGS
            else parent.path
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            Element(
                tag, path, parent.unseen or is_ignored, parent.linked or counts_as_link
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if self._depths.get(tag):
            self._close_from(self._depths[tag][-1])
        elif tag in ("p", "br") and not self._open[-1].unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked += len(data) * self._open[-1].linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def _find_boilerplate_words(names: str) -> frozenset[str]:
    words = (
        []
        if ARTICLE_NAME_PATTERN.search(names)
        else NAME_TOKEN_PATTERN.findall(IGNORED_NAME_PATTERN.sub("", names))
    )
    return BOILERPLATE_WORDS.intersection(
        word.lower().rstrip("0123456789") for word in words
    )


def _with_ancestors(paths: list[TagPath], selected: Iterable[TagPath]) -> set[TagPath]:
    """Return the ``selected`` paths and their ancestors."""
    result = set(selected)
    for path in reversed(paths[1:]):
        if path in result:
            result.add(path.parent)
    return result


def _with_descendants(
    paths: list[TagPath], selected: Iterable[TagPath]
) -> set[TagPath]:
    """Return the ``selected`` paths and their descendants."""
    result = set(selected)
    for path in paths:
        if path.parent in result:
            result.add(path)
    return result


def _filter_by_tag(paths: list[TagPath], *tags: str) -> list[TagPath]:
    return [path for path in paths if path.tag in tags]


def _find_headline(path: TagPath) -> TagPath | None:
    """Return the ``h1`` child of a path with multiple children. A link-only ``h1`` is usually the site name and is skipped."""
    headlines = (
        child for child in path.children.values() if child.tag == "h1" and child.length
    )
    return next(headlines, None) if len(path.children) > 1 else None


def _is_byline(path: TagPath) -> bool:
    """Return whether a path holds short, non-paragraph lines that contain links."""
    return (
        path.tag != "p"
        and path.linked > 0
        and path.linked + path.length <= MAX_BYLINE_LENGTH * path.blocks
    )


def _has_byline_per_element(path: TagPath) -> bool:
    """Return whether each of a container's elements has one byline and some other text."""
    text_paths = [
        node
        for node in (path, *path.children.values())
        if node.blocks and node.tag not in HEADING_TAGS
    ]
    n_bylines = sum(node.blocks for node in text_paths if _is_byline(node))
    has_body_text = sum(node.blocks for node in text_paths) >= 2 * n_bylines
    return n_bylines == path.elements and has_body_text and not _find_headline(path)


def _find_comment_threads(paths: list[TagPath]) -> set[TagPath]:
    """Find comment threads: repeated posts that follow some prose, have bylines and share a structure.

    A container that holds only the posts and headings is returned in place of its posts.
    """

    def get_structure_key(post: TagPath) -> object:
        return (
            post if post.named else tuple(child.tag for child in post.children.values())
        )

    prose = (
        path
        for path in paths
        if path.length > path.linked
        and path.tag not in HEADING_TAGS
        and not _is_byline(path)
    )
    first_prose = min((path.first for path in prose), default=math.inf)
    threads = set()
    for path in {container.parent for container in _filter_by_tag(paths, "div")}:
        children = [
            child for child in path.children.values() if child.tag not in HEADING_TAGS
        ]
        candidates = [
            div
            for div in _filter_by_tag(children, "div")
            if div.first > first_prose and _has_byline_per_element(div)
        ]
        structure_counts = Counter(get_structure_key(post) for post in candidates)
        if posts := [
            post
            for post in candidates
            if post.elements > 1 or structure_counts[get_structure_key(post)] > 1
        ]:
            has_only_posts = (
                path.parent
                and posts == children
                and not path.blocks
                and not _find_headline(path)
            )
            threads.update([path] if has_only_posts else posts)
    return threads


def _find_peripheral_containers(
    paths: list[TagPath], text_ratio: Counter
) -> set[TagPath]:
    """Find the containers before the headline and after the article body.

    Applies only when the headline is a direct child of the page wrapper. If the body is itself a
    container, unnamed containers after it are not returned, because they may continue the article.
    """
    wrapper, non_empty = paths[0], _with_ancestors(
        paths, (path for path in paths if path.blocks)
    )
    while (
        len(
            children := [
                child for child in wrapper.children.values() if child in non_empty
            ]
        )
        == 1
        and children[0].tag == "div"
    ):
        wrapper = children[0]
    headline = _find_headline(wrapper)
    if not headline or not headline.first:
        return set()
    after_headline = [
        child
        for child in children
        if child.last > headline.first and child.tag not in HEADING_TAGS
    ]
    article_body = max(after_headline, key=text_ratio.__getitem__, default=headline)
    body_end = max(
        child.last
        for child in (article_body, *after_headline)
        if child is article_body or child.tag == "p"
    )
    return {
        child
        for child in _filter_by_tag(children, *CONTAINER_TAGS)
        if child.last < headline.first
        or child.first > body_end
        and (child.named or article_body.tag not in CONTAINER_TAGS)
    }


def _find_content_wrappers(paths: list[TagPath], flagged: set[TagPath]) -> set[TagPath]:
    """Find ``flagged`` paths that wrap the main content: some layouts put it in a form or name it after its sidebar.

    A wrapper contains a page landmark and most of the text that is not otherwise boilerplate.
    """
    with_heading = _with_ancestors(paths, _filter_by_tag(paths, *HEADING_TAGS))
    first_article = [
        path
        for path in _filter_by_tag(paths, "article")[:1]
        if path in with_heading and path.elements == 1
    ]
    landmarks = _filter_by_tag(paths, "h1", "main") + first_article
    if not landmarks and not _filter_by_tag(paths, "article"):
        landmarks = with_heading.intersection(_filter_by_tag(paths, "form"))
    candidates = {
        path
        for path in flagged & _with_ancestors(paths, landmarks)
        if path.tag not in BOILERPLATE_TAGS
    }
    subtree_length = Counter()
    for path in reversed(paths):
        if path in candidates or path not in flagged:
            subtree_length[path] += path.length
            subtree_length[path.parent] += subtree_length[path]
    return {
        path
        for path in candidates
        if 2 * subtree_length[path] > subtree_length[paths[0]]
    }


def _find_boilerplate_paths(
    paths: list[TagPath], content: set[TagPath]
) -> set[TagPath]:
    """Find the paths whose markup indicates boilerplate. A header inside ``content`` is part of the article."""

    def has_boilerplate_markup(path: TagPath) -> bool:
        exempt_words = HEADER_WORDS if path.parent in content else frozenset()
        return (
            path.tag == "form"
            or path.tag in BOILERPLATE_TAGS - exempt_words
            or bool(path.hints - exempt_words)
        )

    flagged = set(filter(has_boilerplate_markup, paths))
    boilerplate = _with_descendants(
        paths, flagged - _find_content_wrappers(paths, flagged)
    )
    boilerplate |= _with_descendants(
        paths,
        _find_comment_threads([path for path in paths if path not in boilerplate]),
    )

    # If an article has the headline and its own paragraphs, other articles (nested or not) are teasers or comments.
    articles = set(_filter_by_tag(paths, "article"))
    with_headline = _with_ancestors(paths, _filter_by_tag(paths, "h1"))
    excluded = boilerplate | _with_descendants(paths, articles - with_headline)
    main_body = (
        _with_descendants(paths, articles & with_headline)
        - _with_descendants(paths, _filter_by_tag(paths, "header"))
        - excluded
    )
    return (
        excluded
        if any(path.length for path in main_body if path.tag == "p")
        else boilerplate
    )


def find_content_paths(page: Page, threshold: float) -> set[TagPath]:
    """Return the paths whose smoothed, combined ratios reach ``threshold`` times the top score, plus their headline."""
    paths = page.paths
    in_headline_section = _with_descendants(paths, filter(_find_headline, paths[1:]))
    in_article_tag, in_main_tag = (
        _with_descendants(paths, _filter_by_tag(paths, tag))
        for tag in ("article", "main")
    )
    article_paths = in_article_tag | in_headline_section
    boilerplate = _find_boilerplate_paths(paths, article_paths | in_main_tag)
    candidates = [path for path in paths if path not in boilerplate]

    # Each ratio is the geometric mean of the path's total and its mean per block. Smoothing propagates
    # it to the parent: in full within one body of text, and with decay across a container boundary.
    text_ratio = Counter()
    punctuation_ratio = Counter()
    for path in reversed(candidates):
        n_landmarks = (
            (path in in_article_tag)
            + (path in in_headline_section)
            + (path in in_main_tag)
        )
        weight = LANDMARK_WEIGHT**n_landmarks / math.sqrt(path.blocks or 1)
        is_paragraph = path.blocks == 1 and not path.children
        stays_in_body = (
            path.tag in PROSE_TAGS
            or path.elements > 1
            or path.parent in article_paths
            or is_paragraph
        )
        is_article_root = path in article_paths and path.parent not in article_paths
        decay = 1.0 if stays_in_body and not is_article_root else SMOOTHING_DECAY
        for ratio, total in (
            (text_ratio, path.length),
            (punctuation_ratio, path.punctuation),
        ):
            ratio[path] += weight * total
            ratio[path.parent] += decay * ratio[path]

    # Non-peripheral paths inherit a higher parent score, which keeps headings, lists and tables among content paragraphs.
    scores = Counter()
    peripheral = _find_peripheral_containers(paths, text_ratio)
    for path in candidates:
        combined_ratio = math.sqrt(
            text_ratio[path]
            * (punctuation_ratio[path] + PUNCTUATION_FLOOR * text_ratio[path])
        )
        scores[path] = (
            combined_ratio
            if path in peripheral
            else max(combined_ratio, scores[path.parent])
        )
    min_score = threshold * max(scores.values())
    content = {
        path
        for path in candidates
        if 0 < scores[path] >= min_score
        and (
            path.tag in HEADING_TAGS
            or path.linked <= MAX_LINK_DENSITY * (path.linked + path.length)
        )
    }
    # Include a headline that directly precedes the content; it is too short to reach the threshold on its own.
    preceding = list(
        takewhile(lambda path: path not in content, (path for path, _ in page.blocks))
    )[-1:]
    if content and content.isdisjoint(_filter_by_tag(paths, "h1")):
        content.update(
            path
            for path in _filter_by_tag(preceding, "h1")
            if path not in boilerplate and not path.linked
        )
    return content


def main_text(html: str, threshold: float) -> str:
    """Extract the page's main text in document order, one block per line."""
    page = Page(html)
    content = find_content_paths(page, threshold)
    return "\n".join(text for path, text in page.blocks if path in content)
