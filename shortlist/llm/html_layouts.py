"""Generate labelled synthetic training pages from an unlabelled crawl.

Crawl passages are inserted into random layouts that follow common web conventions, so the article
blocks are known. Boilerplate uses the same passages, and class names and semantic tags are often
omitted, which forces the labeller to learn from both element paths and neighbouring blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random
from typing import NamedTuple


class _MarkupConvention(NamedTuple):
    """The typical tags, class or id names, and phrases of a page section."""

    tags: str
    names: str
    phrases: str = ""


_MARKUP_CONVENTIONS = {
    "wrapper": _MarkupConvention(
        "div", "page wrapper container site layout row col inner grid wrap"
    ),
    "main": _MarkupConvention(
        "main", "main content main-content primary site-content page-content"
    ),
    "article": _MarkupConvention(
        "article", "article post entry story blog-post news-item content"
    ),
    "body": _MarkupConvention(
        "div section", "entry-content article-body post-content story-text text"
    ),
    "header": _MarkupConvention(
        "header", "header site-header masthead top-bar banner branding logo"
    ),
    "menu": _MarkupConvention(
        "nav",
        "nav menu navbar navigation main-menu breadcrumb breadcrumbs pagination pager",
        "Home|About us|Contact|News|Log in|Next|Previous|Skip to content",
    ),
    "footer": _MarkupConvention(
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
        "© All rights reserved.|Copyright|Privacy policy|Terms of use|Powered by",
    ),
    "sidebar": _MarkupConvention(
        "aside",
        "sidebar side aside widget rail secondary complementary related related-posts popular",
        "Related articles|Read more|Most popular|Recent posts|Archives|You may also like",
    ),
    "notice": _MarkupConvention(
        "div dialog",
        "cookie cookies cookie-banner consent gdpr notice alert modal popup overlay paywall",
        "We use cookies to improve your experience.|This site uses cookies.|Accept all",
    ),
    "advert": _MarkupConvention(
        "div aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo banner",
        "Advertisement|Sponsored|Buy now",
    ),
    "sharing": _MarkupConvention(
        "div footer", "share sharing social tags toolbar", "Share this|Tweet"
    ),
    "form": _MarkupConvention(
        "form",
        "form search newsletter subscribe signup login",
        "Subscribe to our newsletter|Sign up|Search|Your email|Submit",
    ),
    "comments": _MarkupConvention(
        "section div",
        "comments comment-list comments-area discussion responses replies reader-comments",
        "Comments|Leave a reply|Join the discussion",
    ),
    "comment": _MarkupConvention(
        "div li article", "comment comment-body reply", "Reply|says:|wrote:"
    ),
}

_ITEM_TAGS = {"ul": "li", "ol": "li", "dl": "dd", "blockquote": "p", "section": "p"}


class SyntheticPageGenerator:
    """Generates random HTML pages from plain-text ``passages``."""

    def __init__(self, passages: Sequence[str], seed: int) -> None:
        self._passages = [passage.split() for passage in passages]
        self._random = Random(seed)
        self._article_lines: list[str] = []
        self._semantic = self._named = 1.0

    def compose(self) -> tuple[str, list[str]]:
        """Generate a page and return its HTML and the text of each article block."""
        self._article_lines = []
        self._semantic = self._random.choice([0, 0.5, 1, 1])
        self._named = self._random.choice([0, 0.6, 1, 1])
        main_content = (
            self._some(0.12, self._menu, self._advert, self._notice)
            + self._article()
            + self._some(0.2, self._sharing, self._advert, self._sidebar, self._form)
            + self._some(0.45, self._comments)
        )
        columns = [
            self._maybe_within("main", main_content),
            self._some(0.5, self._sidebar),
        ]
        self._random.shuffle(columns)
        page = (
            self._some(0.65, self._header, self._menu)
            + self._some(0.35, self._notice, self._advert)
            + self._maybe_within("wrapper", self._side_by_side(columns))
            + self._some(0.15, self._advert, self._form, self._menu)
            + self._some(0.85, self._footer)
            + self._some(0.15, self._notice)
        )
        if self._chance(0.04):
            self._article_lines = []
            page = self._paragraphs()
        if self._chance(0.02):
            page = f"<form>{page}</form>"
        template = "<html><body>{}</body></html>" if self._chance(0.9) else "{}"
        return template.format(self._maybe_within("wrapper", page)), self._article_lines

    def _article(self) -> str:
        headline = self._tagged(self._pick("h1 h1 h1 h2"), self._own_text(12))
        if self._chance(0.15 * self._semantic):
            headline = f"<header>{headline}</header>"
        if self._chance(0.15):
            headline, self._article_lines = "", []
        body = self._maybe_within("body", self._paragraphs())
        footer = self._some(0.12, self._sharing, self._inset)
        if self._chance(0.15):
            return headline + self._part("article", body + footer)
        return self._part("article", headline + body + footer)

    def _paragraphs(self) -> str:
        template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        blocks = []
        for _ in range(self._random.choice([1, 2, 3, 5, 8, 12, 18])):
            blocks.append(template.format(self._own_text(150)))
            blocks.append(
                self._some(0.12, self._structure) + self._some(0.06, self._inset)
            )
        return "".join(blocks)

    def _structure(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""
        tag = self._pick("h2 h2 h3 h4 ul ol table blockquote pre section dl")
        if tag == "table":
            cells = [self._tagged("td", self._own_text(4)) for _ in range(6)]
            return "<table><tr>{}{}{}</tr><tr>{}{}{}</tr></table>".format(*cells)
        if tag in _ITEM_TAGS:
            items = self._times(
                4, lambda: self._tagged(_ITEM_TAGS[tag], self._own_text(25))
            )
            return self._tagged(tag, items)
        return self._tagged(tag, self._own_text(10))

    def _inset(self) -> str:
        """Generate in-article boilerplate, always marked up since sites need that to style it."""
        saved_named, self._named = self._named, 1.0
        builders = [self._advert] * 2 + [
            self._sidebar,
            self._form,
            self._notice,
            self._comments,
        ]
        boilerplate, self._named = self._random.choice(builders)(), saved_named
        return boilerplate

    def _header(self) -> str:
        site_name = self._tagged(self._pick("h1 div a p"), self._text("header", 4))
        tagline = self._some(0.4, lambda: self._tagged("p", self._text("header", 14)))
        return self._part(
            "header", site_name + tagline + self._some(0.3, self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.35, self._menu) + self._prose("footer", 30)
        )

    def _sidebar(self) -> str:
        content = (
            self._links("sidebar", 10)
            if self._chance(0.6)
            else self._prose("sidebar", 70)
        )
        return self._part("sidebar", self._heading("sidebar") + content)

    def _notice(self) -> str:
        button = self._some(
            0.5, lambda: self._tagged("button", self._text("notice", 2))
        )
        return self._part("notice", self._prose("notice", 40) + button)

    def _advert(self) -> str:
        content = self._prose("advert", 30)
        return self._part(
            "advert", self._tagged("a", content) if self._chance(0.3) else content
        )

    def _sharing(self) -> str:
        return self._part("sharing", self._links("sharing", 2))

    def _form(self) -> str:
        controls = self._times(
            3, lambda: self._tagged(self._pick("label button"), self._text("form", 3))
        )
        return self._part(
            "form", self._some(0.6, lambda: self._prose("form", 25)) + controls
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._tagged(
                self._pick("b span div cite h4 p"), self._text("comment", 3)
            )
            content = self._some(0.7, lambda: author) + self._prose("comment", 90)
            return self._part("comment", content)

        return self._part(
            "comments", self._heading("comments") + self._times(6, build_comment)
        )

    def _heading(self, role: str) -> str:
        return self._some(
            0.65, lambda: self._tagged(self._pick("h2 h3 h4"), self._text(role, 3))
        )

    def _links(self, role: str, max_words: int) -> str:
        outer, inner = self._random.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>")] * 3
            + [("{}", "<a>{}</a> | "), ("{}", "<a>{}</a> "), ("{}", "<p><a>{}</a></p>")]
        )
        return outer.format(
            self._times(7, lambda: inner.format(self._text(role, max_words)))
        )

    def _prose(self, role: str, max_words: int) -> str:
        if self._chance(0.4):
            return self._text(role, max_words)
        return self._times(2, lambda: self._tagged("p", self._text(role, max_words)))

    def _side_by_side(self, columns: list[str]) -> str:
        layout = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self._chance(0.08)
            else "{}{}"
        )
        return layout.format(*columns)

    def _part(self, role: str, content: str) -> str:
        convention = _MARKUP_CONVENTIONS[role]
        tag = self._pick(convention.tags) if self._chance(self._semantic) else "div"
        if not self._chance(self._named * (1 if tag in ("div", "section") else 0.5)):
            return self._tagged(tag, content)
        return f'<{tag} class="{self._pick(convention.names)}">{content}</{tag}>'

    def _maybe_within(self, role: str, content: str) -> str:
        return self._part(role, content) if self._chance(0.5) else content

    def _own_text(self, max_words: int) -> str:
        """Generate and record an article block, randomly wrapping part or all in inline tags."""
        words = self._words(max_words)
        self._article_lines.append(" ".join(words))
        words = [escape(word) for word in words]
        if self._chance(0.25) and len(words) > 3:
            index = self._random.randrange(len(words))
            words[index] = self._tagged(self._pick("a a em span"), words[index])
        text = " ".join(words)
        return (
            self._tagged(self._pick("b i em strong span"), text)
            if self._chance(0.15)
            else text
        )

    def _text(self, role: str, max_words: int) -> str:
        phrase = self._random.choice(_MARKUP_CONVENTIONS[role].phrases.split("|"))
        words = escape(" ".join(self._words(max_words)))
        return self._random.choice(
            [words, words, words, f"{phrase} {words}", phrase or words]
        )

    def _words(self, max_words: int) -> list[str]:
        passage = max(self._random.choices(self._passages, k=2), key=len)
        count = self._random.randint(1, max_words)
        start = self._random.randint(0, max(len(passage) - count, 0))
        return passage[start : start + count]

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        """Call each builder with the given probability and join the results in random order."""
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _times(self, max_repeats: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_repeats)))

    def _pick(self, choices: str) -> str:
        return self._random.choice(choices.split())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _tagged(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
