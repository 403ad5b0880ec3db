"""Training data for the block classifier, since crawled pages are unlabelled.

Real pages are weakly labelled where their markup is unambiguous. That does not cover pages without
semantic markup, so sentences from the crawl are also rendered into random synthetic layouts with
known labels.
"""

import html
import math
import random
from collections.abc import Callable, Sequence
from itertools import compress
from string import ascii_lowercase

from plyworks.llm.block_features import CUE_KEYWORDS, FEATURE_FLAGS, tag_paths
from plyworks.llm.html_blocks import Page, parse_page

_MAIN_CONTENT_MASK = FEATURE_FLAGS["article"] | FEATURE_FLAGS["main"]
_AMBIGUOUS_MASK = FEATURE_FLAGS["header"] | FEATURE_FLAGS[".header"]
_BOILERPLATE_MASK = sum(
    FEATURE_FLAGS[name]
    for name in FEATURE_FLAGS
    if name[0] == "." and name != ".content"
) + sum(
    FEATURE_FLAGS[tag]
    for tag in "aside button dialog footer form header menu nav".split()
)

# Semantic HTML tag and typical phrases for each type of boilerplate region.
_BOILERPLATE_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_BOILERPLATE_PHRASES = {
    "menu": ["Home", "About", "Contact", "News", "Log in", "Next", "Skip to content"],
    "header": ["Welcome to our site", "Sign in", "Menu"],
    "footer": [
        "© 2020 Example. All rights reserved.",
        "Privacy policy",
        "Terms of use",
    ],
    "sidebar": ["Related articles", "Most read", "Categories", "Read more"],
    "notice": [
        "We use cookies to improve your experience.",
        "Accept",
        "Please enable JavaScript.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 20%!"],
    "form": [
        "Subscribe to our newsletter",
        "Search",
        "Your email",
        "Submit",
        "Share this",
    ],
    "comment": ["Comments", "Reply", "Leave a comment", "guest wrote:", "2 days ago"],
    "hidden": ["Loading"],
}

# Sampling weights for non-paragraph content in an article. "intruder" is inline boilerplate.
_PASSAGE_WEIGHTS = dict(
    heading=3, section=1, list=2, quotation=2, table=1, caption=1, intruder=4
)

_NEUTRAL_NAMES = "wrapper container row col box inner page block x7 c12".split()
_MAIN_TEXT = " data-label=1"
_OTHER_TEXT = " data-label=0"


def labels_from_markup(page: Page) -> list[float]:
    """Label each block 1 (main content), 0 (boilerplate) or NaN (ambiguous markup)."""
    paths = tag_paths(page)
    path_flags = [paths[block.element][2] for block in page.blocks]
    lengths = [len(block.text) for block in page.blocks]
    in_article = (
        flags & FEATURE_FLAGS["article"] and not flags & _BOILERPLATE_MASK
        for flags in path_flags
    )
    has_single_article = sum(element.tag == "article" for element in page.elements) == 1
    if not has_single_article or 2 * sum(compress(lengths, in_article)) <= sum(lengths):
        return [math.nan] * len(path_flags)

    def label_block(flags: int, element_idx: int) -> float:
        if (
            not flags & _MAIN_CONTENT_MASK
            or flags & _BOILERPLATE_MASK & ~_AMBIGUOUS_MASK
        ):
            return 0.0
        is_article_child = (
            page.elements[page.elements[element_idx].parent].tag == "article"
        )
        return (
            1.0
            if is_article_child and page.elements[element_idx].tag != "div"
            else math.nan
        )

    return [
        label_block(flags, block.element)
        for flags, block in zip(path_flags, page.blocks)
    ]


class _SyntheticLayout:
    """Builder for one random page, with randomised use of semantic tags and class names."""

    def __init__(self, sentences: Sequence[str], rng: random.Random):
        self.sentences, self.dice = sentences, rng
        self.uses_tags = self.any_of(0, 0.6, 1)
        self.uses_names = self.any_of(0, 0.7, 1, 1)
        self.uses_phrases = self.any_of(0, 0.6)
        self.paragraph_tag = self.any_of("p", "p", "p", "p", "div", "div", "br")
        self.wraps_paragraphs = self.chance(0.1)

    def any_of(self, *choices):
        return self.dice.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.chance(probability) else ""

    def several(
        self, factory: Callable[[], str], max_count: int, min_count: int = 1
    ) -> str:
        return "".join(
            factory() for _ in range(self.dice.randint(min_count, max_count))
        )

    def text(self, max_words: int, region: str = "") -> str:
        if region and max_words < 30 and self.chance(self.uses_phrases):
            return self.dice.choice(_BOILERPLATE_PHRASES[region])
        return html.escape(
            " ".join(self.dice.choice(self.sentences).split(" ", max_words)[:max_words])
        )

    def element(self, tag: str, max_words: int, region: str = "") -> str:
        return (
            f"<{tag}{' href=#' * (tag == 'a')}>{self.text(max_words, region)}</{tag}>"
        )

    def box(
        self,
        inner_html: str,
        region: str = "",
        tag: str = "div",
        label_attr: str = "",
        force_cue: bool = False,
    ) -> str:
        class_tokens = [self.dice.choice(_NEUTRAL_NAMES)]
        if region and (force_cue or self.chance(self.uses_names)):
            class_tokens += [
                self.dice.choice(CUE_KEYWORDS[region]),
                self.maybe(0.15, "content"),
            ]
        return (
            f'<{tag} class="{"-".join(class_tokens)}"{label_attr}>{inner_html}</{tag}>'
        )

    def links(self, region: str, max_words: int = 2) -> str:
        list_templates = "<li>{}</li>", "<ul>{}</ul>"
        flat_templates = self.any_of("{} | ", "{}<br>", "<p>{}</p>"), "{}"
        item_template, wrapper_template = self.any_of(
            list_templates, list_templates, flat_templates
        )
        items = self.several(
            lambda: item_template.format(self.element("a", max_words, region)), 7, 2
        )
        return wrapper_template.format(items)

    def heading(self, region: str = "") -> str:
        return self.maybe(0.6, self.element(self.any_of("h2", "h3", "h4"), 3, region))

    def remark(self, region: str, max_words: int) -> str:
        text = self.text(max_words, region) + self.maybe(
            0.25, " " + self.element("a", 2, region)
        )
        return self.any_of(
            "{}", "{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"
        ).format(text)

    def teaser(self) -> str:
        inner_html = f"<h3>{self.element('a', 6)}</h3>{self.element('p', 30)}"
        return self.box(inner_html, tag="article" if self.uses_tags else "div")

    def comments(self) -> str:
        tag = self.any_of("div", "div", "li", "article" if self.uses_tags else "div")
        item_region = self.any_of("", "comment")
        body_region = self.any_of("", "", "content", "comment")
        has_author = self.chance(0.7)
        has_reply = self.chance(0.4)
        body_tag = self.any_of("p", "p", "div")
        author_tag = self.any_of(body_tag, body_tag, "b")
        author_words = self.any_of(1, 3)

        def render_comment() -> str:
            author = (
                self.box(self.text(author_words, "comment"), tag=author_tag)
                * has_author
            )
            body = self.box(self.text(80), body_region, body_tag)
            return self.box(
                author + body + "<a href=#>Reply</a>" * has_reply, item_region, tag
            )

        thread = self.several(render_comment, self.any_of(3, 9))
        if self.chance(0.15):
            tag, thread = "p", self.several(lambda: self.element("p", 60), 6)
        return self.heading("comment") + (
            f"<ol>{thread}</ol>" if tag == "li" else thread
        )

    def content_of(self, region: str) -> str:
        match region:
            case "menu":
                return self.links(region)
            case "header":
                site_name = self.maybe(0.3, self.element("h1", 3, region))
                return (
                    site_name
                    + self.remark(region, 10)
                    + self.maybe(0.5, self.links("menu"))
                )
            case "footer":
                footer_text = self.several(lambda: self.remark(region, 25), 2)
                footer_text = self.any_of(footer_text, f"&copy; {self.text(12)}")
                return self.maybe(0.4, self.links(region)) + footer_text
            case "sidebar":
                teasers = self.several(self.teaser, 3)
                widgets = (
                    self.links(region, 9),
                    self.links(region),
                    self.remark(region, 60),
                    teasers,
                )
                return self.heading(region) + self.several(
                    lambda: self.any_of(*widgets), 2
                )
            case "notice":
                return self.remark(region, 29) + self.maybe(
                    0.4, self.element("button", 1, region)
                )
            case "form":
                controls = self.element("label", 2, region) + self.element(
                    "button", 1, region
                )
                return self.remark(region, 15) + self.maybe(0.7, controls)
            case "comment":
                return self.comments()
        return self.remark(region, self.any_of(15, 60))

    def part(self, region: str, require_markup: bool) -> str:
        """Render a boilerplate region. Inside an article, it is identifiable only by its markup."""
        tag = "div"
        if self.chance(self.uses_tags) or region == "form" and self.chance(0.7):
            tag = _BOILERPLATE_TAGS.get(region) or self.any_of(
                "div", "div", "section", "aside"
            )
        force_cue = (
            region == "hidden" or tag == "section" or require_markup and tag == "div"
        )
        return self.box(self.content_of(region), region, tag, _OTHER_TEXT, force_cue)

    def parts(self, require_markup: bool = False, **probabilities: float) -> str:
        regions = [
            region
            for region, probability in probabilities.items()
            if self.chance(probability)
        ]
        if self.chance(0.3):
            self.dice.shuffle(regions)
        return "".join(self.part(region, require_markup) for region in regions)

    def paragraph(self) -> str:
        text = self.text(self.any_of(3, 15, 50, 120, 120))
        text += self.maybe(0.15, f" {self.element('a', 3)} {self.text(20)}")
        if self.paragraph_tag == "br":
            return f"{text}<br>"
        paragraph = self.box(text, tag=self.paragraph_tag)
        return self.box(paragraph) if self.wraps_paragraphs else paragraph

    def section(self) -> str:
        inner_html = self.maybe(0.7, self.heading()) + self.several(self.paragraph, 3)
        return self.box(inner_html, tag="section" if self.uses_tags else "div")

    def passage(self) -> str:
        if self.chance(0.75):
            return self.paragraph()
        match self.dice.choices(
            list(_PASSAGE_WEIGHTS), list(_PASSAGE_WEIGHTS.values())
        )[0]:
            case "heading":
                return self.heading() + self.paragraph()
            case "section":
                return self.section()
            case "list":
                items = self.several(lambda: self.element("li", 12), 4)
                return self.box(items, tag=self.any_of("ul", "ol"))
            case "quotation":
                quote = self.any_of(self.paragraph(), self.text(40))
                return self.box(quote, tag=self.any_of("blockquote", "pre"))
            case "table":
                row = f"<tr>{self.element('th', 2)}{self.element('td', 9)}</tr>"
                return f"<table>{self.several(lambda: row, 3)}</table>"
            case "caption":
                templates = "<figure><figcaption>{}</figure>", "<dl><dt>{0}<dd>{0}</dl>"
                return self.any_of(*templates).format(self.text(9))
        inline_boilerplate = self.parts(
            True, advert=0.6, sidebar=0.4, form=0.2, notice=0.2, hidden=0.1
        )
        return inline_boilerplate + self.paragraph()

    def article(self) -> str:
        title_tag = self.any_of(
            "h1", "h1", "h1", "h2", "h2" if self.uses_tags else "div"
        )
        title = self.maybe(0.7, self.box(self.text(self.any_of(5, 10)), tag=title_tag))
        if title and self.chance(0.2):
            title = self.box(title, "header", "header" if self.uses_tags else "div")
        body = self.paragraph() + self.several(
            self.passage, self.any_of(2, 2, 8, 8, 16, 50), 0
        )
        body = self.several(self.section, 5) if self.chance(0.15) else body
        body = self.box(body, "content") if self.chance(0.3) else body
        trailing_boilerplate = self.parts(
            True, form=0.1, menu=0.05, footer=0.1, sidebar=0.1, comment=0.15
        )
        tags = (
            ["article", "article", "main", "section"]
            if self.chance(self.uses_tags)
            else ["div"]
        )
        return self.box(
            title + body + trailing_boilerplate,
            "content",
            self.any_of(*tags),
            _MAIN_TEXT,
        )

    def columns(self) -> str:
        main_column = self.parts(menu=0.15, advert=0.15) + self.article()
        main_column += self.parts(sidebar=0.15, comment=0.45, form=0.15)
        if self.chance(0.5):
            main_column = self.box(
                main_column, "content", "main" if self.chance(self.uses_tags) else "div"
            )
        columns = [
            self.parts(sidebar=0.2),
            main_column,
            self.parts(sidebar=0.4, advert=0.2),
        ]
        if not self.uses_tags and self.chance(0.25):
            header, footer = (
                self.maybe(0.5, self.content_of(region))
                for region in ("header", "footer")
            )
            return f"<table><tr><td>{header}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        # A wrapper can have a sidebar class name even though it also contains the article.
        columns_html = "".join(columns)
        return (
            self.box(columns_html, self.maybe(0.1, "sidebar"))
            if self.chance(0.4)
            else columns_html
        )

    def page(self) -> str:
        if self.chance(0.04):
            return self.article()
        if self.chance(0.04):
            return self.parts(
                True, notice=0.4, header=0.5, menu=0.8, advert=0.5, footer=0.8
            )
        if self.chance(0.06):
            text = self.several(self.paragraph, 12)
            return f"<body{_MAIN_TEXT}>{self.parts(menu=0.8)}{text}{self.parts(True, footer=0.8)}"
        leading_boilerplate = self.parts(
            notice=0.25, header=0.6, menu=0.8, advert=0.35, form=0.1
        )
        body = (
            leading_boilerplate
            + self.columns()
            + self.parts(footer=0.9, notice=0.15, hidden=0.05)
        )
        if self.chance(0.4):
            body = self.box(body, tag="form" if self.chance(0.05) else "div")
        return self.maybe(0.9, "<body>") + body


def generate_filler_sentences(rng: random.Random, count: int = 500) -> list[str]:
    """Generate random sentences for a sample with no text. A fixed text would cause overfitting."""

    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 10)))

    return [
        " ".join(generate_word() for _ in range(rng.randint(3, 100))) + "."
        for _ in range(count)
    ]


def generate_synthetic_page(
    sentences: Sequence[str], rng: random.Random
) -> tuple[Page, list[float]]:
    """Build a random page from `sentences` and return it with one label per block."""
    layout = _SyntheticLayout(sentences, rng)
    if layout.chance(0.05):
        page = parse_page(
            layout.maybe(0.5, "<body>") + layout.several(layout.paragraph, 3)
        )
        return page, [1.0] * len(page.blocks)
    page, labels = parse_page(layout.page()), [0.0]
    for element in page.elements[1:]:
        is_labelled = element.attributes.endswith((_MAIN_TEXT, _OTHER_TEXT))
        labels.append(
            float(element.attributes[-1]) if is_labelled else labels[element.parent]
        )
    return page, [labels[block.element] for block in page.blocks]
