"""Synthetic labelled pages for training the extractor on common web layouts that a corpus may lack.

Pages are built from the templates below with placeholder text. Each uses one of three styles:
HTML5 landmarks, ``div`` elements with semantic class or id names, or bare ``div`` elements.
"""

import random
from collections.abc import Iterator

_MENU = "<ul><li><a>{word}</a><li><a>{word}</a><li><a>{word}</a></ul>"
# Boilerplate around an article, as (landmark tag, class name, inner HTML).
_BOILERPLATE_TEMPLATES = (
    ("nav", "menu", _MENU),
    ("nav", "breadcrumb", "<a>{word}</a> / <a>{word}</a>"),
    ("header", "masthead", "<h1><a>{word}</a></h1><p>{phrase}</p>"),
    ("footer", "footer", "<p>© {sentence}</p>"),
    ("footer", "legal", "{sentence} All rights reserved."),
    ("aside", "related", "<h3>{phrase}</h3>" + _MENU),
    (
        "div",
        "cookie-notice",
        "<p>We use cookies. {sentence}</p><button>{word}</button>",
    ),
    ("div", "ad", "{sentence}"),
    (
        "form",
        "newsletter",
        "<p>Subscribe {sentence}</p><label>{word}</label><button>{word}</button>",
    ),
)
# Boilerplate that resembles article text and can only be distinguished by its markup.
_HARD_NEGATIVE_TEMPLATES = (
    ("aside", "sidebar", "<h2>{phrase}</h2><p>{paragraph}</p>"),
    ("aside", "widget", "<article><h2>{phrase}</h2><p>{paragraph}</p></article>"),
    (
        "section",
        "comments",
        "<h2>{word}</h2><div><p>{paragraph}</p><p>{sentence}</p></div>",
    ),
    (
        "section",
        "comments",
        "<ol><li><article><p>{paragraph}</p></article><li>{sentence}</ol>",
    ),
    ("div", "sponsored", "<p>{paragraph}</p>"),
    ("div", "notice", "{paragraph}"),
    ("footer", "foot", "<p>{paragraph}</p>"),
    ("div hidden", "extra", "<p>{paragraph}</p>"),
)
# Boilerplate distinguishable only by position. The last is too long for pages without a content landmark.
_UNNAMED_PARTS = (
    "<div>{sentence}</div>",
    "<table><tr><td>{sentence}</table>",
    "<div><h3>{phrase}</h3><div>{word}<p>{sentence}</p></div><div>{word}<p>{sentence}</p></div></div>",
    "<div><p>{paragraph}</p></div>",
)
_ARTICLE_PARTS = (
    *["<p>{paragraph}</p>"] * 4,
    "<p>{sentence}</p>",
    "<p>{word}.</p>",
    "<p>{phrase}</p>",
    "<p>{sentence} <a>{phrase}</a> {sentence}</p>",
    "<div>{paragraph}</div>",
    "<div><p>{sentence}</p></div>",
    "<h2>{phrase}</h2><p>{paragraph}</p>",
    "<section><h3>{phrase}</h3><p>{paragraph}</p></section>",
    "<ul><li>{phrase}<li>{sentence}</ul>",
    "<ol><li>{sentence}<li>{word}</ol>",
    "<blockquote><p>{sentence}</p></blockquote>",
    "<pre>{phrase}</pre>",
    "<table><tr><td>{word}<td>{phrase}</table>",
)
# The markup around an article, by style.
_CONTENT_WRAPPERS = {
    "landmarks": (
        "<article>{}</article>",
        "<main>{}</main>",
        "<main><article>{}</article></main>",
    ),
    "names": (
        '<div class="post">{}</div>',
        '<div id="content">{}</div>',
        "<div>{}</div>",
    ),
    "bare": ("<div>{}</div>", "<table><tr><td>{}</table>"),
}
_MAIN_WORD, _OTHER_WORD = "story", "other"


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[str]:
    """Yield ``count`` HTML pages whose blocks can be labelled with :func:`is_main_text`."""
    rng = random.Random(seed)
    for _ in range(count):
        style = rng.choice(list(_CONTENT_WRAPPERS))
        headline = rng.choice(("", "<h1>{phrase}</h1>", "<h1>{sentence}</h1>"))
        parts = [
            headline,
            "<p>{paragraph}</p>",
            *rng.choices(_ARTICLE_PARTS, k=rng.randint(0, 8)),
        ]
        parts = [_fill_template(part, _MAIN_WORD, rng) for part in parts]
        wrapper = rng.choice(_CONTENT_WRAPPERS[style])
        if "<article>" in wrapper and rng.random() < 0.3:
            parts[0] = f"<header>{parts[0]}</header>"
        if style != "bare" and rng.random() < 0.6:
            parts.insert(rng.randint(0, len(parts)), _generate_boilerplate(style, rng))
        before, after = (
            "".join(_generate_boilerplate(style, rng) for _ in range(rng.randint(0, 3)))
            for _ in range(2)
        )
        if rng.random() < 0.5:
            unnamed_parts = (
                _UNNAMED_PARTS[:-1]
                if wrapper in _CONTENT_WRAPPERS["bare"]
                else _UNNAMED_PARTS
            )
            distractor = _fill_template(rng.choice(unnamed_parts), _OTHER_WORD, rng)
            before, after = rng.choice(
                ((before + distractor, after), (before, distractor + after))
            )
        page = rng.choice(("{}", "<html><body>{}", "<html><body><div>{}</div>"))
        yield page.format(before + wrapper.format("".join(parts)) + after)


def is_main_text(block_text: str) -> bool:
    return _MAIN_WORD in block_text


def _generate_boilerplate(style: str, rng: random.Random) -> str:
    tag, class_name, template = rng.choice(
        _BOILERPLATE_TEMPLATES
        if style == "bare"
        else _BOILERPLATE_TEMPLATES + _HARD_NEGATIVE_TEMPLATES
    )
    if style == "bare":
        tag = "div"
    elif tag in ("div", "section") or (style == "names" and "hidden" not in tag):
        tag = f'{tag if style == "landmarks" else "div"} class="{class_name}"'
    return f"<{tag}>{_fill_template(template, _OTHER_WORD, rng)}</{tag.split()[0]}>"


def _fill_template(template: str, word: str, rng: random.Random) -> str:
    def repeat_word(min_words: int, max_words: int) -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    return template.format(
        word=word,
        phrase=repeat_word(2, 7),
        sentence=repeat_word(3, 18) + ".",
        paragraph=repeat_word(15, 150) + ".",
    )
