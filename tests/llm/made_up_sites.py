"""Synthetic websites in several layout styles, with the ground-truth article text of each page."""

import random
from functools import partial

STYLES = ("semantic", "named", "cryptic", "anonymous", "table", "flat")


def sentence(dice, shortest, longest=None):
    word_count = dice.randint(shortest, longest or shortest)
    return " ".join(
        "".join(dice.choices("aeilnorstu", k=dice.randint(2, 8)))
        for _ in range(word_count)
    ).capitalize()


def site(style, page_count, seed=0):
    """Generate (HTML, article text) pairs. All pages share notices and labels; adverts and comments vary."""
    rng = random.Random(f"{style}{seed}")
    random_text = partial(sentence, rng)
    boilerplate = {part: random_text(25, 50) for part in ("cookie", "about", "footer")}
    boilerplate |= {
        part: random_text(2, 4) for part in ("name", "related", "comments", "share")
    }
    menu = [random_text(1) for _ in range(6)]
    obfuscated_classes = {}

    def wrap(name, content, tag="div"):
        if style in ("semantic", "named"):
            tag = tag if style == "semantic" else "div"
            return f'<{tag} class="{name}">{content}</{tag}>'
        if style == "cryptic":
            return f'<div class="{obfuscated_classes.setdefault(name, random_text(1).lower() + "q")}">{content}</div>'
        return f"<div>{content}</div>"

    def render_links(texts):
        return (
            "<ul>"
            + "".join(f'<li><a href="/x">{text}</a></li>' for text in texts)
            + "</ul>"
        )

    def generate_page():
        headline, blocks, body = random_text(3, 8), [], ""
        for index in range(rng.choice([1, 2, 3, 5, 9])):
            tag = (
                rng.choice(["p"] * 5 + ["h2", "blockquote", "li", "pre"])
                if index
                else "p"
            )
            blocks.append(
                random_text(2, 6) if tag in ("h2", "li") else random_text(8, 70)
            )
            body += (
                f"<ul><li>{blocks[-1]}</ul>"
                if tag == "li"
                else f"<{tag}>{blocks[-1]}</{tag}>"
            )
        advert = wrap(
            "advert", f'<a href="/buy">{random_text(3, 6)}</a> {random_text(4, 12)}'
        )
        comment_items = (
            wrap(
                "comment",
                wrap("author", random_text(1, 2)) + f"<p>{random_text(5, 90)}</p>",
            )
            for _ in range(rng.randint(0, 5))
        )
        comments = wrap(
            "comments",
            f"<h3>{boilerplate['comments']}</h3>{''.join(comment_items)}",
            "section",
        )
        header = wrap(
            "header",
            f"<h1>{boilerplate['name']}</h1>" + wrap("menu", render_links(menu), "nav"),
            "header",
        )
        header += wrap("cookie", f"<p>{boilerplate['cookie']}</p>")
        teasers = "".join(
            f'<p><a href="/y">{random_text(4, 8)}</a> {random_text(5, 10)}</p>'
            for _ in range(3)
        )
        sidebar = wrap(
            "sidebar",
            f"<p>{boilerplate['about']}</p><h3>{boilerplate['related']}</h3>{teasers}",
            "aside",
        )
        footer = wrap(
            "footer",
            f"<p>{boilerplate['footer']}</p><p>Served in {rng.random():.3f} s</p>",
            "footer",
        )
        story = f"<h1>{headline}</h1>" + (
            body if seed % 2 or style == "flat" else wrap("text", body)
        )
        story += wrap("share", boilerplate["share"])
        if style == "table":
            layout = f"<table><tr><td>{header}{advert}<tr><td>{sidebar}<td>{story}{comments}<tr><td>{footer}</table>"
        elif style == "flat":
            layout = header + advert + story + comments + sidebar + footer
        else:
            layout = (
                header
                + advert
                + wrap("page", wrap("story", story, "article") + comments + sidebar)
                + footer
            )
        return (
            f"<html><head><title>{headline}</title></head><body>{layout}</body></html>",
            "\n".join([headline, *blocks]),
        )

    return [generate_page() for _ in range(page_count)]
