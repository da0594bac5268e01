"""Cut an HTML page into its text blocks, each marked as article, other text or page furniture."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

OTHER, ARTICLE, FURNITURE = range(3)

# Elements whose text is never part of an article.
FURNITURE_TAGS = frozenset(
    "head nav footer aside form dialog menu button select textarea noscript template iframe object svg math canvas audio video".split())
# Elements whose content is not markup.
RAW_TAGS = frozenset("script style title textarea iframe noembed noframes xmp".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin a block of text; all others run on within a line.
BLOCK_TAGS = frozenset(
    "html head body main article section nav aside header footer address h1 h2 h3 h4 h5 h6 hgroup p div ul ol li dl dt dd pre "
    "blockquote figure figcaption table caption thead tbody tfoot tr form fieldset legend details summary dialog menu hr center".split())
# Elements that hold running text themselves.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th span a b i em strong code".split())
# Words in class names, ids and roles of menus, adverts, notices, reader comments and the like.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer masthead toolbar cookie cookies consent gdpr notice notices popup modal overlay comment comments "
    "disqus reply replies respond newsletter subscribe subscription signup login share sharing social related recommended "
    "complementary contentinfo search alert alertdialog".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?P<stop>>?)|<[!?/][^>]*+>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


def _is_furniture(tag: str, attributes: str, inside: int) -> bool:
    if tag in FURNITURE_TAGS or tag == "header" and inside != ARTICLE:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        # An article may be called "has-comments" and a paragraph in it "share-price"; there, only a whole name counts.
        whole = tag in ("article", "main") or inside == ARTICLE and tag in TEXT_TAGS
        if not FURNITURE_NAMES.isdisjoint(value.split() if whole else re.split(r"[\s_-]+", value)):
            return True
    return False


def text_blocks(html: str | None) -> list[tuple[int, str]]:
    """The page's non-empty blocks in order, as (kind, text) with references decoded and single spaces.

    Accepts unclosed and misplaced tags. A line break within a block counts as a space.
    """
    html = html or ""
    blocks: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    kind = OTHER
    at = 0

    def flush() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append((kind, text))
        parts.clear()

    def leave(depth: int) -> None:
        open_tags.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    while match := _TOKEN.search(html, at):
        parts.append(html[at : match.start()])
        at = match.end()
        if match["tag"] is None:
            continue
        attributes = match["attributes"]
        if not match["stop"]:
            # A quote that is never closed would take in the rest of the page, so the tag ends at the next bracket.
            at = html.find(">", match.end("tag")) + 1
            if not at:
                at = match.start()
                break
            attributes = html[match.end("tag") : at - 1]
        tag = match["tag"].lower()
        block = tag in BLOCK_TAGS
        before = kind
        if match["end"]:
            # Most stray end tags have no open element at all.
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None) if open_tags[tag] else None
            if depth is not None:
                after = stack[depth - 1][1] if depth else OTHER
                if block or after != before:
                    flush()
                leave(depth)
                kind = after
            elif block:
                flush()
            continue
        if tag in VOID_TAGS:
            if tag == "hr":
                flush()
            elif tag == "br":
                parts.append(" ")
            continue
        if block:
            flush()
            # A new block ends an open paragraph, with what was left open inside it.
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p":
                    leave(i)
                elif stack[i][0] not in BLOCK_TAGS:
                    continue
                break
            if tag == "body":
                kept = [entry for entry in stack if entry[0] == "html"]
                leave(0)
                stack += kept
                open_tags.update(tag for tag, _ in kept)
            kind = stack[-1][1] if stack else OTHER
        elif tag in ("td", "th"):
            parts.append(" ")
        inner = kind
        if kind != FURNITURE:
            if _is_furniture(tag, attributes, kind):
                inner = FURNITURE
            elif tag in ("article", "main"):
                inner = ARTICLE
        if tag in RAW_TAGS:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if inner != kind:
            flush()
        stack.append((tag, inner))
        open_tags[tag] += 1
        kind = inner
    parts.append(html[at:])
    flush()
    return blocks
