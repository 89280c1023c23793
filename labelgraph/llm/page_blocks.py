"""Splitting a web page into blocks of text and the elements around them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never shown as text.
SILENT_TAGS = frozenset(
    "audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
#: Elements that aren't part of an article's text.
SIDE_TAGS = frozenset("aside dialog footer form menu nav search".split())
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search status".split())
#: Words in the class or id of such elements.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo related respond share sharing "
    "sidebar social sponsor sponsored subscribe widget".split())
#: A class with one of these tells about the page, as in "no-sidebar".
ABOUT_WORDS = frozenset("has no with without".split())
#: Text blocks: inside an article an author writes them, so they stay even if they recur.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody td tfoot th thead "
    "tr ul".split())

#: Start tags that end an open element of these kinds, unless one of the others lies between.
ENDS = {"li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select datalist")}
ENDS = {tag: (frozenset(ended.split()), frozenset(stops.split())) for tag, (ended, stops) in ENDS.items()}

WORD = re.compile(r"[a-z]+")
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")


@dataclass(slots=True)
class Element:
    tag: str
    silent: bool
    aside: bool  # beside the article
    scope: int  # 2 in an article, 1 in the main part of a page, otherwise 0
    votes: bool  # may belong to the site's template
    first: int = 0  # block
    chars: int = 0  # of the page before it
    digest: xxhash.xxh3_64 | None = None  # of the subtree; inline elements have none of their own
    inner: list[tuple[int, int, int, int]] = field(default_factory=list)


class PageReader(HTMLParser):
    """Reads one page; ``seed`` sets the hashes of its site apart from those of others.

    Afterwards ``texts`` has the page's blocks of text in order, without markup
    and with single spaces, and ``scopes`` where each was found: 2 in an
    article, 1 in the main part, 0 elsewhere and -1 beside the article.
    ``spans`` has the elements that may belong to the site's template, as
    ``(hash, hash of the element around it, first block, last block)``. An
    element with more than half of the page's text isn't among them.
    """

    def __init__(self, html: str, seed: int):
        super().__init__(convert_charrefs=True)
        self.seed = seed
        self.texts: list[str] = []
        self.scopes: list[int] = []
        self._chars = 0
        self._pieces: list[str] = []
        self._found: list[tuple[int, int, int, int, int]] = []
        page = Element("", False, False, 0, False, digest=xxhash.xxh3_64(seed=seed))
        self._open, self._around, self._tags = [page], [page], Counter()
        self.feed(html)
        # A page may break off in a tag, a comment or a script; what is left then isn't text.
        if not UNFINISHED.match(self.rawdata):
            self.close()
        while self._open:
            self._pop()
        self.spans = [span[:4] for span in self._found if 2 * span[4] <= self._chars]

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements end with their start tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            if self._tags["p"]:
                self._pop_to("p")
            ended, stops = ENDS.get(tag, ((), ()))
            for element in reversed(self._open) if any(self._tags[other] for other in ended) else ():
                if element.tag in stops:
                    break
                if element.tag in ended:
                    self._pop_to(element.tag)
                    break
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        parent = self._open[-1]
        scope = max(parent.scope, 2 if tag == "article" else 1 if tag == "main" or ("role", "main") in attrs else 0)
        element = Element(tag, parent.silent or tag in SILENT_TAGS, parent.aside or is_beside(tag, attrs, scope), scope,
                          is_block and tag not in ("html", "body", "main", "article")
                          and not (scope == 2 and tag in PROSE_TAGS))
        if is_block:
            element.first, element.chars, element.digest = len(self.texts), self._chars, xxhash.xxh3_64(tag, seed=self.seed)
            self._around.append(element)
        self._open.append(element)
        self._tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._tags[tag]:
            self._pop_to(tag)

    def _pop_to(self, tag: str) -> None:
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        if self._open[-1] is self._around[-1]:
            self._end_block()
            element = self._around.pop()
            own = element.digest.intdigest()
            self._found += [(inner[0], own, *inner[1:]) for inner in element.inner]
            if self._around and len(self.texts) > element.first:
                self._around[-1].digest.update(own.to_bytes(8))
                if element.votes:
                    self._around[-1].inner.append((own, element.first, len(self.texts) - 1, self._chars - element.chars))
        element = self._open.pop()
        self._tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            self.texts.append(text)
            self.scopes.append(-1 if self._around[-1].aside else self._around[-1].scope)
            self._chars += len(text)
            self._around[-1].digest.update(text.encode("utf-8", "replace") + b"\0")


def is_beside(tag: str, attrs: list[tuple[str, str | None]], scope: int) -> bool:
    """Whether the markup says that an element isn't part of the article's text. An article has a header of its own."""
    if tag in SIDE_TAGS or tag == "header" and scope < 2:
        return True
    if tag in ("html", "body"):
        return False
    for name, value in attrs:
        if name == "hidden" or name == "role" and value in SIDE_ROLES:
            return True
        for one in (value or "").lower().split() if name in ("class", "id") else ():
            words = WORD.findall(one)
            if not SIDE_WORDS.isdisjoint(words) and ABOUT_WORDS.isdisjoint(words):
                return True
    return False
