"""Main text of web pages, by a vote of each host's pages on where their text stands.

Pages of one host mostly share a template. Each page is split once into the texts of its containers, without the parts that can be told
by their element or name, such as navigation, advertisements and comments. A container is named by a generalised path of tags and classes,
without numbers. The page then scores its containers: it proposes the innermost one that holds nearly all of its running text, and marks
every container as running text or as a list of links. These votes are counted by host and path. The text under the host's winning path
is taken whole. Outside it, a title, a lead or a second article stays, and what the host's pages mark as lists of links goes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import stored

_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
_SPACE = re.compile(r"\s+")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content isn't markup.
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that run inside a line of text.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can be a page's container.
_CONTAINER = set("body main article section div table td center ul ol dl".split())
#: Steps in the path of a container; deeper ones count as part of the last.
_DEPTH = 32
#: Elements that never hold main text. A header inside an article is the article's own.
_APART = set("nav header footer aside form script style noscript template head menu dialog button select svg canvas object audio video iframe textarea title".split())
#: Words in a class, id or role that mark such parts.
_APART_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|disqus|cookies?|consent|notices?|footer|header|masthead|menu|nav\w*|"
    r"newsletter|pagination|popup|modal|promo\w*|related|replies|respond|share(?!-(?:price|holder))|sharing|sidebar\w*|social|sponsor\w*|subscribe|widget\w*)(?=$|[\s_-])", re.I)
#: An open element that one of these tags closes.
_CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _is_apart(tag: str, found: dict[str, str], attributes: str) -> bool:
    """Whether an element stands apart from main text."""
    marks = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    apart = tag in _APART or tag not in ("body", "html", "article", "main") and bool(_APART_NAME.search(marks))
    return apart or "hidden" in attributes.split()


def text_blocks(page: str) -> Iterator[tuple[str, str, int, int]]:
    """The blocks of text outside navigation and other side parts: container's path, text, characters in links or lists, and how many of those."""
    stack: list[tuple[str, bool, str]] = []
    held: list[str] = []
    path = ""
    apart = listing = listed = items = at = 0

    def block() -> Iterator[tuple[str, str, int, int]]:
        nonlocal listed, items
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            yield path, text, listed, items
        listed = items = 0

    def hold(end: int) -> None:
        nonlocal listed, items
        if not apart:
            held.append(page[at:end])
            if listing and (n := len(held[-1].strip())):
                listed += n
                items += 1

    while found := _PIECE.search(page, at):
        hold(found.start())
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in _INLINE and not any(tag == x[0] for x in stack):
                continue
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is None:
                continue
            if tag in _INLINE and any(x[0] not in _INLINE for x in stack[depth:]):
                continue
            gone = stack[depth:]
        else:
            if tag not in _INLINE:
                yield from block()
            if tag in _VOID:
                continue
            if tag in _RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            gone = []
            if tag in _CLOSES and stack:
                k = len(stack) - 1
                while k >= 0 and (stack[k][0] in _INLINE or stack[k][0] in _CLOSES[tag]):
                    if stack[k][0] in _CLOSES[tag]:
                        gone = stack[k:]
                    k -= 1
            elif tag not in _INLINE:
                k = len(stack) - 1
                while k >= 0 and stack[k][0] in _INLINE:
                    k -= 1
                if k >= 0 and stack[k][0] == "p":
                    gone = stack[k:]
        if gone:
            if any(x[0] not in _INLINE for x in gone):
                yield from block()
            del stack[len(stack) - len(gone) :]
            apart -= sum(x[1] for x in gone)
            listing -= sum(x[0] in ("a", "li") for x in gone)
            path = gone[0][2]
        if not found[1]:
            marks = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(found[3])} if "=" in found[3] else {}
            aside = _is_apart(tag, marks, found[3]) and not (tag == "header" and any(x[0] == "article" for x in stack))
            stack.append((tag, aside, path))
            apart += aside
            listing += tag in ("a", "li")
            if tag in _CONTAINER and path.count(">") < _DEPTH:
                classes = sorted({re.sub(r"\d+", "#", c.replace(">", "")) for c in marks.get("class", "").lower().split()})
                path += ".".join([tag, *classes]) + ">"
    hold(len(page))
    yield from block()


def read_page(page: str | None) -> tuple[list[str], list[str], str, list[str], list[str]]:
    """Texts of a page with the path of each one's container, the path it proposes, and its paths of running text and of links."""
    paths: list[str] = []
    texts: list[list[str]] = []
    sizes: dict[str, list[int]] = {}
    for path, text, listed, items in text_blocks(page) if isinstance(page, str) else ():
        if not paths or paths[-1] != path:
            paths.append(path)
            texts.append([])
        texts[-1].append(text)
        size = sizes.setdefault(path, [0, 0, 0])
        for k, n in enumerate((len(text), listed, items)):
            size[k] += n
    links = [path for path, (n, listed, items) in sizes.items() if items > 2 and 2 * listed > n]
    running = [path for path in sizes if path not in set(links)]
    under: dict[str, int] = {}
    for path in running or links:
        steps = path.split(">")[:-1]
        for k in range(len(steps) + 1):
            whole = "".join(f"{x}>" for x in steps[:k])
            under[whole] = under.get(whole, 0) + sizes[path][0]
    most = under.get("", 0)
    best = max((path for path, n in under.items() if 10 * n >= 9 * most), key=lambda path: path.count(">"), default="")
    article = re.match(r"(?:[^>]*>)*?article[^>]*>", best)
    return paths, [" ".join(x) for x in texts], article[0] if article else best, running, links


def _host_votes(pages: DataFrame) -> DataFrame:
    """``host, winner, running, links``: the container most pages propose, and the paths most pages mark as one or the other.

    Only paths on at least one in a hundred of a host's pages are listed, so a host has at most a hundred times as many as a page has on average.
    """
    ballots = F.concat(
        F.array(F.struct(F.col("proposed").alias("path"), F.lit(1).alias("main"), F.lit(0).alias("text"), F.lit(0).alias("list"))),
        F.transform("running", lambda x: F.struct(x.alias("path"), F.lit(0).alias("main"), F.lit(1).alias("text"), F.lit(0).alias("list"))),
        F.transform("links", lambda x: F.struct(x.alias("path"), F.lit(0).alias("main"), F.lit(0).alias("text"), F.lit(1).alias("list"))),
    )
    voting = pages.where(F.size("texts") > 0)
    votes = voting.select("host", F.inline(ballots)).groupBy("host", "path").agg(*[F.sum(x).alias(x) for x in ("main", "text", "list")])
    common = votes.join(voting.groupBy("host").agg(F.count("*").alias("pages")), "host").where("100 * greatest(main, text + list) >= pages or main > 0")
    known = F.expr("100 * (text + list) >= pages")
    return common.groupBy("host").agg(
        F.max_by("path", F.struct("main", "path")).alias("winner"),
        F.collect_list(F.when(known & (F.col("text") >= F.col("list")), F.col("path"))).alias("running"),
        F.collect_list(F.when(known & (F.col("text") < F.col("list")), F.col("path"))).alias("links"),
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    White space in a block counts as one space, and blocks are joined by one in page order. Null, empty and textless
    pages give an empty text. Pages without a host vote together. A page with less than half of its text under its host's winning path
    follows its own proposal. Where a path is rare on its host, the page's own mark counts. Other columns are not read.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))

    @F.pandas_udf("paths array<string>, texts array<string>, proposed string, running array<string>, links array<string>")
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_page(x) for x in texts], columns=["paths", "texts", "proposed", "running", "links"])

    split = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), read(F.col("html").cast("string")).alias("page"))
    split = stored(split.select("page_id", "url", "host", "page.*"), "page_containers")
    hosts = stored(_host_votes(split), "host_paths").select("host", "winner", F.col("running").alias("host_running"), F.col("links").alias("host_links"))

    def chars(texts: F.Column) -> F.Column:
        return F.aggregate(texts, F.lit(0), lambda n, x: n + F.length(x))

    def texts(keep) -> F.Column:
        return F.filter("texts", lambda x, k: keep(F.get("paths", k)))

    def listed(path: F.Column) -> F.Column:
        alone = F.array_contains("links", path) & ~F.array_contains("host_running", path)
        return F.array_contains("host_links", path) | alone

    fits = 2 * chars(texts(lambda path: path.startswith(F.col("winner")))) >= chars(F.col("texts"))
    return (
        split.join(hosts, "host", "left")
        .withColumn("main", F.when(fits, F.col("winner")).otherwise(F.col("proposed")))
        .select("page_id", "url", F.array_join(texts(lambda path: path.startswith(F.col("main")) | ~listed(path)), " ").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
