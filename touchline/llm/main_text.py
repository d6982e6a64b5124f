"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A small linear classifier over a block's place in the
document and its wording gives the cost of calling it content or boilerplate: its capacity
to the source or the sink. Neighbouring blocks, and blocks under one parent, are joined by
edges that are the stronger the nearer they are in the document tree. The minimum cut,
found by maximum flow, is the cheapest labelling that keeps close blocks together.
"""

import html
from collections import Counter, deque

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import text_or_empty
from touchline.llm.words import text_slices

_TAG = regex.compile(
    # Each quotation mark is read in one way only, and a tag that is cut off ends with the page.
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?][^>]*+>""", regex.S
)
_NAMES = regex.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", regex.I)
_VALUES = regex.compile(r""""[^"]*+"|'[^']*+'""")
_HIDDEN = regex.compile(r"""(?:^|[^=\s])\s*(?<![^\s"'])hidden(?=[\s=/]|$)""", regex.I)
_NOT_SHOWN = regex.compile(r"""\bstyle\s*=\s*(?:"[^"]*|'[^']*|[^\s"']*)display\s*:\s*none""", regex.I)
_PARTS = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose contents are never text of the page.
RAW = frozenset("script style noscript template iframe object svg annotation annotation-xml textarea select title head".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: How much being inside an element speaks for content.
PLACES = {
    "article": 4, "main": 3, "p": 0.5, "h1": 0.5, "nav": -9, "footer": -9, "aside": -9, "form": -9, "menu": -9, "button": -9,
    "dialog": -9, "header": -4, "label": -9,
}
#: Words in an element's class, id or role that speak for boilerplate, unless the name they are in holds most of the page.
BOILERPLATE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT = frozenset("article body content entry main post story text".split())


def _hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that does not show it."""
    low = attributes.lower()
    return "hidden" in low and bool(_HIDDEN.search(_VALUES.sub('""', attributes))) or "display" in low and bool(_NOT_SHOWN.search(attributes))


class _Element:
    """An open element: its name, depth, parent, and what it says about the text inside.

    ``suspects`` are the names, of it and of what it is in, that have a word for boilerplate;
    those in ``layout`` are passed over. ``shut`` tells that its kind alone rules out content.
    """

    __slots__ = ("name", "depth", "parent", "score", "inside", "suspects", "shut")

    def __init__(self, name: str, attributes: str, parent: "_Element | None", layout: frozenset = frozenset()):
        self.name, self.parent = name, parent
        self.depth = parent.depth + 1 if parent else 0
        words, suspects = set(), set()
        for label in " ".join(max(found) for found in _NAMES.findall(attributes)).split() if attributes else ():
            parts = {w.lower() for w in _PARTS.findall(label)}
            if label not in layout:
                words |= parts
                if parts & BOILERPLATE and name not in ("html", "body"):
                    suspects.add(label)
        self.inside = bool(parent and parent.inside) or name in ("article", "main")
        own = PLACES.get(name, 0)
        if name == "header" and parent and parent.inside:
            own = 0  # an article's own heading
        hidden = bool(attributes) and _hidden(attributes)
        self.shut = bool(parent and parent.shut) or own <= -4 or hidden
        above = parent.suspects if parent else frozenset()
        self.suspects = above | suspects if suspects else above
        if suspects or hidden:
            own = -9
        elif words & CONTENT:
            own += 2
        above = parent.score if parent else 0
        self.score = min(own, above) if own <= -4 or above <= -4 else min(own + above, 6)


def split_blocks(page: str, layout: frozenset = frozenset()) -> list[tuple[str, int, _Element]]:
    """``(text, characters inside links, element)`` of each block that has text.

    The names in ``layout`` do not count as signs of boilerplate.
    """
    blocks, texts, linked, in_link = [], [], 0, 0
    here, at, size = _Element("html", "", None), 0, len(page)

    def end_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append((text, linked, here))
        texts.clear()
        linked = 0

    while at < size:
        tag = _TAG.search(page, at)
        upto = tag.start() if tag else size
        if upto > at:
            texts.append(page[at:upto])
            linked += (upto - at) * bool(in_link)
        if tag is None:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if name in RAW and not closing and name != "head" and not tag[3].endswith("/"):
            end = regex.compile(rf"</{name}\b[^>]*>", regex.I).search(page, at)
            at = end.end() if end else size
        elif name == "a":
            in_link = 0 if closing else 1
        elif name == "br":
            texts.append(" ")
        elif name in BLOCKS:
            end_block()
            if closing:
                match = here
                while match and match.name != name:
                    match = match.parent
                here = match.parent or match if match else here
                in_link = 0
            else:
                while here.parent and here.name == "p":  # a block ends an open paragraph
                    here = here.parent
                if name != "hr":
                    here = _Element(name, tag[3], here, layout)
    end_block()
    return blocks


def layout_names(blocks: list[tuple[str, int, _Element]]) -> frozenset:
    """Names such as ``has-sidebar`` that have a word for boilerplate but hold most of the page's unlinked text.

    Where there is text inside articles or a main element, only that text counts.
    """
    if not any(element.suspects for _, _, element in blocks):
        return frozenset()
    running = [(text.count(" ") + 1, e) for text, linked, e in blocks if not e.shut and 2 * linked < len(text)]
    running = [(n, e) for n, e in running if e.inside] or running
    held = Counter()
    for n, element in running:
        for label in element.suspects:
            held[label] += n
    total = sum(n for n, _ in running)
    return frozenset(label for label, n in held.items() if 2 * n > total)


def block_score(text: str, linked: int, element: _Element) -> float:
    """How much a block speaks for being content; below 0 for boilerplate."""
    words = text.count(" ") + 1
    links = min(linked / len(text), 1)
    ends = text[-1] in ".!?…:;\"'”»)"
    return element.score + min(words, 40) / 20 + 0.7 * ends - 0.9 - 4 * links * (words < 60)


def _apart(a: _Element, b: _Element) -> int:
    """Steps between two elements in the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
        if a is None or b is None:
            break
    return steps


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source's side of the minimum cut.

    A node's score is its capacity to the source (above 0) or to the sink. A node whose score
    outweighs all its edges is settled at once and passes its edges on to its neighbours'
    scores; the maximum flow runs over what is left, by shortest augmenting paths.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    scores, side = list(scores), [None] * len(scores)
    todo = deque(range(len(scores)))
    while todo:
        a = todo.popleft()
        if side[a] is None and abs(scores[a]) >= sum(near[a].values()):
            side[a] = scores[a] > 0
            for b, weight in near[a].items():
                scores[b] += weight if side[a] else -weight
                del near[b][a]
                todo.append(b)
            near[a] = {}
    left = [i for i, s in enumerate(side) if s is None]
    sources = deque(i for i in left if scores[i] > 0)
    while sources:
        start = sources[0]
        before, queue, end = {start: None}, deque([start]), None
        while queue:
            a = queue.popleft()
            if scores[a] < 0:
                end = a
                break
            for b, room in near[a].items():
                if room > 1e-9 and b not in before:
                    before[b] = a
                    queue.append(b)
        if end is None:  # nothing below it can be reached: what it reaches stays on its side
            for a in before:
                side[a] = True
            sources.popleft()
            continue
        flow, b = min(scores[start], -scores[end]), end
        while before[b] is not None:
            flow = min(flow, near[before[b]][b])
            b = before[b]
        scores[start] -= flow
        scores[end] += flow
        b = end
        while before[b] is not None:
            near[before[b]][b] -= flow
            near[b][before[b]] += flow
            b = before[b]
        if scores[start] <= 1e-9:
            sources.popleft()
    return [bool(s) for s in side]


def main_text(page: str) -> str:
    """A page's content blocks in order, one a line; empty if there are none."""
    blocks = split_blocks(page)
    if layout := layout_names(blocks):
        blocks = split_blocks(page, layout)
    edges, last = {}, {}
    for i, (_, _, element) in enumerate(blocks):
        if i:
            edges[i - 1, i] = 1.2 / (1 + _apart(blocks[i - 1][2], element))
        parent = id(element.parent)
        if last.get(parent, i - 1) != i - 1:
            edges[last[parent], i] = 0.4
        last[parent] = i
    content = minimum_cut([block_score(*block) for block in blocks], edges)
    return "\n".join(block[0] for block, keep in zip(blocks, content) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row; a null page is empty and has the text ``""``.

    Pages without markup are one block. Rows that repeat are extracted alike, and extra
    columns are ignored.
    """

    def run(batches):
        for batch in text_slices(batches, 2):
            texts = pa.array([main_text(page) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_or_empty("html").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
