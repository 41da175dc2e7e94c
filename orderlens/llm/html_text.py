"""Extract the main text of web pages from flat text blocks.

A page is cut into blocks at its block-level elements. A decision tree decides
which blocks are article text, from the number of words and the share of link
text of a block and its neighbours, from whether the block lies in an article, and
from how clearly an element around it says that it is something else. The tree is
trained on the small table of labelled blocks below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.llm.storage import read_table
from orderlens.llm.words import in_pieces

HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S)
TAG = re.compile(r"""<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.I)
CUT_OFF_TAG = re.compile(r"<[a-z/!][^<>]*\Z", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")  # also those in camel case

# Elements that begin a new block.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre
section select summary table tbody td tfoot th thead title tr ul""".split())
VOID = {"hr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}  # their names are often anchors made from their text
# Elements that are no part of an article.
OUTSIDE = set("aside button dialog footer form head menu nav select".split())
# Words that say the same in the class, id or role of other elements.
OUTSIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter pagination popup promo promoted
promotion sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that may also name a section of an article.
UNCERTAIN_NAMES = set("disclaimer discussion notice notification related replies search share".split())
# Words that say nothing about the content. Others change the meaning, as in "share-prices" or "with-sidebar".
NEUTRAL_NAMES = set("""area article bar blog body bottom box card column container content entry form global header inner
item items left link links list main outer page panel post posts right section site thread top wrap wrapper""".split())


@dataclass
class Block:
    text: str
    link_share: float
    in_article: bool
    outside: int  # 0 to 2, from no sign to a sure one

    @property
    def words(self) -> int:
        return len(self.text.split())


def outside_mark(name: str, attributes: str, in_article: bool) -> int:
    """How clearly an element is a menu, notice, advert or the like: 2 for sure, 1 perhaps, 0 not."""
    if name in OUTSIDE or name == "header" and not in_article:
        return 2
    if name in ("html", "body", "main", "article") or name in HEADINGS or "=" not in attributes:
        return 0
    mark = 0
    for single in " ".join("".join(found) for found in NAMES.findall(attributes)).split():
        words = {word.lower() for word in WORDS.findall(single)} - NEUTRAL_NAMES
        if words and words <= OUTSIDE_NAMES | UNCERTAIN_NAMES:
            mark = max(mark, 2 if words & OUTSIDE_NAMES else 1)
    return mark


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order, their references decoded and white space made single spaces."""
    page = CUT_OFF_TAG.sub("", HIDDEN.sub(" ", page))
    blocks, pieces, linked = [], [], []
    opened = [("", False, 0)]  # name, in_article, outside
    open_names = Counter()  # so that an end tag without a beginning is known at once
    in_link = False

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            link_text = " ".join(html.unescape("".join(linked)).split())
            blocks.append(Block(text, min(1.0, len(link_text) / len(text)), *opened[-1][1:]))
        pieces.clear()
        linked.clear()

    at = 0
    for tag in TAG.finditer(page):
        if text := page[at:tag.start()]:
            pieces.append(text)
            if in_link:
                linked.append(text)
        at = tag.end()
        ends, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "a":
            in_link = not ends
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            close()
            if ends:
                closed = "" if open_names[name] else name
                while closed != name:
                    closed = opened.pop()[0]
                    open_names[closed] -= 1
            elif name not in VOID:
                if opened[-1][0] == "p" or opened[-1][0] == name == "li":
                    open_names[opened.pop()[0]] -= 1  # its end tag may be left out
                _, in_article, outside = opened[-1]
                opened.append((name, in_article or name in ("article", "main"),
                               max(outside, outside_mark(name, attributes, in_article))))
                open_names[name] += 1
    pieces.append(page[at:])
    close()
    return blocks


# Labelled blocks: how clearly it is marked as outside; whether it lies in an article; words and link share (per cent) of
# the block, of the one before and of the one after; whether it is article text.
LABELLED = """
0 1   60   0   12   0   55   0   1
0 1   12   0    0   0   60   0   1
0 1    1   0   50   0   80   0   1
0 1    2   0   70   0    9   0   1
0 1    5   0   20  90   90   0   1
0 1    4  20   40   0   45   0   1
0 1    6  99   70   0   65   0   1
0 1  120  10   80   5    0   0   1
0 1    2   0   60   0    4  99   1
0 1    9   0    3  99    5  99   1
0 1   70  10    4  99    3  99   1
0 1   10  40    5  60    3  99   1
0 1    1   0    1   0    1   0   1
0 1    8   0    6   0    7   0   1
0 1    3  99    3  99    3  99   0
0 1    4  99    2   0    5  99   0
0 1    5  99    4  99   60   0   0
0 0   80   0   60   0   70   0   1
0 0   45   5    8   0   30   0   1
0 0   30   0   40   0    4  99   1
0 0    7   0   60   0   80   0   1
0 0   25  10   50   0   40   0   1
0 0    6   0    3  99   90   0   1
0 0    3  99    3  99    4  99   0
0 0    2  99   40   0    3  99   0
0 0   12  80   10  90    9  95   0
0 0    4   0    3  99    5  99   0
0 0    5   0    4   0    6  40   0
0 0   20  70   60   0   30  60   0
0 0    8   0    2  99    3   0   0
2 0   60   0   12   0   55   0   0
2 0   30   0   40   0   25   0   0
2 0    5   0   60   0   80   0   0
2 0    3  99    3  99    4  99   0
2 1   90   0   80   0   70   0   0
2 1   12   0   70   0   60   0   0
2 1    4  99   60   0    5  99   0
2 1    1   0   60   0   70   0   0
2 1   45  10   30   0    8   0   0
0 0    3   0    0   0    0   0   1
0 0   70   0    0   0    0   0   1
0 0    2   0   90   0   90   0   1
0 0   15   0    3  99   50   0   1
0 0    3   0    2   0    2   0   0
0 0    5   0    5  99    3  99   0
0 0   18   0   50   0    3  99   1
0 0   40  95   30  95   20  95   0
0 0    4   0   18   0   18   0   1
0 0   18   0    4   0   10   0   1
0 0   18   0   12   0   18   0   1
0 1    2   0    2  99    2  99   1
1 1   60   0   12   0   55   0   1
1 1   25   0    1   0   40   0   1
1 1   18   0   30   0   20   0   1
1 1   80  10   70   0    5  99   1
1 1    1   0   60   0   70   0   1
1 1    2   0   50   0   18   0   1
1 1    4  99   60   0    5  99   0
1 1    3  99    4  99    3  99   0
1 1    2   0   60   0    4  99   0
1 1    3   0   30   0    6  95   0
1 0   40   0   12   0   30   0   0
1 0   15   0   50   0   40   0   0
1 0    2   0   30   0    5  99   0
1 0    4  99    2   0    5  99   0
2 1   60   0   12   0   55   0   0
2 1   25   0    1   0   40   0   0
2 1    2   0   50   0   18   0   0
"""

Tree = int | tuple[int, float, "Tree", "Tree"]


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree that splits where the labels get purest; a leaf is a label."""
    majority = int(2 * labels.sum() >= len(labels))
    if depth == 0 or labels.min() == labels.max():
        return majority
    best = None
    for column in range(features.shape[1]):
        values = np.unique(features[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, column] < limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, column, limit
    if best is None:
        return majority
    _, column, limit = best
    low = features[:, column] < limit
    return column, float(limit), *(grow_tree(features[part], labels[part], depth - 1) for part in (low, ~low))


@lru_cache(maxsize=1)
def block_classifier() -> Tree:
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_article_text(tree: Tree, features: list[float]) -> bool:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if features[column] < limit else high
    return bool(tree)


def main_text(page: str) -> str:
    """The article's blocks, one per line; empty if there is none."""
    blocks, tree = text_blocks(page), block_classifier()
    sizes = [(0, 0.0), *((block.words, 100 * block.link_share) for block in blocks), (0, 0.0)]
    return "\n".join(block.text for i, block in enumerate(blocks, 1) if is_article_text(
        tree, [block.outside, block.in_article, *sizes[i], *sizes[i - 1], *sizes[i + 1]]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` but html as the struct ``page``, and the main ``text``.

    Needs html and at least one more column. NULL and pages without an article give an empty text.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "html"]).alias("page")
    whole = pages.select(others, "html")
    return whole.mapInArrow(_extract, StructType([whole.schema["page"], StructField("text", StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page: page_id, url, text and n_chars."""
    found = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
