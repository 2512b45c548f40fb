"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's tree of blocks is aligned with
those of two reference pages of its host by simple tree matching.  Blocks that hold the
same text on nearly all pages are the template; the others are slots.  The
slots of a page's article, without menus, notices, adverts, forms and comments,
are its main text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.llm.columns import stored
from gridstack.llm.page_trees import Matching, Node, page_tree

#: A block is template if it is the same on this share of a host's pages, with one more page that lacks it.
CONSTANT = 0.75
#: References are chosen among a host's smallest pages, by size classes of this many bytes.
SIZE_CLASS = 1 << 14
#: Elements around an article, by tag or by the words of their class, id and role.
AROUND_TAGS = frozenset("nav aside footer form dialog button menu".split())
AROUND_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs captcha comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup privacy promo related recommended search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: An element without article tags is entered while this share of its text lies in it.
MOST = 0.7


def _is_around(node: Node, inside: bool) -> bool:
    """Whether an element is no part of an article; a header within one is."""
    return node.tag in AROUND_TAGS or (node.tag == "header" and not inside) or not AROUND_WORDS.isdisjoint(node.hints)


class PageText:
    """The main text of one page, given its host's template."""

    def __init__(self, tree: Node, template: frozenset[str]) -> None:
        self.template = template
        self.articles: set[Node] = set()
        for strict in (True, False):
            self._find_articles(tree, strict)
            if self.articles:
                root = max(sorted(self.articles, key=lambda n: n.tag), key=lambda n: sum(len(b.text) for b in self._blocks(n, n)))
                self.blocks = list(self._blocks(root, root))
                return
        self.blocks = self._largest_slots(tree)

    def _find_articles(self, node: Node, strict: bool) -> None:
        """Gather the elements marked as article; if ``strict``, only those outside of menus, comments and the like."""
        for child in node.children:
            if strict and _is_around(child, False):
                continue
            if child.tag in ("article", "main") or "main" in child.hints and "role" in child.attributes:
                self.articles.add(child)
            self._find_articles(child, strict)

    def _blocks(self, node: Node, root: Node) -> Iterator[Node]:
        """Blocks under ``node`` that belong to the article ``root`` and not to another one in it."""
        for child in node.children:
            if child.tag == "#":
                if child.text not in self.template:
                    yield child
            elif child not in self.articles and not _is_around(child, root.tag in ("article", "main")):
                yield from self._blocks(child, root)

    def _largest_slots(self, tree: Node) -> list[Node]:
        """Without article tags: the element that most of the text outside links is spread over, and the heading before it."""
        sizes: dict[Node, int] = {}

        def measure(node: Node) -> int:
            if node.tag == "#":
                sizes[node] = 0 if node.text in self.template else len(node.text) - node.linked
            else:
                sizes[node] = sum(map(measure, node.children))
                sizes[node] *= not _is_around(node, False)
            return sizes[node]

        for child in tree.children:
            measure(child)
        root, heading = tree, []
        while root.children:
            best = max(root.children, key=sizes.__getitem__)
            if sizes[best] < MOST * sum(sizes[c] for c in root.children) or not any(c.tag != "#" for c in best.children):
                break
            before = root.children[: root.children.index(best)]
            heading = next(([*self._blocks(n, tree)] for n in reversed(before) if n.tag == "h1" and not _is_around(n, False)), heading)
            root = best
        # Elements whose text is all links are menus.
        return heading + [block for child in root.children if sizes[child] for block in ([child] if child.tag == "#" else self._blocks(child, tree))]


def main_text(page: str | None, template: frozenset[str] = frozenset()) -> str:
    """The page's main text, one line for each block; a null page has none."""
    return "\n".join(block.text for block in PageText(page_tree(page), template).blocks) if page else ""


@lru_cache(maxsize=256)
def _reference(page: str) -> tuple[Node, int]:
    """A reference's tree and the length of its text."""
    tree = page_tree(page)
    return tree, sum(len(b.text) for b in tree.blocks())


def _host(url: str = "url") -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1), F.lit("")))


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): texts of the blocks that are the same on nearly all pages of a host, for rows (url, html).

    Pages that are mostly equal to a reference are copies of its article and
    tell nothing of the template, so they aren't counted.
    """
    named = pages.where("length(html) > 0").select(_host().alias("host"), "html")
    size = F.floor(F.octet_length("html") / SIZE_CLASS)
    drawn = [F.min(F.struct(size, F.xxhash64("html", F.lit(seed)).alias("key"))).getField("key") for seed in (1, 2)]
    keys = named.groupBy("host").agg(F.array(*drawn).alias("keys"))
    # Read back, the table has a known size, and while it is small the pages stay where they are.
    picked = stored(keys.select("host", F.posexplode("keys").alias("seed", "key")), "page-reference-keys")
    # The hash of each seed finds its page again; equal pages are one reference.
    found = named.withColumn("hashes", F.array(*(F.xxhash64("html", F.lit(seed)) for seed in (1, 2)))).join(picked, "host")
    references = found.where(F.get("hashes", "seed") == F.col("key")).groupBy("host", "seed").agg(F.min("html").alias("reference"))
    references = stored(references.groupBy("host").agg(F.collect_set("reference").alias("references")), "page-references")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same: Counter[tuple] = Counter()
            for host, page, others in zip(batch["host"], batch["html"], batch["references"]):
                tree, matching = page_tree(page), Matching()
                for number, (other, length) in enumerate(map(_reference, sorted(others))):
                    texts = {a.text for a, b in matching.pairs(other, tree) if a.text == b.text}
                    if 2 * sum(map(len, texts)) < length:
                        same.update((host, number, text) for text in (*texts, None))
            yield pd.DataFrame([(*key, n) for key, n in same.items()], columns=["host", "reference", "text", "n"])

    same = named.join(references, "host").mapInPandas(compare, "host string, reference int, text string, n long")
    same = stored(same.groupBy("host", "reference", "text").agg(F.sum("n").alias("n")), "page-constants")
    counted = same.where("text IS NULL").select("host", "reference", F.col("n").alias("pages"))
    constant = same.where("text IS NOT NULL").join(counted, ["host", "reference"]).where(F.col("n") >= CONSTANT * (F.col("pages") + 1))
    return constant.groupBy("host").agg(F.collect_set("text").alias("template"))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page in rows (page_id, url, html).

    White space within a block is one space, and blocks are joined by a line
    break.  The text is empty for a null or empty page and for one without an article.  A null
    url is a host of its own.  Repeated rows are kept; other columns are not.
    """
    templates = stored(host_templates(pages), "page-templates")
    joined = pages.select("page_id", "url", "html", _host().alias("host")).join(templates, "host", "left").drop("host")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, frozenset(() if template is None else template)) for page, template in zip(batch["html"], batch["template"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInPandas(extract, f"page_id {id_type}, url string, text string")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return page_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
