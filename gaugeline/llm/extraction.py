"""Extract the main text of a web page by scoring its block tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestor
containers with a weight that decays with distance. A container's score is discounted by its link
density. The top-scoring container is kept, along with any siblings that continue the article.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from gaugeline.functions.columns import ColumnOrName
from gaugeline.llm.batches import map_text_batches
from gaugeline.llm.markup import HEADING_TAGS, Block, Page, Paragraph, parse_page

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
# Tags, ARIA roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu
    menubar modal nav navbar navigation newsletter notice notices pager pagination popup promo
    recommended related replies reply respond responses search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Class names such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_STATE_CLASS = re.compile(r"\S*?\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_MIN_PARAGRAPH_CHARS = 25
_SIBLING_POINTS, _SIBLING_SHARE = 10, 0.2
_MENU_LINK_DENSITY = 0.5
_MAX_POST_LENGTH = 4


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``."""
    return pages.withColumn("text", main_text(html_col)).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html_col: ColumnOrName) -> Column:
    """Return the article's blocks in page order, one per line.

    The result is an empty string if the input is null or has no article.
    """
    return map_text_batches(
        html_col,
        lambda pages: [_BlockScores(parse_page(p)).article() for p in pages],
        "string",
    )


class _BlockScores:
    """Content scores and text lengths of a page's blocks, indexed by block number."""

    def __init__(self, page: Page) -> None:
        self.blocks = page.blocks
        self.names = [_tokenize_block_names(block) for block in page.blocks]
        is_boilerplate = _flag_boilerplate(page, self.names)
        self.paragraphs = [
            p for p in page.paragraphs if not is_boilerplate[p.block.number]
        ]
        self.points, self.own_points, self.length, self.link_length = (
            [0.0] * len(page.blocks) for _ in range(4)
        )
        self.container = page.blocks[:1]
        for block in page.blocks[1:]:
            is_container = block.tag in _CONTAINER_TAGS
            self.container.append(
                block if is_container else self.container[block.parent.number]
            )
        self.parents = {block.parent for block in page.blocks}
        self.headed = {self.container[b.number] for b in page.blocks if b.tag == "h1"}

        for paragraph in self.paragraphs:
            n_chars = len(paragraph.text)
            self.length[paragraph.block.number] += n_chars
            self.link_length[paragraph.block.number] += paragraph.link_length
            n_commas = sum(map(paragraph.text.count, ",，、،"))
            score = (
                min(n_chars / _MIN_PARAGRAPH_CHARS, 1)
                + min(n_chars / 100, 3)
                + n_commas
            )
            score *= 1 - paragraph.link_length / n_chars
            for weight, container in zip(
                _ANCESTOR_SCORE_WEIGHTS, self._containers(paragraph.block)
            ):
                self.points[container.number] += weight * score
                self.own_points[container.number] += score * (weight == 1)

        # A block is a menu if its text is mostly links, excluding any nested menus.
        self.menus: set[Block] = set()
        link_excess = [
            links - _MENU_LINK_DENSITY * n
            for links, n in zip(self.link_length, self.length)
        ]
        for block in reversed(page.blocks[1:]):
            self.length[block.parent.number] += self.length[block.number]
            self.link_length[block.parent.number] += self.link_length[block.number]
            if link_excess[block.number] > 0 and (
                block.tag in _CONTAINER_TAGS or block.tag in _LIST_TAGS
            ):
                self.menus.add(block)
            else:
                link_excess[block.parent.number] += link_excess[block.number]

    def article(self) -> str:
        """Return the text of the top-scoring container (first on ties) and qualifying siblings."""
        top_block = max(self.blocks, key=self._score)
        if not self._score(top_block):
            return ""
        article_root = self._widened(top_block)
        is_content = [False] * len(self.blocks)
        for block in self.blocks:
            is_sibling = block.parent is article_root.parent
            if block is article_root or (
                is_sibling and self._goes_on(block, article_root, top_block)
            ):
                is_content[block.number] = True
            elif block.parent is not None:
                is_content[block.number] = (
                    is_content[block.parent.number] and block not in self.menus
                )
        return "\n".join(p.text for p in self.paragraphs if is_content[p.block.number])

    def _containers(self, block: Block) -> Iterator[Block]:
        """Yield a paragraph's enclosing containers. A text-only ``div`` counts as the paragraph."""
        current = (
            block.parent if block.tag == "div" and block not in self.parents else block
        )
        while current is not None:
            yield (container := self.container[current.number])
            current = container.parent

    def _score(self, block: Block) -> float:
        has_content_hint = (
            bool(self.names[block.number] & _ARTICLE_WORDS) or block.tag == "main"
        )
        boost = 3 if block.tag == "article" else 1.5 if has_content_hint else 1
        score = self.points[block.number]
        if block in self.headed:
            score += 2 * self.own_points[block.number]
        return (
            0
            if block in self.menus
            else score * boost * (1 - self._link_density(block))
        )

    def _widened(self, block: Block) -> Block:
        """Return the block's enclosing ``article``, or else its outermost wrapper."""
        for ancestor in islice(_ancestors(block), len(_ANCESTOR_SCORE_WEIGHTS)):
            if ancestor.tag == "article" and block.tag != "article":
                return ancestor
        while block.tag != "article" and block.parent is not None:
            if self.length[block.parent.number] > self.length[block.number]:
                break
            block = block.parent
        return block

    def _goes_on(self, sibling: Block, article_root: Block, top_block: Block) -> bool:
        if self._link_density(sibling) >= _MENU_LINK_DENSITY / 2:
            return False
        if sibling.tag in _CONTAINER_TAGS:
            css_class = article_root.attributes.get("class")
            if (
                sibling.tag == article_root.tag
                and css_class
                and sibling.attributes.get("class") == css_class
            ):
                return True
            # Ignore scores from nested containers: many small ones indicate a comment thread.
            threshold = max(_SIBLING_POINTS, _SIBLING_SHARE * self._score(top_block))
            meets_threshold = self.own_points[sibling.number] >= threshold
            return meets_threshold or sibling.tag == article_root.tag == "section"
        if article_root.tag in ("article", "main"):
            return False
        is_long = self.length[sibling.number] > 3 * _MIN_PARAGRAPH_CHARS
        return is_long or (
            sibling.tag in HEADING_TAGS and sibling.number < article_root.number
        )

    def _link_density(self, block: Block) -> float:
        return self.link_length[block.number] / max(self.length[block.number], 1)


def _flag_boilerplate(page: Page, name_tokens: list[set[str]]) -> list[bool]:
    """Flag the blocks that are part of boilerplate such as menus, notices or comments."""
    prose_chars = [0] * len(page.blocks)
    for paragraph in page.paragraphs:
        if paragraph.block.tag not in HEADING_TAGS:
            prose_chars[paragraph.block.number] += (
                len(paragraph.text) - paragraph.link_length
            )
    contains_main = [False] * len(page.blocks)
    for block in reversed(page.blocks[1:]):
        prose_chars[block.parent.number] += prose_chars[block.number]
        is_main = block.tag in ("main", "h1")
        contains_main[block.parent.number] |= contains_main[block.number] or is_main

    posts = _find_byline_posts(page)
    flags = [False]
    in_article = [False]
    in_header = [False]
    for block in page.blocks[1:]:
        idx = block.number
        parent_idx = block.parent.number
        hints = (name_tokens[idx] & _BOILERPLATE_WORDS) | (
            {block.tag} & _BOILERPLATE_TAGS
        )
        if (
            hints != {"header"}
            and contains_main[idx]
            and 2 * prose_chars[idx] > prose_chars[0]
        ):
            # This block wraps the whole page, so ignore its boilerplate hints.
            hints = set()
        is_article_header = hints == {"header"} and in_article[parent_idx]
        is_post = block in posts and not contains_main[idx]
        flags.append(
            flags[parent_idx] or is_post or (bool(hints) and not is_article_header)
        )
        in_header.append(in_header[parent_idx] or is_article_header)
        in_article.append(in_article[parent_idx] or block.tag in ("article", "main"))
    # Keep only the headings from an article's own header.
    return [
        is_flagged or (is_in_header and block.tag not in HEADING_TAGS)
        for block, is_flagged, is_in_header in zip(page.blocks, flags, in_header)
    ]


def _find_byline_posts(page: Page) -> set[Block]:
    """Find unlabeled comments and teasers: same-class sibling divs that each have a byline."""
    div_paragraphs: dict[Block, list[Paragraph]] = defaultdict(list)
    for paragraph in page.paragraphs:
        for block in (paragraph.block, paragraph.block.parent):
            if block is not None and block.tag == "div":
                div_paragraphs[block].append(paragraph)

    def has_byline(first: Paragraph, *rest: Paragraph) -> bool:
        if (
            not 0 < len(rest) <= _MAX_POST_LENGTH
            or len(first.text) > 2 * _MIN_PARAGRAPH_CHARS
        ):
            return False
        return first.link_length > 0 or (
            first.block.tag == "div" and rest[0].block.tag == "p"
        )

    groups: dict[tuple, list[Block]] = defaultdict(list)
    for block in div_paragraphs:
        groups[block.parent, block.attributes.get("class")].append(block)
    byline_groups = (
        group
        for group in groups.values()
        if all(has_byline(*div_paragraphs[block]) for block in group)
    )
    return {block for group in byline_groups if len(group) > 1 for block in group}


def _tokenize_block_names(block: Block) -> set[str]:
    if not block.attributes:
        return set()
    names = " ".join(
        block.attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    semantic_names = (name for name in names.split() if not _STATE_CLASS.match(name))
    return {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }


def _ancestors(block: Block) -> Iterator[Block]:
    while (block := block.parent) is not None:
        yield block
