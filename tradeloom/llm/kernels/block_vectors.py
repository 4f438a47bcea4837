"""Feature extraction for the block labeller: tag path, hashed words and structural features."""

import re
from collections.abc import Sequence
from math import log1p
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.kernels.html_blocks import BLOCK_TAGS, Element, Page
from tradeloom.llm.kernels.texts import split_words

# Tags and class or id keywords that commonly identify the role of a page section.
ROLE_WORDS = {
    "article": "article entry post prose story",
    "main": "content main primary",
    "header": "banner brand hdr header logo masthead",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "toolbar topbar topnav",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending "
    "widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall "
    "popup",
    "advert": "ad ads advert advertisement advertising adverts promo promoted sponsor sponsored",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comment": "comment comments discussion replies reply respond responses",
    "extras": "byline meta share sharing social tags",
}
ROLES = {role: 1 << index for index, role in enumerate(ROLE_WORDS)}
WORD_TO_ROLE = {
    word: ROLES[role] for role, words in ROLE_WORDS.items() for word in words.split()
}
CONTENT_MASK = ROLES["article"] | ROLES["main"]
BOILERPLATE_MASK = sum(ROLES.values()) - CONTENT_MASK

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Layout words that form compounds with role keywords, as in "topmenu" or "adbox".
FILLER_WORDS = (
    "area bar block body bottom box col column container inline inner item left link links list "
    "page panel reader right section site slot sub text top unit user wrap wrapper"
).split()
_COMPOUND_PART = f"({'|'.join(sorted({*WORD_TO_ROLE, *FILLER_WORDS}, key=lambda word: (-len(word), word)))})"
COMPOUND_PATTERN = re.compile(f"{_COMPOUND_PART}{_COMPOUND_PART}?{_COMPOUND_PART}?")
# Names such as "has-sidebar" describe an element's context, not its own role.
IGNORED_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_][\w-]+")

# Path bitmask layout: roles, boilerplate flag, all path tags, innermost block tag, hashed names.
TAG_TO_INDEX = {tag: index for index, tag in enumerate(sorted({*BLOCK_TAGS, "a"}))}
NAME_BUCKETS = 32
BOILERPLATE_BIT = len(ROLES)
TAG_BIT_OFFSET = BOILERPLATE_BIT + 1
OWN_TAG_BIT_OFFSET = TAG_BIT_OFFSET + len(TAG_TO_INDEX)
NAME_BIT_OFFSET = OWN_TAG_BIT_OFFSET + len(TAG_TO_INDEX)
PATH_BYTES = (NAME_BIT_OFFSET + NAME_BUCKETS + 7) // 8

WORD_BUCKETS = 64


class Leaf(NamedTuple):
    """A text block with its tag path bitmask (``path``) and structural features (``shape``)."""

    text: str
    tag: str
    path: int
    link_share: float
    shape: tuple[float, ...]


def _element_bits(element: Element, wraps_article: bool) -> int:
    bits = (
        1 << TAG_BIT_OFFSET + TAG_TO_INDEX[element.tag]
        if element.tag in TAG_TO_INDEX
        else 0
    )
    roles = tag_role = WORD_TO_ROLE.get(element.tag, 0)
    if element.names:
        for word in map(
            str.lower,
            NAME_WORD_PATTERN.findall(IGNORED_NAME_PATTERN.sub("", element.names)),
        ):
            for part in (
                compound.groups()
                if (compound := COMPOUND_PATTERN.fullmatch(word))
                else ()
            ):
                roles |= WORD_TO_ROLE.get(part, 0)
            bits |= 1 << NAME_BIT_OFFSET + crc32(word.encode()) % NAME_BUCKETS
    if roles & BOILERPLATE_MASK:
        # Boilerplate keywords take precedence ("main-menu" is a menu), but an element that wraps
        # the article, such as a page-wide form, loses all boilerplate roles except header.
        roles = roles & BOILERPLATE_MASK | tag_role
        roles &= CONTENT_MASK | ROLES["header"] if wraps_article else roles
    return bits | roles | bool(roles & BOILERPLATE_MASK) << BOILERPLATE_BIT


def extract_leaves(html: str) -> list[Leaf]:
    """Parse a page and return every block with its features.

    A block's group is the nearest enclosing element that also contains other blocks.
    """
    page = Page(html)
    elements = page.elements
    n_blocks, chars, prose_chars, n_headlines, direct_prose_chars = (
        [0] * len(elements) for _ in range(5)
    )
    for block in page.blocks:
        index = block.element.number
        n_blocks[index] += 1
        chars[index] += len(block.text)
        prose_chars[index] += len(block.text) - block.link_chars
        n_headlines[index] += elements[block.element.holder].tag == "h1"
    for element in reversed(elements[1:]):
        for totals in (n_blocks, chars, prose_chars, n_headlines):
            totals[element.parent] += totals[element.number]

    paths, enclosing_groups = [0], [0]
    for element in elements[1:]:
        node, parent = element.number, element.parent
        wraps_article = n_headlines[node] > 0 and 2 * prose_chars[node] > prose_chars[0]
        paths.append(
            paths[parent] | _element_bits(element, wraps_article)
            if n_blocks[node]
            else 0
        )
        enclosing_groups.append(
            parent if n_blocks[parent] > n_blocks[node] else enclosing_groups[parent]
        )
    element_indices = (block.element.number for block in page.blocks)
    groups = [
        index if n_blocks[index] > 1 else enclosing_groups[index]
        for index in element_indices
    ]
    for block, group in zip(page.blocks, groups):
        direct_prose_chars[group] += len(block.text) - block.link_chars

    headline_group_chars = (
        direct_prose_chars[group] for group in groups if n_headlines[group]
    )
    headline_prose_score = min(log1p(max(headline_group_chars, default=0) / 100), 2)

    leaves, prev_depth, prev_group = [], 0, None
    total_prose_chars = prose_chars[0] or 1
    max_prose_chars = max(direct_prose_chars) or 1
    for block, group in zip(page.blocks, groups):
        text = block.text
        container = elements[block.element.holder]
        parent_group = enclosing_groups[group]
        features = (
            min(log1p(len(text)), 7) / 3.5 - 1,
            min(log1p(n_blocks[group]), 3) / 3,
            min(max(prev_depth - block.fork, 0), 4) / 2,
            min(max(container.depth - block.fork, 0), 4) / 2,
            text[-1] in ".!?",
            "©" in text,
            group == prev_group,
            n_blocks[group] == n_blocks[0],
            direct_prose_chars[group] / max_prose_chars,
            prose_chars[group] / total_prose_chars,
            prose_chars[parent_group] / total_prose_chars,
            prose_chars[group] / chars[group],
            prose_chars[parent_group] / chars[parent_group],
            n_headlines[group] > 0,
            n_headlines[parent_group] > 0,
            # If the headline's group contains body text, text elsewhere is rarely the article.
            headline_prose_score * (n_headlines[group] == 0),
        )
        path = paths[block.element.number]
        link_density = block.link_chars / len(text)
        path |= 1 << OWN_TAG_BIT_OFFSET + TAG_TO_INDEX.get(
            container.tag, TAG_TO_INDEX["div"]
        )
        leaves.append(Leaf(text, container.tag, path, link_density, features))
        prev_depth, prev_group = container.depth, group
    return leaves


def _word_frequencies(texts: pa.Array) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    buckets = np.fromiter(map(crc32, vocabulary_bytes), np.int64) % WORD_BUCKETS
    flat_indices = words.rows * WORD_BUCKETS + buckets[words.codes]
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return counts / counts.sum(axis=1, keepdims=True)


def vectorize_leaves(leaves: Sequence[Leaf]) -> np.ndarray:
    """Build a feature matrix with one row per leaf. ``leaves`` must not be empty."""
    texts, _, paths, link_densities, structural_features = zip(*leaves)
    packed = np.frombuffer(
        b"".join(path.to_bytes(PATH_BYTES) for path in paths), np.uint8
    )
    bits = np.unpackbits(packed).reshape(len(leaves), -1)
    word_features = _word_frequencies(pa.array(texts, pa.large_string()))
    return np.hstack(
        [bits, word_features, np.array(link_densities)[:, None], structural_features],
        dtype=np.float32,
    )
