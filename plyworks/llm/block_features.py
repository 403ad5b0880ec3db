"""Feature vectors for the block labeller: tag path, hashed words and structural features."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from plyworks.llm.arrays import (
    Texts,
    prefix_sort_keys,
    lengths_to_offsets,
    find_roots,
    mix64,
)
from plyworks.llm.html_blocks import BLOCK_TAGS, Page

# Keywords in class, id and role attributes that identify each part of a page.
CUE_KEYWORDS = {
    "content": "article body content entry main post story text prose blog".split(),
    "menu": """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager tabs
        toolbar links skip""".split(),
    "header": "header masthead topbar top logo branding head hdr".split(),
    "footer": "footer foot colophon copyright contentinfo legal bottom ftr".split(),
    "sidebar": """sidebar side aside widget complementary rail related recommended popular trending
        teaser more""".split(),
    "notice": """notice cookie cookies consent gdpr alert modal popup overlay dialog disclaimer
        notification paywall""".split(),
    "advert": """ad ads advert adverts advertisement advertising banner promo promotion sponsor
        sponsored adsbygoogle""".split(),
    "form": "form search login signup subscribe newsletter share sharing social".split(),
    "comment": """comment comments commentlist reply replies respond responses discussion thread
        feedback""".split(),
    "hidden": ["hidden"],
}

WORD_BUCKETS = 64

# Each tag and each cue gets one bit in an element's bitmask.
FEATURE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*BLOCK_TAGS, *(f".{cue}" for cue in CUE_KEYWORDS)])
}

_FLAG_BY_KEYWORD = {
    word: FEATURE_FLAGS[f".{cue}"]
    for cue, words in CUE_KEYWORDS.items()
    for word in words
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Names such as has-sidebar or border-top describe a state or style, not the element's role.
_STATE_WORDS = frozenset(
    """has no not with without open closed enabled disabled category tag align border margin
    muted overflow pad padding rounded shadow space spacing xs sm md lg xl""".split()
)
# Words that form compounds with a cue keyword, as in sitefooter or cookiebar.
_LAYOUT_WORDS = (
    """area bar block box container global inner left list page panel primary reader
    right section site sub user wrap wrapper""".split()
)
_KNOWN_WORD = "|".join(sorted({*_FLAG_BY_KEYWORD, *_STATE_WORDS, *_LAYOUT_WORDS}))
_COMPOUND_WORD = re.compile(f"({_KNOWN_WORD})({_KNOWN_WORD})")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN = re.compile(
    r"""display:\s*none|aria-hidden=.true|\shidden(?:=|\s*$|\s+[\w-]+=)"""
)
_SEMANTIC_MASK = sum(
    FEATURE_FLAGS[name] for name in FEATURE_FLAGS if name[0] == "."
) + sum(
    FEATURE_FLAGS[tag]
    for tag in "article aside button dialog footer form header main menu nav".split()
)


def _tokenize_name(name: str) -> set[str]:
    """Split a class or id into words, adding both parts of any compound of two known words."""
    words = set(map(str.lower, _NAME_WORD.findall(name)))
    compounds = filter(
        None, map(_COMPOUND_WORD.fullmatch, words.difference(_FLAG_BY_KEYWORD))
    )
    return words.union(*(compound.groups() for compound in compounds))


def element_flags(tag: str, attributes: str) -> int:
    """Encode an element's tag and cues as a bitmask.

    Attributes of `body` are ignored because its classes only describe the page layout.
    """
    flags = FEATURE_FLAGS.get(tag, 0)
    if attributes and tag != "body":
        for name in " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).split():
            words = _tokenize_name(name)
            for word in words if words.isdisjoint(_STATE_WORDS) else ():
                flags |= _FLAG_BY_KEYWORD.get(word, 0)
        flags |= FEATURE_FLAGS[".hidden"] if _HIDDEN.search(attributes) else 0
    return flags


def tag_paths(page: Page) -> list[tuple[int, int, int]]:
    """Return each element's own flags, nearest semantic flags and union of flags on its path."""
    paths = [(0, 0, 0)]
    for element in page.elements[1:]:
        flags = element_flags(element.tag, element.attributes)
        _, nearest_semantic, ancestor_flags = paths[element.parent]
        paths.append(
            (flags, flags & _SEMANTIC_MASK or nearest_semantic, flags | ancestor_flags)
        )
    return paths


def _subtree_totals(page: Page) -> list[list[float]]:
    """Count the characters, link characters and blocks in each element's subtree."""
    totals = [[0, 0, 0] for _ in page.elements]
    for block in page.blocks:
        total = totals[block.element]
        total[:] = (
            total[0] + len(block.text),
            total[1] + block.link_share * len(block.text),
            total[2] + 1,
        )
    for element, (chars, link_chars, blocks) in zip(
        page.elements[:0:-1], totals[:0:-1]
    ):
        parent_total = totals[element.parent]
        parent_total[:] = (
            parent_total[0] + chars,
            parent_total[1] + link_chars,
            parent_total[2] + blocks,
        )
    return totals


def _hashed_word_features(texts: list[str]) -> np.ndarray:
    """Compute each text's smoothed word frequency per hash bucket. Words are hashed by prefix."""
    words, counts = Texts.of_bytes(pa.array(texts, pa.large_string())).words()
    lowered = words.units.tobytes().lower() + bytes(8)
    hashes = mix64(prefix_sort_keys(lowered, words.offsets[:-1], words.offsets[1:] - 1))
    flat_indices = np.repeat(np.arange(len(texts)) * WORD_BUCKETS, counts)
    flat_indices += hashes.view(np.int64) % WORD_BUCKETS
    buckets = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return buckets.astype(np.float32) / (counts[:, None] + 2).astype(np.float32)


def _ancestor_features(
    pages: Sequence[Page], element_ids: np.ndarray, roots: np.ndarray
) -> list[np.ndarray]:
    """Compute size and link density features of each block's three nearest multi-block ancestors.

    Wrappers that add no blocks are skipped, so the features do not depend on wrapper depth.
    """
    sizes = [len(page.elements) for page in pages]
    parents = np.array([element.parent for page in pages for element in page.elements])
    parents += np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    chars, link_chars, block_counts = np.array(
        [total for page in pages for total in _subtree_totals(page)]
    ).T
    outermost = find_roots(
        np.where(
            block_counts[parents] == block_counts, parents, np.arange(len(parents))
        )
    )
    ancestors = np.where(
        block_counts[element_ids] > 1, element_ids, parents[outermost[element_ids]]
    )
    columns = [outermost[element_ids] != element_ids, block_counts[element_ids] > 1]
    for _ in range(3):
        columns += [
            chars[ancestors] / chars[roots],
            link_chars[ancestors] / chars[ancestors],
        ]
        columns += [
            np.diff(ancestors, prepend=-1) == 0,
            np.diff(ancestors, append=-1) == 0,
        ]
        columns += [
            1 / block_counts[ancestors],
            block_counts[ancestors] == block_counts[roots],
        ]
        ancestors = parents[outermost[ancestors]]
    return columns


def block_vectors(pages: Sequence[Page]) -> np.ndarray:
    """Build the feature matrix, with one row per block across all pages."""
    blocks = [block for page in pages for block in page.blocks]
    page_offsets = lengths_to_offsets([len(page.elements) for page in pages])[:-1]
    roots = np.repeat(page_offsets, [len(page.blocks) for page in pages])
    element_ids = roots + np.array([block.element for block in blocks], np.int64)

    paths = np.array([path for page in pages for path in tag_paths(page)], "<u8")[
        element_ids
    ]
    bits = np.unpackbits(paths.view(np.uint8), axis=1, bitorder="little").reshape(
        -1, 3, 64
    )
    leaf_flags, nearest_flags, path_flags = bits[:, :, : len(FEATURE_FLAGS)].swapaxes(
        0, 1
    )
    is_semantic = [bool(_SEMANTIC_MASK & flag) for flag in FEATURE_FLAGS.values()]
    structural_features = [
        np.log1p([len(block.text) for block in blocks]) / 3 - 1,
        [block.link_share for block in blocks],
        [block.text[-1] in ".!?。" for block in blocks],
        ["©" in block.text for block in blocks],
        *_ancestor_features(pages, element_ids, roots),
    ]
    columns = (
        leaf_flags,
        nearest_flags[:, is_semantic],
        path_flags,
        np.transpose(structural_features),
    )
    return np.hstack(
        [*columns, _hashed_word_features([block.text for block in blocks])],
        dtype=np.float32,
    )
