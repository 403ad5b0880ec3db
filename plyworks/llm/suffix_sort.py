"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) with longest common prefixes (LCP).

Multikey quicksort is fast when suffixes differ early. Suffixes still tied at the shallow depth are
sorted with a blind trie, which needs one comparison per suffix regardless of common prefix length.
"""

from collections.abc import Sequence

import numpy as np

from plyworks.llm.arrays import (
    expand_ranges,
    prefix_sort_keys,
    lengths_to_offsets,
    iter_slices,
)

# Quicksort treats seven bytes as one character and compares at most three characters.
_CHARACTER_BYTES = 7
SHALLOW_DEPTH = 3 * _CHARACTER_BYTES


def _common_prefix_length(a: bytes, b: bytes) -> int:
    min_length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:min_length], "big") ^ int.from_bytes(
        b[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def blind_trie_sort(strings: Sequence[bytes]) -> tuple[list[int], list[int]]:
    """Return the indices that sort the strings, and each string's LCP with its predecessor.

    An internal node stores only a depth and its children, keyed by the byte at that depth; a leaf
    lists the indices of equal strings. Insertion descends without checking the skipped bytes,
    compares the string with the leaf it reaches, and branches at the first mismatch.
    """
    root = {b"": [0]}
    for index in range(1, len(strings)):
        string, node = strings[index], root[b""]
        while type(node) is tuple:
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_string = strings[node[0]]
        if leaf_string == string:
            node.append(index)
            continue
        lcp, siblings, label = _common_prefix_length(leaf_string, string), root, b""
        while type(node := siblings[label]) is tuple and node[0] < lcp:
            siblings, label = node[1], string[node[0] : node[0] + 1]
        if type(node) is not tuple or node[0] > lcp:
            node = siblings[label] = lcp, {leaf_string[lcp : lcp + 1]: node}
        node[1][string[lcp : lcp + 1]] = [index]

    order, lcps, stack = [], [], [(root[b""], 0)]
    while stack:
        node, lcp = stack.pop()
        if type(node) is tuple:
            depth, children = node
            *other_labels, min_label = sorted(children, reverse=True)
            stack += [(children[label], depth) for label in other_labels] + [
                (children[min_label], lcp)
            ]
        else:
            order += node
            lcps += [lcp] + [len(strings[node[0]])] * (len(node) - 1)
    return order, lcps


def _multikey_quicksort(
    padded: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order up to `SHALLOW_DEPTH` and the (offset, size) of each tied group.

    All unsorted groups are partitioned together, so each pass is a few vectorized operations.
    """
    order = np.arange(len(starts))
    tied_groups = [np.zeros((0, 2), np.int64)]
    sort_keys = prefix_sort_keys(padded, starts, ends)
    offsets, sizes, depths = np.array([[0], [len(order)], [0]])[
        :, : int(len(order) > 1)
    ]
    while len(offsets):
        indices = expand_ranges(offsets, sizes)
        suffix_ids = order[indices]
        samples = sort_keys[
            order[np.array([offsets, offsets + sizes // 2, offsets + sizes - 1])]
        ]
        keys = sort_keys[suffix_ids]
        pivots = np.sort(samples, axis=0)[1]
        pivot_keys = np.repeat(pivots, sizes)

        partitions = []
        group_starts = lengths_to_offsets(sizes)[:-1]
        for mask in (keys < pivot_keys, keys == pivot_keys, keys > pivot_keys):
            counts = np.add.reduceat(mask, group_starts, dtype=np.int64)
            order[expand_ranges(offsets, counts)] = suffix_ids[mask]
            partitions.append(np.array([offsets, counts, depths]))
            offsets = offsets + counts

        # Suffixes equal to the pivot advance to the next character, unless they are exhausted.
        less, equal, greater = partitions
        equal = equal[:, (equal[1] > 1) & (pivots & 0xFF == _CHARACTER_BYTES)]
        equal[2] += _CHARACTER_BYTES
        tied_groups.append(equal[:2, equal[2] >= SHALLOW_DEPTH].T)
        equal = equal[:, equal[2] < SHALLOW_DEPTH]
        equal_ids = order[expand_ranges(equal[0], equal[1])]
        positions = starts[equal_ids] + np.repeat(equal[2], equal[1])
        sort_keys[equal_ids] = prefix_sort_keys(padded, positions, ends[equal_ids])
        groups = np.hstack([less, equal, greater])
        offsets, sizes, depths = groups[:, groups[1] > 1]
    return order, np.concatenate(tied_groups)


def _shallow_lcp(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, capped at `SHALLOW_DEPTH`."""
    data = np.frombuffer(padded, np.uint8)
    lcps = np.zeros(len(starts), np.int64)
    max_lcps = np.minimum(ends - starts, np.roll(ends - starts, 1))
    active = np.arange(1, len(starts))
    for depth in range(SHALLOW_DEPTH):
        is_match = data[starts[active] + depth] == data[starts[active - 1] + depth]
        active = active[is_match & (depth < max_lcps[active])]
        lcps[active] += 1
    return lcps


def sort_suffixes(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the slices `data[start:end]`."""
    padded = data + bytes(8)
    order, tied_groups = _multikey_quicksort(padded, starts, ends)
    lcps = _shallow_lcp(padded, starts[order], ends[order])

    tied_indices = expand_ranges(*tied_groups.T)
    suffix_ids = order[tied_indices]
    tied_order = []
    tied_lcps = []
    strings = iter_slices(data, starts[suffix_ids], ends[suffix_ids])
    for offset, size in tied_groups.tolist():
        group_order, group_lcps = blind_trie_sort([next(strings) for _ in range(size)])
        tied_order += map(len(tied_order).__add__, group_order)
        tied_lcps += [lcps[offset], *group_lcps[1:]]
    order[tied_indices], lcps[tied_indices] = suffix_ids[tied_order], tied_lcps
    return order, lcps
