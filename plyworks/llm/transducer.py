"""Byte-pair encoding (BPE) as a finite-state transducer, with a streaming decoder.

A token sequence is a valid BPE output if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund, Martens and van der Merwe, 2024). This defines a nondeterministic
transducer: traverse the token trie and, at the end of a token that may follow the previous one,
either emit it or continue. The transducer is determinised lazily by subset construction, one arc
at a time as the input requires.
"""

from array import array
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plyworks.llm.arrays import Texts

ID_TYPE = "i"

_NO_RANK = 2**31
_BYTES = [bytes([value]) for value in range(256)]

# The input alphabet is the 256 byte values plus this end-of-piece marker.
END = 256
_SYMBOLS = END + 1

# Maximum piece length and batch size for vectorized encoding.
_SHORT_PIECE_BYTES, _PIECES_AT_ONCE = 32, 1 << 15

# Size (a prime) of the direct-mapped cache of recently used arcs, which allows vectorized lookups.
_CACHE_SLOTS = 2_000_003

# A candidate tokenization of the input so far: the pending token ids and the next token's prefix.
Thread = tuple[tuple[int, ...], bytes]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return array(ID_TYPE, ids).tobytes()


class Transducer:
    """Encodes bytes as BPE token ids.

    A state is the set of candidate tokenizations (threads) that are still viable. Tokens are
    emitted as soon as all threads agree on them, so the lookahead depends on the vocabulary rather
    than the text. States and arcs are cached, and the cache is cleared at `max_arcs` to bound
    memory without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 300_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._trie = {token[:end] for token in ranks for end in range(1, len(token))}
        self._whole_tokens = pa.array(list(ranks), pa.large_binary())
        self._whole_ids = pa.array(
            [_pack_ids([rank]) for rank in ranks.values()], pa.large_binary()
        )
        self._forget()

    def _forget(self) -> None:
        self._threads: list[tuple[Thread, ...]] = [(((), b""),)]
        self._states: dict[tuple[int, ...], int] = {(): 0}
        self._neighbours: dict[int, bool] = {}
        # Arc ids are assigned in discovery order and keyed by state * _SYMBOLS + symbol.
        self._arcs: dict[int, int] = {}
        self._targets = array("q")
        self._outputs, self._output_offsets = bytearray(), array("q", [0])
        self._recent_keys, self._recent_arcs = np.full((2, _CACHE_SLOTS), -1)

    def _survives(self, *tokens: bytes) -> bool:
        """Check whether BPE merging of these tokens' bytes, lowest rank first, reproduces them."""
        parts = [_BYTES[value] for value in b"".join(tokens)]
        get_rank = self._ranks.get
        pair_ranks = [
            get_rank(left + right, _NO_RANK) for left, right in zip(parts, parts[1:])
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_RANK:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_RANK)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_RANK)
        return tuple(parts) == tokens

    def _may_follow(self, pending_ids: tuple[int, ...], token_id: int) -> bool:
        pair_key = (pending_ids[-1] if pending_ids else -1) << 32 | token_id
        is_allowed = self._neighbours.get(pair_key)
        if is_allowed is None:
            token_bytes = map(self._tokens.__getitem__, (*pending_ids[-1:], token_id))
            is_allowed = self._neighbours[pair_key] = self._survives(*token_bytes)
        return is_allowed

    def _state_of(self, threads: tuple[Thread, ...]) -> int:
        state = self._states.setdefault(threads[-1][0], len(self._threads))
        if state == len(self._threads):
            self._threads.append(threads)
        return state

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Compute an arc, returning its target state and the packed ids it emits."""
        if symbol == END:
            return 0, _pack_ids(self._threads[state][-1][0])
        threads, completed_ids = [], None
        for pending_ids, prefix in self._threads[state]:
            prefix += _BYTES[symbol]
            if prefix in self._trie:
                threads.append((pending_ids, prefix))
            token_id = self._ranks.get(prefix)
            if (
                completed_ids is None
                and token_id is not None
                and self._may_follow(pending_ids, token_id)
            ):
                completed_ids = (*pending_ids, token_id)
        # Exactly one thread can end here. It is stored last, and its token ids identify the state.
        threads.append((completed_ids, b""))
        common_ids = commonprefix([pending_ids for pending_ids, _ in threads])
        if common_ids:
            threads = [
                (pending_ids[len(common_ids) :], prefix)
                for pending_ids, prefix in threads
            ]
        return self._state_of(tuple(threads)), _pack_ids(common_ids)

    def _arc(self, key: int) -> int:
        arc = self._arcs.get(key)
        if arc is None:
            target, emitted = self._determinise(*divmod(key, _SYMBOLS))
            arc = self._arcs[key] = len(self._targets)
            self._targets.append(target)
            self._outputs += emitted
            self._output_offsets.append(len(self._outputs))
        return arc

    def _many_arcs(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % _CACHE_SLOTS
        arcs = self._recent_arcs[slots]
        misses = np.flatnonzero(self._recent_keys[slots] != keys)
        arcs[misses] = list(map(self._arc, keys[misses].tolist()))
        self._recent_keys[slots[misses]] = keys[misses]
        self._recent_arcs[slots[misses]] = arcs[misses]
        return arcs

    def feed(self, symbols: Iterable[int], state: int = 0) -> tuple[int, bytes]:
        """Resume from the state returned by the last call; return the new state and packed ids."""
        ids = bytearray()
        for symbol in symbols:
            if len(self._arcs) >= self._max_arcs:
                threads = self._threads[state]
                self._forget()
                state = self._state_of(threads)
            arc = self._arc(state * _SYMBOLS + symbol)
            ids += self._outputs[
                self._output_offsets[arc] : self._output_offsets[arc + 1]
            ]
            state = self._targets[arc]
        return state, bytes(ids)

    def _side_by_side(self, pieces: pa.Array) -> pa.Array:
        """Encode a batch of pieces with vectorized steps, each consuming one symbol per piece."""
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        data, offsets = Texts.of_bytes(pieces)
        symbols, offsets = Texts(data.astype(np.int16), offsets).separated(END)
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        traversed_arcs = np.empty(len(symbols), np.int64)
        while len(positions):
            arcs = traversed_arcs[positions] = self._many_arcs(
                states * _SYMBOLS + symbols[positions]
            )
            is_active = symbols[positions] != END
            positions = positions[is_active] + 1
            states = np.frombuffer(self._targets, np.int64)[arcs[is_active]]
        outputs = Texts(
            np.array(self._outputs), np.array(self._output_offsets)
        ).to_arrow()
        ids, id_offsets = Texts.of_bytes(outputs.take(traversed_arcs))
        return Texts(ids, id_offsets[offsets]).to_arrow()

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed ids. A piece in the vocabulary is always a single token."""
        pieces = pieces.cast(pa.large_binary())
        is_long = Texts.of_bytes(pieces).lengths > _SHORT_PIECE_BYTES
        short_pieces = pieces.filter(~is_long)
        batch_size = _PIECES_AT_ONCE
        short_batches = [
            self._side_by_side(short_pieces[i : i + batch_size])
            for i in range(0, len(short_pieces), batch_size)
        ]
        long_ids = [
            self.feed(chain(piece, [END]))[1]
            for piece in pieces.filter(is_long).to_pylist()
        ]
        combined_ids = pa.concat_arrays(
            [*short_batches, pa.array(long_ids, pa.large_binary())]
        )
        ids = combined_ids.take(np.argsort(np.argsort(is_long, kind="stable")))
        return pc.coalesce(
            self._whole_ids.take(pc.index_in(pieces, self._whole_tokens)), ids
        )


# State machine for well-formed UTF-8, per the Unicode Standard: state -> (low, high, next state).
_UTF8 = {
    "whole": (
        (0x00, 0x7F, "whole"),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ),
    "one more": ((0x80, 0xBF, "whole"),),
    "two more": ((0x80, 0xBF, "one more"),),
    "three more": ((0x80, 0xBF, "two more"),),
    "after E0": ((0xA0, 0xBF, "one more"),),
    "after ED": ((0x80, 0x9F, "one more"),),
    "after F0": ((0x90, 0xBF, "two more"),),
    "after F4": ((0x80, 0x8F, "two more"),),
}
_UTF8_TRANSITIONS = {
    (state, byte): target
    for state, ranges in _UTF8.items()
    for low, high, target in ranges
    for byte in range(low, high + 1)
}


def _incomplete_utf8_length(data: bytes) -> int:
    """Return the number of trailing bytes that form a valid but incomplete UTF-8 sequence.

    Any byte that is not a valid continuation resets the state machine, so only the last three
    bytes determine its state.
    """
    state, count = "whole", 0
    for byte in data[-3:]:
        if state == "whole" or (state, byte) not in _UTF8_TRANSITIONS:
            state, count = "whole", 0
        state = _UTF8_TRANSITIONS.get((state, byte), "whole")
        count = count + 1
    return 0 if state == "whole" else count


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering characters split across tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._held = b""

    def feed(self, ids: Sequence[int] | pa.Array) -> str:
        """Return the characters completed by these ids, replacing invalid bytes with U+FFFD."""
        tokens = self._tokens.take(ids if len(ids) else pa.array([], pa.int32()))
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary.")
        data = self._held + Texts.of_bytes(tokens).units.tobytes()
        end = len(data) - _incomplete_utf8_length(data)
        self._held = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the stream ends mid-character."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
