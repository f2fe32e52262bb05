"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
that is, encodes as itself. Each prefix of a text therefore has exactly one final token that is
compatible with the token before it. An Aho-Corasick automaton lists the tokens that are suffixes
of a prefix, and the stored final tokens serve as back-pointers for recovering the ids. Encoding
takes linear time in the length of the text, even in the worst case.
"""

import json
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trinket.llm import batches

# The contraction suffixes that byte-level tokenizers split into separate pre-tokens.
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
CACHED_PIECES = 400_000
# Prime, so that a pair's cache slot depends on both of its tokens.
CACHED_PAIRS = 524_269

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class Vocabulary(NamedTuple):
    """A tokenizer's tokens and merges, plus the Aho-Corasick automaton that matches the tokens.

    Every Python worker holds a copy, so lookup tables with dense keys are stored as flat arrays.
    """

    tokens: list[bytes]
    added: dict[bytes, int]
    # The merge rank of each token pair, keyed by left << 32 | right.
    merge_ranks: dict[int, int]
    # Indexed by token: the rank of its merge (-1 for a byte), its left half and its right half.
    origins: tuple[array, array, array]
    # Transitions are keyed by 256 * state + byte. Failure links point to the longest proper suffix.
    edges: dict[int, int]
    fallbacks: array
    # The longest suffix token of each state, and the next shorter suffix token of each token.
    longest: array
    shorter: array


def parse_vocabulary(content: bytes) -> Vocabulary:
    """Parse a byte-level BPE tokenizer in the JSON format of the tokenizers library."""
    description = json.loads(content)
    _validate_byte_level_bpe(description)
    ids = description["model"]["vocab"]
    added_tokens = {
        token["content"].encode(): token["id"] for token in description["added_tokens"]
    }

    # The file stores printable bytes as themselves and maps the rest to code points from 256 up.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(escaped_bytes)}
    tokens = [b""] * (1 + max([*ids.values(), *added_tokens.values()]))
    for token_text, token in ids.items():
        tokens[token] = token_text.translate(byte_decoder).encode("latin-1", "replace")
    for token_text, token in added_tokens.items():
        tokens[token] = token_text

    # Keep only reachable merges: no earlier merge may cross the boundary between the two halves.
    merge_ranks: dict[int, int] = {}
    origins = ranks, lefts, rights = tuple(
        array("i", [-1]) * len(tokens) for _ in range(3)
    )
    reachable = {token for token_text, token in ids.items() if len(token_text) == 1}
    if len({tokens[token] for token in reachable}) < 256:
        raise ValueError("the tokenizer lacks a token for some byte")
    for rank, merge in enumerate(description["model"]["merges"]):
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        left, right = ids[first], ids[second]
        if (
            left in reachable
            and right in reachable
            and is_compatible_pair(merge_ranks, origins, left, right)
        ):
            reachable.add(token := ids[first + second])
            merge_ranks[left << 32 | right] = rank
            ranks[token], lefts[token], rights[token] = rank, left, right
    return Vocabulary(
        tokens, added_tokens, merge_ranks, origins, *_build_automaton(tokens, reachable)
    )


def is_compatible_pair(
    merge_ranks: dict, origins: tuple, left: int, right: int
) -> bool:
    """Return whether the concatenated bytes of two tokens encode back to the same two tokens.

    Undoes their merges in reverse order. At no step may the two parts at the boundary have a merge
    that precedes the one just undone. Ties in rank go to the leftmost merge.
    """
    ranks, lefts, rights = origins
    rank_limit = math.inf
    while merge_ranks.get(left << 32 | right, rank_limit) >= rank_limit:
        left_rank, right_rank = ranks[left], ranks[right]
        if left_rank > right_rank:
            left, rank_limit = rights[left], left_rank
        elif right_rank >= 0:
            right, rank_limit = lefts[right], right_rank + 1
        else:
            return True
    return False


class Encoder:
    """Encodes batches of texts, processing each distinct pre-token once and caching recent ones.

    The caches are flat arrays, which need a fraction of the memory of equivalent Python objects.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # Direct-mapped cache: each slot holds the last pair tested, as pair << 1 | is_compatible.
        self._tested = array("q", [-1]) * CACHED_PAIRS
        self._forget_pieces()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        data, offsets = batches.to_flat_bytes(texts)
        bounds = find_pretoken_bounds(data, offsets, self._vocabulary.added)
        pretokens = batches.from_flat_bytes(data, bounds).dictionary_encode()
        packed = self._packed_ids(pretokens.dictionary)
        ids, id_bounds = batches.to_flat_bytes(packed.take(pretokens.indices))
        text_bounds = id_bounds[np.searchsorted(bounds, offsets)] // 4
        return pa.ListArray.from_arrays(text_bounds, ids.view(np.int32))

    def _forget_pieces(self) -> None:
        """Reset the pre-token cache to just the added tokens, which no merge can produce."""
        added_tokens = self._vocabulary.added
        packed = [array("i", [token]).tobytes() for token in added_tokens.values()]
        self._pieces = pa.array(list(added_tokens), pa.large_binary())
        self._packed = pa.array(packed, pa.large_binary())

    def _packed_ids(self, distinct: pa.Array) -> pa.Array:
        """Return the ids of each distinct pre-token as bytes, encoding only the cache misses."""
        if len(self._pieces) > CACHED_PIECES:
            self._forget_pieces()
        hits = pc.index_in(self._pieces, value_set=distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        pretokens = distinct.take(misses)
        packed = self._encode_pieces(pretokens.to_numpy(zero_copy_only=False))
        self._pieces = pa.concat_arrays([self._pieces, pretokens])
        self._packed = pa.concat_arrays(
            [self._packed, pa.array(packed, pa.large_binary())]
        )
        return self._packed.take(cache_indices)

    def _encode_pieces(self, pretokens: Iterable[bytes]) -> Iterator[bytes]:
        """Yield each pre-token's packed ids, reusing the prefix it shares with the previous one."""
        (
            tokens,
            _,
            merge_ranks,
            origins,
            transitions,
            failure_links,
            longest,
            shorter,
        ) = self._vocabulary
        pair_cache = self._tested
        num_slots = len(self._tested)
        previous, states, last_tokens = b"", [0], [-1]
        for pretoken in pretokens:
            end = 0
            for current_byte, previous_byte in zip(pretoken, previous):
                if current_byte != previous_byte:
                    break
                end += 1
            del states[end + 1 :], last_tokens[end + 1 :]

            state = states[end]
            for byte in pretoken[end:]:
                end += 1
                while (next_state := transitions.get(state << 8 | byte)) is None:
                    state = failure_links[state]
                state, token = next_state, longest[next_state]
                while start := end - len(tokens[token]):
                    pair = (left := last_tokens[start]) << 32 | token
                    if (entry := pair_cache[pair % num_slots]) >> 1 != pair:
                        entry = pair << 1 | is_compatible_pair(
                            merge_ranks, origins, left, token
                        )
                        pair_cache[pair % num_slots] = entry
                    if entry & 1:
                        break
                    token = shorter[token]
                states.append(state)
                last_tokens.append(token)

            ids = array("i")
            while end:
                ids.append(token := last_tokens[end])
                end -= len(tokens[token])
            ids.reverse()
            previous = pretoken
            yield ids.tobytes()


def decode_batch(tokens: pa.Array, ids: pa.ListArray) -> list[str]:
    """Decode each list of ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    flat_ids = ids.flatten()
    is_known = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    data, offsets = batches.to_flat_bytes(
        tokens.take(pc.if_else(is_known, flat_ids, None)).fill_null(b"")
    )
    bounds = offsets[
        batches.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    return [
        text.decode(errors="replace")
        for text in batches.from_flat_bytes(data, bounds).to_pylist()
    ]


def find_pretoken_bounds(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the pre-token boundary offsets of texts given as flat bytes. No token crosses one.

    A pre-token is an added token, a contraction, or a run of letters, numbers, whitespace or other
    characters. If more text follows a whitespace run, its last character is split off, and is
    prepended to the next run if it is a plain space.
    """
    content = data.tobytes()
    added_spans = _find_added_tokens(content, offsets, added_tokens)
    is_hard_bound = np.zeros(len(data) + 1, bool)
    is_hard_bound[offsets] = True
    is_hard_bound[[offset for span in added_spans for offset in span]] = True

    classes = _classify_bytes(data)
    is_bound = is_hard_bound.copy()
    is_bound[1:-1] |= classes[1:] != classes[:-1]
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_bound[1:-1] & ~is_hard_bound[1:-1]
    )
    is_bound[last_space[data[last_space] == 0x20] + 1] = False
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_bound[last_space] = True

    for start, end in map(re.Match.span, CONTRACTION.finditer(content)):
        if is_bound[start] and not (is_hard_bound[start + 1] or is_hard_bound[end - 1]):
            is_bound[start + 1], is_bound[end] = False, True
    for start, end in added_spans:
        is_bound[start + 1 : end] = False
    return np.flatnonzero(is_bound)


def _find_added_tokens(
    content: bytes, offsets: np.ndarray, added_tokens: Iterable[bytes]
) -> list[tuple]:
    present = sorted(
        (token for token in added_tokens if token in content), key=len, reverse=True
    )
    if not present:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present)))
    text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(content, start, end)
    ]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""

    def classify(characters: pa.Array, is_space) -> np.ndarray:
        predicates = [is_space, pc.utf8_is_alpha, pc.utf8_is_numeric]
        masks = [
            predicate(characters).to_numpy(zero_copy_only=False)
            for predicate in predicates
        ]
        return np.select(masks, [_SPACE, _LETTER, _NUMBER], _OTHER).astype(np.uint8)

    classes = classify(pa.array(map(chr, range(256))), pc.ascii_is_space)[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    bounds = np.r_[np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)]
    characters = batches.from_flat_bytes(data[non_ascii], bounds).cast(
        pa.large_string()
    )
    classes[non_ascii] = np.repeat(
        classify(characters, pc.utf8_is_space), np.diff(bounds)
    )
    return classes


def _build_automaton(
    tokens: list[bytes], reachable: Iterable[int]
) -> tuple[dict, array, array, array]:
    """Build the Aho-Corasick transitions, failure links and suffix token tables, breadth-first."""
    ids = {tokens[token]: token for token in reachable}
    prefixes = {
        token_bytes[:end]
        for token_bytes in ids
        for end in range(1, len(token_bytes) + 1)
    }
    states = {b"": 0}
    transitions = {}
    failure_links = [0]
    longest = [-1]
    shorter = [-1] * len(tokens)
    for prefix in sorted(prefixes, key=len):
        states[prefix] = transitions[states[prefix[:-1]] << 8 | prefix[-1]] = len(
            failure_links
        )
        suffix = prefix[1:]
        while suffix not in states:
            suffix = suffix[1:]
        failure_links.append(states[suffix])
        longest.append(ids.get(prefix, longest[states[suffix]]))
        if prefix in ids:
            shorter[ids[prefix]] = longest[states[suffix]]
    return (
        transitions,
        array("i", failure_links),
        array("i", longest),
        array("i", shorter),
    )


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
