"""A byte-level BPE tokenizer compiled into two deterministic transducers that count its tokens.

The *splitter* reads character classes and emits word boundaries. Each chunk of text defines a map
from entry state to exit state, and a parallel prefix scan over these maps gives the state at every
character.

The *merger* reads the bytes of a word. Its state is the pending bytes whose tokenization could
still change, and each transition emits the number of tokens it finalizes. It returns to its initial
state at every word boundary, so each word maps to a count and the counts combine by a prefix sum.
"""

from __future__ import annotations

import json
import re
import sys
from enum import IntEnum
from functools import cache, lru_cache, reduce
from itertools import accumulate
from operator import and_

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from playtally.llm.merges import merge_pairs
from playtally.llm.tasks import lengths_to_offsets

# The letters in the contractions 's 't 'm 'd, 're 've and 'll have their own character classes.
Char = IntEnum(
    "Char", "LETTER STMD RV E L NUMBER SYMBOL QUOTE SPACE WHITE BREAK UNSEEN", start=0
)
State = IntEnum(
    "State", "START WORD NUMBER SYMBOLS QUOTE QUOTE_RV QUOTE_L SPACE WHITE", start=0
)

_CUT_HERE, _CUT_ONE_BACK = 1, 2
# Sentinels for a special token and the end of a text. These bytes never occur in valid UTF-8.
_SPECIAL, _END = b"\xfe", b"\xff"
# The merger clears its transition cache at this size and recompiles transitions on demand.
_MAX_TRANSITIONS = 600_000


def _split_step(state: State, char: Char) -> tuple[State, int]:
    """Return the next splitter state and split flags for the standard byte-level pattern."""
    new_word_state = {
        Char.NUMBER: State.NUMBER,
        Char.SYMBOL: State.SYMBOLS,
        Char.QUOTE: State.QUOTE,
        Char.SPACE: State.SPACE,
        Char.WHITE: State.WHITE,
        Char.BREAK: State.START,
    }.get(char, State.WORD)
    same_word_state = State.SYMBOLS if char == Char.QUOTE else new_word_state
    match state, char:
        case (State.START, _) | (_, Char.BREAK):
            return new_word_state, _CUT_HERE
        case (
            (State.QUOTE, Char.STMD)
            | (State.QUOTE_RV, Char.E)
            | (State.QUOTE_L, Char.L)
        ):
            return State.START, 0
        case State.QUOTE, Char.RV:
            return State.QUOTE_RV, 0
        case State.QUOTE, Char.L:
            return State.QUOTE_L, 0
        case State.QUOTE, _:
            return _split_step(State.SYMBOLS, char)
        case State.QUOTE_RV | State.QUOTE_L, _:
            next_state, split_flags = _split_step(State.WORD, char)
            return next_state, split_flags | _CUT_ONE_BACK
        case State.SPACE | State.WHITE, Char.SPACE | Char.WHITE:
            return new_word_state, 0
        case State.SPACE, _:
            return same_word_state, _CUT_ONE_BACK
        case State.WHITE, _:
            return new_word_state, _CUT_ONE_BACK | _CUT_HERE
    return (state, 0) if same_word_state == state else (new_word_state, _CUT_HERE)


class Splitter:
    """Finds word boundaries. State maps are indexed so that composing two is a single lookup."""

    def __init__(self) -> None:
        table = np.array(
            [[_split_step(state, char) for char in Char] for state in State], np.uint8
        )
        self._cuts = table[:, :, 1]
        char_maps = [tuple(table[:, char, 0].tolist()) for char in Char]

        def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
            return tuple(second[state] for state in first)

        maps = list(dict.fromkeys(char_maps))
        for state_map in maps:
            maps.extend(
                sorted(
                    {compose(state_map, step) for step in char_maps}.difference(maps)
                )
            )
        self._map_of_char = np.array([maps.index(step) for step in char_maps], np.uint8)
        self._applied = np.array(maps, np.uint8)
        self._composed = np.array(
            [[maps.index(compose(a, b)) for b in maps] for a in maps], np.uint8
        )
        self._classes = np.full(sys.maxunicode + 1, Char.UNSEEN, np.uint8)

    def word_starts(self, data: bytes) -> np.ndarray:
        """Return the byte offsets at which words start in ``data``."""
        octets = np.frombuffer(data, np.uint8)
        is_lead_byte = octets & 0xC0 != 0x80
        decoded = data.translate(bytes.maketrans(_SPECIAL + _END, b"  ")).decode()
        chars = self._classify(np.frombuffer(decoded.encode("utf-32-le"), np.uint32))
        chars[octets[is_lead_byte] >= _SPECIAL[0]] = Char.BREAK
        split_flags = self._cuts[self._entry_states(self._map_of_char[chars]), chars]
        is_word_start = split_flags & _CUT_HERE != 0
        is_word_start[:-1] |= split_flags[1:] & _CUT_ONE_BACK != 0
        is_lead_byte[is_lead_byte.copy()] = is_word_start
        return np.flatnonzero(is_lead_byte)

    def _entry_states(self, maps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with an up-sweep/down-sweep prefix scan."""
        if len(maps) == 1:
            return np.array([State.START], np.uint8)
        left, right = np.pad(maps, (0, len(maps) % 2)).reshape(-1, 2).T
        states = self._entry_states(self._composed[left, right])
        return np.column_stack([states, self._applied[left, states]]).ravel()[
            : len(maps)
        ]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._classes[code_points]
        unseen = np.flatnonzero(char_classes == Char.UNSEEN)
        for code_point in np.unique(code_points[unseen]):
            self._classes[code_point] = _classify_char(chr(code_point))
        char_classes[unseen] = self._classes[code_points[unseen]]
        return char_classes


def _classify_char(character: str) -> Char:
    """Classify a character with the pre-tokenizer, as Python's Unicode version may differ."""
    contraction_classes = {"stmd": Char.STMD, "rv": Char.RV, "e": Char.E, "l": Char.L}
    for members, char_class in {
        **contraction_classes,
        "'": Char.QUOTE,
        " ": Char.SPACE,
    }.items():
        if character in members:
            return char_class
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for sample, char_class in {
        "a": Char.LETTER,
        "1": Char.NUMBER,
        "!": Char.SYMBOL,
    }.items():
        if len(pre_tokenize(sample + character)) == 1:
            return char_class
    return Char.WHITE


class Merger(dict):
    """Maps a state plus a byte to the next state and the number of tokens emitted.

    States are multiples of 256. Transitions are compiled lazily because real text uses only a
    small fraction of them.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        super().__init__()
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges] + [
            bytes([byte]) for byte in range(256)
        ]
        self._prefixes = {
            token[:stop] for token in tokens for stop in range(1, len(token) + 1)
        }
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._states: dict[bytes, int] = {b"": 0}
        self._pending: list[bytes] = [b""]
        self._flushed: list[int] = [0]
        self._boundaries = lru_cache(maxsize=1 << 16)(self._find_boundaries)

    def count(self, word: bytes) -> int:
        """Count the tokens emitted while reading ``word``, plus those flushed at its end."""
        state = total = 0
        for byte in word:
            state, emitted = self[state + byte]
            total += emitted
        return total + self._flushed[state >> 8]

    def __missing__(self, key: int) -> tuple[int, int]:
        # The token containing the last byte must start where the remaining text is a token prefix,
        # and earlier bytes merge independently. A boundary common to all such candidates is final.
        text = self._pending[key >> 8] + bytes([key & 0xFF])
        starts = (start for start in range(len(text)) if text[start:] in self._prefixes)
        final_mask = reduce(and_, (self._boundaries(text[:start]) for start in starts))
        pending = text[final_mask.bit_length() - 1 :]
        emitted = final_mask.bit_count() - 1
        if len(self) >= _MAX_TRANSITIONS:
            self._reset()
            return self._state_of(pending), emitted
        return self.setdefault(key, (self._state_of(pending), emitted))

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
            self._flushed.append(self._boundaries(pending).bit_count() - 1)
        return self._states[pending]

    def _find_boundaries(self, text: bytes) -> int:
        """Return a bitmask of the offsets at which a token of ``text`` starts or ends."""
        tokens = merge_pairs(text, lambda left, right: self._ranks.get((left, right)))
        return sum(1 << offset for offset in accumulate(map(len, tokens), initial=0))


@cache
def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes: visible bytes are unchanged, others start at U+0100."""
    visible = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | dict(enumerate(remapped, start=256))


class TokenCounter:
    """Counts tokens with a splitter and a merger built from a ``tokenizers`` JSON definition.

    Raises:
        ValueError: The definition does not describe a plain byte-level BPE tokenizer.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        _require_plain_byte_level(tokenizer)
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        byte_map = _build_char_to_byte_map()
        self._merger = Merger(
            [
                tuple(part.translate(byte_map).encode("latin-1") for part in pair)
                for pair in merges
            ]
        )
        self._splitter = Splitter()
        special_tokens = [
            token["content"].encode() for token in tokenizer["added_tokens"]
        ]
        longest_first = sorted([*special_tokens, _SPECIAL], key=len, reverse=True)
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)))

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each of the UTF-8 ``texts``."""
        texts = [self._specials.sub(_SPECIAL, text) + _END for text in texts]
        data = b"".join(texts)
        offsets = np.append(self._splitter.word_starts(data), len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        words = words.dictionary_encode()
        counts = np.fromiter(
            map(self._merger.count, words.dictionary.to_pylist()), np.int64
        )
        token_offsets = lengths_to_offsets(counts[words.indices.to_numpy()])
        first_words = np.searchsorted(
            offsets, lengths_to_offsets([len(text) for text in texts])
        )
        # Subtract the end-of-text sentinel, which was counted as a token.
        return np.diff(token_offsets[first_words]) - 1


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or re.search(r"\s", token["content"])
            for token in tokenizer["added_tokens"]
        )
    ):
        raise ValueError("only a plain byte-level BPE tokenizer can be compiled")


@lru_cache(maxsize=1)
def compiled(definition: str) -> TokenCounter:
    """Return the counter for ``definition``, cached on each worker across tasks."""
    return TokenCounter(definition)
