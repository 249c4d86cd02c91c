"""Pre-tokenization for byte-level BPE, with exactly the same word boundaries as ``tiktoken``.

Each regex engine has its own Unicode version, so they disagree on whether recently added characters
are letters or digits. For texts with such ambiguous characters, boundaries are found on a copy in
which each is replaced by a placeholder that all versions classify the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from playtally.llm.tasks import SLICE_BYTES

# A placeholder for each class that grows with Unicode, and a code point that will never be in any.
_CLASS_REPRESENTATIVES = {r"\p{L}": "\u4e00", r"\p{N}": "\u0660"}
_UNASSIGNED = "\uffff"


class PreTokenizer:
    """Splits texts into words by matching a regex ``pattern``.

    Raises:
        ValueError: The pattern has capturing groups.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._stand_ins = str.maketrans(_stand_ins())
        self._disputed = f"[{_UNASSIGNED}{''.join(_stand_ins())}]"

    def split(self, texts: pa.Array) -> tuple[list[int], list[pa.Array]]:
        """Split a slice of texts, returning the word count per text and all words in order."""
        texts = texts.cast(pa.large_string())
        ambiguous_mask = pc.match_substring_regex(texts, self._disputed).to_pylist()
        if pc.binary_length(texts[0]).as_py() > SLICE_BYTES:
            words = self._words(texts[0].as_py(), ambiguous_mask[0])
            chunks = [
                pa.array(batch, pa.large_binary()) for batch in batched(words, 1 << 18)
            ]
            return [sum(map(len, chunks))], chunks
        chunks = []
        for text, is_ambiguous in zip(texts.to_pylist(), ambiguous_mask):
            words = (
                self._words(text, True) if is_ambiguous else self._pattern.findall(text)
            )
            chunks.append(pa.array(words, pa.large_binary()))
        return [len(chunk) for chunk in chunks], [pa.concat_arrays(chunks)]

    def _words(self, text: str, is_ambiguous: bool) -> Iterator[str]:
        matches = self._pattern.finditer(
            text.translate(self._stand_ins) if is_ambiguous else text
        )
        return (text[match.start() : match.end()] for match in matches)


@cache
def _stand_ins() -> dict[str, str]:
    """Map each character the engines disagree on to a placeholder from its ``tiktoken`` class."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only, tiktoken_only = {}, {}
    for pattern, placeholder in _CLASS_REPRESENTATIVES.items():
        # An encoding skips text its pattern does not match, so this one enumerates the class.
        probe = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(bytes(probe.encode_ordinary(all_chars)).decode())
        regex_chars = set(regex.findall(pattern, all_chars))
        regex_only |= dict.fromkeys(regex_chars - tiktoken_chars, _UNASSIGNED)
        tiktoken_only |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return dict(sorted((regex_only | tiktoken_only).items()))
