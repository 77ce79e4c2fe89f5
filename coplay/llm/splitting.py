"""Pre-tokenization: split texts into the pieces that byte-pair encoding (BPE) processes independently."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from coplay.llm.texts import (
    UTF8_CONTINUATIONS,
    TextBatch,
    all_bytes_but,
    byte_strings,
    lengths_to_offsets,
)

# Pre-tokenization pattern used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added after Unicode 16. tiktoken classifies them as neither,
# and token ids must not depend on the version of the regex module.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

# Character classes. _END marks the separator that follows each text.
_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)


class StandardSplitter:
    """Vectorized ``SPLIT_PATTERN`` pre-tokenizer that finds boundaries from the classes of adjacent characters."""

    def __init__(self):
        all_chars = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self.kinds = np.full(len(all_chars), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self.kinds[match.start() : match.end()] = char_class
        for endpoints in (span.split("-") for span in _AFTER_UNICODE_16):
            self.kinds[int(endpoints[0], 16) : int(endpoints[-1], 16) + 1] = _OTHER

    def __call__(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces in order, and offsets giving each text's first piece followed by the total piece count."""
        code_points = np.frombuffer(
            texts.joined.decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero(texts.mask(all_bytes_but(UTF8_CONTINUATIONS)))
        char_classes = self.kinds.take(code_points)
        char_classes[byte_offsets.searchsorted(texts.bounds[1:] - 1)] = _END

        is_piece_start = np.append(True, char_classes[1:] != char_classes[:-1]) & (
            char_classes != _END
        )
        # The last whitespace character before non-whitespace is its own piece, unless it is a space, which joins the next.
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
        )
        is_piece_start[last_space] = True
        is_piece_start[last_space + 1] = code_points[last_space] != ord(" ")
        apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            match_ends = matches + len(suffix) + 1
            is_piece_start[matches + 1], is_piece_start[match_ends] = (
                False,
                char_classes[match_ends] != _END,
            )

        starts = byte_offsets[is_piece_start]
        bounds = starts.searchsorted(texts.bounds)
        data = b"".join(texts.values)
        separators_before = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return (
            byte_strings(data, np.append(starts - separators_before, len(data))).cast(
                pa.binary()
            ),
            bounds,
        )


@dataclass(frozen=True)
class PatternSplitter:
    """Regex pre-tokenizer for vocabularies with a custom split pattern, which must have no capturing groups."""

    pattern: str

    def __call__(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        splits = [
            pa.array(regex.findall(self.pattern, value.decode()), pa.string())
            for value in texts.values
        ]
        return pa.concat_arrays(splits).cast(pa.binary()), lengths_to_offsets(
            [len(pieces) for pieces in splits]
        )
