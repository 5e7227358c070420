"""Pre-tokenize blocks of text for a byte-level BPE tokenizer.

The tokenizer splits text on special tokens, then into contractions and runs of letters, numbers,
other characters and whitespace, where a run includes one leading space. BPE merges never cross
these boundaries, so a text's token count is the sum of the token counts of its pre-tokens.
"""

import json
import re
import sys

import numpy as np
from tokenizers import Tokenizer

from cratehouse.llm.texts import TextSlices, TextBlock

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE, _SPECIAL, _TEXT_END = range(7)
_CLASS_SAMPLE_CHARS = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

# The vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = {byte: 256 + rank for rank, byte in enumerate(_UNPRINTABLE)}


class ByteLevelSplitter:
    """Vectorized pre-tokenizer built from the contents of a tokenizer's JSON file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = {token["content"].encode() for token in config["added_tokens"]}
        longest_first = sorted(map(bytes.decode, self._specials), key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def split(self, block: TextBlock) -> TextSlices:
        text = block.data.decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        offsets = np.flatnonzero(np.frombuffer(block.data + b"\n", np.int8) >= -64)
        classes = self._classify(code_points)
        text_ends = np.searchsorted(offsets, block.bounds[1:]) - 1
        special_spans = [match.span() for match in self._special_pattern.finditer(text)]
        for start, end in special_spans:
            classes[start:end] = _SPECIAL
        classes[text_ends] = _TEXT_END

        is_start = _run_starts(code_points, classes)
        is_start[[start for start, _ in special_spans]] = True
        _split_contractions(code_points, classes, is_start)
        bounds = np.flatnonzero(np.append(is_start, True))
        in_text = np.flatnonzero(classes[bounds[:-1]] != _TEXT_END)
        starts = offsets[bounds[in_text]]
        ends = offsets[bounds[in_text + 1]]
        return TextSlices(
            block.data, starts, ends - starts, np.searchsorted(starts, block.bounds)
        )

    def token_count(self, pretoken: bytes) -> int:
        if pretoken in self._specials:
            return 1
        return len(
            self._model.tokenize(
                pretoken.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Cache misses probe the tokenizer, because its Unicode tables may differ from Python's.
        """
        classes = self._classes[code_points]
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            matching_classes = (
                char_class
                for char_class, sample_char in _CLASS_SAMPLE_CHARS.items()
                if len(
                    self._pre_tokenizer.pre_tokenize_str(sample_char + chr(code_point))
                )
                == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        return self._classes[code_points]


def _run_starts(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    is_start = np.append(True, classes[1:] != classes[:-1])
    # The last whitespace character before a run is a separate pre-token, unless it is a plain
    # space, which becomes the run's prefix.
    before_run = (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
    is_start[:-1] |= before_run
    is_start[1:] &= ~(before_run & (code_points[:-1] == ord(" ")))
    return is_start


def _split_contractions(
    code_points: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(
        is_start & (code_points == ord("'")) & (classes == _OTHER)
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            indices = matches + offset
            matches = matches[
                (code_points[indices] == ord(letter)) & (classes[indices] == _LETTER)
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or "\n" in token["content"]
        for token in config["added_tokens"]
    )
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or model.get("dropout")
        or has_unsupported_tokens
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )
