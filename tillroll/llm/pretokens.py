"""Splitting texts into pre-tokens exactly as a tokenizers file splits them.

Python's regular expressions are several times faster than asking the library,
but know newer characters. They are used only for texts whose characters have
kept their classes since Unicode 3.2; the library splits all others.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby

import regex
from tokenizers import Tokenizer

#: How the ByteLevel pre-tokenizer splits texts: contractions, words, numbers, other signs, white space.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _unsettled() -> re.Pattern[str]:
    """Matches a character that Unicode 3.2 did not have, or that is beyond its first 65,536."""
    known = (c for c in range(0x10000) if unicodedata.ucd_3_2_0.category(chr(c)) not in ("Cn", "Cs", "Co"))
    runs = ([c for _, c in run] for _, run in groupby(enumerate(known), lambda x: x[1] - x[0]))
    return re.compile("[^%s]" % "".join(f"\\u{r[0]:04x}-\\u{r[-1]:04x}" for r in runs))


UNSETTLED = _unsettled()


@lru_cache(maxsize=4)
def load(tokenizer_file: str) -> Tokenizer:
    """The tokenizer of a file, without its truncation and padding; one for all tasks of a worker.

    A Spark task has one core, so the library starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def splitter(tokenizer_file: str) -> Callable[[str], list[str]]:
    """A function from a text (or a part between special strings) to its normalised pre-tokens.

    Fast for files whose pre-tokenizer is ByteLevel, or splits by one pattern after
    composing, lower-casing and joining white space; other files use the library throughout.
    """
    tokenizer = load(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        config = json.load(file)
    steps = config["pre_tokenizer"].get("pretokenizers", [config["pre_tokenizer"]])
    changes = [step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])]
    lower = changes == ["NFC", "Replace", "Lowercase"]
    pattern = None
    if steps[0]["type"] == "Split" and steps[0]["invert"] and lower:
        pattern = steps[0]["pattern"]["Regex"]
    elif steps[0] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} and not config["normalizer"]:
        pattern = BYTE_LEVEL
    find = pattern and regex.compile(pattern).findall

    def split(text: str) -> list[str]:
        if find and not UNSETTLED.search(text):
            if not lower:
                return find(text)
            if "Σ" not in text:  # Python lower-cases a final sigma in its own way
                return find(unicodedata.normalize("NFC", text).lower())
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    return split


def special_strings(tokenizer: Tokenizer) -> dict[str, int]:
    """The strings that are tokens of their own wherever a text holds them."""
    return {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}


def cut_at(strings: dict[str, int]) -> Callable[[str], list[str]]:
    """A function that cuts a text at these strings: every second part is one of them."""
    return re.compile("(%s)" % "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) if strings else "(?!)()").split
