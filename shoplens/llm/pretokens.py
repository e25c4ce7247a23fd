"""Cut texts into the pre-tokens of byte-level BPE tokenizers, for many texts at once.

The pieces are those of the public split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found from runs of one character class rather than by matching the pattern text by text. A BPE
tokenizer encodes each piece by itself, so a piece needs to be encoded only once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoplens.llm.sequences import small_batches, span_hashes, text_bytes

_LETTER, _NUMBER, _SPACE, _OTHER = 0, 1, 2, 3
#: What an apostrophe that begins a piece takes with it.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class Pretokens(NamedTuple):
    """Pieces of many texts: bytes, borders, each text's first piece (one more than texts), and hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point, as the tokenizers library sees it: Unicode tables differ in age."""
    from tokenizers.pre_tokenizers import ByteLevel

    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def kind(character: str) -> int:
        # a character joins others of its class; white space joins none of these
        joins = (of for of, other in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")) if len(cut(other + character)) == 1)
        return next(joins, _SPACE)

    out = np.empty(0x110000, dtype=np.uint8)
    out[:0x80] = [kind(chr(point)) for point in range(0x80)]
    # beyond ASCII no character joins one of another class, so neighbours in one piece are alike
    step = 0x800
    for first in (0x80, *range(step, 0xD800, step), *range(0xE000, 0x110000, step)):  # surrogates lie between
        every = "".join(map(chr, range(first, first // step * step + step)))
        for _, (start, stop) in cut(every):
            out[first + start : first + stop] = kind(every[start])
    return out


@lru_cache(maxsize=4)
def tokenizer_of(path: str):
    """The tokenizer in a ``tokenizers`` JSON file, and a pattern of the special strings it looks for."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    cut = settings["pre_tokenizer"] or {}
    if cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get("add_prefix_space") or settings["normalizer"]:
        raise ValueError(f"{path}: only byte-level tokenizers with the standard split pattern are supported")
    special = [token["content"] for token in settings["added_tokens"]]
    if any(token[flag] for token in settings["added_tokens"] for flag in ("lstrip", "rstrip", "single_word")):
        raise ValueError(f"{path}: added tokens that take in their surroundings are not supported")
    pattern = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))).encode()) if special else None
    return Tokenizer.from_file(path), pattern


def split_pretokens(texts: pa.Array, special: re.Pattern | None = None) -> Pretokens:
    """The pieces of every text; each match of ``special`` is a piece of its own."""
    data, borders = text_bytes(texts)
    parts, starts, pieces, at = [], [], 0, 0
    for batch in small_batches([pa.RecordBatch.from_arrays([texts], names=["text"])]):
        part = _split_part(batch.column("text"), special)
        starts.append(part.first[:-1] + pieces)
        parts.append((part.starts + borders[at], part.ends + borders[at], part.hashes))
        at, pieces = at + batch.num_rows, pieces + len(part.starts)
    none = np.zeros(0, dtype=np.int64)
    begin, end, hashes = (np.concatenate(each) for each in zip(*parts, strict=True)) if parts else (none, none, none)
    return Pretokens(data, begin, end, np.concatenate([*starts, [pieces]]).astype(np.int64), hashes.astype(np.uint64))


def _split_part(texts: pa.Array, special: re.Pattern | None) -> Pretokens:
    data, borders = text_bytes(texts)
    raw = data.tobytes()
    lone = np.array([m.span() for m in special.finditer(raw)] if special else [], dtype=np.int64).reshape(-1, 2)
    # a special string must lie within one text
    lone = lone[np.searchsorted(borders, lone[:, 0], side="right") == np.searchsorted(borders, lone[:, 1], side="left")]
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    kind = _classes()[points]
    count = len(points)
    if not count:
        none = np.zeros(0, dtype=np.int64)
        return Pretokens(data, none, none, np.zeros(len(borders), dtype=np.int64), none.astype(np.uint64))
    cuts = np.zeros(count + 1, dtype=bool)
    cuts[np.searchsorted(at, np.concatenate([borders, lone.ravel()]))] = True
    hard = cuts.copy()
    hard[count] = True
    run = hard.copy()
    run[1:count] |= kind[1:] != kind[:-1]
    begins = run.copy()
    heads = np.flatnonzero(run[:count])
    tails = np.flatnonzero(run[1:]) + 1  # end of each run
    # the last white space before a word stands alone, and a plain space joins the word
    spaces = (kind[heads] == _SPACE) & ~hard[tails]
    last = tails[spaces] - 1
    begins[last] = True
    joined = points[last] == 32
    begins[last[joined] + 1] = False
    # endings such as 's, where the apostrophe begins a piece
    quote = heads[(points[heads] == 39) & begins[heads] & (tails - heads == 1) & ~hard[tails]]
    padded = np.append(points, np.zeros(2, dtype=np.uint32))
    for ending in _ENDINGS:
        fits = np.ones(len(quote), dtype=bool)
        for i, letter in enumerate(ending, 1):
            fits &= padded[np.minimum(quote + i, count)] == ord(letter)
            fits &= (i == 1) | ~hard[np.minimum(quote + i, count)]
        found, quote = quote[fits], quote[~fits]
        begins[found + 1] = False
        begins[found + 1 + len(ending)] = True
    begins[count] = False
    for start, end in np.searchsorted(at, lone):
        begins[start + 1 : end] = False
    starts = np.append(at, len(data))[np.flatnonzero(begins)]
    ends = np.append(starts[1:], len(data))
    return Pretokens(data, starts, ends, np.searchsorted(starts, borders), span_hashes(data, starts, ends))
