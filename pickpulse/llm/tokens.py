"""Fast batch encoding with a byte-level BPE tokenizer file.

Byte-level BPE never merges across the start of a white-space run, nor between a letter or digit
and a full stop, so a text cut at such places has the ids of its parts. Each distinct word
is encoded once, by the tokenizers library, and the texts' ids are gathered from there.
Texts that hold an added token of the file, such as an end-of-text mark, are encoded whole.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space that is not ASCII, as RE2 has no class for it.
_WIDE = r"\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_SPACE = rf"[\s\v\x1c-\x1f{_WIDE}]"
_STOPS = ".,;:!?"


class Encoded(NamedTuple):
    """The ids of all texts of a batch, one after another, and their n + 1 bounds."""

    ids: np.ndarray
    bounds: np.ndarray


def _gather(pool: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of `pool`, one after another."""
    total = np.cumsum(length)
    return pool[np.repeat(begin - (total - length), length) + np.arange(total[-1] if len(total) else 0)]


class Encoder:
    """Encodes texts; remembers up to `remembered` distinct words from one batch to the next."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        # Spark runs a task per core already; the library's threads would each hold memory of their own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.size, self.remembered = self.tokenizer.get_vocab_size(), remembered
        self.opens = np.zeros(self.size, dtype=bool)
        for token, at in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.opens[at] = token.startswith("Ġ")  # how byte-level vocabularies write a space
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # a space after other white space may not be a cut, and an added token has an id of its own
        self.uncut = "|".join([_SPACE + " ", *added])
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.pool, self.begin, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _each(self, texts: list[str], group: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts and their number for each; the library's bulky results live for one group only."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for at in range(0, len(texts), group):
            for found in self.tokenizer.encode_batch_fast(texts[at : at + group], add_special_tokens=False):
                ids.append(np.array(found.ids, dtype=np.uint32))
                lengths.append(len(ids[-1]))
        return np.concatenate(ids), np.array(lengths, dtype=np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode new words, each with a space before it."""
        lone = pc.or_(pc.equal(pc.binary_length(words), 0), pc.match_substring_regex(words, _SPACE + "$"))
        joined, apart = words.filter(pc.invert(lone)).to_pylist(), words.filter(lone)
        runs = [" " + " ".join(joined[at : at + 1024]) for at in range(0, len(joined), 1024)]
        pool, _ = self._each(runs, 8)
        more, lengths = self._each([" " + word.as_py() for word in apart])
        begin = np.flatnonzero(self.opens[pool])
        length = np.diff(np.append(begin, len(pool)))
        old = len(self.pool)
        self.begin = np.concatenate([self.begin, old + begin, old + len(pool) + np.cumsum(lengths) - lengths])
        self.length = np.concatenate([self.length, length, lengths])
        self.pool = np.concatenate([self.pool, pool, more])
        self.words = pa.concat_arrays([self.words, words.filter(pc.invert(lone)), apart])

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct parts with a space before them: pool, begins and lengths."""
        words = pc.utf8_rtrim(parts, characters=_STOPS)
        words = pc.if_else(pc.utf8_is_alnum(pc.utf8_slice_codeunits(words, -1)), words, parts)
        cut = pc.not_equal(pc.binary_length(words), pc.binary_length(parts)).to_numpy(zero_copy_only=False)
        stops = np.zeros(len(parts), dtype=np.int64)
        ending = parts.filter(pa.array(cut))
        kinds = pc.replace_substring_regex(ending, rf"(?s)^.*[^{_STOPS}]", "").dictionary_encode()
        stops[cut] = kinds.indices.to_numpy() + 1
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            if len(self.words) > self.remembered:
                self._forget()
                self._learn(words.unique())
            else:
                self._learn(words.filter(at.is_null()).unique())
            at = pc.index_in(words, value_set=self.words)
        at = at.to_numpy()
        ends, end_lengths = self._each(["", *kinds.dictionary.to_pylist()])
        end_begin = len(self.pool) + np.cumsum(end_lengths) - end_lengths
        length = self.length[at] + end_lengths[stops]
        pool = _gather(
            np.concatenate([self.pool, ends]), np.column_stack([self.begin[at], end_begin[stops]]).ravel(),
            np.column_stack([self.length[at], end_lengths[stops]]).ravel(),
        )
        return pool, np.cumsum(length) - length, length

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of whole texts, none added before or after them; a null text is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return Encoded(np.zeros(0, np.uint32), np.zeros(1, np.int64))
        odd = pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False).astype(bool)
        pieces = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        bounds, flat = pieces.offsets.to_numpy(), pieces.flatten()
        bounds = bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)
        coded = flat.dictionary_encode()
        pool, begin, length = self._parts(coded.dictionary)
        which = coded.indices.to_numpy()
        begins, lengths = begin[which], length[which]
        firsts, first_lengths = self._each(flat.take(pa.array(bounds[:-1])).to_pylist())
        begins[bounds[:-1]], lengths[bounds[:-1]] = len(pool) + np.cumsum(first_lengths) - first_lengths, first_lengths
        ids = _gather(np.concatenate([pool, firsts]), begins, lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        if not odd.any():
            return Encoded(ids, ends)
        others, other_lengths = self._each(texts.filter(pa.array(odd)).to_pylist(), 8)
        begin, length = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        begin[~odd], length[~odd] = ends[:-1], np.diff(ends)
        begin[odd], length[odd] = len(ids) + np.cumsum(other_lengths) - other_lengths, other_lengths
        return Encoded(_gather(np.concatenate([ids, others]), begin, length), np.concatenate([[0], np.cumsum(length)]))
