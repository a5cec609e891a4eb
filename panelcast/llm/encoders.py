"""Token ids of many texts at once, equal to those of the vocabulary's own library.

A vocabulary in the `tokenizers` format is read as text, so that tasks can get it by
broadcast. Rare texts that the fast ways don't cover go through the library itself.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The splitting search keeps a state for each blank of a run; longer runs are left to the library.
_BLANKS = re.compile(r"\s{50000}")
#: Stands for the end of a word inside a byte string; no UTF-8 text has this byte.
WORD_END = b"\xff"
#: A word whose normal form and parts are plain: letters of western Europe, then marks.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿŒœ]{1,60})([.,;:!?]{0,8})")
#: A task forgets its words when it holds more than so many.
HELD = 1 << 20


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as they are and other bytes as the letters from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary_bytes(model: str) -> dict[bytes, int]:
    """The ids of a vocabulary by their bytes, without added tokens; `</w>` becomes WORD_END."""
    parts, letters = json.loads(model), _byte_of_letter()
    suffix = parts["model"].get("end_of_word_suffix") or None
    added, out = {x["content"] for x in parts["added_tokens"]}, {}
    for token, i in parts["model"]["vocab"].items():
        if token not in added:
            ends = suffix and token.endswith(suffix)
            out[bytes(letters[c] for c in (token[:-len(suffix)] if ends else token)) + (WORD_END if ends else b"")] = i
    return out


class ByteEncoder:
    """Encodes with a byte-level vocabulary; strings of special tokens are ordinary text unless `special` says otherwise."""

    def __init__(self, model: str, special: bool = False):
        self.ids = vocabulary_bytes(model)
        known = {x["content"]: x["id"] for x in json.loads(model)["added_tokens"]} if special else {}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ids, special_tokens=known)
        self.model, self.own = model, None

    def _slow(self, text: str) -> list[int] | None:
        """The ids of a text with a very long run of blanks; None for others."""
        if len(text) < 50_000 or not _BLANKS.search(text):
            return None
        if self.own is None:
            self.own = Tokenizer.from_str(self.model)
            self.own.encode_special_tokens = not self.fast.special_tokens_set
        return self.own.encode(text, add_special_tokens=False).ids

    def __call__(self, text: str) -> list[int]:
        return self._slow(text) or self.fast.encode(text, allowed_special="all")

    def array(self, text: str) -> np.ndarray:
        return np.array(self._slow(text) or self.fast.encode_to_numpy(text, allowed_special="all"), "<u4")


class WordEncoder:
    """Encodes with a vocabulary that drops white space, so each distinct word is encoded once."""

    def __init__(self, model: str):
        self.own = Tokenizer.from_str(model)
        self.ids = vocabulary_bytes(model)
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=self.ids, special_tokens={})._core_bpe.encode_single_piece
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids side by side."""
        ids, sizes, plain, other = array("I"), array("q"), [], []
        for word in words:
            if not (parts := _PLAIN.fullmatch(word)):
                other.append(word)
                continue
            found = self.fast(parts[1].lower().encode() + WORD_END)
            if parts[2]:
                found += self.fast(parts[2].encode() + WORD_END)
            ids.extend(found)
            sizes.append(len(found))
            plain.append(word)
        for encoded in self.own.encode_batch_fast(other, add_special_tokens=False):
            ids.extend(found := encoded.ids)
            sizes.append(len(found))
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(words))))
        self.flat = np.concatenate([self.flat, np.frombuffer(ids, np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.frombuffer(sizes, np.int64))])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts side by side, and where each text's begin and end. Null is empty."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > HELD:
            self.forget()
        self.learn([x for x in distinct if x not in self.known])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        first, size = self.ends[place], self.ends[place + 1] - self.ends[place]
        upto = np.append(0, np.cumsum(size))
        ids = self.flat[np.repeat(first - upto[:-1], size) + np.arange(upto[-1])]
        return ids, upto[np.append(0, np.cumsum(words.value_lengths().to_numpy()))]
