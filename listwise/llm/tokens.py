"""Token ids of many texts by a word-wise byte-pair vocabulary, with each distinct word encoded once.

The tokenizer drops white space and never merges across it, so the ids of a
text are those of its words in a row. Words go through ``tiktoken``, which
merges many times faster than ``tokenizers`` and gives the same ids once each
pre-token carries an end mark. Words that hold special tokens or unusual white
space are left to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from listwise.llm.text import gather_ranges, split_words

END, SEP = "\x01", "\x02"
WORD_END = "</w>"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write a byte as its Latin-1 character if that is printable, and
    the others in order as the characters from 256 on."""
    printable = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _joined(words: pa.Array, separator: str) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), separator)[0].as_py()


class WordEncoder:
    """Encodes texts by the vocabulary file at ``path``."""

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self._pre_token = pattern
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._unusual = "|".join([r"[\x00-\x1f\x7f-\xa0\p{Z}]", *special])
        vocabulary = spec["model"]["vocab"]
        merged = ["".join(m if isinstance(m, list) else m.split(" "))
                  for m in spec["model"]["merges"]]
        symbols = _byte_of_symbol()
        ranked = [s + WORD_END for s in symbols] + list(symbols) + merged
        ranks = {}
        for token in ranked:  # the end mark joins the last byte before anything else merges
            body, end = (token[:-len(WORD_END)], END) if token.endswith(WORD_END) else (token, "")
            ranks.setdefault(bytes(symbols[c] for c in body) + end.encode(), len(ranks))
        self._id_of_rank = np.fromiter((vocabulary[t] for t in dict.fromkeys(ranked)), np.uint32)
        self._ends = np.fromiter((t.endswith(WORD_END) for t in dict.fromkeys(ranked)), bool)
        self._merge = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks,
                                        special_tokens={})

    def _encode_words(self, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and how many each has."""
        unusual = pc.match_substring_regex(names, self._unusual).to_numpy(zero_copy_only=False)
        usual = _joined(pc.if_else(pa.array(unusual), "", names), SEP)
        # One context-free lower-casing of all words; only the capital sigma depends on its context.
        text = unicodedata.normalize("NFC", usual).replace("Σ", "σ").lower()
        marked = pc.replace_substring_regex(pa.array(text.split(SEP)), self._pre_token,
                                            rf"\0{END}")
        ranks = np.array(self._merge.encode_ordinary(_joined(marked, "")), np.int64)
        last = np.flatnonzero(self._ends[ranks]) + 1
        pre_tokens = np.cumsum(pc.count_substring(marked, END).to_numpy())
        lengths = np.diff(np.concatenate([[0], last])[pre_tokens], prepend=0)
        ids = self._id_of_rank[ranks]
        if places := np.flatnonzero(unusual).tolist():
            rest = [e.ids for e in self._library.encode_batch(names.take(pa.array(places)).to_pylist(),
                                                              add_special_tokens=False)]
            ids = np.insert(ids, np.repeat(np.cumsum(lengths)[places], [len(r) for r in rest]),
                            np.fromiter(chain.from_iterable(rest), np.uint32))
            lengths[places] = [len(r) for r in rest]
        return ids, lengths

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token count of every word, and the bounds of each text's words."""
        codes, names, bounds = split_words(texts)
        return self._encode_words(names)[1][codes] if len(names) else codes, bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the bounds of each text's ids."""
        codes, names, bounds = split_words(texts)
        if not len(names):
            return np.zeros(0, np.uint32), bounds
        ids, lengths = self._encode_words(names)
        starts = np.cumsum(lengths) - lengths
        sizes = lengths[codes]
        return (ids[gather_ranges(starts[codes], sizes)],
                np.concatenate([[0], np.cumsum(sizes)])[bounds])
