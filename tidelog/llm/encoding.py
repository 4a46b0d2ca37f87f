"""Token ids of whole texts by a public tokenizer, at the price of one encoding per distinct word.

A tokenizer never joins characters across the start of a run of white space, nor across the
end of a run of letters before a punctuation mark. So the ids of a text are the ids of its
parts, one after the other. Words repeat: a worker keeps the parts it has met and runs the
tokenizer itself only for new ones.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidelog.llm.words import split_words

#: White space before a space: the two belong to one run, so no cut may be made between them.
SPACE_IN_RUN = "[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000] "
BEFORE_RUN = re.compile(r"(?<=\S) ")
STEM = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-`{-~].*)", re.DOTALL)


class _Parts(dict):
    """Packed ids by text part; a new part is encoded when it is asked for."""

    def __init__(self, tokenizer: Tokenizer, lead: str, tails: _Parts | None = None):
        super().__init__()
        self.tokenizer, self.lead, self.tails = tokenizer, lead, self if tails is None else tails

    def __missing__(self, part: str) -> bytes:
        if cut := STEM.fullmatch(part):
            return self[cut[1]] + self.tails[cut[2]]
        packed = self[part] = np.array(self.tokenizer.encode(self.lead + part, add_special_tokens=False).ids,
                                       dtype="<u4").tobytes()
        return packed


class TextEncoder:
    """Encodes batches of texts with one tokenizer; ``keep`` bounds the remembered parts.

    The names of special tokens inside a text are ordinary text: no document can forge an
    end-of-document id.
    """

    def __init__(self, tokenizer_json: str, keep: int = 600_000):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = ids(" a b") == ids("a") + ids("b")
        self.first = _Parts(tokenizer, "")
        self.later = self.first if self.drops_space else _Parts(tokenizer, " ", self.first)
        self.keep = keep
        self.highest_id = max(tokenizer.get_vocab().values(), default=0)

    def encode(self, text: str) -> bytes:
        """The ids of one text, packed as little-endian unsigned 32-bit integers."""
        parts = BEFORE_RUN.split(text)
        return self.first[parts[0]] + b"".join(map(self.later.__getitem__, parts[1:]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts (one entry more than texts)."""
        if len(self.first) + len(self.later) * (self.later is not self.first) > self.keep:
            self.first.clear()
            self.later.clear()
        if self.drops_space:
            codes, starts, distinct = split_words(texts)
            packed = list(map(self.first.__getitem__, distinct.to_pylist()))
        else:
            codes, starts, packed = self._spaced_parts(texts)
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        ends = np.concatenate([[0], np.cumsum(sizes)])
        by_part = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype="<u4")))
        ids = by_part.take(pa.array(codes)).flatten().to_numpy()
        return ids, np.concatenate([[0], np.cumsum(sizes[codes])])[starts]

    def _spaced_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Codes of the parts, cut before single spaces, and each code's ids. A text's first part
        has no space before it; a text with longer runs of white space is one part."""
        whole = pc.match_substring_regex(texts, SPACE_IN_RUN)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        coded = parts.flatten().dictionary_encode()
        starts = parts.offsets.to_numpy().astype(np.int64)
        starts = starts - starts[0]
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = coded.dictionary.take(pa.array(codes[starts[:-1]])).to_pylist()
        packed = list(map(self.later.__getitem__, coded.dictionary.to_pylist()))
        codes[starts[:-1]] = len(packed) + np.arange(len(texts))
        runs = {i: texts[i].as_py() for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False))}
        packed += [self.encode(runs[i]) if i in runs else self.first[part] for i, part in enumerate(firsts)]
        return codes, starts, packed


@lru_cache(maxsize=4)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this worker process, kept between its tasks."""
    return TextEncoder(tokenizer_json)
