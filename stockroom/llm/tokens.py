"""Token ids of whole texts as little-endian 32-bit integers."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that are noted before those not seen since are forgotten; a Python worker keeps twice as many at most.
WORDS = 300_000
#: Latin letters of one code point each.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
#: ASCII marks without the apostrophe, which may start an ending such as ``'s``.
MARKS = punctuation.replace("'", "")
PLAIN = re.compile(f"^[{LETTERS}]+$")
PROBE = " One  two,three\n\t4 five'll\r\n ÉTÉ été. "


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.

    It is read once, where the job starts, and travels with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts with the tokenizers library.

    If the tokenizer drops white space, each distinct word is encoded once and
    kept, as words then don't depend on their neighbours.  Other tokenizers
    encode whole texts.  If it also takes letters in lower case and splits them from
    marks, ``Word`` and ``word,`` share the ids of ``word``, which its model finds
    without the tokenizer's normalizing and splitting.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = Tokenizer(self.tokenizer.model)
        self.spelled = self._spelled_letters()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        whole, *parts = self._encode([PROBE, *PROBE.split()])
        self.by_word = whole == b"".join(parts)

    def _spelled_letters(self) -> dict[int, str]:
        """How the model gets each letter in lower case; empty if letters can't be taken apart from marks."""
        normal, split, lower = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, LETTERS.lower()
        if not normal or not split or normal.normalize_str(LETTERS) != lower:
            return {}
        spelled = {ord(c): split.pre_tokenize_str(c)[0][0] for c in lower}
        apart = all(split.pre_tokenize_str(lower + m)[0][0] == lower.translate(spelled) for m in ["", *MARKS])
        added = [t.content.rstrip(MARKS) for t in self.tokenizer.get_added_tokens_decoder().values()]
        return spelled if apart and not any(map(PLAIN.match, added)) else {}

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        ids = [x.ids for x in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [flat[start:end] for start, end in pairwise(accumulate([4 * len(x) for x in ids], initial=0))]

    def _look_up(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of words; each distinct one is encoded once."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.recent]
        again = {w: self.older[w] for w in new if w in self.older}
        self.recent |= again
        plain, others = [], []
        for word in new:
            if word not in again:
                (plain if self.spelled and PLAIN.match(word) else others).append(word)
        self.recent.update(zip(others, self._encode(others)))
        self.recent.update(zip(plain, self._encode([w.lower().translate(self.spelled) for w in plain], self.model)))
        found = pa.array([self.recent[w] for w in distinct], pa.large_binary())
        if len(self.recent) > WORDS:
            self.recent, self.older = {}, self.recent
        return found.take(coded.indices)

    def _look_up_parts(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of distinct words, joined from those of their letters and of the marks after them."""
        letters = pc.utf8_rtrim(words, MARKS)
        plain = pc.match_substring_regex(letters, PLAIN.pattern)
        parts = [pc.if_else(plain, pc.utf8_lower(letters), words), pc.if_else(plain, pc.utf8_ltrim(words, LETTERS), "")]
        ids = self._look_up(pa.concat_arrays(parts))
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", pa.large_binary()))

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty text."""
        if not self.by_word:
            return self._encode([(t or b"").decode() for t in texts])
        split = pc.ascii_split_whitespace(pa.array([t or b"" for t in texts], pa.binary()).cast(pa.string()))
        words = split.flatten().dictionary_encode()
        ids = (self._look_up_parts if self.spelled else self._look_up)(words.dictionary).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(ends)]


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return Encoder(tokenizer)
