"""Byte-level BPE token ids of whole texts, fast on large corpora.

Such a tokenizer never joins a word with the white space after it, so a text is cut before the last
white-space character ahead of each word, and every distinct piece is encoded once per worker.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyagain.llm import words

#: White space beyond ASCII; a text that holds any is encoded in one piece.
_WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library, which then works on the calling thread alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Encoder:
    """Token ids of texts by a byte-level BPE tokenizer, as the library gives them for each whole text.

    The string of a special token in a text becomes that token, which is the library's default.
    """

    def __init__(self, tokenizer, memory: int = 48 << 20):
        self.tokenizer = tokenizer
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.memo = words.Memo(np.uint32, memory)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of a string column: (first row, ids of all its texts, where each text's ids start)."""
        wide = pc.match_substring_regex(column, _WIDE_SPACE).fill_null(False).to_numpy(zero_copy_only=False)
        for row, raw, offsets in words.text_runs(column):
            n = len(offsets) - 1
            if not len(raw):
                yield row, np.zeros(0, np.uint32), np.zeros(n + 1, np.int64)
                continue
            space = words.is_space(raw)
            cut = np.zeros(len(raw), dtype=bool)
            cut[:-1] = space[:-1] & ~space[1:]
            for i in np.flatnonzero(wide[row : row + n]):
                cut[offsets[i] : offsets[i + 1]] = False
            text = raw.tobytes()
            for special in self.special:  # white space before it belongs to the text ahead of it
                at = text.find(special)
                while at >= 0:
                    cut[max(0, at - 1)] = False
                    at = text.find(special, at + 1)
            inner = offsets[1:-1]
            cut[inner[inner < len(raw)] - 1] = False
            cut[offsets[:-1][offsets[:-1] < len(raw)]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(raw))
            keys, first, back = np.unique(words.span_hashes(raw, starts, ends, words.EXACT), return_index=True, return_inverse=True)

            def make(new, text=text, starts=starts, ends=ends, first=first):
                ids, lengths = array("I"), []
                for a in range(0, len(new), 4096):  # the library's result objects are large
                    spans = [text[starts[i] : ends[i]].decode() for i in first[new[a : a + 4096]]]
                    for found in self.tokenizer.encode_batch_fast(spans, add_special_tokens=False):
                        ids.extend(found.ids)
                        lengths.append(len(found))
                return np.frombuffer(ids, np.uint32), np.array(lengths, np.int64)

            at, lengths = self.memo.find(keys, make)
            at, lengths = at[back], lengths[back]
            until = np.concatenate(([0], np.cumsum(lengths)))
            yield row, words.take_ranges(self.memo.pool, at, lengths), until[np.searchsorted(starts, offsets)]


def encoder(path: str, memory: int = 48 << 20) -> Encoder:
    """One encoder per tokenizer file and Python worker; ``memory`` bounds the bytes of what it remembers."""
    return words.kept_in_worker(f"tokens {path} {memory}", lambda: Encoder(load_tokenizer(path), memory))


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a run with ``end_id`` after each text, and the new bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
