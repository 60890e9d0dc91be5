"""Unigram segmentation of text over a fixed piece vocabulary, held in a double-array trie.

Many strings are walked through the trie at once: each has one state number, and a step is two array
look-ups. The same lattice of pieces serves the best segmentation (here) and sums over all
segmentations (``language``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from buyagain.llm import words

MARKER = "▁"
SPACE = b" "
#: Bytes of the strings that are segmented together.
TOGETHER = 1 << 20
#: Strings of more bytes are cut where no piece reaches across.
LONG = 32


class PieceTrie:
    """Byte trie of pieces in three arrays.

    The child of state s for a byte is t = base[s] + byte, if owner[t] is s. number[t] is the number of
    the piece that ends in t, or -1.
    """

    def __init__(self, pieces: dict[bytes, int]):
        below: list[dict[int, int]] = [{}]
        ends = {}
        for piece, number in pieces.items():
            node = 0
            for byte in piece:
                if byte not in below[node]:
                    below[node][byte] = len(below)
                    below.append({})
                node = below[node][byte]
            ends[node] = number
        # Widest nodes take their places first; those with one child fill the gaps that are left.
        room = 8 * len(below) + 4096
        taken, base, start, free = np.zeros(room, dtype=bool), {}, 1, 256
        for node in sorted(range(len(below)), key=lambda x: -len(below[x])):
            wanted = np.fromiter(below[node], np.int64)
            if len(wanted) > 1:
                while not (fits := ~taken[start + wanted[:, None] + np.arange(512)].any(axis=0)).any():
                    start += 512
                start += int(fits.argmax())
                base[node] = start
            elif len(wanted):
                while taken[free]:
                    free += 1
                base[node] = free - int(wanted[0])
            else:
                break
            taken[base[node] + wanted] = True
        self.base, self.owner, self.number = (np.full(int(np.flatnonzero(taken)[-1:].sum()) + 257, -1, np.int32) for _ in range(3))
        state = [0] * len(below)
        for node, children in enumerate(below):  # a parent always comes before its children
            self.number[state[node]] = ends.get(node, -1)
            if children:
                self.base[state[node]] = base[node]
            for byte, child in children.items():
                state[child] = base[node] + byte
                self.owner[state[child]] = state[node]

    def pieces_from(self, raw: np.ndarray, starts: np.ndarray, at: int, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pieces that start at byte ``at`` of strings of ``size`` bytes: (end, strings that have one, piece numbers)."""
        rows, state = np.arange(len(starts)), np.zeros(len(starts), np.int32)
        for end in range(at + 1, size + 1):
            base = self.base[state]
            there = base + raw[starts[rows] + end - 1]
            live = (base >= 0) & (self.owner[there] == state)
            rows, state = rows[live], there[live]
            if not len(rows):
                return
            number = self.number[state]
            hit = number >= 0
            if hit.any():
                yield end, rows[hit], number[hit]

    def free_cuts(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places inside the strings that no piece reaches across, so that the parts can be segmented alone."""
        sizes = ends - starts
        at = words.take_ranges(np.arange(len(raw)), starts, sizes)
        limit, until = np.repeat(ends, sizes), at + 1
        rows, state, size = np.arange(len(at)), np.zeros(len(at), np.int32), 0
        while len(rows):
            base = self.base[state]
            there = base + raw[at[rows] + size]
            live = (base >= 0) & (self.owner[there] == state)
            rows, state, size = rows[live], there[live], size + 1
            hit = rows[self.number[state] >= 0]
            until[hit] = at[hit] + size
            more = at[rows] + size < limit[rows]
            rows, state = rows[more], state[more]
        return at[1:][np.maximum.accumulate(until)[:-1] <= at[1:]]


def by_size(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of strings of one length, of about ``TOGETHER`` bytes each: (length, positions)."""
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, some in zip(sizes.tolist(), np.split(order, first[1:])):
        step = max(1, TOGETHER // max(1, size))
        for a in range(0, len(some), step):
            yield size, some[a : a + step]


def read_pieces(path: str) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """Pieces of a SentencePiece model file (a space for the white-space marker), their log scores, ids of the 256 byte pieces.

    The file orders its pieces by rank and holds no probabilities, so a piece of rank r gets the
    Zipf log score -log(r + 2).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces, scores, of_byte = {}, np.zeros(len(model)), np.zeros(256, np.int64)
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        scores[i] = -np.log(2.0 - model.get_score(i))
        if model.is_byte(i):
            of_byte[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[piece.replace(MARKER, " ").encode()] = i
    return pieces, scores, of_byte


class UnigramEncoder:
    """Best-scoring segmentation of texts into pieces, and back.

    A space stands before each text, spaces belong to the pieces (the white-space marker), and a byte
    that no piece covers becomes its byte piece at ``penalty`` below the lowest score.
    """

    def __init__(self, path: str, penalty: float = 10.0):
        pieces, self.scores, self.of_byte = read_pieces(path)
        self.trie = PieceTrie(pieces)
        self.fallback = min(self.scores[i] for i in pieces.values()) - penalty
        self.bytes_of = {i: piece for piece, i in pieces.items()} | {int(i): bytes([b]) for b, i in enumerate(self.of_byte)}
        self.memo = words.Memo(np.uint32)

    def segment(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of every string, one after the other, and how many each has."""
        found, counts = [], np.zeros(len(starts), np.int64)
        for size, some in by_size(lengths):
            begin, m = starts[some], len(some)
            score = np.full((size + 1, m), -np.inf)
            score[0] = 0
            back, piece = np.zeros((size + 1, m), np.int32), np.zeros((size + 1, m), np.int32)
            for at in range(size):
                byte = score[at] + self.fallback
                better = byte > score[at + 1]
                score[at + 1][better], back[at + 1][better] = byte[better], at
                piece[at + 1][better] = self.of_byte[raw[begin[better] + at]]
                for end, rows, number in self.trie.pieces_from(raw, begin, at, size):
                    total = score[at, rows] + self.scores[number]
                    better = total > score[end, rows]
                    rows = rows[better]
                    score[end, rows], back[end, rows], piece[end, rows] = total[better], at, number[better]
            rows, end = np.arange(m), np.full(m, size)
            while len(rows := rows[end[rows] > 0]):
                found.append((some[rows], -end[rows], piece[end[rows], rows]))
                end[rows] = back[end[rows], rows]
        if not found:
            return np.zeros(0, np.uint32), counts
        string, backward, ids = (np.concatenate(x) for x in zip(*found))
        np.add.at(counts, string, 1)
        return ids[np.lexsort((-backward, string))].astype(np.uint32), counts

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of a string column: (first row, piece ids of all its texts, where each text's ids start).

        No piece holds a space after another character, so a text is cut before each run of spaces and
        every distinct part is segmented once. Long parts, as in scripts without spaces, are cut further.
        Null and empty texts have no pieces.
        """
        for row, raw, offsets in words.text_runs(column):
            filled = np.diff(offsets) > 0
            raw = np.insert(raw, offsets[:-1][filled], SPACE[0])
            offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
            space = raw == SPACE[0]
            cut = space & ~np.concatenate(([False], space[:-1]))
            cut[offsets[:-1][filled]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(raw)) if len(starts) else starts
            if (long := ends - starts > LONG).any():
                starts = np.union1d(starts, self.trie.free_cuts(raw, starts[long], ends[long]))
                ends = np.append(starts[1:], len(raw))
            keys, first, again = np.unique(words.span_hashes(raw, starts, ends, words.EXACT), return_index=True, return_inverse=True)
            at, n = self.memo.find(keys, lambda new: self.segment(raw, starts[first[new]], (ends - starts)[first[new]]))
            at, n = at[again], n[again]
            until = np.concatenate(([0], np.cumsum(n)))
            yield row, words.take_ranges(self.memo.pool, at, n), until[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes of a text from its piece ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:]
