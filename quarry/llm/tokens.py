"""Token ids of whole texts, with the ids of repeated pieces kept per worker.

A text is cut before runs of white space. The byte-level and word-level
tokenizers in use never form a token across such a cut, so the pieces' ids
joined together are the text's ids. Cuts and hashes come from the raw UTF-8
bytes; only pieces that the worker does not know yet become Python strings.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from quarry.llm.words import NOT_SPACE, mix, power_tables, ragged

#: Last bytes of the non-ASCII characters with the Unicode property White_Space.
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces kept per worker; all are dropped when there are more.
KEPT = 1_500_000
#: New pieces that are tokenized at a time; the model's own results take far more memory than their ids.
LEARNED = 10_000
#: Longer pieces are tokenized anew each time.
LONG = 64
#: Places of the worker's table of known pieces; a later piece takes the place of an earlier one.
PLACES = 1 << 22

_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE_ENDS = np.array([int.from_bytes(c.encode()[-3:].rjust(3, b"\0"), "big") for c in WIDE_SPACES])


def find_pieces(text: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """``(pieces, hashes, rows)``: the column's pieces, their hashes, and each row's first piece.

    A piece starts at each row's start and at each ASCII white space that follows a
    character other than white space. NULL texts have no pieces.
    """
    text = pa.compute.fill_null(text.cast(pa.large_string()), "")
    edges = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    solid = NOT_SPACE[data]
    cuts = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
    wide = np.flatnonzero(data[cuts - 1] >= 0x80)
    if len(wide):
        # the character before such a cut has two bytes or more; a third one lies before it
        at = cuts[wide]
        two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
        three = data[np.maximum(at - 3, 0)].astype(np.int64) << 16 | two
        cuts = np.delete(cuts, wide[np.isin(two, _SPACE_ENDS) | np.isin(three, _SPACE_ENDS)])
    first = np.zeros(len(data) + 1, bool)
    first[cuts] = True
    first[edges] = True
    first[-1] = False
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    power, inverse = power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, hashes, np.searchsorted(starts, edges)


class Tokenizer:
    def __init__(self, path: str):
        from tokenizers import Tokenizer as Model

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Model.from_file(path)
        self.model.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(PLACES, np.uint64)
        self.slot = np.zeros(PLACES, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def learn(self, pieces: list[str]) -> None:
        """Append the pieces' ids to those kept."""
        ids, sizes = [], []
        for begin in range(0, len(pieces), LEARNED):
            some = pieces[begin : begin + LEARNED]
            found = self.model.encode(some, is_pretokenized=True, add_special_tokens=False)
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
            ids.append(np.array(found.ids, np.uint32))
            del found
        self.ids = np.concatenate([self.ids, *ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, text: pa.Array) -> list[np.ndarray]:
        """Ids of each text of a string column; NULL counts as empty."""
        if len(self.starts) > KEPT:
            self.forget()
        pieces, hashes, rows = find_pieces(text)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        at = self.slot[place].astype(np.int64)
        long = np.diff(np.frombuffer(pieces.buffers()[1], np.int64)) > LONG
        new = np.flatnonzero((self.known[place] != hashes) & ~long)
        long = np.flatnonzero(long)
        if len(new) or len(long):
            _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            n = len(self.starts) - 1
            at[new] = n + which
            at[long] = n + len(one) + np.arange(len(long))
            self.learn(pieces.take(pa.array(np.concatenate([new[one], long]))).to_pylist())
            self.slot[place[new]] = at[new]
            self.known[place[new]] = hashes[new]
        size = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[ragged(self.starts[at], size)]
        cuts = ends[rows]
        return [ids[i:j] for i, j in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    """The worker's tokenizer for a vocabulary file, kept between tasks."""
    return Tokenizer(path)


def drop_tokenizers() -> None:
    """Free the worker's tokenizers and the pieces they know, for a task that needs the memory and no tokens."""
    load.cache_clear()


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
