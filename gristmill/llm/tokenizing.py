"""Token ids of many texts at once, with a tokenizer file of the tokenizers library.

Byte-level tokenizers split a text into words, marks and space before they look
at pieces of words, and the places named in ``_cuts`` always lie between two of
these.  So a text can be cut there and each different stretch encoded once,
which gives the ids of the whole text at a fraction of the work.  The names of
added tokens, such as <|endoftext|>, have ids of their own and are never cut.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from gristmill.llm.words import Texts

#: Bytes of memory for the stretches that a worker remembers before it starts over.
REMEMBERED = 128 << 20
#: Stretches encoded at once; the library takes far more memory for each than its ids do.
AT_ONCE = 4096

# Kinds of bytes: 1 for ASCII letters, 2 for ASCII marks, 3 for digits and the
# apostrophe (which can begin an ending such as 's), 0 for all others.
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = 2
_KIND[[*range(0x30, 0x3A), 0x27]] = 3
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1


class Encoder:
    """Encodes blocks of texts and remembers the ids of stretches seen before.

    Without ``names``, the names of special tokens are read as plain text.
    """

    def __init__(self, definition: str, names: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not names
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()] if names else []
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end_id`` after each, and the number of ids per text."""
        data, offsets = texts
        begins = _cuts(data)
        self._join_added(data, begins)
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins[:-1])
        bounds = np.append(starts, len(data)).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        parts = parts.dictionary_encode()
        ids = self._ids_of(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The end of each text counts as one more stretch.
        text_ends = np.searchsorted(starts, offsets[1:])
        order = np.insert(parts.indices.to_numpy(), text_ends, len(ids))
        out = pa.array([*ids, array("I", [end_id]).tobytes()], pa.large_binary()).take(pa.array(order))
        _, ends, found = out.buffers()
        ends = np.frombuffer(ends, np.int64)[text_ends + np.arange(1, len(text_ends) + 1)] // 4
        return np.frombuffer(found, np.uint32)[: ends[-1]], np.diff(ends, prepend=0)

    def _join_added(self, data: np.ndarray, begins: np.ndarray) -> None:
        """Take back cuts in the names of added tokens and next to them, as some take in the space around."""
        text = data.tobytes()
        for name in self.added:
            at = text.find(name)
            while at >= 0:
                begins[max(at - 1, 0) : at + len(name) + 2] = False
                at = text.find(name, at + 1)

    def _ids_of(self, stretches: list[bytes]) -> list[bytes]:
        """The ids of each stretch as 32-bit numbers."""
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        new = [s for s in stretches if s not in self.known]
        for k in range(0, len(new), AT_ONCE):
            some = new[k : k + AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([s.decode() for s in some], add_special_tokens=False)
            self.known.update(zip(some, (array("I", e.ids).tobytes() for e in encoded)))
        self.size += sum(map(len, new)) * 3 + len(new) * 180  # about a third as many ids as bytes, and what Python adds
        return [self.known[s] for s in stretches]


def _cuts(data: np.ndarray) -> np.ndarray:
    """True where a new stretch can begin; one entry more than ``data``.

    These are a space between two visible characters, the places before and
    after a line feed between two, and the places between a letter and a mark.
    Characters outside ASCII count as neither, but for the letters from U+00C0
    to U+00FF: others can be spaces.
    """
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # the signs for times and divided by
    kind[lead + 1] = kind[lead + 2] = 1
    begins = np.zeros(len(data) + 1, bool)
    pair = kind[:-1] * 4 + kind[1:]
    begins[:] = (pair == 1 * 4 + 2) | (pair == 2 * 4 + 1)
    for space in (0x20, 0x0A):
        at = np.flatnonzero(data == space)
        at = at[(kind[at] > 0) & (kind[at + 2] > 0)]
        begins[at] = True
    begins[at + 1] = True
    return begins


@lru_cache(maxsize=1)
def encoder(definition: str, names: bool = True) -> Encoder:
    """The worker's encoder for a tokenizer definition, kept from task to task."""
    return Encoder(definition, names)


def forget() -> None:
    """Free the worker's encoder, for tasks that come after all encoding."""
    encoder.cache_clear()
    pa.default_memory_pool().release_unused()


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text, which travels with the tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
