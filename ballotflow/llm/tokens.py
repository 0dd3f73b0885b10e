"""Token ids of whole text columns."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from ballotflow.llm import wordscan

#: Words whose ids a task remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 500_000


def tokenizer_text(path: str | None, name: str) -> str:
    """A tokenizer file's content; ``path`` defaults to ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Only right for tokenizers that drop white space and never join words
    across it. Special tokens in a text count as ordinary text on request.
    """

    def __init__(self, definition: str, plain_specials: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_specials
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each followed by ``end_id``, and the number of ids per text; null is empty."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in wordscan.slices(column):
            if len(self.place) > REMEMBERED_WORDS:
                self._forget()
            found = wordscan.words(data, offsets, wordscan.NOT_BLANK)._replace(data=data)
            names, first, which = np.unique(wordscan.word_hashes(found), return_index=True, return_inverse=True)
            names = names.tolist()
            new = [i for i, x in enumerate(names) if x not in self.place]
            if new:
                texts = [data[found.start[k]:found.end[k]].tobytes().decode("utf-8", "replace") for k in first[new].tolist()]
                encoded = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
                self.place |= {names[i]: len(self.place) + k for k, i in enumerate(new)}
                self.ids = np.concatenate([self.ids, np.array([i for x in encoded for i in x], dtype=np.uint32)])
                self.start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(x) for x in encoded])])
            place = np.array([self.place[x] for x in names], dtype=np.int64)[which]
            size = self.start[place + 1] - self.start[place]
            # Every word's ids go behind those before it and the end ids of earlier texts.
            text = np.repeat(np.arange(len(offsets) - 1), found.counts)
            at = np.cumsum(size) - size + text
            out = np.full(size.sum() + len(offsets) - 1, end_id, dtype=np.uint32)
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(at, size) + inner] = self.ids[np.repeat(self.start[place], size) + inner]
            ids.append(out)
            counts.append(np.bincount(text, weights=size, minlength=len(offsets) - 1).astype(np.int64) + 1)
        return np.concatenate(ids), np.concatenate(counts)
