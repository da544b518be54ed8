"""Token ids of many texts, each different word encoded once.

The tokenizer drops white space between words, so the ids of a text are those
of its parts between blanks, one after the other.  Within a batch Arrow finds
the different parts; the tokenizer sees a part only the first time it occurs
in a task.  A letter-only part is a single pre-token, which goes straight to
the tokenizer's model.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PARTS = 200_000  # different parts a worker remembers before it starts afresh
ENCODE_AT_ONCE = 2_000  # an encoding holds far more than its ids until it is released


class TextEncoder:
    """Encode texts with the tokenizer stored at ``path``, without special tokens.

    Works for tokenizers whose pre-tokens never span white space and leave it
    out; :func:`text_encoder` checks that on loading.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self._ids("a b\n c") != self._ids("a") + self._ids("b") + self._ids("c"):
            raise ValueError(f"{path} encodes white space; parts of a text can't be encoded alone")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, parts: list[str]) -> None:
        tokenize = self.tokenizer.model.tokenize
        rest = []
        for part in parts:
            if part.isascii() and part.isalpha():
                ids = [t.id for t in tokenize(part.lower())]
                self.known[part] = np.array(ids, "<u4").tobytes()
            else:
                rest.append(part)
        for at in range(0, len(rest), ENCODE_AT_ONCE):
            some = rest[at:at + ENCODE_AT_ONCE]
            for part, encoded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = np.array(encoded.ids, "<u4").tobytes()

    def forget(self) -> None:
        """Release the words learned so far; a worker that waits for its next task needn't hold them."""
        self.known.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (one entry more than texts)."""
        texts = texts.fill_null("")
        # A special token's letters must keep their case to be told from ordinary text.
        special = [pc.match_substring(texts, s, ignore_case=True) for s in self.special]
        if not any(pc.any(found).as_py() for found in special):
            texts = pc.ascii_lower(texts)
        # A blank between a letter and a stop or comma changes no pre-token and makes more parts equal.
        texts = pc.replace_substring_regex(texts, r"([a-z])([.,])", r"\1 \2")
        split = pc.split_pattern_regex(texts, r"[ \n]+")
        del texts
        first = split.offsets.to_numpy() - split.offsets[0].as_py() if len(split) else np.zeros(1, int)
        coded = split.flatten().dictionary_encode()
        del split
        parts = coded.dictionary.to_pylist()
        if len(self.known) > MAX_PARTS:
            self.known.clear()
        self._learn([p for p in parts if p not in self.known])
        ids = [self.known[p] for p in parts]
        del parts
        # A slice has far fewer than 2**31 ids, so 32-bit places halve the largest temporary arrays.
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        begins = np.cumsum(sizes, dtype=np.int32) - sizes
        index = coded.indices.to_numpy()
        lengths = sizes[index]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        take = np.repeat(begins[index] - ends[:-1].astype(np.int32), lengths)
        take += np.arange(ends[-1], dtype=np.int32)
        return flat[take], ends[first]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker and file; the file must be at ``path`` on every executor."""
    return TextEncoder(path)


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
