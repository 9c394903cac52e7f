"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

Tokenizers of this kind never join characters across a space, and most of them not
across the edge of a word and its punctuation either.  So a text's ids are the
ids of its pieces in a row.  Each worker remembers the pieces it has seen by their
hash, and looks up all pieces of many texts at once: only new ones are encoded.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from parkcast.llm.words import LOWER, span_hashes, text_bytes

#: Pieces remembered by a worker (about 40 bytes each), and ids of all of them together.
REMEMBERED, REMEMBERED_IDS = 2_000_000, 16_000_000
#: Pieces encoded in one go, and characters of a text that are.
TOGETHER, PART = 500, 4_000_000
#: Accented letters of single characters whose case folds one to one.
ACCENTED = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))

#: Byte classes: 0 space and line feed, 1 ASCII letters and digits, 2 other ASCII, 3 bytes that stay with their neighbours.
CLASSES = np.full(256, 2, np.uint8)
CLASSES[[10, 32]] = 0
CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
CLASSES[[ord("'"), *range(128, 256)]] = 3

_encoders: dict[int, "TextEncoder"] = {}


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The vocabulary as text, read where the job starts; tasks get it with their code.

    ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    What the tokenizer does to words is tried on a few samples: whether punctuation
    ends a word, whether case counts, and whether its model alone gives the ids of
    a word of plain letters.  If so, such words skip the normalisation of every
    character, which is twice as much work as the model's."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = Tokenizer(self.tokenizer.model)
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        splits = all(ids("".join(parts)) == sum(map(ids, parts), []) for parts in (["ab", "."], ["(", "ab"], ["a1", "--", "b"], ["x", ").", "2y"]))
        self.fold = LOWER if ids("AB Ab") == ids("ab ab") else None
        pairs = [(a, b) for a in range(4) for b in range(4)]
        self.edge = np.array([a != b and (not a or not b or (splits and a < 3 and b < 3)) for a, b in pairs])
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): in_bytes.pre_tokenize_str(c)[0][0] for c in ACCENTED}
        alone = lambda words: self.fold is not None and all(
            ids(word) == ids(word.title()) == self.model.encode(word.translate(self.letters)).ids for word in words)
        letters = string.ascii_letters if alone(("a", "word", "unbelievably")) else ""
        letters += ACCENTED if letters and alone(("\u00e9t\u00e9", "gr\u00f6\u00dfe", "ma\u00f1ana", "\u00ff")) else ""
        self.plain = re.compile(f"[{letters}]+" if letters else "(?!)").fullmatch
        # Known pieces by rising hash, with the place and number of their ids.
        self.hashes, self.places, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _forget(self) -> None:
        """Keep the older half of the pieces: frequent ones turn up early."""
        old = self.places < np.median(self.places)
        self.hashes, self.places, self.sizes = self.hashes[old], self.places[old], self.sizes[old]
        self.ids = self.ids[:int((self.places + self.sizes).max(initial=0))]

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all ``pieces``, and the place and number of each one's."""
        is_plain = np.fromiter(map(bool, map(self.plain, pieces)), bool, len(pieces))
        order, found, sizes = np.append(np.flatnonzero(is_plain), np.flatnonzero(~is_plain)), [self.ids[:0]], []
        pieces, plain = [pieces[i] for i in order.tolist()], int(is_plain.sum())
        for i in range(0, plain, TOGETHER):
            words = [word if word.isascii() else word.lower().translate(self.letters) for word in pieces[i:min(i + TOGETHER, plain)]]
            encoded = self.model.encode_batch([words], is_pretokenized=True, add_special_tokens=False)[0]
            found.append(np.array(encoded.ids, "<u4"))
            sizes.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)))
        for i in range(plain, len(pieces), TOGETHER):
            ids = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(pieces[i:i + TOGETHER], add_special_tokens=False)]
            found.append(np.array(sum(ids, []), "<u4"))
            sizes.append(np.array(list(map(len, ids)), np.int64))
        counts, places = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        counts[order] = sizes = np.concatenate(sizes)
        places[order] = np.cumsum(sizes) - sizes
        return np.concatenate(found), places, counts

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Remember ``pieces``, whose ``hashes`` rise."""
        ids, places, sizes = self._encode_new(pieces)
        at = np.searchsorted(self.hashes, hashes)
        self.places = np.insert(self.places, at, len(self.ids) + places)
        self.hashes, self.sizes, self.ids = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes), np.concatenate([self.ids, ids])

    def encode(self, texts: Sequence[str] | pa.Array, end: int | None = None) -> list[bytes]:
        """The ids of each text, followed by the id ``end`` if there is one."""
        texts, last = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), [] if end is None else [end]
        raw, starts = text_bytes(texts)
        lowered = raw.tobytes().lower()
        if any(token in lowered for token in self.added) or (len(raw) > PART and len(texts) == 1):
            return [self._encode_alone(text) + np.array(last, "<u4").tobytes() for text in texts.to_pylist()]
        if len(self.hashes) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        kind = CLASSES[raw]
        edge = np.ones(len(raw), bool)
        np.take(self.edge, kind[1:] * 4 + kind[:-1], out=edge[1:])
        edge[starts[:-1][starts[:-1] < len(raw)]] = True
        at = np.flatnonzero(edge)
        stop = np.append(at[1:], len(raw))[kind[at] > 0]
        at = at[kind[at] > 0]
        hashes, first, which = np.unique(span_hashes(raw, at, stop, self.fold), return_index=True, return_inverse=True)
        known = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[known] != hashes
        new |= known == len(self.hashes)
        if new.any():
            spans = zip(at[first[new]].tolist(), stop[first[new]].tolist())
            self._learn(hashes[new], [lowered[a:b].decode() if self.fold is not None else raw[a:b].tobytes().decode() for a, b in spans])
            known = np.searchsorted(self.hashes, hashes)
        places, sizes = self.places[known][which], self.sizes[known][which]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(places - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.append(0, ends)[np.searchsorted(at, starts)]
        data, tail = ids.tobytes(), np.array(last, "<u4").tobytes()
        return [data[4 * a:4 * b] + tail for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def _encode_alone(self, text: str) -> bytes:
        """A text with special tokens as a whole; any other in parts that end at a space."""
        if any(token in text.lower().encode() for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts, start = [], 0
        while start < len(text):
            cut = text.find(" ", start + PART // 8) + 1 or len(text)
            part = text[start:cut]
            parts.append(self.encode([part])[0] if len(part) < PART // 4 else np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes())
            start = cut
        return b"".join(parts)


def encoder(vocabulary: str) -> TextEncoder:
    """This worker's encoder for a vocabulary; later tasks of the worker use it again."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]
