"""Token ids of whole texts through the tokenizers library, each different word encoded once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
# Words remembered per Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 500_000
# Latin letters whose lower case and normal form are one character, with ASCII marks behind them.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:-@\[-`{-~]*$"
# Byte-level vocabularies write the bytes that print nothing as the characters from U+0100 on.
_SILENT = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_PRINTED = {byte: 256 + k for k, byte in enumerate(_SILENT)}
_encoders: dict[str, WordEncoder] = {}


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file, by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never span white space.

    Such a text's ids are its words' ids in a row, so a word met again needs no new encoding. Latin
    letters with ASCII marks behind them are two pieces that go straight to the vocabulary's merges;
    normalising and splitting would only lower their case. All other words take the whole path.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)

    def _learn(self, pieces: list[str], ids: list[list[int]]) -> None:
        """Append the ids of pieces not met before to the memory."""
        used, flat = int(self._ends[-1]), [i for x in ids for i in x]
        while used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used:used + len(flat)] = flat
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces))))
        self._ends = np.concatenate([self._ends, used + np.cumsum([len(x) for x in ids], dtype=np.int64)])

    def _merged(self, piece: str) -> list[int]:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(_PRINTED)
        return [t.id for t in self._tokenizer.model.tokenize(piece)] if piece else []

    def _places(self, pieces: pa.Array, whole: bool) -> np.ndarray:
        """Where the memory holds each piece. ``whole`` pieces are normalised and split first."""
        coded = pieces.dictionary_encode()
        # A leading blank, which no piece holds, keeps the two kinds apart.
        distinct = [" " + x for x in coded.dictionary.to_pylist()] if whole else coded.dictionary.to_pylist()
        if new := [x for x in distinct if x not in self._known]:
            self._learn(new, [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
                        if whole else [self._merged(x) for x in new])
        places = np.fromiter(map(self._known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        return places[coded.indices.to_numpy(zero_copy_only=False)]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's offset; ``end_id`` closes every text."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words, index = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        plain = pc.match_substring_regex(words, _PLAIN)
        is_plain = plain.to_numpy(zero_copy_only=False).astype(bool)
        simple = words.filter(plain)
        letters = pc.utf8_rtrim(simple, characters=_MARKS)
        marks = pc.replace_substring_regex(simple, "^[A-Za-zÀ-ÖØ-öø-ÿ]+", "")
        pieces = np.empty((len(words), 2), dtype=np.int64)
        pieces[:, 1] = self._places(pa.array([""], pa.large_string()), whole=False)[0]
        pieces[is_plain, 0] = self._places(pc.utf8_lower(letters), whole=False)
        pieces[is_plain, 1] = self._places(marks, whole=False)
        pieces[~is_plain, 0] = self._places(words.filter(pc.invert(plain)), whole=True)

        stream = pieces[index].ravel()
        first = self._ends[stream]
        lengths = self._ends[stream + 1] - first
        ends = np.cumsum(lengths)
        at = np.repeat(first - ends + lengths, lengths)
        at += np.arange(len(at))
        ids = self._ids[at]
        lists = np.asarray(split.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
        offsets = np.concatenate([[0], ends])[2 * (lists - lists[0])]
        if end_id is None:
            return ids, offsets
        offsets = offsets + np.arange(len(offsets))
        closed = np.full(len(ids) + len(texts), end_id, dtype=np.uint32)
        inner = np.ones(len(closed), dtype=bool)
        inner[offsets[1:] - 1] = False
        closed[inner] = ids
        return closed, offsets


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
