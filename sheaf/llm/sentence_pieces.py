"""SentencePiece encoding and decoding through a table of distinct words.

The model marks every space, and the start of a text, with U+2581.  When no piece has a marker
after another character, merges never cross into the next marked word, so a text's ids are the
ids of its marked words one after the other.  Each task keeps a table of the distinct marked
words that it has met: a new one is segmented once, and the ids join back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sheaf.llm.text_arrays import slices

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
WORD_START = re.compile(f"(?<=[^ {MARK}])[ {MARK}]")
SLICE_BYTES = 2 << 20
STRETCH = 1 << 20
#: Characters that a task's table may hold; a fuller one starts anew.
TABLE_CHARACTERS = 8 << 20


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, each but the first beginning with a marked word."""
    start = 0
    while start < len(text):
        cut = WORD_START.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class WordTable:
    """Ids of distinct marked words under one model."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("this model has pieces that cross into the next word")
        if self.model.normalize(" a  ﬁ ") != f"{MARK}{MARK}a{MARK}{MARK}ﬁ{MARK}":
            raise ValueError("this model changes the text before it segments it")
        self.lead = self.model.encode("a")
        self.clear()

    def clear(self) -> None:
        # A text's last space is a word that the model can't be given on its own.
        self.ids = {MARK: np.array(self.model.encode("a ")[len(self.lead) :], np.int32).tobytes()}
        self.characters = 0

    def encode(self, marked: list[str]) -> list[bytes]:
        """Ids (32-bit) of texts whose spaces and starts are marked."""
        if self.characters > TABLE_CHARACTERS:
            self.clear()
        rows = [MARKED_WORD.findall(text) for text in marked]
        new = list(set(chain.from_iterable(rows)).difference(self.ids))
        segmented = self.model.encode([word[1:].replace(MARK, " ") for word in new], num_threads=1)
        self.ids.update((word, np.array(ids, np.int32).tobytes()) for word, ids in zip(new, segmented))
        self.characters += sum(map(len, new))
        return [b"".join(map(self.ids.__getitem__, row)) for row in rows]

    def decode(self, ids: bytes, first: bool = True) -> str:
        """Text of the ids; only a text's ``first`` stretch loses the marker that was put before it."""
        ids = np.frombuffer(ids, np.int32).tolist()
        return self.model.decode(ids) if first else self.model.decode(self.lead + ids)[1:]

    def long_text(self, text: str) -> tuple[bytes, str]:
        """Ids and decoded text of one text, worked through in stretches."""
        ids, decoded = [], []
        for part in stretches(text):
            ids += self.encode([part.replace(" ", MARK) if ids else MARK + part.replace(" ", MARK)])
            decoded.append(self.decode(ids[-1], first=len(ids) == 1))
        return b"".join(ids), "".join(decoded)

    def texts(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids and decoded texts; an empty text has none."""
        if len(texts) == 1:
            ids, decoded = self.long_text(texts[0])
            return [ids], [decoded]
        ids = self.encode([MARK + text.replace(" ", MARK) if text else "" for text in texts])
        return ids, [self.decode(i) for i in ids]


@lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    """One per worker process."""
    return WordTable(model)


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (string) of each text under a SentencePiece model.

    The ids are those of the library's own ``encode`` without begin and end ids, and ``decoded`` is
    what its ``decode`` makes of them.  ``model_file`` is read by the driver (about half a megabyte)
    and sent with the tasks; a model whose pieces cross words, or that changes the text first, is
    refused.  A null or empty text has no ids and decodes to an empty text, repeated rows are
    encoded each, an empty table gives no rows, and other columns of ``docs`` play no part.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, decoded = table.texts(batch.column(1).fill_null("").to_pylist())
            ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    rows = docs.select("doc_id", docs[text].alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
