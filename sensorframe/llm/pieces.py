"""Encode texts as sentence pieces and decode them again.

Where no piece reaches across the mark that stands for a space, the words of
a text are segmented independently of each other. Each distinct word is
therefore segmented once, with the spaces before it, and kept in a table; a
text's ids are those of its words, joined in order.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import read

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")
KEPT_WORDS = 500_000
KEPT_CHARS = 50  # longer words hardly return


class PieceTable(dict):
    """The ids of each word with its marks, as little-endian 32-bit numbers."""

    def __init__(self, model: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach across a space")
        if self.library.normalize(" a ﬁ  b ") != f"{MARK * 2}a ﬁ{MARK * 2}b{MARK}":
            raise ValueError("the model changes texts before it encodes them")
        self.begin, self.end = (self._stored([i]) for i in (self.library.bos_id(), self.library.eos_id()))

    @staticmethod
    def _stored(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # The library puts a mark before each text, and before nothing if it is empty.
        ids = self.library.encode(word[1:]) if len(word) > 1 else [self.library.piece_to_id(MARK)]
        ids = self._stored(ids)
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = WORD.findall(MARK + text.replace(" ", MARK)) if text else []
        return b"".join([self.begin, *map(self.__getitem__, words), self.end])


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


class PieceTexts:
    """The text of each id."""

    def __init__(self, model: str):
        codecs.register_error("each-byte", _replace_byte)
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        self.silent = {i for i in range(library.vocab_size()) if library.is_control(i)}
        self.marked = {i for i in range(library.vocab_size()) if library.id_to_piece(i)[0] == MARK}
        self.texts = [self._text(library, i) for i in range(library.vocab_size())]

    def _text(self, library: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        if i in self.silent:
            return b""
        if library.is_byte(i):
            return bytes([int(library.id_to_piece(i)[3:5], 16)])
        if library.is_unknown(i):
            return library.decode([i]).encode()
        return library.id_to_piece(i).replace(MARK, " ").encode()

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        whole = b"".join(map(self.texts.__getitem__, numbers))
        # The mark that encoding put before the text is no space of its own.
        first = next((i for i in numbers if i not in self.silent), None)
        return whole[first in self.marked :].decode("utf-8", "each-byte")


def encoded(text: Column, model: str) -> Column:
    """The ids of a text between begin and end mark, as little-endian unsigned
    32-bit numbers. A null text counts as empty and has the two marks alone;
    repeated rows get equal ids."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model)
        for batch in batches:
            yield pa.array([table.encode(text.as_py()) for text in batch], pa.binary())

    return F.arrow_udf(encode, "binary")(F.coalesce(text, F.lit("")))


def decoded(ids: Column, model: str) -> Column:
    """The text of ids stored as by :func:`encoded`; null for null. Bytes that
    are no valid text become U+FFFD each."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = PieceTexts(model)
        for batch in batches:
            yield pa.array(
                [texts.decode(ids.as_py()) if ids.is_valid else None for ids in batch], pa.string()
            )

    return F.arrow_udf(decode, "string")(ids)


def document_pieces(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Length and digests of every document's ids and of the text decoded from them."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    ids = read(spark, base_dir, "documents").select("doc_id", encoded(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), model), 256).alias("decoded_sha256"),
    )
