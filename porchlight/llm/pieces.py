"""SentencePiece ids of whole texts through a table of distinct words.

SentencePiece turns each space into a marker and merges pieces over the whole
text. If no piece of the model has a marker after another character, no merge
can cross from one marked word (markers, then other characters) into the
next. So each task keeps a table from distinct marked words to their ids,
segments only words that the table lacks, and joins the ids back by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from porchlight.llm.tables import column, slices
from porchlight.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]+| +$")

# Distinct marked words whose ids one task remembers.
TABLE_ENTRIES = 300_000


class PieceTable:
    """Encodes and decodes texts exactly as the library does, with an end id only."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("the model has pieces that cross white-space markers")
        if self.processor.encode("  a ") != self.processor.encode(f" {MARKER}a{MARKER}") or self.processor.encode("a") == self.processor.encode(" a"):
            raise ValueError("the model must mark each space and put one marker before the text")
        self.end = self.processor.eos_id()
        # A lone marker can't be asked for: the library would put another before it.
        self.lone = {"": [self.processor.piece_to_id(MARKER)]}
        self.table = dict(self.lone)

    def encode(self, texts: list[str]) -> list[list[int]]:
        words = [marked_words(t) for t in texts]
        if len(self.table) > TABLE_ENTRIES:
            self.table = dict(self.lone)
        missing = list(set().union(*words) - self.table.keys())
        self.table.update(zip(missing, self.processor.encode(missing, num_threads=1), strict=True))
        ids = self.table.__getitem__
        return [[*chain.from_iterable(map(ids, w)), self.end] for w in words]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [self.processor.decode(x) for x in ids]


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """One table per Python worker, so it serves all tasks of the worker."""
    return PieceTable(model)


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker, which the library adds again."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [w[1:] for w in MARKED_WORD.findall(" " + text)]


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the ids of each whole text (array of int) and the text they decode to.

    NULL and empty texts give the end id alone and decode to an empty string.
    The model file is read where the job is submitted and sent to the tasks.
    """
    with open(model_path, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(shared.value)
        for batch in batches:
            flat, ends, back = array("i"), array("i", [0]), []
            for part in slices(x.as_py() for x in batch):
                encoded = table.encode(part)
                for x in encoded:
                    flat.extend(x)
                    ends.append(len(flat))
                back += table.decode(encoded)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(back, pa.string())], ["ids", "decoded"])

    made = pieces(column(text))
    return df.withColumns({ids: made["ids"], decoded: made["decoded"]})


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece count and digests of ids and decoded text for every document.

    The digests let two runs, or this job and another encoder, be compared
    without moving the ids. ``tokenizers`` is the folder of model files
    (default: TOKENIZER_DIR).
    """
    return piece_digests(read_table(spark, root, "documents"), tokenizers)


def piece_digests(docs: DataFrame, tokenizers: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(docs.select("doc_id", "text", *keep), path).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *keep,
    )
