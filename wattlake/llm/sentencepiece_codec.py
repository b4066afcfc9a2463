"""Exact SentencePiece BPE encoding in time linear in the text, and decoding.

Merging pairs by score until none is left gives every prefix of a text one last
token.  A token can follow another only if merging the two tokens' joined
characters gives the same two back.  So one walk over the text, with an automaton
that lists the pieces ending at each character, fills a table of last tokens;
reading the table from the end gives the ids.

No piece has a space mark after another character, so a text falls apart before
each word.  Words repeat, and their ids are kept at hand.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.common import read_table

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
REMEMBERED_WORDS = 600_000


class PieceCodec(dict):
    """Encodes and decodes with a BPE piece model that has byte fallback.

    As a mapping it holds the ids of words met so far, as packed 32-bit
    integers; it forgets all when full, so memory stays bounded.
    """

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.text = [pieces.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        if any(SPACE in self.text[i].lstrip(SPACE) for i in plain):
            raise ValueError("the model has pieces that span words")
        self.ids = {self.text[i]: i for i in plain}
        self.score = {self.text[i]: pieces.get_score(i) for i in plain}
        self.byte = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [self.text[i].replace(SPACE, " ").encode() for i in range(size)]
        for i in range(size):
            if pieces.is_control(i):
                self.surface[i] = b""
            elif pieces.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
        for value, i in enumerate(self.byte):
            self.surface[i] = bytes([value])
        self.breaks = not any("\n" in self.text[i] for i in plain)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.follows: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best adjacent pair is merged until none can be."""
        parts, score, no = list(text), self.score.get, float("-inf")
        gains = [score(a + b, no) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > no:
            k = gains.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del gains[k]
            if k:
                gains[k - 1] = score(parts[k - 1] + parts[k], no)
            if k < len(gains):
                gains[k] = score(parts[k] + parts[k + 1], no)
        return parts

    def can_follow(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if key not in self.follows:
            if len(self.follows) >= REMEMBERED_WORDS:
                self.follows.clear()
            self.follows[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self.follows[key]

    def word_pieces(self, word: str) -> list[str]:
        last = ["", *word]      # last[p]: last piece of the first p characters, at first the character alone
        follows, done = self.follows, -1
        for end, (size, piece) in self.automaton.iter(word):
            if end != done and size > 1:
                before = last[end + 1 - size]
                known = follows.get((before, piece))
                if self.can_follow(before, piece) if known is None else known:
                    last[end + 1] = piece
                    done = end
        pieces, p = [], len(word)
        while p:
            pieces.append(last[p])
            p -= len(last[p])
        return pieces[::-1]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.word_pieces(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte[b] for b in piece.encode("utf-8", "surrogatepass")]
        packed = array("i", ids).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if "  " in text or text[0] == " " or SPACE in text:
            words = WORDS.findall(SPACE + text.replace(" ", SPACE))
        else:
            marked = (SPACE + text).replace(" ", " " + SPACE)
            words = (marked.replace("\n", " \n ") if self.breaks else marked).split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        joined = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return joined.decode("utf-8", "replace").removeprefix(" ")


def _codec(model: bytes, kept: dict[int, PieceCodec] = {}) -> PieceCodec:
    """One codec per model and worker process."""
    key = hash(model)
    if key not in kept:
        kept.clear()
        kept[key] = PieceCodec(model)
    return kept[key]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text and decode it again.

    Returns one row per input row: the id column, ``ids`` (piece ids without begin
    or end marks) and ``decoded``.  A null text counts as empty and gives no ids.
    Null and repeated ids are passed on; other columns are ignored.  The model
    file is read where the job is started and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [codec.encode(text.as_py() or "") for text in batch.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array(map(codec.decode, ids), pa.string())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    import os

    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return encode_texts(read_table(spark, folder, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
