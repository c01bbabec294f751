"""SentencePiece encoding that keeps track of where every piece came from.

Texts are normalised here, by the character map compiled into the model: at each place the
longest mapped prefix is replaced, all else is copied. The alignment between source and
normalised bytes is recorded on the way. The sentencepiece library then merges the normalised
text into pieces (its own normalisation switched off), and every piece is projected back to the
bytes of the source that it stands for. Ids equal those of the library on the plain text.

Long texts are encoded in parts, cut only between two characters that no piece of the
vocabulary holds side by side, so no piece can span a cut.

Null and empty texts give no ids and decode to an empty text. Repeated rows get the same ids,
an empty table gives an empty one, and other columns are untouched (``pieces`` is replaced).
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
CUT_CHARS = 100_000
BATCH_BYTES = 1_000_000
SPACE = "▁"  # stands for a space inside pieces
PIECE_TYPES = sentencepiece_model_pb2.ModelProto.SentencePiece


def character_map(compiled: bytes) -> dict[str, str]:
    """All replacements of a compiled character map.

    It holds the size of a double-array trie, the trie's 32-bit units, and the replacements,
    each closed by a zero byte. A unit has its label in the low byte, a leaf flag in bit 8, and
    the place of its children from bit 10 on (in steps of 256 if bit 9 is set).
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4)
    texts, labels = compiled[4 + size:], np.arange(1, 256)
    found, open_nodes = {}, [(0, b"")]
    while open_nodes:
        at, key = open_nodes.pop()
        unit = int(units[at])
        first = at ^ ((unit >> 10) << ((unit & 512) >> 6))
        if unit >> 8 & 1:
            start = int(units[first]) & 0x7FFFFFFF
            found[key.decode()] = texts[start:texts.index(b"\0", start)].decode()
        near = first ^ labels
        near = near[near < len(units)]
        for child in near[(units[near] & 0x800000FF) == (near ^ first)].tolist():
            open_nodes.append((child, key + bytes([child ^ first])))
    return found


class Alignment:
    """From byte offsets of a normalised text to those of its source."""

    def __init__(self) -> None:
        self.normal, self.source, self.copied = [0], [0], [False]

    def add(self, normal: int, source: int, copied: bool) -> None:
        """The next ``normal`` bytes stand for the next ``source`` bytes."""
        self.copied[-1] = copied
        self.normal.append(self.normal[-1] + normal)
        self.source.append(self.source[-1] + source)
        self.copied.append(False)

    def to_source(self, offsets: np.ndarray) -> np.ndarray:
        normal, source = np.array(self.normal), np.array(self.source)
        part = np.searchsorted(normal, offsets, "right") - 1
        return source[part] + np.where(np.array(self.copied)[part], offsets - normal[part], 0)


class PieceEncoder:
    """A SentencePiece model with its normalisation made visible."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        if proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("models with spaces at the end of pieces or unmarked spaces are not supported")
        self.map = character_map(rules.precompiled_charsmap)
        self.map |= {p.piece: p.piece for p in proto.pieces if p.type == PIECE_TYPES.USER_DEFINED}
        self.longest = max(map(len, self.map), default=0)
        starts = {k[0] for k in self.map} | {SPACE, " " if self.squeeze else SPACE}
        self.special = re.compile(f"[{re.escape(''.join(sorted(starts)))}]")
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        spelled = [p.piece for p in proto.pieces if p.type in (PIECE_TYPES.NORMAL, PIECE_TYPES.USER_DEFINED)]
        self.neighbours = {a + b for p in spelled for a, b in zip(p, p[1:])}
        self.known = None if proto.trainer_spec.byte_fallback else {c for p in spelled for c in p}
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == PIECE_TYPES.BYTE else
                      p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.lengths = np.array([*map(len, self.bytes)], np.int64)

    def normalise(self, text: str) -> tuple[str, Alignment]:
        """The text that pieces are made of, with plain spaces, and its alignment."""
        out, align, after_space = [], Alignment(), self.squeeze

        def put(new: str, old: str) -> None:
            out.append(new)
            align.add(len(new.replace(SPACE, " ").encode()), len(old.encode()), new == old != SPACE)

        at = 0
        while at < len(text):
            found = self.special.search(text, at)
            stop = found.start() if found else len(text)
            if stop > at:
                put(text[at:stop], text[at:stop])
                after_space = False
            if not found:
                break
            key = next((k for n in range(self.longest, 0, -1) if (k := text[stop:stop + n]) in self.map), text[stop])
            new = self.map.get(key, key)
            put(new.lstrip(" ") if after_space else new, key)
            after_space = self.squeeze and (new.endswith(" ") or after_space and not new.strip(" "))
            at = stop + len(key)
        whole = "".join(out)
        if self.squeeze:
            whole = whole.rstrip(" ")
        if self.prefix and whole:
            whole = " " + whole
            lead = Alignment()
            lead.add(1, 0, False)
            lead.normal += [n + 1 for n in align.normal[1:]]
            lead.source += align.source[1:]
            lead.copied[-1:] = align.copied
            align = lead
        return whole.replace(SPACE, " "), align

    def parts(self, text: str, size: int = CUT_CHARS) -> Iterator[str]:
        """``text`` in parts of at least ``size`` characters that no piece spans."""
        start = 0
        for at in self._cuts(text, size):
            yield text[start:at]
            start = at
        yield text[start:]

    def _cuts(self, text: str, size: int) -> Iterator[int]:
        at = size
        while at < len(text):
            pair = text[at - 1:at + 1].replace(" ", SPACE)
            if pair in self.neighbours or (self.known is not None and not self.known.issuperset(pair)):
                at += 1
            else:
                yield at
                at += size

    def merge(self, normal: str) -> np.ndarray:
        """The ids of a normalised text."""
        return np.concatenate([self.merger.encode_as_numpy(part) for part in self.parts(normal)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and where each piece ends in the bytes of ``text``; a piece begins where the
        one before it ends."""
        normal, align = self.normalise(text)
        ids = self.merge(normal)
        ends = np.cumsum(self.lengths[ids])
        if len(ids) and ends[-1] != len(normal.encode()):  # unknown pieces have no length of their own
            ends = np.cumsum([len(p.replace(SPACE, " ").encode()) for part in self.parts(normal)
                              for p in self.merger.encode(part, out_type=str)])
        return ids, align.to_source(ends)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's content, built once per worker process."""
    return PieceEncoder(model)


def piece_coder(spark: SparkSession, model_path: str) -> Callable[[Column], Column]:
    """A column function from text to a struct of ``ids`` and ``ends`` (see
    ``PieceEncoder.encode``). The model, under a megabyte, is broadcast."""
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids array<int>, ends array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, none = encoder(model.value), (np.empty(0, np.int32),) * 2
        coded = [coder.encode(t) if (t := x.as_py()) else none for x in texts]
        at = np.cumsum([0, *(len(ids) for ids, _ in coded)], dtype=np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(at, np.concatenate(
            [none[0], *(c[i] for c in coded)], dtype=np.int32, casting="unsafe")) for i in (0, 1)], ["ids", "ends"])

    return encode


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with a column ``pieces``: ``ids`` and ``ends``."""
    return docs.withColumn("pieces", piece_coder(docs.sparkSession, model_path)(F.col("text")))


def code_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, ends, decoded) per row of ``docs``: ``encode_pieces`` and the way back in one
    pass, with about ``BATCH_BYTES`` of text in memory at a time."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model.value)
        for batch in batches:
            rows, start, size = [], 0, 0
            for n, value in enumerate(batch["text"], 1):
                text = value.as_py() or ""
                ids, ends = coder.encode(text) if text else (np.empty(0, np.int32),) * 2
                rows.append((ids, ends, coder.library.decode(ids.tolist()) if text else ""))
                size += len(text)
                if size >= BATCH_BYTES or n == len(batch):
                    at = np.cumsum([0, *(len(r[0]) for r in rows)], dtype=np.int32)
                    lists = [pa.ListArray.from_arrays(at, np.concatenate([r[i] for r in rows], dtype=np.int32, casting="unsafe"))
                             for i in (0, 1)]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, n - start), *lists,
                                                      pa.array([r[2] for r in rows], pa.string())], ["doc_id", "ids", "ends", "decoded"])
                    rows, start, size = [], n, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        code, "doc_id long, ids array<int>, ends array<int>, decoded string")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece count, digests of the ids and of the decoded text, and the source bytes that the
    pieces cover, per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = code_documents(docs, model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"))
