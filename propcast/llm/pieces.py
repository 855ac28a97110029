"""Encoding text to subword pieces and back with a given SentencePiece model.

Two neighbouring characters can only end up in one piece if some piece of the
model holds them side by side.  A text can therefore be cut wherever no piece
does, such as before a space or between a word and its full stop, and each part
segmented by itself.  Every task keeps a table of the distinct parts that it has
met, segments each once, and joins the ids of a text back by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from propcast.llm.texts import cut_texts, gather, in_slices

MARKER = "\u2581"


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the executors with the function."""
    with open(path, "rb") as f:
        return f.read()


def _parse(model: bytes):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    return proto


class PartEncoder:
    """Encodes texts by segmenting each of their distinct parts once."""

    def __init__(self, model: bytes):
        proto = _parse(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("the model rewrites text before segmenting it, so its parts cannot be segmented alone")
        self.prefix = " " if spec.add_dummy_prefix else ""
        spec.add_dummy_prefix = False
        self.model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.cuts = np.ones((256, 256), bool)
        self.cuts[:, 0x80:0xC0] = False  # inside a character
        for piece in proto.pieces:
            raw = np.frombuffer(piece.piece.replace(MARKER, " ").encode(), np.uint8)
            self.cuts[raw[:-1], raw[1:]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of all texts, and the position where each text's ids begin."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARKER, " ")
        empty = pa.scalar("", pa.large_string())
        prefixed = pc.binary_join_element_wise(pa.scalar(self.prefix, pa.large_string()), texts, empty)
        marked = pc.if_else(pc.equal(texts, empty), empty, prefixed)
        parts = cut_texts(marked, self.cuts)
        _, first, codes = np.unique(parts.hashes, return_index=True, return_inverse=True)
        table = self.model.encode([p.decode("utf-8") for p in parts.strings(first)], num_threads=1) if len(first) else []
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, table), np.int64, len(table)))]).astype(np.int64)
        ids, lengths = gather(np.fromiter((i for part in table for i in part), np.int32, starts[-1]), starts, codes)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[parts.bounds]

    def encode_lists(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of a text, as the library's ``encode`` gives them, without begin or end ids.

    NULL and empty texts have no ids (an empty array).  Whole texts are encoded,
    whatever their length.
    """

    @arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PartEncoder(model)
        for texts in batches:
            yield in_slices(encoder.encode_lists, texts)

    return piece_ids(text)


class PieceDecoder:
    """Joins the bytes that pieces stand for, with the library for the rest."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        proto = _parse(model)
        self.strips = proto.normalizer_spec.add_dummy_prefix
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        plain = [p.piece.replace(MARKER, " ").encode() for p in proto.pieces]
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                plain[i] = bytes([int(p.piece[1:-1], 16)])
        self.special = np.array([p.type in (kinds.CONTROL, kinds.UNKNOWN) for p in proto.pieces])
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in plain])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(plain), np.uint8)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids, lengths = rows.flatten().to_numpy(zero_copy_only=False), pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        data, sizes = gather(self.data, self.starts, ids.astype(np.int64))
        row_ends = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.concatenate([[0], np.cumsum(sizes)])[row_ends]
        odd = np.concatenate([[0], np.cumsum(self.special[ids])])[row_ends]
        out = []
        for k in range(len(rows)):
            raw = data[ends[k] : ends[k + 1]].tobytes()
            try:
                if odd[k + 1] > odd[k]:
                    raise ValueError("it holds pieces without text of their own")
                text = raw.decode("utf-8")
                out.append(text[1:] if self.strips and text[:1] == " " else text)
            except ValueError:
                out.append(self.model.decode(ids[row_ends[k] : row_ends[k + 1]].tolist()))
        return pa.array(out, pa.string())


def decode(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for, as the library's ``decode`` gives it; "" for none or NULL."""

    @arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for rows in batches:
            yield in_slices(decoder.decode, rows)

    return piece_text(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """``ids`` as :func:`encode` and ``decoded`` as :func:`decode` of these ids give them, in one pass."""

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = PartEncoder(model), PieceDecoder(model)

        def there_and_back(texts: pa.Array) -> pa.Array:
            ids = encoder.encode_lists(texts)
            return pa.StructArray.from_arrays([ids, decoder.decode(ids)], ["ids", "decoded"])

        for texts in batches:
            yield in_slices(there_and_back, texts)

    return both(text)


def with_digests(docs: DataFrame, key: str, text: str, model: bytes) -> DataFrame:
    """Per document its number of ids and digests of the ids and of the text decoded from them.

    The ids' digest covers their decimal form joined by commas.
    """
    coded = docs.select(F.col(key), round_trip(F.col(text), model).alias("both"))
    return coded.select(
        key,
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("both.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("both.decoded"), 256).alias("decoded_sha256"),
    )
