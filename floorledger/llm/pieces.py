"""SentencePiece encoding and decoding of full document texts."""

import operator
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from floorledger.llm.columns import BatchFunction, batch_udf
from floorledger.llm.memo import PairCache
from floorledger.llm.viterbi import STREAMS_AT_ONCE, StreamingViterbi
from floorledger.llm.vocabularies import read_vocabulary

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# SentencePiece's whitespace marker and its decoded text for an unknown token.
SPACE, UNKNOWN_TEXT = "▁", " ⁇ "
# Valid text never contains surrogates, so they are safe placeholders for the bytes of out-of-vocabulary characters.
_BYTE_SURROGATES = [chr(0xD800 + byte) for byte in range(256)]


@dataclass(frozen=True)
class PieceCodec:
    """Tokenizer for a SentencePiece unigram or BPE model without user-defined symbols.

    The SentencePiece library loads the model file and applies its normalisation rules. Segmentation is done by
    ``StreamingViterbi``, which produces the same token ids as the library.
    """

    model_file: bytes

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "PieceCodec":
        """Load a SentencePiece ``.model`` file."""
        return cls(read_vocabulary(path, DEFAULT_VOCABULARY))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of each row's full ``text``, without BOS or EOS tokens.

        Null text yields null and empty text yields an empty array. Out-of-vocabulary characters use byte fallback,
        or the unknown id if the model has no byte pieces. Rows are encoded independently, regardless of
        ``doc_id``. An existing ``ids`` column is overwritten; other columns are preserved.
        """
        encode_udf = batch_udf("array<int>", lambda: _Encoder(self.model_file))
        return docs.withColumn("ids", encode_udf(F.make_valid_utf8("text")))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, overwriting any existing column of that name.

        A model with byte pieces and no normalisation round-trips the text, except that a literal whitespace marker
        decodes to a space. A null array yields null. Null or out-of-vocabulary ids decode as the unknown token,
        control ids produce no text, and invalid UTF-8 bytes become U+FFFD.
        """
        return df.withColumn(
            "decoded",
            batch_udf("string", lambda: _Decoder(self.model_file))(F.col("ids")),
        )


def encode_and_verify(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag for each row of ``docs``.

    Encoding and decoding run in the same Python worker. Null text has null ids and zero tokens, and is lossless.
    """

    def make_batch_fn() -> BatchFunction:
        encode = _Encoder(codec.model_file)
        decode = _Decoder(codec.model_file)

        def round_trip(texts: pa.Array) -> list[tuple]:
            ids = encode(texts)
            decoded = decode(pa.array(ids, pa.list_(pa.int32())))
            return list(zip(ids, map(operator.eq, decoded, texts.to_pylist())))

        return round_trip

    verified = batch_udf("ids array<int>, lossless boolean", make_batch_fn)(
        F.make_valid_utf8("text")
    )
    return docs.select("doc_id", verified.alias("pieces")).selectExpr(
        "doc_id",
        "pieces.ids",
        "bigint(coalesce(array_size(pieces.ids), 0)) AS n_tokens",
        "pieces.lossless",
    )


class _Encoder:
    """Encodes batches of texts within one task.

    Every segmentation has a boundary between two characters that are never adjacent in any piece. The segments
    between such boundaries, mostly words, are independent, so each distinct segment is encoded once per batch.
    """

    def __init__(self, model_file: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_file)
        ids = list(range(len(model)))
        special = zip(
            *(
                check(ids)
                for check in (
                    model.is_byte,
                    model.is_control,
                    model.is_unknown,
                    model.is_unused,
                )
            )
        )
        ids = [piece_id for piece_id, flags in enumerate(special) if not any(flags)]
        vocab = dict(zip(model.id_to_piece(ids), ids))
        scores = dict(zip(vocab, model.get_score(ids)))
        self._unknown = re.compile(
            f"[^{re.escape(''.join(piece for piece in vocab if len(piece) == 1))}]+"
        )

        # A model without byte pieces maps each of these tokens to its unknown id.
        vocab |= {
            surrogate: model.piece_to_id(f"<0x{byte:02X}>")
            for byte, surrogate in enumerate(_BYTE_SURROGATES)
        }
        # BPE scores are integer merge ranks, whereas unigram scores are log-probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._search = StreamingViterbi(
            scores | dict.fromkeys(_BYTE_SURROGATES, 0.0), is_bpe
        )
        self._ids = np.array(
            [vocab.get(text, -1) for text in self._search.texts], np.int32
        )
        bigrams = {text[-2:] for text in self._search.texts}
        self._side_by_side = PairCache(
            lambda left, right: chr(left) + chr(right) in bigrams, 18
        )

    def __call__(self, texts: pa.Array) -> list[np.ndarray | None]:
        normalised = [self._model.normalize(text or "") for text in texts.to_pylist()]
        normalised = [
            self._unknown.sub(_to_byte_surrogates, text) for text in normalised
        ]
        code_points = np.frombuffer(
            "".join(normalised).encode("utf-32-le", "surrogatepass"), np.int32
        )
        text_ends = np.cumsum([len(text) for text in normalised])
        bounds = self._cuts(code_points, text_ends)
        buffers = [
            None,
            pa.py_buffer(bounds * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        encoded = self._searched(segments.dictionary).take(segments.indices)
        ids_by_text = np.split(
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[bounds.searchsorted(text_ends)],
        )
        return [
            self._joined_unknowns(ids) if text.is_valid else None
            for text, ids in zip(texts, ids_by_text)
        ]

    def _cuts(self, code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(code_points) + 1, bool)
        for start in range(1, len(code_points), STREAMS_AT_ONCE):
            end = min(start + STREAMS_AT_ONCE, len(code_points))
            is_boundary[start:end] = (
                self._side_by_side(
                    code_points[start - 1 : end - 1], code_points[start:end]
                )
                == 0
            )
        is_boundary[text_ends] = True
        return np.flatnonzero(is_boundary)

    def _searched(self, segments: pa.Array) -> pa.LargeListArray:
        ends = np.cumsum(pc.binary_length(segments).to_numpy()) // 4
        code_points = np.frombuffer(
            segments.buffers()[2] or b"", np.int32, ends[-1] if len(ends) else 0
        )
        piece_by_end = np.zeros(len(code_points), np.int32)
        for positions, pieces in self._search.commits(code_points, ends):
            piece_by_end[positions] = pieces
        piece_ends = np.flatnonzero(piece_by_end)
        offsets = np.append(0, piece_ends.searchsorted(ends))
        return pa.LargeListArray.from_arrays(
            offsets, self._ids[piece_by_end[piece_ends]]
        )

    def _joined_unknowns(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self._model.unk_id()
        return (
            np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))
            if is_unknown.any()
            else ids
        )


class _Decoder:
    """Decodes batches of token id lists within one task."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self._surfaces = pa.array(
            [_piece_to_bytes(model, piece_id) for piece_id in range(len(model))],
            pa.binary(),
        )
        self._unknown_id = model.unk_id()
        self._added_space = b" " if model.normalize("a").startswith(SPACE) else b""

    def __call__(self, id_lists: pa.ListArray) -> list[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids), mask=id_lists.is_null()
        )
        return [
            (
                None
                if text is None
                else text.removeprefix(self._added_space).decode(errors="replace")
            )
            for text in pc.binary_join(piece_bytes, b"").to_pylist()
        ]


def _to_byte_surrogates(characters: re.Match) -> str:
    return "".join(_BYTE_SURROGATES[byte] for byte in characters[0].encode())


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    if model.is_unknown(piece_id):
        return UNKNOWN_TEXT.encode()
    return b"" if model.is_control(piece_id) else piece.replace(SPACE, " ").encode()
