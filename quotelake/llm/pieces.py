"""SentencePiece encoding and decoding for DataFrames.

Pieces never cross word boundaries, so each batch is pre-tokenised into words, only distinct uncached words are
segmented (``piece_model.Segmenter``), and Arrow reassembles the ids in text order. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
)

from quotelake.llm.columns import unique_column_name, limit_arrow_batch_size
from quotelake.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    UNKNOWN_SURFACE,
    PieceModel,
    Segmenter,
)

# Each worker caches the ids of short words until the cache is full. Frequent words appear early, so they get cached.
MAX_REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 32
# Memory use is about 25 times the input size, so each batch is processed in slices of roughly this size.
SLICE_BYTES = 2 * 2**20
IDS = "array<int>"


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise the full ``text`` into a ``token_ids`` column, without BOS or EOS tokens.

    Null text yields null and empty text an empty array. Out-of-vocabulary characters use byte fallback, invalid
    UTF-8 is treated as U+FFFD, and the word boundary marker ``▁`` as a space. Rows are encoded independently,
    so duplicates are preserved and empty input yields no rows. Columns other than ``token_ids`` are unchanged.
    """
    return docs.withColumn(
        "token_ids",
        _apply_codec_in_batches(
            docs, model, _Codec.encode, make_valid_utf8("text"), IDS
        ),
    )


def decode(df: DataFrame, model: PieceModel, into: str = "text") -> DataFrame:
    """Decode ``token_ids`` to text in the column named by ``into``.

    Null input yields null. Control ids are skipped, null or out-of-vocabulary ids decode to
    ``UNKNOWN_SURFACE``, and invalid UTF-8 becomes U+FFFD.
    """
    decoded = _apply_codec_in_batches(
        df, model, _Codec.decode, col("token_ids").cast(IDS), "binary"
    )
    return df.withColumn(into, make_valid_utf8(decoded.cast("string")))


def encode_checked(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` (0 for null text) and ``round_trip`` (whether decoding restores the text)."""
    temp_col = unique_column_name(docs, "encoded")
    text = make_valid_utf8("text")
    encoded = _apply_codec_in_batches(
        docs, model, _Codec.encode_checked, text, f"ids {IDS}, round_trip boolean"
    )
    ids = col(temp_col)["ids"]
    is_valid = coalesce(is_valid_utf8("text"), lit(True))
    n_tokens = coalesce(array_size(ids), lit(0)).cast("long")
    output_cols = {
        "token_ids": ids,
        "n_tokens": n_tokens,
        "round_trip": col(temp_col)["round_trip"] & is_valid,
    }
    return docs.withColumn(temp_col, encoded).withColumns(output_cols).drop(temp_col)


def _apply_codec_in_batches(
    df: DataFrame,
    model: PieceModel,
    codec_fn: Callable[[_Codec, pa.Array], pa.Array],
    column: Column,
    result_type: str,
) -> Column:
    """Apply ``codec_fn`` to ``column`` in batches using an Arrow UDF.

    Workers reuse broadcast values across tasks, so the codec is cached in the broadcast value.
    """
    limit_arrow_batch_size(df.sparkSession)
    broadcast_state = df.sparkSession.sparkContext.broadcast({"model": vars(model)})

    @arrow_udf(result_type)
    def apply_codec(batch: pa.Array) -> pa.Array:
        if "codec" not in broadcast_state.value:
            broadcast_state.value["codec"] = _Codec(
                PieceModel(**broadcast_state.value["model"])
            )
        rows_per_slice = 1 + len(batch) * SLICE_BYTES // (1 + batch.nbytes)
        slices = [
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch) or 1, rows_per_slice)
        ]
        return pa.concat_arrays(
            [
                codec_fn(broadcast_state.value["codec"], batch_slice)
                for batch_slice in slices
            ]
        )

    return apply_codec(column)


class _Codec:
    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.segmenter = Segmenter(model)
        self.remembered = {}
        self.joins = _build_byte_adjacency(model)
        self.surfaces = pa.array([*model.surfaces, UNKNOWN_SURFACE.encode()])

    def encode(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = _pretokenise(
            _normalise_texts(texts, self.model), self.joins
        )
        dict_encoded = words.dictionary_encode()
        cache = self.remembered
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(cache.get, distinct_words))
        new_ids = dict(
            self.segmenter.segment(
                word for word, ids in zip(distinct_words, cached_ids) if not ids
            )
        )
        cacheable = (
            entry for entry in new_ids.items() if len(entry[0]) <= LONGEST_REMEMBERED
        )
        cache.update(islice(cacheable, MAX_REMEMBERED_WORDS - len(cache)))
        packed_ids = pa.array(
            [ids or new_ids[word] for word, ids in zip(distinct_words, cached_ids)],
            pa.binary(),
        )
        offsets, data = _get_string_buffers(packed_ids.take(dict_encoded.indices))
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            offsets[first_word_indices] // ids.itemsize, ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self.surfaces) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.surfaces.take(ids), mask=id_lists.is_null()
            ),
            b"",
        )
        has_dummy_prefix = pc.and_(
            pc.starts_with(decoded, " "), self.model.adds_first_mark
        )
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )

    def encode_checked(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        round_trip_ok = pc.equal(self.decode(ids), texts.cast(pa.binary())).fill_null(
            True
        )
        return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "round_trip"])


def _normalise_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Replace word boundary markers with spaces, then apply the model's whitespace and dummy prefix settings."""
    texts = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), WORD_BOUNDARY_MARKER, " "
    )
    if model.squeezes_spaces:
        texts = pc.utf8_trim(pc.replace_substring_regex(texts, " {2,}", " "), " ")
    dummy_prefix = pc.if_else(
        pc.equal(texts, ""), "", " " if model.adds_first_mark else ""
    )
    return pc.binary_join_element_wise(dummy_prefix, texts, "")


def _build_byte_adjacency(model: PieceModel) -> np.ndarray:
    """Build a boolean matrix of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
        adjacency[pair] = True
    return adjacency


def _pretokenise(texts: pa.Array, adjacency: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading markers, and each text's first word index followed by the word count.

    Texts are split wherever no piece can continue: at the next marker, and usually at punctuation and newlines.
    """
    text_offsets, data = _get_string_buffers(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ~adjacency[data[:-1], data[1:]]
    is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return NumPy views of the offsets and data buffers of a newly built (unsliced) Arrow array."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(strings) + 1)
    return offsets, np.frombuffer(data_buffer or b"", np.uint8, offsets[-1])
