"""SentencePiece encoding and decoding for Spark columns. Neither requires a shuffle."""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektally.llm.arrays import (
    CHUNK_BYTES,
    binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    list_array,
    list_sizes,
    chunk_slices,
    concat_ranges,
    release_memory_after,
    text_chunk_slices,
)
from weektally.llm.columns import with_fields
from weektally.llm.piece_model import SPACE_MARKER, PieceType, PieceModel, Segmenter

_WORD_CACHE_SIZE = 400_000
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def tokenize(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text`` and add the ``ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if the ids decode back to ``text``. Existing columns with these names are
    replaced. Null text yields null ids, zero tokens and a true ``round_trip``.
    """

    # Encode and decode in one UDF to avoid a second Python worker and a second transfer of the ids.
    @F.arrow_udf("ids array<int>, n_tokens bigint, round_trip boolean")
    def encode_and_verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for texts in (
            batch[chunk]
            for batch in release_memory_after(batches)
            for chunk in text_chunk_slices(batch)
        ):
            ids = encoder.ids(texts)
            round_trip = pc.equal(
                decoder.texts(ids), texts.cast(pa.binary())
            ).fill_null(True)
            fields = [ids, list_sizes(ids).astype(np.int64), round_trip]
            yield pa.StructArray.from_arrays(fields, ["ids", "n_tokens", "round_trip"])

    return with_fields(documents, encode_and_verify(F.make_valid_utf8("text")))


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode each text as SentencePiece token ids, without truncation or BOS/EOS tokens.

    Each task pre-tokenizes its texts into words, segments only the distinct uncached words, and
    maps their ids back to the texts. Null text yields null, empty text yields an empty array, and
    invalid UTF-8 is treated as U+FFFD. BPE ties go to the leftmost merge; unigram ties go to the
    path with the longer last piece. Rows are encoded independently, including duplicates.
    """

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        for texts in release_memory_after(batches):
            for chunk in text_chunk_slices(texts):
                yield encoder.ids(texts[chunk])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the ids.
    return encode_batches.asNondeterministic()(F.make_valid_utf8(text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode each array of token ids to text. Null arrays yield null; control ids are skipped.

    Null and out-of-vocabulary ids map to the unknown piece, and byte pieces that form invalid UTF-8
    decode to U+FFFD. Round trips are lossless for models that use byte fallback and preserve
    spaces, except that a literal space marker (U+2581) decodes to a space.
    """

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for id_lists in batches:
            for chunk in chunk_slices(list_sizes(id_lists), CHUNK_BYTES // 4):
                yield decoder.texts(id_lists[chunk])

    return F.make_valid_utf8(decode_batches(ids).cast("string"))


class _Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model)
        self._known: dict[str, bytes] = {}
        self._seams = _seams(model).ravel()

    def ids(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._marked_words(texts)
        encoded = pc.dictionary_encode(words)
        packed, offsets = to_byte_buffer(
            self._packed_ids(encoded.dictionary.cast(pa.large_string()))
        )
        word_idx = encoded.indices.to_numpy()
        offsets = offsets // 4
        sizes = np.diff(offsets)[word_idx]
        flat_ids = packed.view(np.int32)[concat_ranges(offsets[word_idx], sizes)]
        ids = list_array(flat_ids, sizes_to_offsets(sizes)[text_offsets])
        return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at every safe boundary and return the words and per-text word offsets."""
        if self._model.squeezes_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if SPACE_MARKER.encode() in to_byte_buffer(texts)[0].tobytes():
            texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        data, text_offsets = to_byte_buffer(texts)
        if self._model.leading_space:
            non_empty = np.diff(text_offsets) > 0
            data = np.insert(data, text_offsets[:-1][non_empty], ord(" "))
            text_offsets = text_offsets + sizes_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._seams.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, word_offsets), word_offsets.searchsorted(text_offsets)

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        uncached = sorted(word for word in words if word not in self._known)
        packed = (
            array("i", ids).tobytes() for ids in self._segmenter.segment(uncached)
        )
        self._known.update(zip(uncached, packed))
        return pa.array([*map(self._known.get, words)], pa.binary())


def _seams(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split because no token spans them.

    Splits are safe before a space marker, and usually around punctuation, digits and line breaks.
    """
    entries = zip(model.surfaces(), model.kinds)
    pieces = [piece for piece, piece_type in entries if piece_type == PieceType.NORMAL]
    can_split = np.full((256, 256), PieceType.BYTE in model.kinds)
    # Without byte fallback, a run of unknown characters is one token, so only split next to a
    # known character.
    known_bytes = [piece[0] for piece in pieces if len(piece) == 1]
    can_split[known_bytes, :] = can_split[:, known_bytes] = True
    joined = np.frombuffer(b"\xff".join(pieces), np.uint8)
    can_split[joined[:-1], joined[1:]] = can_split[:, _CONTINUATION_BYTES] = False
    return can_split


class _Decoder:
    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        strip_leading = model.leading_space or model.squeezes_spaces
        strip_flags = (
            strip_leading and piece.startswith(SPACE_MARKER) for piece in model.pieces
        )
        # The second half of the table is for a text's first token, whose space marker does not
        # represent a space in the original text.
        self._surfaces = pa.array(
            surfaces + [surface[skip:] for surface, skip in zip(surfaces, strip_flags)]
        )
        self._visible = np.array(model.kinds) != PieceType.CONTROL
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)

    def texts(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(list_sizes(id_lists))
        ids = np.where((ids >= 0) & (ids < len(self._visible)), ids, self._unknown_id)
        visible_idx = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_idx[visible_idx.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._visible)
        data, byte_offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = binary_array(data, byte_offsets[offsets]).cast(pa.binary())
        return (
            pc.if_else(id_lists.is_valid(), texts, None)
            if id_lists.null_count
            else texts
        )
