"""Group identical token windows into small shards and apply the removal decisions to the texts.

Shuffling every window would multiply the corpus size by the window length. Instead, each window
gets an *anchor* (its minimizer): the n-gram, a third of the window long, with the smallest hash.
Identical windows have identical anchors, and adjacent windows usually share one, so they are
shuffled together as one *passage*. A window whose anchor occurs only once in the corpus cannot be
a duplicate and is not shuffled at all.

Hashes are used only for partitioning. The caller's index compares windows by their tokens.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektally.llm.arrays import (
    segment_indices,
    split_batches,
    list_array,
    list_sizes,
    chunk_slices,
    text_chunk_slices,
)
from weektally.llm.tokens import Tokens
from weektally.session import stage, staging

SHARD_PASSAGES = 16_384

_DOCUMENT_KEYS = ["doc_id", "version"]
_POSITION_SCHEMA = "doc_id bigint, version int, start int"
_CORPUS_ORDER = [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]

# Search for anchors in this many windows at a time, so that the arrays fit in the CPU cache.
_SEARCH_WINDOWS = 1 << 15
_DEDUP_BUFFER_BYTES = 1 << 23

# Takes a shard's distinct passages in corpus order, their occurrence counts, and the first token
# index of every window. Returns a mask that is true for the windows to remove.
WindowPredicate = Callable[[Tokens, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WindowRemover:
    """Removes every token covered by a window that the ``judge`` predicate flags."""

    tokens: type[Tokens]
    window: int
    judge: WindowPredicate
    shard_passages: int = SHARD_PASSAGES

    def __post_init__(self):
        if self.window < 1 or self.shard_passages < 1:
            raise ValueError("The window and the size of a shard must be positive.")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return ``row, n_tokens, spans, pieces`` for each row of ``documents (doc_id, text)``.

        ``row`` is the input row as a struct, ``spans`` are its maximal removed ranges as zero-based
        ``(start, stop)``, and ``pieces`` hold the remaining bytes. Texts that share an id are
        distinguished and ordered by a hash. Rows with a null id are not compared or modified.
        """
        rows = documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.hash("text").alias("version"),
            F.struct("*").alias("row"),
        )
        texts = rows.filter(F.col("doc_id").isNotNull()).select(
            *_DOCUMENT_KEYS, "row.text"
        )
        spans = F.coalesce("spans", F.array())
        remainder = self._rest(F.col("row.text"), spans)
        return (
            rows.join(self._removed_spans(texts), _DOCUMENT_KEYS, "left")
            .select("row", spans.alias("spans"), remainder.alias("rest"))
            .select("row", "rest.n_tokens", "spans", "rest.pieces")
        )

    @property
    def _gram(self) -> int:
        """The number of tokens in an anchor."""
        return max(1, self.window // 3)

    @property
    def _reach(self) -> int:
        """The number of anchor positions in a window, and so the maximum windows per passage."""
        return self.window - self._gram + 1

    def _removed_spans(self, texts: DataFrame) -> DataFrame:
        """Return the token spans to remove from each candidate document.

        Shards report the retained windows, so later duplicates of a passage need not be shuffled.
        """
        with staging(texts.sparkSession) as materialize:
            candidates = self._suspects(texts, materialize)
            n_passages = candidates.agg(F.sum("n_runs")).first()[0] or 0
            shard_id = F.pmod(
                F.xxhash64("anchor"), F.lit(n_passages // self.shard_passages + 1)
            )
            retained_runs = (
                texts.join(candidates, _DOCUMENT_KEYS)
                .mapInArrow(
                    self._passages,
                    f"{_POSITION_SCHEMA}, anchor bigint, text binary, copies bigint",
                )
                .withColumn("shard", shard_id)
                .drop("anchor")
                .groupBy("shard")
                .applyInArrow(self._spared_windows(), f"{_POSITION_SCHEMA}, stop int")
                .groupBy(*_DOCUMENT_KEYS)
                .agg(F.collect_list(F.struct("start", "stop")).alias("spared"))
            )
            boundary_cols = ("runs.start", "runs.stop", "spared.start", "spared.stop")
            spans = F.arrow_udf(self._covered(), "array<struct<start:int,stop:int>>")(
                *boundary_cols
            )
            document_runs = candidates.join(retained_runs, _DOCUMENT_KEYS, "left")
            return stage(document_runs.select(*_DOCUMENT_KEYS, spans.alias("spans")))

    def _suspects(
        self, texts: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return each document's candidate runs: windows whose anchor also occurs elsewhere.

        Runs are deduplicated, so duplicate input rows do not grow the array.
        """
        with staging(texts.sparkSession) as materialize_temp:
            schema = f"{_POSITION_SCHEMA}, stop int, lead int, anchor bigint"
            runs = materialize_temp(texts.mapInArrow(self._runs, schema))
            # Materialize the counts separately so that Spark can split the join on a skewed anchor.
            shared_anchors = materialize_temp(
                runs.groupBy("anchor").count().filter(F.col("count") > 1)
            )
            run = F.struct("start", "stop", "lead", "anchor", "count")
            return materialize(
                runs.join(shared_anchors, "anchor")
                .repartition(*_DOCUMENT_KEYS)
                .groupBy(*_DOCUMENT_KEYS)
                .agg(F.collect_set(run).alias("runs"), F.count("*").alias("n_runs"))
            )

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of windows ``[start, stop)`` that share the anchor at ``start + lead``."""
        for batch in split_batches(batches):
            tokens = self.tokens(batch["text"])
            n_windows = int(tokens.bounds[-1]) - self.window + 1
            if n_windows < 1:
                continue
            anchor_chunks = [
                self._anchors(tokens, offset, min(_SEARCH_WINDOWS, n_windows - offset))
                for offset in range(0, n_windows, _SEARCH_WINDOWS)
            ]
            start, anchor_pos, anchor_hash = map(np.concatenate, zip(*anchor_chunks))
            is_new_anchor = np.diff(anchor_pos, prepend=-1) > 0
            start = start[is_new_anchor]
            anchor_pos = anchor_pos[is_new_anchor]
            anchor_hash = anchor_hash[is_new_anchor]
            row = np.searchsorted(tokens.bounds, anchor_pos, "right") - 1
            doc_start = tokens.bounds[row]
            doc_end = tokens.bounds[row + 1]
            stop = np.minimum(
                np.append(start[1:], n_windows), doc_end - self.window + 1
            )
            start = np.maximum(start, doc_start)
            runs = {name: batch[name].take(row) for name in _DOCUMENT_KEYS} | {
                "start": np.int32(start - doc_start),
                "stop": np.int32(stop - doc_start),
                "lead": np.int32(anchor_pos - start),
                "anchor": anchor_hash.view(np.int64),
            }
            yield pa.record_batch(runs).filter(start < stop)

    def _anchors(
        self, tokens: Tokens, offset: int, n_windows: int
    ) -> tuple[np.ndarray, ...]:
        """Return the window index, anchor position and anchor hash wherever the anchor changes."""
        hashes = tokens.gram_hashes(offset, n_windows + self._reach - 1, self._gram)
        # Pack the position into the low 32 bits, so that hash ties resolve to the leftmost n-gram.
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        n_covered = 1
        while step := min(n_covered, self._reach - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        changes = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        positions = minimizers[changes].astype(np.uint32).astype(np.int64)
        return offset + changes, offset + positions, hashes[positions]

    def _passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate runs with their tokens, deduplicated map-side before the shuffle."""
        for buffer in _buffer_batches(self._cut_runs(batches)):
            passages = _deduplicate_passages(buffer)
            is_skewed = passages["count"].to_numpy() > self.shard_passages
            yield passages.filter(~is_skewed).drop_columns(["lead", "count"])
            skewed_passages = passages.filter(is_skewed)
            for chunk in chunk_slices(
                np.full(len(skewed_passages), self._reach * self.window),
                _DEDUP_BUFFER_BYTES,
            ):
                yield self._narrowed(skewed_passages[chunk])

    def _cut_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = self.tokens(batch["text"])
            all_runs = batch["runs"].flatten()
            rows, _ = segment_indices(list_sizes(batch["runs"]))
            for chunk in chunk_slices(
                np.full(len(rows), self.window), _DEDUP_BUFFER_BYTES // 8
            ):
                runs, row = all_runs[chunk], rows[chunk]
                first_window = tokens.bounds[row] + runs.field("start").to_numpy()
                last_window = tokens.bounds[row] + runs.field("stop").to_numpy() - 1
                yield pa.record_batch(
                    {name: batch[name].take(row) for name in _DOCUMENT_KEYS}
                    | {
                        name: runs.field(name)
                        for name in ("start", "lead", "count", "anchor")
                    }
                    | {
                        "text": tokens.cut(first_window, last_window + self.window),
                        "copies": np.ones_like(row),
                    }
                )

    def _narrowed(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Split and re-key passages whose anchor is too frequent for one shard.

        Each passage is split into bands by the anchor's position in the window. A band's new anchor
        is all the tokens that windows in that band share. More frequent anchors get narrower bands,
        down to single windows. This bounds the number of distinct windows per anchor.
        """
        tokens = self.tokens(passages["text"])
        first_offset = passages["lead"].to_numpy()
        last_offset = first_offset - (np.diff(tokens.bounds) - self.window)
        band_width = np.maximum(
            1, self._reach * self.shard_passages // passages["count"].to_numpy()
        )
        row, band = segment_indices(
            first_offset // band_width - last_offset // band_width + 1
        )
        band_min = (last_offset[row] // band_width[row] + band) * band_width[row]
        band_max = np.minimum(band_min + band_width[row], self._reach) - 1
        anchor_pos = tokens.bounds[row] + first_offset[row]
        first_window = anchor_pos - np.minimum(band_max, first_offset[row])
        last_window = anchor_pos - np.maximum(band_min, last_offset[row])
        band_anchors = tokens.cut(
            anchor_pos - band_min, anchor_pos - band_max + self.window
        )
        return pa.record_batch(
            {name: passages[name].take(row) for name in _DOCUMENT_KEYS}
            | {
                "start": np.int32(
                    passages["start"].to_numpy()[row]
                    + first_window
                    - tokens.bounds[row]
                ),
                "anchor": pa.array(map(zlib.crc32, band_anchors), pa.int64()),
                "text": tokens.cut(first_window, last_window + self.window),
                "copies": passages["copies"].take(row),
            }
        )

    def _spared_windows(self) -> Callable:
        def find_retained_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            deduplicated = []
            for buffer in _buffer_batches(batches):
                deduplicated = [_deduplicate_passages(deduplicated + buffer)]
            (passages,) = deduplicated
            tokens = self.tokens(passages["text"])
            row, offset = segment_indices(np.diff(tokens.bounds) - self.window + 1)
            is_retained = ~self.judge(
                tokens, passages["copies"].to_numpy(), tokens.bounds[row] + offset
            )
            continues_run = (
                is_retained & np.append(False, is_retained[:-1]) & (offset > 0)
            )
            first_window = np.flatnonzero(is_retained & ~continues_run)
            last_window = np.flatnonzero(
                is_retained & ~np.append(continues_run[1:], False)
            )
            passage_start = passages["start"].to_numpy()[row[first_window]]
            yield pa.record_batch(
                {
                    name: passages[name].take(row[first_window])
                    for name in _DOCUMENT_KEYS
                }
                | {"start": np.int32(passage_start + offset[first_window])}
                | {"stop": np.int32(passage_start + offset[last_window] + 1)}
            )

        return find_retained_runs

    def _covered(self) -> Callable:
        def compute_spans(*boundary_lists: list[int] | None) -> list[dict]:
            # Retained runs lie inside the candidate runs, so shared boundaries cancel out.
            unpaired = set()
            for boundaries in boundary_lists:
                unpaired.symmetric_difference_update(boundaries or ())
            boundaries, spans = sorted(unpaired), []
            for start, stop in zip(boundaries[0::2], boundaries[1::2]):
                if not spans or spans[-1]["stop"] < start:
                    spans.append({"start": start})
                spans[-1]["stop"] = stop + self.window - 1
            return spans

        def compute_batch_spans(
            run_starts: pa.Array,
            run_stops: pa.Array,
            retained_starts: pa.Array,
            retained_stops: pa.Array,
        ) -> pa.Array:
            spans = map(
                compute_spans,
                *(
                    boundaries.to_pylist()
                    for boundaries in (
                        run_starts,
                        run_stops,
                        retained_starts,
                        retained_stops,
                    )
                ),
            )
            return pa.array(
                spans, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
            )

        return compute_batch_spans

    def _rest(self, text: Column, spans: Column) -> Column:
        def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
            tokens = self.tokens(texts)
            row, _ = segment_indices(list_sizes(spans))
            span_starts, span_stops = (
                tokens.bounds[row] + offsets.to_numpy()
                for offsets in spans.flatten().flatten()
            )
            starts = np.sort(np.concatenate((tokens.bounds[:-1], span_stops)))
            stops = np.sort(np.concatenate((span_starts, tokens.bounds[1:])))
            starts, stops = starts[starts < stops], stops[starts < stops]
            pieces = pa.array(tokens.cut(starts, stops), pa.binary())
            fields = np.diff(tokens.bounds), list_array(
                pieces, starts.searchsorted(tokens.bounds)
            )
            return pa.StructArray.from_arrays(fields, ["n_tokens", "pieces"])

        def remove_spans_in_chunks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, spans in batches:
                for chunk in text_chunk_slices(texts):
                    yield remove_spans(texts[chunk], spans[chunk])

        # Mark the UDF nondeterministic, or Spark would evaluate it again, in a second Python
        # process, for a filter on the result.
        remove_spans_udf = F.arrow_udf(
            remove_spans_in_chunks, "n_tokens bigint, pieces array<binary>"
        ).asNondeterministic()
        return remove_spans_udf(text, spans)


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _DEDUP_BUFFER_BYTES:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _deduplicate_passages(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Keep each passage's first occurrence in corpus order, summing ``copies`` over duplicates."""
    passages = pa.concat_batches(batches).sort_by(_CORPUS_ORDER)
    text_ids = pc.dictionary_encode(passages["text"]).indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(text_ids), prepend=-1) > 0
    copies = np.bincount(text_ids, passages["copies"].to_numpy()).astype(np.int64)
    return (
        passages.filter(is_first)
        .drop_columns("copies")
        .append_column("copies", pa.array(copies))
    )
