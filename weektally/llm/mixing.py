"""Mixes sources to target weights on a low-discrepancy schedule, with built-in functions only.

Each source is a stream of its documents, shuffled anew for every epoch and cut into blocks of equal
tokens. Slot ``i`` of the mix takes the point ``i / golden ratio`` modulo 1 through the cumulative
weights to a source, and a source's ``r``-th slot takes its ``r``-th block. So every stretch of the
mix, not just the whole, holds the sources in nearly their proportions.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weektally.llm.tokens import WORD_PATTERN
from weektally.session import stage

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Running totals are taken in this many lanes per source, so no source has to fit into one task.
_BUCKET_BITS = 14


@dataclass(frozen=True)
class Mix:
    """``sources`` has ``source, source_size, target``; ``sizes`` has ``doc_id, source, size``.

    ``pieces`` is the mix itself. From token ``place`` of block ``slot`` on stand ``length`` tokens
    of ``doc_id, source`` from its token ``start``, in its pass ``epoch``. All count from 0.
    """

    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, source`` for every document."""
        taken = self.pieces.select("doc_id", "source", F.lit(0).alias("size"), "length")
        totals = (
            self.sizes.withColumn("length", F.lit(0))
            .unionByName(taken)
            .groupBy("doc_id", "source")
            .agg(F.sum("size").alias("size"), F.sum("length").alias("taken"))
        )
        described = _with_source(totals, self.sources)
        return described.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def repeat(self, documents: DataFrame) -> DataFrame:
        """The mix in whole rows: each once for every pass that takes at least half of it."""
        passes = F.floor(F.try_divide("taken", "size") + 0.5).cast("int")
        counts = (
            self.usage()
            .filter(passes > 0)
            .select(_key().alias("key"), passes.alias("passes"))
        )
        rows = documents.select(_key().alias("key"), F.struct("*").alias("row")).join(
            counts, "key"
        )
        return rows.select("row", F.explode(F.sequence(F.lit(1), "passes"))).select(
            "row.*"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = 2048,
    tokens: Column | None = None,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mix:
    """Share ``budget`` times all tokens of ``documents (doc_id, text, source)`` by ``weights``.

    ``weights`` is a mapping, or a function that makes one from the sources in order of code point,
    null last. A source without a weight gets nothing. No source or document is taken more than
    ``max_epochs`` times, rounded up for a document; a source's excess is reshared by weight. Each
    source gives exactly its target, rounded to a whole token. ``tokens`` counts a row's tokens, by
    default its words. The plan has a row per source, and more than ``max_sources`` are an error.

    A null source is a source of its own. A null or empty text has size 0 and is never taken; a
    long one spans many blocks. Rows equal in id and source, null included, are one document of
    their summed size. Other columns are ignored, no rows give no rows, and reruns agree.
    """
    if budget < 0 or max_epochs <= 0 or block_tokens < 1:
        raise ValueError(
            "The budget must not be negative; epochs and blocks must be positive."
        )
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    sizes = stage(
        documents.select("doc_id", "source", F.greatest(tokens, F.lit(0)).alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    totals = dict(sizes.groupBy("source").sum("size").limit(max_sources + 1).collect())
    if len(totals) > max_sources:
        raise ValueError(f"There are more than {max_sources} sources.")
    names = sorted(totals, key=lambda name: (name is None, name))
    chosen = weights(names) if callable(weights) else weights
    targets = capped_shares(
        budget * sum(totals.values()),
        [chosen.get(name, 0) for name in names],
        [max_epochs * totals[name] for name in names],
    )
    quotas = [round(target) for target in targets]
    bounds = [0, *accumulate(-(-quota // block_tokens) for quota in quotas)]
    whole_numbers = {
        "number": range(len(names)),
        "source_size": [totals[name] for name in names],
        "quota": quotas,
        "low": bounds[:-1],
        "high": bounds[1:],
    }
    plan = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "source": pa.array(names, pa.string()),
                "target": pa.array(targets, pa.float64()),
            }
            | {
                name: pa.array(values, pa.int64())
                for name, values in whole_numbers.items()
            }
        )
    )
    blocks = _pack_blocks(_with_source(sizes, plan), block_tokens, seed)
    pieces = blocks.join(
        _schedule_slots(plan, len(names), bounds[-1]), ["number", "block"]
    )
    return Mix(
        plan.select("source", "source_size", "target"),
        sizes,
        pieces.select("slot", "place", "doc_id", "source", "epoch", "start", "length"),
    )


def capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Share ``total`` by weight. A share stops at its cap, and the others divide the excess."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    order = sorted(
        (i for i, w in enumerate(weights) if w), key=lambda i: caps[i] / weights[i]
    )
    open_weights = [*accumulate(weights[i] for i in reversed(order))]
    shares = [0.0] * len(weights)
    for i in order:
        shares[i] = float(min(caps[i], total * weights[i] / open_weights.pop()))
        total -= shares[i]
    return shares


def golden_stride(n_slots: int) -> int:
    """The numerator that makes ``stride / n_slots`` the best stand-in for 1 / golden ratio.

    It has no divisor in common with ``n_slots``, so the points hit every multiple of
    ``1 / n_slots`` once and each source gets exactly its number of blocks. The discrepancy is
    bounded by the sum of the fraction's partial quotients, so the least sum is chosen.
    """

    def quotients(numerator: int, denominator: int) -> Iterator[int]:
        while numerator:
            yield denominator // numerator
            numerator, denominator = denominator % numerator, numerator

    ideal = round(n_slots * (math.sqrt(5) - 1) / 2)
    near = range(max(1, ideal - 64), ideal + 65)
    coprime = (stride for stride in near if math.gcd(stride, n_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (sum(quotients(stride, n_slots)), abs(stride - ideal)),
    )


def _schedule_slots(plan: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """``slot, number, block``: each slot's source, and its rank among that source's slots."""
    slot, period = F.col("slot"), max(n_slots, 1)
    point = (slot.cast("decimal(19, 0)") * golden_stride(period) % period).cast(
        "bigint"
    )
    # There are at most as many cells as sources, so the ranges become at most two rows a source.
    width = period // max(n_sources, 1) + 1
    cells = F.sequence(_div(F.col("low"), width), _div(F.col("high") - 1, width))
    ranges = plan.filter("low < high").withColumn("cell", F.explode(cells))
    slots = (
        plan.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumns({"point": point, "cell": _div(point, width)})
        .join(F.broadcast(ranges), "cell")
        .filter("low <= point AND point < high")
        .select(
            "slot", "number", _div(slot, (period >> _BUCKET_BITS) + 1).alias("lane")
        )
    )
    ranked = _with_offset(slots.withColumn("size", F.lit(1)), "slot")
    return ranked.select("slot", "number", F.col("offset").alias("block"))


def _pack_blocks(sized: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Each source's stream up to its quota, as the pieces of documents that make up its blocks."""
    epochs = F.sequence(F.lit(0), _div(F.col("quota") - 1, F.col("source_size")))
    draw = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    lane = F.shiftleft("epoch", _BUCKET_BITS) + F.shiftrightunsigned(
        draw, 64 - _BUCKET_BITS
    )
    passes = (
        sized.filter("size > 0 AND quota > 0")
        .select(
            "doc_id",
            "source",
            "number",
            "size",
            "quota",
            F.explode(epochs).alias("epoch"),
        )
        .withColumn("lane", lane)
    )
    first = F.col("offset")
    end = F.least(F.col("offset") + F.col("size"), "quota")
    touched = F.sequence(_div(first, block_tokens), _div(end - 1, block_tokens))
    origin = F.col("block") * block_tokens
    begin = F.greatest(first, origin)
    length = F.least(end, origin + block_tokens) - begin
    return (
        _with_offset(passes, draw, "doc_id")
        .filter(first < end)
        .withColumn("block", F.explode(touched))
        .withColumns(
            {"place": begin - origin, "start": begin - first, "length": length}
        )
    )


def _with_offset(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``offset``, the ``size`` of all earlier rows of the source by ``lane`` and ``order``."""
    earlier_lanes = F.sum("size").over(
        Window.partitionBy("number").orderBy("lane")
    ) - F.col("size")
    lanes = (
        rows.groupBy("number", "lane")
        .agg(F.sum("size").alias("size"))
        .select("number", "lane", earlier_lanes.alias("offset"))
    )
    in_lane = F.sum("size").over(Window.partitionBy("number", "lane").orderBy(*order))
    offset = F.col("offset") + in_lane - F.col("size")
    return rows.join(lanes, ["number", "lane"]).withColumn("offset", offset)


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan is broadcast: it has at most ``max_sources`` rows."""
    plan = F.broadcast(plan.withColumnRenamed("source", "planned"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def _key() -> Column:
    return F.struct("doc_id", "source")


def _div(number: Column, divisor: Column | int) -> Column:
    return F.call_function("div", number, F.lit(divisor))
