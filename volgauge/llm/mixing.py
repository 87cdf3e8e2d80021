"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and the resulting stream is split
into blocks. Output blocks are allocated to sources by highest quotient, and each shard takes a contiguous range of
those allocations as its quotas. A source supplies its blocks from the start of its stream, so no document repeats until
all have been used. A seeded permutation assigns those blocks to the shard quotas.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.llm.apportionment import allocate_capped_shares, sainte_lague
from volgauge.llm.frames import (
    has_words,
    integer_divide,
    text_or_empty,
    with_prefix_sums,
    word_count,
)
from volgauge.sources.literals import create_local_dataframe
from volgauge.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Maximum number of (source, shard) pairs, which bounds the size of the broadcast plan.
_MAX_QUOTAS = 1 << 20
_MAX_BLOCK_WORDS = 2048
_MIN_BLOCKS = 1 << 15
_PLAN_SCHEMA = "source string, source_size long, target double, blocks long, shard_ends array<long>, stride long, shift long"


@dataclass(frozen=True)
class MixSettings:
    """Mixing parameters. The output has ``budget`` times the input word count, capped at ``max_repeats`` epochs.

    If ``block_words`` is unset, the block size is 2,048 words, reduced as needed to give 32,768 blocks to apportion.
    """

    budget: float = 1.0
    max_repeats: int = 3
    shards: int = 24
    block_words: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (self.max_repeats, self.shards, self.block_words)
        if self.budget < 0 or any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "The budget must not be negative; repeats, shards and block size must be at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A mixing plan for ``documents``. Each source's word count is within about one block of its target.

    A null source is treated as a separate source. Texts without words, including null and empty ones, have size 0 and
    are never sampled. A text can span any number of blocks. Duplicate rows count as separate documents. Results are
    deterministic regardless of input partitioning, and empty input produces an empty mix.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    block_words: int
    sections: int
    settings: MixSettings

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Weights,
        settings: MixSettings = MixSettings(),
    ) -> "Mix":
        """Count the words in each source and apportion the blocks.

        ``weights`` is either a mapping from source to weight (0 if missing) or a function that takes all source
        names, sorted by code point with null last, and returns their weights.
        """
        sizes = materialize(
            documents.select(
                "doc_id", _source_column(), _size_column(), _sampling_hash(settings)
            )
        )
        max_sources = _MAX_QUOTAS // settings.shards
        source_stats = sizes.groupBy("source").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        sources = (
            source_stats.orderBy(F.asc_nulls_last("source"))
            .limit(max_sources + 1)
            .collect()
        )
        if len(sources) > max_sources:
            raise ValueError(
                f"A mix of {settings.shards} shards can have at most {max_sources} sources"
            )
        names = [source.source for source in sources]
        source_sizes = [source.size for source in sources]
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        if len(source_weights) != len(names) or any(
            weight < 0 for weight in source_weights
        ):
            raise ValueError("Every source needs one weight, and none may be negative")
        budget = Fraction(settings.budget) * sum(source_sizes)
        caps = [settings.max_repeats * size for size in source_sizes]
        targets = allocate_capped_shares(
            budget, [Fraction(weight) for weight in source_weights], caps
        )
        block_words = settings.block_words or max(
            1, min(_MAX_BLOCK_WORDS, sum(targets) // _MIN_BLOCKS)
        )
        shard_ends = _compute_shard_ends(targets, caps, block_words, settings.shards)
        plans = [
            (
                name,
                size,
                float(target),
                ends[-1],
                ends,
                *_permutation_params(ends[-1], f"{settings.seed} {name}"),
            )
            for name, size, target, ends in zip(
                names, source_sizes, targets, shard_ends, strict=True
            )
        ]
        num_buckets = math.isqrt(sum(source.rows for source in sources)) + 1
        plans_df = create_local_dataframe(documents.sparkSession, plans, _PLAN_SCHEMA)
        return cls(documents, sizes, plans_df, block_words, num_buckets, settings)

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated to each ``source`` in each ``shard``."""
        shard_ends = self.sources.select(
            "source", "shard_ends", F.posexplode("shard_ends").alias("shard", "end")
        )
        start = F.coalesce(F.get("shard_ends", F.col("shard") - 1), F.lit(0))
        return shard_ends.select(
            "source", "shard", (F.col("end") - start).alias("blocks")
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words sampled (``taken``) and
        ``source``."""
        return self._placed().select(
            "doc_id",
            "size",
            "source_size",
            "target",
            self._taken().alias("taken"),
            "source",
        )

    def spans(self) -> DataFrame:
        """Return the document spans that make up each block.

        A span covers ``words`` words of ``doc_id`` starting at ``first_word``, and sits at ``position`` in a source's
        ``block``, which is assigned to ``shard``. Only the last block of an exhausted source can be partial.
        """
        epochs = F.explode(F.sequence(F.lit(0), F.lit(self.settings.max_repeats - 1)))
        repeated = self._placed().withColumn("epoch", epochs)
        repeated = repeated.withColumn(
            "start", F.col("start") + F.col("epoch") * F.col("source_size")
        )
        start = F.col("start")
        end = F.least(F.col("start") + F.col("size"), self._line_end())
        block_ids = F.sequence(
            integer_divide(start, self.block_words),
            integer_divide(end - 1, self.block_words),
        )
        block_start = F.col("block") * self.block_words
        span_start = F.greatest(start, block_start)
        span_end = F.least(end, block_start + self.block_words)
        permuted_block = F.pmod(
            F.col("block").cast("decimal(19, 0)") * F.col("stride") + F.col("shift"),
            "blocks",
        )
        document_blocks = repeated.filter(start < end).withColumn(
            "block", F.explode(block_ids)
        )
        return document_blocks.select(
            F.size(
                F.filter("shard_ends", lambda shard_end: shard_end <= permuted_block)
            ).alias("shard"),
            "source",
            "block",
            (span_start - block_start).alias("position"),
            "doc_id",
            (span_start - start).alias("first_word"),
            (span_end - span_start).alias("words"),
        )

    def whole_documents(self) -> DataFrame:
        """Return each input row, unchanged, as many times as it is sampled.

        The document in which a source's last block ends is included if at least half of it is sampled. Each row only
        compares its sort key with that cutoff, so no text is shuffled unless a cutoff falls between duplicate rows.
        """
        cutoffs = self._cuts()
        non_empty = self.documents.filter(has_words(text_or_empty()))
        joined = _join_source_plans(
            non_empty.select(
                F.struct("*").alias("row"),
                _source_column(),
                _sampling_hash(self.settings),
            ),
            cutoffs,
        )
        within_cutoff = F.coalesce(self._place() <= F.col("cut.place"), F.lit(False))
        if cutoffs.filter("cut.inside < cut.repeats").isEmpty():
            return _repeat_per_epoch(joined, within_cutoff)
        at_cutoff = self._place().eqNullSafe(F.col("cut.place"))
        ties = materialize(
            joined.filter(at_cutoff).withColumn("part", F.spark_partition_id())
        )
        numbered_ties = with_prefix_sums(
            ties, F.lit(1), "source", "part", ["draw"], "number", "total"
        )
        in_partial_epoch = F.col("number") < F.col("cut.inside")
        return _repeat_per_epoch(joined.filter(~at_cutoff), within_cutoff).union(
            _repeat_per_epoch(numbered_ties, in_partial_epoch)
        )

    def _cuts(self) -> DataFrame:
        """Return each source's number of full epochs (``laps``) and the cutoff of its final partial epoch (``cut``).

        The cutoff holds the last included sort key (``place``), the number of rows with that key (``repeats``) and how
        many of them are included (``inside``). It is null if the partial epoch has no documents.
        """
        full_epochs = integer_divide(self._line_end(), F.col("source_size"))
        in_partial_epoch = 2 * (self._taken() - full_epochs * F.col("size")) >= F.col(
            "size"
        )
        grouped = (
            self._placed()
            .filter("size > 0")
            .groupBy("source", full_epochs.alias("laps"), self._place().alias("place"))
        )
        key_counts = grouped.agg(
            F.count_if(in_partial_epoch).alias("inside"), F.count("*").alias("repeats")
        )
        cutoff = F.max(
            F.when(F.col("inside") > 0, F.struct("place", "inside", "repeats"))
        )
        return materialize(
            key_counts.groupBy("source", "laps").agg(cutoff.alias("cut"))
        )

    def _place(self) -> Column:
        """Return the sort key that orders documents within a source's stream."""
        return F.struct(
            F.pmod(F.xxhash64("draw"), F.lit(self.sections)).alias("section"), "draw"
        )

    def _placed(self) -> DataFrame:
        """Return each document's size and ``start`` offset in its source's stream, joined with the source's plan."""
        sizes = self.sizes.withColumn("section", self._place().section)
        offsets = with_prefix_sums(
            sizes,
            F.col("size"),
            "source",
            "section",
            ["draw", "size"],
            "start",
            "total",
        )
        return _join_source_plans(offsets, self.sources)

    def _line_end(self) -> Column:
        return F.least(
            F.col("blocks") * self.block_words,
            F.col("source_size") * self.settings.max_repeats,
        )

    def _taken(self) -> Column:
        epoch_size = F.greatest("source_size", F.lit(1))
        partial_epoch_words = F.least(
            F.greatest(self._line_end() % epoch_size - F.col("start"), F.lit(0)), "size"
        )
        return (
            integer_divide(self._line_end(), epoch_size) * F.col("size")
            + partial_epoch_words
        )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _size_column() -> Column:
    return word_count(text_or_empty()).alias("size")


def _sampling_hash(settings: MixSettings) -> Column:
    return F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw")


def _join_source_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Broadcast join a table with one row per source. ``Mix.plan`` has already checked the number of sources."""
    broadcast_plans = F.broadcast(plans.withColumnRenamed("source", "planned"))
    return df.join(broadcast_plans, F.col("source").eqNullSafe(F.col("planned")))


def _repeat_per_epoch(df: DataFrame, in_partial_epoch: Column) -> DataFrame:
    repeat_count = F.col("laps").cast("int") + in_partial_epoch.cast("int")
    return df.select("row", F.explode(F.array_repeat(F.lit(0), repeat_count))).select(
        "row.*"
    )


def _compute_shard_ends(
    targets: Sequence[Fraction], caps: Sequence[int], block_words: int, shards: int
) -> list[list[int]]:
    """Return each source's cumulative block count at the end of each shard."""
    available_blocks = [-(-cap // block_words) for cap in caps]
    weights = [
        num_blocks * block_words if target == cap else round(target)
        for target, cap, num_blocks in zip(targets, caps, available_blocks, strict=True)
    ]
    total_blocks = round(Fraction(sum(weights), block_words))
    allocations = [
        sainte_lague(weights, total_blocks * shard // shards)
        for shard in range(1, shards + 1)
    ]
    return [
        [min(allocation[source], num_blocks) for allocation in allocations]
        for source, num_blocks in enumerate(available_blocks)
    ]


def _permutation_params(num_blocks: int, seed: str) -> tuple[int, int]:
    """Return a seeded stride and shift such that ``(block * stride + shift) % num_blocks`` permutes the blocks."""
    rng = random.Random(seed)
    stride = rng.randrange(num_blocks + 1)
    shift = rng.randrange(num_blocks + 1)
    while math.gcd(stride, num_blocks) != 1:
        stride += 1
    return stride, shift
