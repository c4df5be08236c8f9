"""Mix sources to target weights using balanced sampling (the cube method).

Every document in a source has the same expected number of copies: the source's target divided by
its size. The integer part is guaranteed, and the cube method samples the fractional part so that
both the word count and the document count match their expected values.

An update that preserves the totals of a subset also preserves those of its source. Each source is
therefore split into blocks that run the flight phase independently. The few undecided units are
merged into progressively fewer blocks, and only the final block runs the landing phase. A source
of any size misses its target by at most half a document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from swipewatch.llm import cube
from swipewatch.llm.rows import repeat_rows, row_key, replicate_documents
from swipewatch.llm.text import word_count
from swipewatch.session import ship_package
from swipewatch.sources.storage import checkpoint_reliably
from swipewatch.sources.tables import create_small_df

# Bounds the sampling plan, which has one row per source and is broadcast.
MAX_SOURCES = 200_000

# Undecided units a block passes to the next round. Well above two, so that the final block has
# enough candidates to choose from.
MAX_UNDECIDED_UNITS = 64

_PLAN_SCHEMA = "source string, number int, source_size long, target double, rate double, blocks long"


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings for a source mixture, with sizes measured in words.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the
    sources in code point order, nulls last. The sources share a total of ``budget`` times the
    corpus word count, and no document is sampled more than ``max_copies`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 1
    seed: int = 0
    block_units: int = 4_096

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return each source's target word count, redistributing any shortfall by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        if isinstance(self.weights, Mapping):
            weights = {
                source: Fraction(self.weights.get(source, 0)) for source in sources
            }
        else:
            weights = dict(zip(sources, cycle(map(Fraction, self.weights))))
        if len(weights) < len(sources) or min(weights.values(), default=0) < 0:
            raise ValueError("Every source needs a weight of 0 or more")

        targets = dict.fromkeys(sources, Fraction(0))
        words_left = Fraction(self.budget) * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            filter(weights.get, sources), key=lambda s: sizes[s] / weights[s]
        ):
            limit = Fraction(self.max_copies * sizes[source])
            targets[source] = min(words_left * weights[source] / weight_left, limit)
            words_left = words_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts, 0 for a null text. Null is treated as a regular source, and sources with
    no words are not sampled. Copies are distributed as evenly as possible across duplicate rows.
    The sample depends only on the rows and the seed, not on row order or partitioning. Other
    columns are ignored, and empty input yields an empty result.
    """
    units = _sample_units(docs, config, id_col, text_col, source_col)
    row_copies = expr("(copies + repeat) div rows").alias("copies")
    return repeat_rows(units, "rows").select(
        col("key.id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        row_copies,
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row by its :func:`sample_mixture` copy count, preserving all columns."""
    units = _sample_units(docs, config, id_col, text_col, source_col)
    return replicate_documents(docs, row_key(id_col, text_col, source_col), units)


def _sample_units(
    docs: DataFrame, config: MixtureConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Sample ``copies`` for each distinct document; ``rows`` is its number of input rows."""
    if config.block_units < 2 * MAX_UNDECIDED_UNITS:
        raise ValueError(f"A block must hold at least {2 * MAX_UNDECIDED_UNITS} units")
    ship_package(docs.sparkSession)
    doc_sizes = docs.select(
        row_key(id_col, text_col, source_col),
        make_valid_utf8(col(source_col).cast("string")).alias("origin"),
        word_count(text_col).alias("size"),
    )
    units = checkpoint_reliably(
        doc_sizes.groupBy("key", "origin", "size").agg(count("*").alias("rows"))
    )
    plan, max_blocks = _build_sampling_plan(units, config)

    expected_copies = col("rate") * col("rows")
    undecided = units.join(plan, col("origin").eqNullSafe(col("source"))).select(
        *["key", "number", "size", "rows"],
        floor(expected_copies).alias("certain"),
        (expected_copies - floor(expected_copies)).alias("chance"),
        pmod(xxhash64("key"), "blocks").alias("block"),
    )
    decided = []
    merge_factor = config.block_units // MAX_UNDECIDED_UNITS
    while max_blocks > 1:
        updated = checkpoint_reliably(
            _run_block_flight_phase(undecided, [config.seed, len(decided)], last=False)
        )
        is_decided = col("chance").isin(0.0, 1.0)
        decided.append(updated.filter(is_decided))
        next_block = expr(f"block div {merge_factor}")
        undecided = updated.filter(~is_decided).withColumn("block", next_block)
        max_blocks = math.ceil(max_blocks / merge_factor)
    decided.append(
        _run_block_flight_phase(undecided, [config.seed, len(decided)], last=True)
    )

    copies = col("certain") + col("chance").cast("long")
    return (
        reduce(DataFrame.union, decided)
        .withColumn("copies", copies)
        .join(plan, "number")
    )


def _build_sampling_plan(
    units: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, int]:
    """Return the broadcast per-source sampling plan and the maximum block count of any source."""
    totals = units.groupBy("origin").agg(
        F.sum("rows"), F.sum(col("size") * col("rows"))
    )
    totals = totals.take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mixture cannot have more than {MAX_SOURCES} sources")
    sizes = {source: size for source, _, size in totals}
    block_counts = {
        source: math.ceil(rows / config.block_units) for source, rows, _ in totals
    }
    plan = []
    for index, (source, target) in enumerate(config.targets(sizes).items()):
        rate = target / max(sizes[source], 1)
        plan.append(
            (
                source,
                index,
                sizes[source],
                float(target),
                float(rate),
                block_counts[source],
            )
        )
    plan_df = create_small_df(units.sparkSession, plan, _PLAN_SCHEMA)
    return broadcast(plan_df), max(block_counts.values(), default=0)


def _run_block_flight_phase(units: DataFrame, seed: list[int], last: bool) -> DataFrame:
    """Run the flight phase per block; if ``last``, add the landing phase to decide all units."""

    def process_block(block: pa.Table) -> pa.Table:
        sort_cols = ["size", "key.id", "key.content"]
        order = pc.sort_indices(
            block.flatten(), [(name, "descending") for name in sort_cols]
        )
        block = block.take(order)
        rng = np.random.default_rng(
            [*seed, *(block[x][0].as_py() for x in ("number", "block"))]
        )
        sizes = block["size"].to_numpy().astype(np.float64)
        probs = cube.run_flight_phase(
            block["chance"].to_numpy(), sizes, MAX_UNDECIDED_UNITS, rng
        )
        if last:
            probs = cube.land(
                cube.run_flight_phase_largest_first(probs, sizes, rng), sizes
            )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", [probs]
        )

    return units.groupBy("number", "block").applyInArrow(process_block, units.schema)
