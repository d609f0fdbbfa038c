"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus.

The model covers every word and bigram in the training text and is stored only on the executors:
see ``bigram_grid`` for its partitioning, ``gibbs`` for a sweep and ``seating`` for the sampler.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import fields, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from stayflow.llm import bigram_grid
from stayflow.llm.arrays import (
    rebatch_by_bytes,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from stayflow.llm.frames import frugal_steps, text_or_empty, get_column_type
from stayflow.llm.gibbs import GibbsChain, SweepTotals
from stayflow.llm.packing import unpack_arrays
from stayflow.llm.seating import PitmanYorParams
from stayflow.sources.scratch import (
    release_materialized,
    materialize,
    materialize_measured,
)

CONTEXT_PARAMS = PitmanYorParams(discount=0.85, strength=5.0)
PARENT_PARAMS = PitmanYorParams(discount=0.6, strength=1.0)

# Additive smoothing constant for the unigram baseline.
_BASELINE_PRIOR = 0.5
_BYTES_PER_TOKEN = 6
_TOTALS_FIELDS = [field.name for field in fields(SweepTotals)]


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    contexts: PitmanYorParams = CONTEXT_PARAMS,
    parent: PitmanYorParams = PARENT_PARAMS,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    task_tokens: int = 2_000_000,
    fan_out: int = 256,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, and score every row.

    Text is split on whitespace with A-Z lowercased, and an end token is appended; a null or empty
    text has only the end token. Training rows are not deduplicated. The columns after the id are:

    - ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``score``: the text's log10 probability, with each token's probability averaged over
      ``samples`` Gibbs samples after ``burn_in`` sweeps; and the per-token ``perplexity``;
    - ``base_score``: the log10 probability under a unigram baseline with add-0.5 smoothing.

    With no training rows, the vocabulary contains only the unknown word and both scores are 0.
    ``task_tokens`` sets the size of blocks and cells; each writes to at most ``fan_out`` cells.
    """
    if burn_in < 0 or samples < 1 or fan_out < 4:
        raise ValueError(
            "burn_in must be at least 0, samples at least 1 and fan_out at least 4"
        )
    texts = docs.select(
        col(id_col).alias("id"),
        coalesce(learn_from, lit(False)).alias("learned"),
        text_or_empty(text_col).alias("text"),
    )
    with frugal_steps(docs.sparkSession):
        blocks, token_count = _tokenize(texts, task_tokens * _BYTES_PER_TOKEN)
        sides = _grid_sides(token_count / task_tokens, fan_out)
        levels = [blocks]
        for side in sides:
            levels.append(_build_grid(levels[-1], side, lanes=(sides[-1] // side) ** 2))

        chain = GibbsChain(contexts, parent, sides[-1], seed)
        chain, responses = _sample_and_predict(chain, levels.pop(), burn_in, samples)
        for side in reversed(sides[1:]):
            responses = _route_responses(levels.pop(), responses, side)
    scored = _score_blocks(
        blocks, responses, sides[0], chain.history[-1], get_column_type(texts, "id")
    )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scored.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


def _grid_sides(target_cells: float, fan_out: int) -> list[int]:
    """Return the side lengths of successively finer grids, ending near ``target_cells`` cells."""
    side = max(math.sqrt(target_cells), 2)
    num_levels = math.ceil(math.log(side, math.isqrt(fan_out)))
    factor = max(round(side ** (1 / num_levels)), 2)
    return [factor**level for level in range(1, num_levels + 1)]


def _tokenize(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in rebatch_by_bytes(batches, "text", block_bytes):
            content = bigram_grid.tokenize(docs["text"], np.asarray(docs["learned"]))
            ids = to_list_array(docs["id"], np.array([0, len(docs)]))
            token_count = unpack_arrays(content).lengths.sum()
            yield pa.record_batch(
                {"ids": ids, "tokens": [token_count], "content": [content]}
            )

    schema = f"ids array<{get_column_type(texts, 'id')}>, tokens long, content binary"
    blocks, metrics = materialize_measured(
        texts.mapInArrow(to_blocks, schema)
        .withColumn("node", monotonically_increasing_id())
        .withColumn("lane", xxhash64("node")),
        tokens=F.sum("tokens"),
    )
    return blocks, metrics["tokens"] or 0


def _build_grid(source_nodes: DataFrame, side: int, lanes: int) -> DataFrame:
    """Build one grid per lane of source nodes, so coarse cells stay as small as the finest ones."""
    build_requests = partial(bigram_grid.requests, side=side)
    return materialize(
        _map_nodes(
            source_nodes.drop("ids", "askers"),
            build_requests,
            bigram_grid.REQUEST_SCHEMA,
        )
        .withColumn("lane", pmod("lane", lit(lanes)))
        .withColumn("node", col("lane") * side**2 + col("cell"))
        .groupBy("node")
        .applyInArrow(bigram_grid.build_cell, bigram_grid.CELL_SCHEMA)
    )


def _sample_and_predict(
    chain: GibbsChain, cells: DataFrame, burn_in: int, samples: int
) -> tuple[GibbsChain, DataFrame]:
    margins: list[DataFrame] = []
    for _ in range(1 + burn_in + samples):
        chain, new_margins = _run_gibbs_sweep(
            chain, cells, margins[-1] if margins else None
        )
        margins.append(new_margins)
        # Retain one extra sweep: each sample is redrawn from the previous sweep's margins.
        if len(margins) > samples + 1:
            release_materialized(margins.pop(0))
    predict = partial(chain.predict_cell, samples=samples)
    inputs = cells.drop("vocabulary"), reduce(DataFrame.union, margins)
    responses = materialize(
        _cogroup_nodes(*inputs, predict, bigram_grid.RESPONSE_SCHEMA)
    )
    for df in (cells, *margins):
        release_materialized(df)
    return chain, responses


def _run_gibbs_sweep(
    chain: GibbsChain, cells: DataFrame, margins: DataFrame | None
) -> tuple[GibbsChain, DataFrame]:
    """Run one Gibbs sweep and return the updated chain and margins."""
    cells = cells.drop("askers")
    routing_schema = "role string, owner long, node long"
    if margins is None:
        tallies = _map_nodes(
            cells,
            partial(chain.reseat_cell, margins=None),
            f"{routing_schema}, tally binary",
        )
    else:
        tallies = _cogroup_nodes(
            cells, margins, chain.reseat_cell, f"{routing_schema}, tally binary"
        )

    aggregated = tallies.groupBy("role", "owner").applyInArrow(
        lambda group: chain.gather(group),
        f"{routing_schema}, margin binary, totals array<double>",
    )
    new_margins, metrics = materialize_measured(
        aggregated.withColumn("sweep", lit(len(chain.history))),
        **{
            name: zeroifnull(F.sum(col("totals")[i]))
            for i, name in enumerate(_TOTALS_FIELDS)
        },
    )
    return replace(chain, history=(*chain.history, SweepTotals(**metrics))), new_margins


def _route_responses(cells: DataFrame, responses: DataFrame, side: int) -> DataFrame:
    """Route responses from the grid of size ``side`` via coarser ``cells`` to their requesters."""

    def route_cell(cell: pa.Table, cell_responses: pa.Table) -> pa.Table:
        bigram_stats = bigram_grid.collate_responses(
            bigram_grid.unpack_bigrams(cell), side, cell_responses
        )
        return bigram_grid.build_responses(cell, **bigram_stats)

    routed = materialize(
        _cogroup_nodes(cells, responses, route_cell, bigram_grid.RESPONSE_SCHEMA)
    )
    release_materialized(cells)
    release_materialized(responses)
    return routed


def _score_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    side: int,
    totals: SweepTotals,
    id_type: str,
) -> DataFrame:
    baseline_mass = totals.tokens + _BASELINE_PRIOR * (totals.vocabulary + 1)

    def score_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = bigram_grid.unpack_bigrams(row)
        bigram_stats = bigram_grid.collate_responses(block, side, block_responses)
        counts = bigram_stats["word_count"]

        def sum_by_document(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
            return segment_sums(
                values[block.pair_of_token], lengths_to_offsets(block.lengths), dtype
            )

        return pa.table(
            {
                "id": row["ids"][0].values,
                "learned": block.learned,
                "n_tokens": np.int64(block.lengths),
                "n_known": sum_by_document(counts > 0, np.int64),
                "train_tokens": np.full(len(block.lengths), int(totals.tokens)),
                "base_score": sum_by_document(
                    np.log10((counts + _BASELINE_PRIOR) / baseline_mass)
                ),
                "score": sum_by_document(bigram_stats["score"]),
            }
        )

    schema = f"""id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double"""
    return _cogroup_nodes(blocks, responses, score_block, schema)


def _map_nodes(
    nodes: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each node's row individually, without a shuffle."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from func(pa.table(batch.slice(row_idx, 1))).to_batches()

    return nodes.mapInArrow(map_rows, schema)


def _cogroup_nodes(
    nodes: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by node and apply ``func`` to each node's row and its messages."""
    cogrouped = nodes.groupBy("node").cogroup(messages.groupBy("node"))
    return cogrouped.applyInArrow(
        lambda row, node_messages: func(row, node_messages), schema
    )
