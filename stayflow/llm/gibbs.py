"""Executor-side Gibbs sampling and prediction for a two-level Pitman-Yor model.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words
that follow it. Each of its tables is a customer of the shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. A sweep has two phases: each grid
cell resamples the table counts of its bigrams, then the owner of each word hash range aggregates
those counts, resamples the parent, and sends the *marginals* back to the cells.

Seating arrangements are never stored. Each is determined by the previous marginals and a seed, so
it can be recomputed for prediction or after a task failure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayflow.llm import bigram_grid
from stayflow.llm.arrays import run_start_mask
from stayflow.llm.packing import concatenate, pack_arrays, unpack_arrays
from stayflow.llm.seating import PitmanYorParams

_ROLES = ("contexts", "words")


@dataclass(frozen=True)
class SweepTotals:
    """Parent restaurant statistics after a sweep, and the size of the training corpus."""

    tokens: float = 0.0
    vocabulary: float = 0.0
    customers: float = 0.0
    tables: float = 0.0
    weight: float = 0.0


@dataclass(frozen=True)
class GibbsChain:
    """Sampler state: model parameters, grid side length, and the totals of each completed sweep."""

    contexts: PitmanYorParams
    parent: PitmanYorParams
    side: int
    seed: int
    history: tuple[SweepTotals, ...] = ()

    def reseat_cell(self, cell: pa.Table, margins: pa.Table | None) -> pa.Table:
        """Resample a cell and emit per-word customer and table counts by owner (sweep phase 1)."""
        cell_id = cell["node"][0].as_py()
        bigrams = bigram_grid.unpack_bigrams(cell)
        tables = self._seating(cell_id, bigrams, margins, len(self.history))
        rows = []
        for role, index in zip(_ROLES, (bigrams.context, bigrams.word)):
            hashes = getattr(bigrams, role)
            sums = {
                "customers": _sum_by_index(index, bigrams.count),
                "tables": _sum_by_index(index, tables),
            }
            owners = bigram_grid.hash_range_index(hashes, self.side**2)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(owners)), len(owners)]
            ):
                payload = pack_arrays(
                    hashes=hashes[start:end], **_part(sums, slice(start, end))
                )
                owner = int(owners[start])
                rows.append(
                    {"role": role, "owner": owner, "node": cell_id, "tally": payload}
                )
        return pa.Table.from_pylist(rows)

    def gather(self, partial_counts: pa.Table) -> pa.Table:
        """Compute one owner's marginals per cell (sweep phase 2). Totals are in the first row."""
        role = partial_counts["role"][0].as_py()
        owner = partial_counts["owner"][0].as_py()
        rng = self._rng(len(self.history), 1 + _ROLES.index(role), owner)
        parts = [unpack_arrays(payload.as_py()) for payload in partial_counts["tally"]]
        combined = concatenate(parts)
        _, index = np.unique(combined.hashes, return_inverse=True)
        sums = {
            name: _sum_by_index(index, getattr(combined, name))
            for name in ("customers", "tables")
        }
        if role == "contexts":
            rates, totals = (
                self.contexts.draw_opening_rate(sums["tables"], rng),
                SweepTotals(),
            )
        else:
            sums["parent_tables"], rates = self._reseat_parent(sums["tables"], rng)
            word_stats = (
                sums["customers"],
                sums["tables"] > 0,
                sums["tables"],
                sums["parent_tables"],
            )
            totals = SweepTotals(
                *(float(values.sum()) for values in (*word_stats, rates))
            )
        # Words that occur once need no sampling, and a zero log rate adds no transfer cost.
        sums["log_rate"] = np.log(np.where(sums["customers"] > 1, rates, 1)).astype(
            np.float16
        )

        indices_by_cell = np.split(
            index, np.cumsum([len(part.hashes) for part in parts])[:-1]
        )
        margins = pa.array(
            [pack_arrays(**_part(sums, indices)) for indices in indices_by_cell]
        )
        totals_column = pa.array([astuple(totals)] + [None] * (len(parts) - 1))
        responses = partial_counts.select(["role", "owner", "node"])
        return responses.append_column("margin", margins).append_column(
            "totals", totals_column
        )

    def predict_cell(self, cell: pa.Table, margins: pa.Table, samples: int) -> pa.Table:
        """Return each bigram's log10 mean probability over the last sweeps, and its word count."""
        bigrams = bigram_grid.unpack_bigrams(cell)
        prob_sum = np.zeros(len(bigrams.count))
        for sweep in range(len(self.history))[-samples:]:
            totals = self.history[sweep]
            contexts, words = _iter_marginals(margins, sweep)
            uniform_prob = 1 / (totals.vocabulary + 1)
            parent_probs = self.parent.predictive(
                words.tables,
                words.parent_tables,
                totals.customers,
                totals.tables,
                uniform_prob,
            )
            prob_sum += self.contexts.predictive(
                bigrams.count,
                self._seating(cell["node"][0].as_py(), bigrams, margins, sweep),
                contexts.customers[bigrams.context],
                contexts.tables[bigrams.context],
                parent_probs[bigrams.word],
            )
        scores = np.log10(prob_sum / samples).astype(np.float32)
        return bigram_grid.build_responses(
            cell, score=scores, word_count=words.customers[bigrams.word]
        )

    def _seating(
        self,
        cell_id: int,
        bigrams: SimpleNamespace,
        margins: pa.Table | None,
        sweep: int,
    ) -> np.ndarray:
        """Sample each bigram's table count. Sweep 0 is initialised from the prior's power law."""
        if sweep == 0:
            return np.rint(bigrams.count**self.contexts.discount).astype(np.int64)
        contexts, words = _iter_marginals(margins, sweep - 1)
        log_probs = np.float32(words.log_rate) - math.log(
            self.history[sweep - 1].weight or 1
        )
        log_rates = (
            np.float32(contexts.log_rate)[bigrams.context] + log_probs[bigrams.word]
        )
        return self.contexts.draw_tables(
            bigrams.count, log_rates, self._rng(sweep, 0, cell_id)
        )

    def _reseat_parent(
        self, customers: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample the parent's per-word table counts and unnormalised word probabilities."""
        parent = self.parent
        tables = np.minimum(customers, 1)
        base_mass = 0.0
        if self.history:
            previous = self.history[-1]
            # A shared seed ensures that every owner samples the same opening rate.
            opening_rate = parent.draw_opening_rate(
                previous.tables, self._rng(len(self.history), 3, 0)
            )
            log_rates = np.full(
                len(customers), math.log(opening_rate / (previous.vocabulary + 1))
            )
            tables = parent.draw_tables(customers, log_rates, rng)
            base_mass = (parent.strength + parent.discount * previous.tables) / (
                previous.vocabulary + 1
            )
        shapes = np.where(
            customers > 0, customers - parent.discount * tables + base_mass, 0
        )
        return tables, rng.standard_gamma(shapes)

    def _rng(self, sweep: int, step: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, step, stream_id])


def _iter_marginals(margins: pa.Table, sweep: int) -> Iterator[SimpleNamespace]:
    """Yield a cell's context marginals, then its word marginals, for the given sweep."""
    for role in _ROLES:
        rows = margins.filter((pc.field("sweep") == sweep) & (pc.field("role") == role))
        yield concatenate(
            [unpack_arrays(part.as_py()) for part in rows.sort_by("owner")["margin"]]
        )


def _sum_by_index(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(index, values).astype(np.int64)


def _part(
    columns: dict[str, np.ndarray], rows: slice | np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in columns.items()}
