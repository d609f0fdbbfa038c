"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables ``t`` that serve each
dish to its ``c`` customers. Given one auxiliary Gamma variable per restaurant and the dish's parent
probability, these counts are independent, with ``P(t)`` proportional to ``S(c, t) * rate ** t``,
where ``S`` is the generalised Stirling number that sums over arrangements (Teh, 2006; Buntine and
Hutter, 2012). The table counts of all dishes in all restaurants can therefore be resampled at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Table counts are sampled from the exact distribution for dishes with at most this many customers.
MAX_EXACT_CUSTOMERS = 256
_SAMPLE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class PitmanYorParams:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over existing and new tables."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_opening_rate(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary Gamma variable that decouples the dishes' table counts."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def draw_tables(
        self, customers: np.ndarray, log_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count per dish; each rate is the opening rate * parent probability."""
        tables = np.minimum(customers, 1)
        multi_customer_dishes = np.flatnonzero(customers > 1)
        sizes = np.minimum(
            customers[multi_customer_dishes], MAX_EXACT_CUSTOMERS + 1
        ).astype(np.uint16)
        ends = np.cumsum(np.bincount(sizes, minlength=MAX_EXACT_CUSTOMERS + 2))
        *dishes_by_size, high_count_dishes = np.split(
            multi_customer_dishes[np.argsort(sizes, kind="stable")], ends[:-1]
        )

        log_stirling = np.zeros(1)
        for size, dishes in enumerate(dishes_by_size[2 : sizes.max(initial=0) + 1], 2):
            counts = np.arange(1, size + 1)
            log_existing_table = log_stirling + np.log(
                size - 1 - self.discount * counts[:-1]
            )
            log_new_table = np.append(-np.inf, log_stirling)
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), log_new_table
            )
            for start in range(0, len(dishes), _SAMPLE_BATCH_SIZE // size):
                batch = dishes[start : start + _SAMPLE_BATCH_SIZE // size]
                logits = log_stirling[:, None] + counts[:, None] * log_rates[batch]
                cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
                tables[batch] = 1 + (
                    cumulative < rng.random(len(batch)) * cumulative[-1]
                ).sum(axis=0)
        tables[high_count_dishes] = self._draw_for_crowds(
            customers[high_count_dishes], log_rates[high_count_dishes], rng
        )
        return tables

    def _draw_for_crowds(
        self, customers: np.ndarray, log_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts with a saddle-point approximation, in constant time per dish."""
        discount = self.discount
        log_rates = log_rates.astype(float)
        # Solve rate * q * (1 - q) ** (discount - 1) = customers for the log-odds of q.
        log_odds = np.zeros(len(customers))
        for _ in range(20):
            log_q = -np.logaddexp(0, -log_odds)
            log_one_minus_q = -np.logaddexp(0, log_odds)
            residual = (
                log_rates + log_q + (discount - 1) * log_one_minus_q - np.log(customers)
            )
            log_odds -= residual / (1 - discount * np.exp(log_q))
        mean = np.exp(log_rates) * -np.expm1(discount * log_one_minus_q) / discount
        variance = mean - customers * np.exp(log_one_minus_q) / (
            1 - discount * np.exp(log_q)
        )
        # The saddle point underestimates by nearly one table, since every dish has at least one.
        samples = rng.normal(
            mean + 0.5 + discount / 2, np.sqrt(np.maximum(variance, 0))
        )
        return np.clip(np.rint(samples), 1, customers).astype(np.int64)
