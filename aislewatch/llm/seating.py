"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count. Given the rest of the model,
``c`` customers of a dish occupy ``t`` tables with probability proportional to ``S(c, t) * weight ** t``, where ``S``
are the generalized Stirling numbers for the discount (Teh, 2006; Buntine and Hutter, 2010). The new-table weight is
the product of the dish's probability under the parent, the discount, and a per-restaurant auxiliary gamma variable.
Dishes are conditionally independent given these, so they can be resampled in parallel across machines.
"""

from functools import lru_cache

import numpy as np

# Table counts are sampled exactly from the Stirling numbers up to this limit, and by saddle-point approximation above.
MAX_EXACT_CUSTOMERS = 1024

_CELLS_PER_BATCH = 1 << 18


def sample_new_table_factor(
    total_tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's factor of the new-table weight, given its total table count."""
    return discount * rng.standard_gamma(strength / discount + total_tables)


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and new-table weight."""
    table_counts = np.minimum(customer_counts, 1)
    weights = np.maximum(weights, 1e-300)
    exponents = np.frexp(np.maximum(customer_counts - 1, 0))[1]
    for exponent in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        width = 1 << exponent
        dish_indices = np.flatnonzero(exponents == exponent)
        for start in range(0, len(dish_indices), _CELLS_PER_BATCH // width):
            batch = dish_indices[start : start + _CELLS_PER_BATCH // width]
            logits = _log_stirling(discount)[1 : width + 1].take(
                customer_counts[batch], axis=1
            )
            logits += np.arange(width)[:, None] * np.log(weights[batch])
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            table_counts[batch] = 1 + (
                cumulative < rng.random(len(batch)) * cumulative[-1]
            ).sum(axis=0)
    large_indices = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    table_counts[large_indices] = _sample_large_table_counts(
        customer_counts[large_indices], weights[large_indices], discount, rng
    )
    return table_counts


@lru_cache(maxsize=2)
def _log_stirling(discount: float) -> np.ndarray:
    """Return ``log S(c, t)``, indexed by table count and then by customer count."""
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, MAX_EXACT_CUSTOMERS):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 2] = np.logaddexp(
            np.append(existing_table_term, -np.inf), log_s[c, : c + 1]
        )
    return np.ascontiguousarray(log_s.T)


def _sample_large_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    Tables form a Poisson process conditioned on their sizes summing to the customer count. Bisection finds the
    exponential tilt at which this holds in expectation.
    """
    low = np.full(len(customer_counts), -60.0)
    high = np.full(len(customer_counts), 60.0)
    for _ in range(40):
        mid = (low + high) / 2
        tilt = 1 / (1 + np.exp(-mid))
        complement = 1 / (1 + np.exp(mid))
        rest_size = weights * tilt * complement ** (discount - 1)
        first_size = (1 - discount) * tilt / complement
        exceeds_target = rest_size + first_size > customer_counts - 1
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = weights * (1 - complement**discount) / discount
    variance = np.maximum(
        mean - rest_size**2 / (rest_size * (1 + first_size) + first_size / complement),
        0,
    )
    extra_tables = np.where(
        mean < 10, rng.poisson(mean), np.rint(rng.normal(mean, np.sqrt(variance)))
    )
    return np.clip(1 + extra_tables, 1, customer_counts)
