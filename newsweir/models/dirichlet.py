"""Expectations under Dirichlet distributions and the supporting special functions.

Each special function evaluates its asymptotic series at ``x + 4``, where it is accurate, then
applies the recurrence relation to recover the value at ``x``.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def expected_logs(concentration: np.ndarray, axis: int) -> np.ndarray:
    """Return ``E[log p]`` for the Dirichlet distributions along ``axis``."""
    return _digamma(concentration) - _digamma(concentration.sum(axis, keepdims=True))


def exp_expected_logs(concentration: np.ndarray, axis: int) -> np.ndarray:
    """Return ``exp(E[log p])`` for the Dirichlet distributions along ``axis``."""
    return np.exp(expected_logs(concentration, axis))


def kl_divergence(concentration: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return the Kullback-Leibler divergence of each row's distribution from ``prior``."""
    expectation_term = (
        (concentration - prior) * expected_logs(concentration, axis=1)
    ).sum(axis=1)
    return expectation_term - _log_beta(concentration) + _log_beta(prior)


def newton_step(concentration: np.ndarray, mean_logs: np.ndarray) -> np.ndarray:
    """Return a Newton step toward the distribution whose ``expected_logs`` equal ``mean_logs``."""
    grad = mean_logs - expected_logs(concentration, axis=0)
    curvature = _trigamma(concentration)
    offset = (grad / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(sum(concentration))
    )
    return (grad - offset) / curvature


def _log_beta(x: np.ndarray) -> np.ndarray:
    return _log_gamma(x).sum(axis=-1) - _log_gamma(x.sum(axis=-1))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    z = x + 4
    series = (
        (z - 0.5) * np.log(z)
        - z
        + np.log(2 * np.pi) / 2
        + 1 / (12 * z)
        - 1 / (360 * z**3)
    )
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _digamma(x: np.ndarray) -> np.ndarray:
    z = x + 4
    series = np.log(z) - 1 / (2 * z) - 1 / (12 * z * z) + 1 / (120 * (z * z) ** 2)
    return series - sum(1 / (x + step) for step in range(4))


def _trigamma(x: np.ndarray) -> np.ndarray:
    z = x + 4
    series = 1 / z + 1 / (2 * z**2) + 1 / (6 * z**3) - 1 / (30 * z**5)
    return series + sum(1 / (x + step) ** 2 for step in range(4))
