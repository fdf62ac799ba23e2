"""Discounted state values of a Markov chain, computed from its sparse transition matrix.

The values solve ``value = reward + transitions * value``. Fixed-point iteration would need
thousands of steps at a discount factor near 1. GMRES also uses one matrix-vector product per step,
but minimizes the residual over the whole Krylov subspace and converges in about a dozen steps.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    lit,
    sqrt,
    zip_with,
)

from runrate.functions.money import coalesce_zero
from runrate.operators.skew import lookup_join
from runrate.sources.scratch import materialize

# Convergence threshold for the residual norm, relative to the norm of the rewards.
TOLERANCE = 1e-13


def solve_discounted_values(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add each state's discounted ``value`` to ``states`` (state, reward) using GMRES.

    In ``transitions`` (state, next_state, weight), each state's outgoing weights must sum to less
    than 1. Only global aggregates (norms and one dot product per basis vector) reach the driver.
    """
    reward_norm = states.agg(sqrt(F.sum(F.pow("reward", 2)))).first()[0]
    if not reward_norm:
        return states.withColumn("value", lit(0.0))
    # Each row stores its state's component of every orthonormal basis vector.
    states = materialize(states.withColumn("basis", array(col("reward") / reward_norm)))
    hessenberg = np.zeros((1, 0))
    while True:
        basis_size = len(hessenberg)
        states = materialize(
            states.join(_apply_transition_matrix(states, transitions), "state", "left")
        )
        states = states.withColumn("rest", coalesce_zero("rest"))
        hessenberg = np.pad(hessenberg, (0, 1))
        # Run Gram-Schmidt twice to avoid losing orthogonality to rounding error.
        for _ in range(2):
            products = (
                col("rest") * col("basis")[index] for index in range(basis_size)
            )
            squared_norm, *projections = states.agg(
                F.sum(F.pow("rest", 2)), *map(F.sum, products)
            ).first()
            states = states.withColumn(
                "rest", col("rest") - _linear_combination(projections)
            )
            hessenberg[:-1, -1] += projections
        hessenberg[-1, -1] = norm = np.sqrt(
            max(squared_norm - np.dot(projections, projections), 0)
        )
        system = np.eye(basis_size + 1, basis_size) - hessenberg
        rhs = np.eye(basis_size + 1)[0]
        q, r = np.linalg.qr(system, mode="complete")
        *rotated_rhs, residual = rhs @ q
        if abs(residual) <= TOLERANCE:
            value = _linear_combination(
                reward_norm * np.linalg.solve(r[:-1], rotated_rhs)
            )
            return states.withColumn("value", value).drop("basis", "rest")
        states = states.withColumn(
            "basis", array_append("basis", col("rest") / float(norm))
        )
        states = states.drop("rest")


def _apply_transition_matrix(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Multiply the transition matrix by the latest basis vector.

    States with no outgoing transitions are omitted.
    """
    latest_vector = states.select("state", element_at("basis", -1)).toDF(
        "next_state", "at"
    )
    joined = lookup_join(transitions, latest_vector, ["next_state"], "inner")
    return joined.groupBy("state").agg(F.sum(col("weight") * col("at")).alias("rest"))


def _linear_combination(coefficients: np.ndarray | list[float]) -> Column:
    terms = zip_with("basis", lit([*map(float, coefficients)]), lambda a, b: a * b)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)
