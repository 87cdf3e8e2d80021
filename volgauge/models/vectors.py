"""Helpers for building MLlib vectors and correlation matrices from columns."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_vector(values: Sequence[Column | str]) -> Column:
    """Assemble finite values into a dense vector. Much cheaper per row than ``VectorAssembler``."""
    return array_to_vector(F.array(*values))


def correlation_matrix(z_scores: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute Pearson correlations in one pass. Columns must have mean 0 and population standard deviation 1."""
    matrix = np.eye(len(columns))
    if len(columns) > 1:
        products = [
            f"sum(`{first}` * `{second}`)" for first, second in combinations(columns, 2)
        ]
        count, *sums = z_scores.selectExpr("count(*)", *products).first()
        upper_triangle = np.triu_indices(len(columns), 1)
        matrix[upper_triangle] = matrix.T[upper_triangle] = np.clip(
            np.array(sums) / count, -1, 1
        )
    return matrix
