"""Principal component analysis (PCA) of the standardised features, for plotting segments."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.matrices import to_matrix
from tillwise.operators.array_sums import sum_batches
from tillwise.operators.model import Scaler


def with_principal_components(profiles: DataFrame, n_components: int = 2) -> DataFrame:
    """Add each card's coordinates ``pc1``, ``pc2``... and each component's explained variance ratio.

    The tasks sum the feature-by-feature scatter matrix in one pass, and only that small matrix is decomposed.
    Each component's sign is chosen to make its largest loading positive, so that plots do not flip between runs.
    """
    scaler = Scaler.fit(profiles)
    n_features = len(scaler.features)

    def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["point"], n_features)
        return points.T @ points

    points = profiles.select(scaler.point().alias("point"))
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_batches(points, compute_scatter_matrix, (n_features, n_features))
    )
    coordinates, variance_ratios = {}, {}
    for i in range(1, n_components + 1):
        loadings = eigenvectors[:, -i]
        largest_idx = np.isclose(
            np.abs(loadings), np.abs(loadings).max(), rtol=1e-12, atol=0
        ).argmax()
        coordinates[f"pc{i}"] = scaler.projection(
            loadings * np.sign(loadings[largest_idx])
        )
        variance_ratios[f"pc{i}_variance_ratio"] = F.try_divide(
            F.lit(eigenvalues[-i]), F.lit(eigenvalues.sum())
        )
    return profiles.withColumns(coordinates | variance_ratios)
