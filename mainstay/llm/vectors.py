"""Shared helpers for the embedding operators."""

import numpy as np

from mainstay.llm.arrays import ArrowColumn, combine_chunks

# Spark sorts NaN above infinity, so one comparison rules out both.
IS_VALID_EMBEDDING = "coalesce(forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0), false)"


def to_padded_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a list column to a matrix of the same element type, zero-padding shorter lists."""
    vectors = combine_chunks(vectors)
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms in double precision, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.maximum(scaled_norms, 1), (scaled_norms * max_abs).ravel()
