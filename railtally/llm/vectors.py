"""Helpers to validate embeddings, convert them to NumPy, normalise them and hash them."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 48


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null and non-zero, with no null or non-finite elements."""
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return (is_finite & F.exists(vector_col, lambda value: value != 0)).eqNullSafe(True)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_lsh_hashes(matrix: np.ndarray, trees: range) -> np.ndarray:
    """Return a hash per row and tree, with a sign bit for each of `HASH_BITS` random hyperplanes."""
    hash_bytes = np.zeros((len(matrix), len(trees), 8), np.uint8)
    matrix = matrix.astype(np.float32)
    for i, tree in enumerate(trees):
        sign_bits = matrix @ _generate_hyperplanes(tree, matrix.shape[1]) > 0
        hash_bytes[:, i, 8 - HASH_BITS // 8 :] = np.packbits(sign_bits, axis=1)
    return hash_bytes.view(">i8")[..., 0].astype(np.int64)


@lru_cache(maxsize=256)
def _generate_hyperplanes(tree: int, dimension: int) -> np.ndarray:
    """Generate normals, orthogonal as far as the dimension allows, to avoid redundant hash bits."""
    rng = np.random.default_rng([tree, dimension])
    basis_size = min(dimension, HASH_BITS)
    bases = [
        np.linalg.qr(rng.standard_normal((dimension, basis_size)))[0]
        for _ in range(0, HASH_BITS, basis_size)
    ]
    return np.hstack(bases)[:, :HASH_BITS].astype(np.float32)
