"""Compress vectors to a few bytes each with product quantization (Jégou et al., 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of its nearest
codebook entry, found with a ``Gnat`` index. Codebooks are trained with k-means on all vectors. In
each iteration, tasks pre-aggregate their vectors by entry, so only codebook-sized partial sums are
shuffled or collected. Components are integers throughout, so results do not depend on the Spark
cluster or on row order.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import sum_over_batches
from rentalscope.llm.gnat import Gnat

VEC_ID, EMBEDDING = "vec_id", "embedding"

_MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """A product quantizer with ``codebooks`` of shape (parts, entries, subvector width).

    Each component x is converted to the integer floor(scale * x). Input rows have a ``vec_id`` and
    an ``embedding``. Rows whose vector is null, or has a null, NaN or infinite component, are
    dropped. All other rows are used, including duplicates and rows without an id. Short or empty
    vectors are zero-padded. Components large enough to overflow 64-bit squared distances raise an
    error; use a smaller scale to avoid this.
    """

    codebooks: np.ndarray
    scale: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        parts: int = 8,
        entries: int = 16,
        rounds: int = 6,
        scale: float = 4096,
    ) -> "ProductQuantizer":
        """Seed the codebooks with the lowest-id vectors and run up to ``rounds`` k-means iterations.

        Each entry is updated to the floored mean of its assigned subvectors, or left unchanged if
        it has none. Null ids sort last, and ties are broken by vector. With fewer vectors than
        ``entries``, the codebooks have fewer entries, and none for empty input.
        """
        if not (parts > 0 and 0 < entries <= _MAX_CODEBOOK_SIZE):
            raise ValueError(
                f"Give at least one part, and 1 to {_MAX_CODEBOOK_SIZE} entries."
            )
        valid_df = _filter_valid_vectors(vectors).select(VEC_ID, EMBEDDING)
        max_dim = valid_df.agg(F.max(F.size(EMBEDDING))).first()[0] or 1
        seed_rows = (
            valid_df.orderBy(F.asc_nulls_last(VEC_ID), EMBEDDING)
            .limit(entries)
            .toArrow()
        )
        initial_codebooks = _split_into_subvectors(
            seed_rows[EMBEDDING].combine_chunks(),
            parts,
            math.ceil(max_dim / parts),
            scale,
        )
        quantizer = cls(initial_codebooks, scale)
        for _ in range(rounds if len(seed_rows) else 0):
            previous = quantizer
            quantizer = quantizer._refined(valid_df.select(EMBEDDING))
            if np.array_equal(previous.codebooks, quantizer.codebooks):
                break
        return quantizer

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows with a ``code`` (one byte per subvector) and its squared ``error``.

        Ties go to the first codebook entry. Existing ``code`` and ``error`` columns are replaced,
        other columns pass through, and empty input returns no rows.
        """

        @F.arrow_udf("code binary, error bigint")
        def encode_batch(embeddings: pa.Array) -> pa.Array:
            _, assignments, errors = self._assign(embeddings)
            codes = pa.array(map(bytes, assignments.T.astype(np.uint8)), pa.binary())
            return pa.StructArray.from_arrays(
                [codes, pa.array(errors)], ["code", "error"]
            )

        # Mark the UDF as nondeterministic so that Spark does not evaluate it once per struct field.
        encoded_df = _filter_valid_vectors(vectors).withColumn(
            "code", encode_batch.asNondeterministic()(EMBEDDING)
        )
        return encoded_df.withColumns(
            {"code": F.col("code.code"), "error": F.col("code.error")}
        )

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add the ``embedding`` reconstructed from each ``code``, or null if the code is null."""
        parts, _, width = self.codebooks.shape

        @F.arrow_udf("array<double>")
        def decode_batch(packed_codes: pa.Array) -> pa.Array:
            code_bytes = b"".join(packed_codes.fill_null(bytes(parts)).to_pylist())
            assignments = np.frombuffer(code_bytes, np.uint8).reshape(-1, parts)
            values = self.codebooks[np.arange(parts), assignments] / self.scale
            return arrays.to_list_array(
                values.ravel(), parts * width * np.arange(len(packed_codes) + 1)
            )

        return codes.withColumn(
            EMBEDDING, F.when(F.col("code").isNotNull(), decode_batch("code"))
        )

    def _assign(
        self, embeddings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return subvectors and their nearest entries, indexed by (part, vector), and vector errors."""
        parts, _, width = self.codebooks.shape
        subvectors = _split_into_subvectors(embeddings, parts, width, self.scale)
        matches = [
            Gnat(codebook).nearest(queries)
            for codebook, queries in zip(self.codebooks, subvectors, strict=True)
        ]
        return (
            subvectors,
            np.array([match.entry for match in matches]),
            sum(match.squared for match in matches),
        )

    def _refined(self, embeddings: DataFrame) -> "ProductQuantizer":
        """Run one k-means iteration on all codebooks at once and return the updated quantizer."""
        parts, entries, width = self.codebooks.shape
        # The extra last element counts the subvectors assigned to each entry.
        shape = parts, entries, width + 1

        def sum_by_entry(batch: pa.RecordBatch) -> np.ndarray:
            subvectors, assignments, _ = self._assign(batch[EMBEDDING])
            with_counts = np.dstack([subvectors, np.ones_like(assignments)])
            sums = np.zeros(shape, np.int64)
            np.add.at(sums, (np.arange(parts)[:, None], assignments), with_counts)
            return sums

        sums = sum_over_batches(embeddings, sum_by_entry, shape)
        counts = sums[..., -1:]
        means = sums[..., :-1] // np.maximum(counts, 1)
        return replace(self, codebooks=np.where(counts > 0, means, self.codebooks))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # ``array_contains`` returns null if there is no match and the array has a null element, so
    # those rows are dropped too.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(EMBEDDING, float(x)) for x in ("nan", "inf", "-inf")
    )
    return vectors.filter(~(has_nan | has_pos_inf | has_neg_inf))


def _split_into_subvectors(
    embeddings: pa.Array, parts: int, width: int, scale: float
) -> np.ndarray:
    """Scale and split vectors into an integer array of shape (parts, vectors, width)."""
    values, lengths = arrays.flatten_list_array(embeddings)
    if lengths.max(initial=0) > parts * width:
        raise ValueError(
            f"The codebooks are for vectors of up to {parts * width} components."
        )
    padded = np.zeros((len(lengths), parts * width))
    padded[np.arange(parts * width) < lengths[:, None]] = values
    subvectors = np.floor(padded * scale).reshape(-1, parts, width).swapaxes(0, 1)
    # No entry's norm exceeds the largest subvector norm, so distances are at most twice that norm.
    if 4 * parts * np.square(subvectors).sum(axis=2).max(initial=0) >= 2**62:
        raise ValueError(f"Some components are too large for a scale of {scale}.")
    return subvectors.astype(np.int64, order="C")
