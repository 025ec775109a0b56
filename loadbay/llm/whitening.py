"""PCA whitening: transform embeddings so that their components are uncorrelated and have unit variance.

The first pass sums the vectors. The second centres them before multiplying, to avoid precision loss from a large
common offset. Each task emits one partial matrix, Spark sums them element-wise, and only the covariance is collected
to the driver. Its size depends only on the number of dimensions. ``eigen`` decomposes it in mixed precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    count,
    forall,
    lit,
    posexplode,
)

from loadbay.llm.batches import to_list_array
from loadbay.llm.eigen import refined_eigh
from loadbay.sinks.tables import read_table, save_table

_TABLE = "whitening"


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is not null and contains no nulls, infinities or NaNs."""
    return forall(
        vector, lambda entry: F.abs(entry.cast("double")) < float("inf")
    ).eqNullSafe(True)


@dataclass(frozen=True)
class Moments:
    """The count ``n``, per-dimension ``sums`` and population ``covariance`` (divisor n) of a set of vectors.

    Integer sums are exact. Vectors shorter than the longest are padded with ``fill``.
    """

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, fill: float = 0) -> "Moments":
        vectors = df.select(col(column).alias("vector")).filter(is_finite("vector"))
        n, sums = _count_and_sum(vectors, fill)
        return cls(
            n,
            sums,
            (
                _compute_scatter_matrix(vectors, sums / n, fill) / n
                if len(sums)
                else np.zeros((0, 0))
            ),
        )

    def merged(self, other: "Moments", fill: float = 0) -> "Moments":
        """Combine the moments of two datasets, allowing incremental refits without rescanning old data.

        Uses the pairwise update of Chan, Golub and LeVeque (1979), which only multiplies centred values.
        """
        if not self.n or not other.n:
            return self if self.n else other
        n_dims = max(len(self.sums), len(other.sums))
        n = self.n + other.n
        a = self._widened(n_dims, fill)
        b = other._widened(n_dims, fill)
        delta = a.sums / a.n - b.sums / b.n
        scatter = (
            a.n * a.covariance
            + b.n * b.covariance
            + np.outer(delta, delta) * (a.n * b.n / n)
        )
        return Moments(n, a.sums + b.sums, scatter / n)

    def _widened(self, n_dims: int, fill: float) -> "Moments":
        n_pad = n_dims - len(self.sums)
        return Moments(
            self.n,
            np.append(self.sums, np.full(n_pad, self.n * fill)),
            np.pad(self.covariance, (0, n_pad)),
        )

    @property
    def identity_error(self) -> float:
        """The maximum absolute element-wise difference between the covariance and the identity matrix."""
        return float(np.abs(self.covariance - np.eye(len(self.sums))).max(initial=0))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the top ``components`` as unit columns, and their ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray
    fill: float

    @classmethod
    def of(
        cls, moments: Moments, n_components: int | None = None, fill: float = 0
    ) -> "Whitening":
        """Build a whitening model from precomputed ``moments``. See ``fit_whitening`` for details."""
        variances, components = refined_eigh(moments.covariance)
        tolerance = len(variances) * np.finfo(np.float64).eps
        centring_error = (
            tolerance * np.abs(moments.sums).max(initial=0) / max(moments.n, 1)
        )
        variances[
            variances <= tolerance * variances.max(initial=0) + centring_error**2
        ] = 0
        return cls(
            moments, variances[:n_components], components[:, :n_components], fill
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (np.trace(self.moments.covariance) or 1)

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Keep the rows with a finite vector and add a ``whitened`` column, replacing any existing one.

        Elements beyond the fitted dimensions are ignored.
        """
        mean = self.moments.sums / max(self.moments.n, 1)
        fill = self.fill
        scales = np.divide(
            1,
            np.sqrt(self.variances),
            out=np.zeros_like(self.variances),
            where=self.variances > 0,
        )
        projection = self.components * scales

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            projected = (
                _to_padded_matrix(vectors, len(mean), fill) - mean
            ) @ projection
            return to_list_array(projected.ravel(), [len(scales)] * len(vectors))

        return df.filter(is_finite(column)).withColumn("whitened", whiten(column))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any previous one, so that new vectors can be projected into the same space."""
        columns = {
            "n": [self.moments.n],
            "fill": [self.fill],
            "sums": [self.moments.sums],
            "covariance": [self.moments.covariance.ravel()],
            "variances": [self.variances],
            "components": [self.components.ravel()],
        }
        save_table(spark.createDataFrame(pa.table(columns)), folder, _TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load the model last saved to ``folder``, bit for bit."""
        table = read_table(spark, folder, _TABLE).toArrow()
        sums, covariance, variances, components = (
            table[name][0].values.to_numpy()
            for name in ("sums", "covariance", "variances", "components")
        )
        moments = Moments(
            table["n"][0].as_py(), sums, covariance.reshape(len(sums), len(sums))
        )
        return cls(
            moments,
            variances,
            components.reshape(len(sums), len(variances)),
            table["fill"][0].as_py(),
        )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    fill: float = 0,
) -> Whitening:
    """Fit the top ``n_components`` principal components (all by default) on the finite vectors in ``df``.

    Vectors that are null or contain a null, infinity or NaN are excluded. Shorter vectors, including empty ones,
    are padded with ``fill``. Rows are not deduplicated, and other columns are ignored. Components with equal
    variance get an arbitrary orthogonal basis. A component that is constant up to rounding error has variance 0
    and whitens to 0. An empty table has no components.
    """
    return Whitening.of(Moments.of(df, column, fill), n_components, fill)


def _count_and_sum(vectors: DataFrame, fill: float) -> tuple[int, np.ndarray]:
    """Return the vector count and per-dimension sums. A sentinel is prepended so empty vectors are counted too."""
    entries = vectors.select(
        posexplode(array_prepend("vector", lit(0))).alias("place", "entry")
    )
    totals = (
        entries.groupBy("place")
        .agg(count("*").alias("n"), F.sum("entry").alias("sum"))
        .toArrow()
    )
    counts, sums = (totals.sort_by("place")[name].to_numpy() for name in ("n", "sum"))
    n = int(counts.max(initial=0))
    return n, (sums + (n - counts) * fill)[1:]


def _compute_scatter_matrix(
    vectors: DataFrame, mean: np.ndarray, fill: float
) -> np.ndarray:
    """Sum the outer products of the centred vectors. Only the upper triangle is shuffled."""
    n_dims = len(mean)

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((n_dims, n_dims))
        for batch in batches:
            centred = _to_padded_matrix(batch["vector"], n_dims, fill) - mean
            scatter += centred.T @ centred
        cells = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch({"cell": cells, "product": scatter.ravel()[cells]})

    products = vectors.mapInArrow(
        compute_partition_scatter, "cell bigint, product double"
    )
    totals = products.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((n_dims, n_dims))
    upper.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return upper + np.triu(upper, 1).T


def _to_padded_matrix(vectors: pa.ListArray, n_dims: int, fill: float) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncated or padded to ``n_dims``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.full((len(vectors), lengths.max(initial=n_dims)), fill, np.float64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]
