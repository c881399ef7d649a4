"""Whitens vectors by a shifted Cholesky QR factorisation of the centred rows.

Each pass over the vectors sums their Gram matrix, which is as small as the number of dimensions squared, and factors it. The
rows are then multiplied with the inverse factor by triangular solves within the next pass, which makes them ever closer
to orthogonal. A shift keeps the first factorisation possible however skewed the rows are. The product of all factors is the
R of a QR factorisation of the rows, and its singular value decomposition gives the components, more precisely than the
eigenvectors of a covariance matrix that was summed in one go.

Components are scaled to integers, so that means and distances from the centre are exact.

Rows: vectors that are null, or hold null or non-finite entries or entries too large for a 64-bit integer once scaled, are left
out. So are vectors whose number of dimensions is not the most common one (the smaller one if two are equally common).
Repeated rows count as often as they occur. Directions without variance give no component; a single vector or none gives no rows.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Orthogonalising passes at most; three suffice for any rows that double precision can tell apart.
PASSES = 4
#: Variances below this share of the largest one count as none.
LEAST_SHARE = 1e-13


def scaled(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """``(vec_id, x)`` of the usable ``vectors`` (vec_id, embedding): floor(scale * component) + offset as integers."""
    bound = F.lit(2.0**62 / scale)
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < bound))
    x = F.when(usable, F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))
    return vectors.select(F.col("vec_id").cast("long"), x.alias("x")).where("size(x) > 0")


class Centre:
    """The mean of integer vectors, as their number and exact sums."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums

    def distances(self, x: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """n * x - sum as exact integers, and x - mean."""
        rows, sums = np.stack(x.to_numpy()), np.array(self.sums, object)
        if self.n * (int(np.abs(rows).max()) + 1) * 2 < 2**63:
            exact = self.n * rows - sums.astype("i8")
        else:
            exact = self.n * rows.astype(object) - sums
        return exact, exact.astype(float) / self.n


def gram_matrix(rows: DataFrame, centre: Centre, factors: list[np.ndarray], components: np.ndarray | None = None) -> np.ndarray:
    """The Gram matrix of the centred ``rows`` (x) after a triangular solve for each factor, or of their components."""
    width = len(centre.sums) if components is None else components.shape[1]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                z = centre.distances(batch["x"])[1]
                for factor in factors:
                    z = np.linalg.solve(factor.T, z.T).T
                z = z if components is None else z @ components
                total += z.T @ z
        i, j = np.triu_indices(width)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    cells = rows.select("x").mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    gram = np.zeros((width, width))
    for i, j, value in cells.collect():
        gram[i, j] = gram[j, i] = value
    return gram


class Whitening:
    """Mean and components of a set of vectors; ``components`` has a column for each, by falling variance."""

    def __init__(self, vectors: DataFrame, scale: int = 1024, offset: int = 100_000):
        """Fit to all usable rows of ``vectors`` (vec_id, embedding)."""
        rows = scaled(vectors, scale, offset)
        # One row per number of dimensions and dimension.
        found = rows.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "x")).groupBy("size", "at").agg(
            F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum")
        ).collect()
        self.n, size = max(((r["n"], -r["size"]) for r in found if r["at"] == 0), default=(0, 0))
        mine = sorted((r["at"], int(r["sum"])) for r in found if r["size"] == -size)
        self.centre, self._rows = Centre(self.n, [total for _, total in mine]), rows.where(F.size("x") == -size)
        self.components, self.variances, self.total, self.identity_error = np.zeros((-size, 0)), np.zeros(0), 0.0, 0.0
        if self.n:
            self._fit()

    def _fit(self) -> None:
        factors: list[np.ndarray] = []
        gram = gram_matrix(self._rows, self.centre, factors)
        self.total, identity = np.trace(gram) / self.n, np.eye(len(gram))
        if not self.total:
            return
        while len(factors) < PASSES and np.abs(gram - identity).max() > 1e-13:
            shift = 11 * len(gram) * (len(gram) + 1) * np.finfo(float).eps * np.trace(gram) * identity
            try:
                lower = np.linalg.cholesky(gram if factors else gram + shift)
            except np.linalg.LinAlgError:  # the rows do not span all dimensions
                lower = np.linalg.cholesky(gram + shift)
            factors.append(lower.T)
            gram = gram_matrix(self._rows, self.centre, factors)
        # What the last Gram matrix lacks to the identity joins the factor, so that R'R is that of the centred rows.
        roots, directions = np.linalg.eigh(gram)
        r = np.sqrt(np.clip(roots, 0, None))[:, None] * directions.T
        for factor in reversed(factors):
            r = r @ factor
        _, singular, directions = np.linalg.svd(r)
        variances = singular**2 / self.n
        used = variances > LEAST_SHARE * variances[0]
        self.variances, self.components = variances[used], directions[used].T
        cover = gram_matrix(self._rows, self.centre, [], self.components / np.sqrt(self.variances)) / self.n
        self.identity_error = float(np.abs(cover - np.eye(len(cover))).max())

    def transform(self, count: int) -> DataFrame:
        """Per fitted row: vec_id, deviation and ``whitened``, its first ``count`` whitened components.

        ``deviation`` is the sum over dimensions of (n * x - sum of all x) squared, null if it is too large for a long.
        """
        centre, matrix = self.centre, (self.components / np.sqrt(self.variances))[:, :count]

        def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    exact, z = centre.distances(batch["x"])
                    if (z**2).sum(axis=1).max() * centre.n**2 > 2.0**62:
                        exact = exact.astype(object)
                    deviation = [d if d < 2**63 else None for d in (exact**2).sum(axis=1).tolist()]
                    yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(deviation, "Int64"), "whitened": list(z @ matrix)})

        return self._rows.mapInPandas(project, "vec_id long, deviation long, whitened array<double>")
