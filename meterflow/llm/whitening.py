"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Entries are read as integers (:func:`fixed_point`), so the scatter matrix of all distinct
vectors is a matrix of integers and nothing is lost in its sums, however many vectors
there are. Its characteristic polynomial is computed exactly: modulo many primes, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem. As all
its roots are real, the sign changes of its shifted coefficients count the roots above any
point, which isolates the largest ones and narrows them down to far more than double
precision. Inverse iteration then finds the null space of the matrix less each root: the
principal components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from meterflow.llm.tables import stored

#: Steps per unit of an embedding's entries.
SCALE = 256
#: Bits by which long integers are cut so that products of a block are exact as doubles.
_LIMB_BITS, _BLOCK_ROWS = 20, 8192
#: Primes that one task works on, and bits of a root below its leading one.
_PRIMES_PER_TASK, _ROOT_BITS = 32, 120


def fixed_point(vector: str | Column, scale: int = SCALE) -> Column:
    """A vector's entries times ``scale``, rounded down to longs.

    Null when the vector is null or holds an entry that is null, NaN or infinite.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _limbs(x: np.ndarray) -> list[np.ndarray]:
    """Doubles l0, l1, … with x = l0 + l1 * 2**20 + …, as few as the largest entry needs."""
    found = []
    while True:
        high = x >> _LIMB_BITS
        if not np.any(high + (high < 0)):
            return [*found, x.astype(float)]
        found.append((x - (high << _LIMB_BITS)).astype(float))
        x = high


def _products(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact sums over a partition of the products of every two entries of (1, x)."""
    sums: dict[int, np.ndarray] = {}
    for rows in batches:
        for at in range(0, len(rows), _BLOCK_ROWS):
            x = np.stack(rows["x"].iloc[at : at + _BLOCK_ROWS].to_list()).astype(np.int64)
            limbs = _limbs(np.column_stack([np.ones(len(x), np.int64), x]))
            for i, a in enumerate(limbs):
                for j, b in enumerate(limbs):
                    found = (a.T @ b).astype(np.int64).astype(object)
                    sums[i + j] = sums[i + j] + found if i + j in sums else found
    for level, matrix in sums.items():
        i, j = np.triu_indices(len(matrix))
        yield pd.DataFrame({"i": i, "j": j, "level": level, "value": [Decimal(v) for v in matrix[i, j]]})


def scatter(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """n, the sum per dimension and n² times the covariance of the long vectors ``x``.

    All are exact integers; the matrix is an array of Python integers. Only sums reach
    the driver: one number per pair of dimensions.
    """
    parts = vectors.select("x").mapInPandas(_products, "i int, j int, level int, value decimal(38, 0)")
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for row in parts.groupBy("i", "j", "level").agg(F.sum("value").alias("value")).collect():
        total[row["i"], row["j"]] += int(row["value"]) << (_LIMB_BITS * row["level"])
    total += np.triu(total, 1).T
    n, sums = total[0, 0], total[0, 1:]
    return int(n), [int(s) for s in sums], n * total[1:, 1:] - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Whether an odd n below 3 * 10**9 is prime (Miller-Rabin, exact in that range)."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial of an integer matrix modulo each prime (below 2**31).

    One row per prime; coefficients from the constant one to the leading 1. The matrix is
    brought to Hessenberg form by similar row and column steps, for all primes at once.
    """
    size, count = len(matrix), len(primes)
    p = primes.astype(np.int64)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    every = np.arange(count)
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1].copy()
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1].copy()
        # A column without a pivot needs no step: its entries below are all zero.
        inverse = np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(h[:, k + 1, k], primes)], np.int64)
        factor = h[:, k + 2 :, k] * inverse[:, None] % p[:, None]
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None, :] % p[:, None, None]) % p[:, None, None]
        for row in range(size - k - 2):
            added = h[:, :, k + 2 + row] * factor[:, None, row] % p[:, None]
            h[:, :, k + 1] = (h[:, :, k + 1] + added) % p[:, None]
    poly = np.zeros((size + 1, count, size + 1), np.int64)  # of the leading k x k parts
    poly[0, :, 0] = 1
    for k in range(1, size + 1):
        poly[k, :, 1:] = poly[k - 1, :, :-1]
        below = np.ones(count, np.int64)
        for i in range(k, 0, -1):
            factor = h[:, i - 1, k - 1] * below % p
            poly[k] = (poly[k] - factor[:, None] * poly[i - 1]) % p[:, None]
            if i > 1:
                below = below * h[:, i - 1, i - 2] % p
    return poly[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a symmetric integer matrix without negative
    eigenvalues, constant coefficient first. Each task takes some of the primes."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Coefficients are at most those of (x + trace / size) ** size; one bit more for the sign.
    bits = size * (trace // size + 2).bit_length() + 2
    primes = list(islice((q for q in range((1 << 31) - 1, 2, -2) if _is_prime(q)), bits // 30 + 1))
    tasks = -(-len(primes) // _PRIMES_PER_TASK)

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in rows["id"]:
                chosen = np.array(primes[part * _PRIMES_PER_TASK : (part + 1) * _PRIMES_PER_TASK])
                yield pd.DataFrame({"prime": chosen, "residues": list(polynomials_modulo(matrix, chosen))})

    found = spark.range(0, tasks, 1, tasks).mapInPandas(solve, "prime long, residues array<long>").collect()
    modulus = math.prod(primes)
    value = [0] * (size + 1)
    for row in found:
        others = modulus // row["prime"]
        unit = others * pow(others, -1, row["prime"])
        value = [v + unit * r for v, r in zip(value, row["residues"])]
    return [v - modulus if v > modulus // 2 else v for v in (v % modulus for v in value)]


def _scaled(polynomial: Sequence[int], point: Fraction) -> list[int]:
    """The coefficients, leading one first, of a positive multiple of p(x * y) where y is
    the point's denominator: its value and roots at the point are those at its numerator."""
    return [c * point.denominator**i for i, c in enumerate(reversed(polynomial))]


def roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """How many roots, each with its multiplicity, lie above ``point``, if all are real.

    By Descartes' rule, which is exact for such polynomials: the sign changes of the
    coefficients of p(x + point).
    """
    c = _scaled(polynomial, point)
    for end in range(len(c), 1, -1):
        for i in range(1, end):
            c[i] += point.numerator * c[i - 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _positive_at(polynomial: Sequence[int], point: Fraction) -> bool:
    value = 0
    for c in _scaled(polynomial, point):
        value = value * point.numerator + c
    return value > 0


def largest_roots(polynomial: Sequence[int], count: int) -> list[Fraction]:
    """The ``count`` largest positive roots of a polynomial with real roots, falling, each
    as often as its multiplicity says; fewer if there are fewer."""
    found: list[Fraction] = []
    for k in range(1, min(count, roots_above(polynomial, Fraction(0))) + 1):
        top = 1
        while roots_above(polynomial, Fraction(2) ** top) >= k:
            top *= 2
        low, high = -1, top  # exponents: fewer than k roots above 2**high
        while roots_above(polynomial, Fraction(2) ** low) < k:
            low *= 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(polynomial, Fraction(2) ** middle) >= k else (low, middle)
        below, above = Fraction(2) ** low, Fraction(2) ** high
        inside = sign = None
        for _ in range(_ROOT_BITS):
            if inside != 1:
                higher = roots_above(polynomial, above)
                inside, sign = roots_above(polynomial, below) - higher, higher % 2 == 0
            middle = (below + above) / 2
            # With one root left inside, the sign tells on which side of the middle it is.
            right = _positive_at(polynomial, middle) != sign if inside == 1 else roots_above(polynomial, middle) >= k
            below, above = (middle, above) if right else (below, middle)
        found.append(above)
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a dense system of Decimals by elimination with row exchanges."""
    a, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        if not a[k, k]:
            a[k, k] = Decimal(10) ** -60  # the root is exact: any tiny pivot leads into the null space
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = a[:, size].copy()
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1 : size] @ x[k + 1 :]) / a[k, k] if k + 1 < size else x[k] / a[k, k]
    return x


def null_vectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> np.ndarray:
    """A unit eigenvector of the symmetric integer matrix for every root, as rows of doubles.

    Each is found by inverse iteration with long decimals and kept at right angles to
    those before it, so a repeated root gets as many directions as it has.
    """
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = 90
        decimals = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        largest = Decimal(int(np.trace(matrix)))
        for number, root in enumerate(roots):
            shifted = decimals / largest
            shifted[np.diag_indices(size)] -= Decimal(root.numerator) / Decimal(root.denominator) / largest
            start = np.random.default_rng(number).uniform(0.5, 1.5, size) * np.where(np.arange(size) % 2, 1, -1)
            vector = np.array([Decimal(float(v)) for v in start], object)
            for _ in range(2):
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = _solve(shifted, vector)
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array([[float(v) for v in vector] for vector in found]).reshape(len(found), size)


@dataclass
class Whitening:
    """Components of fixed-point vectors: n, the sums per dimension, the unit eigenvectors
    (rows), their eigenvalues, and each one's share of the variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def _centred(self, vectors: pd.Series) -> np.ndarray:
        """n * x - sums of every vector, exact; as Python integers where longs are too short."""
        x = np.stack(vectors.to_list()).astype(np.int64)
        most = self.n * int(np.abs(x.astype(float)).max()) + max(abs(int(s)) for s in self.sums) + 1
        wide = most * most * len(self.sums) >= 1 << 62
        return (x.astype(object) if wide else x) * self.n - (self.sums if wide else self.sums.astype(np.int64))

    def transform(self, vectors: DataFrame) -> DataFrame:
        """The long vectors ``x`` along every component: adds ``whitened``, one value for
        each, and ``deviation``, the exact sum of squares of n * x - sums (null if that
        exceeds a long), to the other columns."""

        def project(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if rows.empty:
                    continue
                centred = self._centred(rows["x"])
                squares = (centred * centred).sum(axis=1)
                whitened = (centred.astype(float) / self.n) @ self.components.T / np.sqrt(self.variances)
                deviation = pd.array([int(v) if v < 1 << 63 else None for v in squares], "Int64")
                yield rows.drop(columns="x").assign(deviation=deviation, whitened=list(whitened))

        others = vectors.drop("x").schema
        return vectors.mapInPandas(project, others.add("deviation", "long").add("whitened", ArrayType(DoubleType())))

    def identity_error(self, vectors: DataFrame) -> float:
        """The largest absolute entry of the whitened vectors' covariance less the identity."""
        count = len(self.components)
        pairs = [(i, j) for i in range(count) for j in range(i, count)]
        value = lambda i: F.col("whitened")[i]
        found = self.transform(vectors).agg(*[F.covar_pop(value(i), value(j)) for i, j in pairs]).first()
        return max(abs(covariance - (i == j)) for covariance, (i, j) in zip(found, pairs))


def fit_whitening(vectors: DataFrame, dimensions: int, components: int = 4) -> Whitening:
    """The largest components of the distinct long vectors ``x``.

    Components without variance are left out, so there may be fewer than asked for.
    """
    n, sums, matrix = scatter(vectors, dimensions)
    trace = int(np.trace(matrix)) if n else 0
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    return Whitening(
        n=n,
        sums=np.array(sums, object),
        components=null_vectors(matrix, roots),
        variances=np.array([float(root / n**2) for root in roots]),
        explained=np.array([float(root / trace) for root in roots]),
    )


def whiten(embeddings: DataFrame, vector: str = "embedding", id_column: str = "vec_id", components: int = 4) -> DataFrame:
    """Whitened coordinates of every embedding along the largest principal components.

    Columns: the id, ``component`` (1 is the largest), ``n`` (distinct vectors),
    ``deviation``, ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null or hold a null, NaN or infinite entry are dropped. So are those
    of another length than most (the longer of two equally frequent lengths counts).
    Repeated vectors shape the components once but all get their rows. An empty table, or
    one whose vectors are all equal, gives no rows.
    """
    # Identifiers are texts in Python: as numbers, large ones would be rounded beside a null.
    rows = embeddings.select(F.col(id_column).cast("string"), fixed_point(vector).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    same = F.size("x") == size
    fitted = fit_whitening(distinct.where(same), size, components)
    if not len(fitted.components):
        rows, error, explained = rows.limit(0), 0.0, F.lit(0.0)
    else:
        error = fitted.identity_error(distinct.where(same))
        explained = F.array(*map(F.lit, fitted.explained.tolist()))[F.col("place")]
    found = fitted.transform(rows.where(same)).select("*", F.posexplode("whitened").alias("place", "value"))
    return found.select(
        F.col(id_column).cast(embeddings.schema[id_column].dataType).alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
