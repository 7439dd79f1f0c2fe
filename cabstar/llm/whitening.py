"""Whitening embeddings along their principal components, found by exact algebra.

Entries are rounded down to whole 1/SCALE units, so that the scatter matrix of the distinct
vectors is a matrix of integers and is summed without error, in any order.  Its characteristic
polynomial is computed modulo many primes, each on its own in Spark tasks (reduction to Hessenberg
form, then a recurrence over the leading minors), and put together by Chinese remaindering.  As a
scatter matrix has real roots only, the number of roots above a point is the number of sign
changes of the polynomial moved there: this isolates the greatest roots, and bisection gives each
to ROOT_BITS binary digits.  Solving with the matrix less such a root, in decimals of DIGITS
places, turns any start into the component within a few steps.  The number of zero roots is exact
too, so no component is ever taken from rounding errors.

Vectors with null, infinite or NaN entries are dropped, as are null and empty ones, and those
shorter than the longest.  Repeated vectors are fitted once and all get a result.  If fewer
components than asked for have a spread, only those are returned; without any, no row is.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabstar.session import new_run_folder

SCALE = 256
#: Binary digits of each root behind the point.
ROOT_BITS = 96
DIGITS = 80
#: Products of numbers of so many bits add up exactly in a double, for ROWS_AT_ONCE of them.
LIMB_BITS, ROWS_AT_ONCE = 20, 2048
DIGIT_BITS = 40
LARGEST_PRIME = 2**31 - 1


def whole_units(vector: str) -> Column:
    """The vector's entries in whole units; null if it has none, or one that isn't a finite number."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * SCALE)))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten()
    return np.asarray(flat).reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)


def _moments(rows: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of ``rows`` with a one put before each."""
    rows, limbs = np.insert(rows, 0, 1, axis=1), []
    while rows.any():
        low = rows & (2**LIMB_BITS - 1)
        low -= (low >= 2**(LIMB_BITS - 1)) * 2**LIMB_BITS
        rows = (rows >> LIMB_BITS) + (low < 0)
        limbs.append(low.astype(np.float64))
    total = 0
    for (i, a), (j, b) in itertools.product(enumerate(limbs), repeat=2):
        total = total + ((a.T @ b).astype(np.int64).astype(object) << LIMB_BITS * (i + j))
    return total


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's moments, as digits that can be added up in any order."""
    total = 0
    for batch in batches:
        rows = _matrix(batch.column(0))
        for begin in range(0, len(rows), ROWS_AT_ONCE):
            total = total + _moments(rows[begin:begin + ROWS_AT_ONCE])
    rest, digit = np.atleast_1d(total).astype(object).ravel(), 0
    while rest.any():
        low = rest & (2**DIGIT_BITS - 1)
        at = np.flatnonzero(low)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(np.full(len(at), digit)), pa.array(low[at].astype(np.int64))], names=["at", "digit", "n"])
        # What is left of a negative number would never end.
        rest, digit = (rest >> DIGIT_BITS), digit + 1
        if all(r in (0, -1) for r in rest):
            at = np.flatnonzero(rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array(np.full(len(at), digit)), pa.array(np.full(len(at), -1))], names=["at", "digit", "n"])
            break


def _is_prime(n: int) -> bool:
    """Exact below 2**32, by the strong test for the bases 2, 7 and 61."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, n) == 1 or any(pow(a, odd << i, n) == n - 1 for i in range(twos)) for a in (2, 7, 61))


def primes(bits: int) -> list[int]:
    """Primes under 2**31 whose product has more than ``bits`` bits."""
    odd = (p for p in range(LARGEST_PRIME, 2, -2) if _is_prime(p))
    return list(itertools.islice(odd, bits // 30 + 1))


def polynomials_modulo(matrix: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """The characteristic polynomial of an integer matrix modulo each prime, highest power first."""
    size, p = len(matrix), moduli[:, None]
    h = np.stack([(matrix % int(m)).astype(np.int64) for m in moduli])
    every = np.arange(len(moduli))
    for k in range(1, size - 1):
        # Bring an entry other than zero below the diagonal, then clear those under it.
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k]
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k]
        inverse = np.array([pow(int(a), -1, int(m)) if a else 0 for a, m in zip(h[:, k, k - 1], moduli)])
        factor = h[:, k + 1:, k - 1] * inverse[:, None] % p
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, None, k] % p[:, None]) % p[:, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factor[:, None] % p[:, None]).sum(2)) % p
    minors = np.zeros((size + 1, len(moduli), size + 1), np.int64)
    minors[0, :, -1] = 1
    for k in range(size):
        minors[k + 1, :, :-1] = minors[k, :, 1:]
        chain = np.ones_like(moduli)
        for i in range(k, -1, -1):
            minors[k + 1] = (minors[k + 1] - (h[:, i, k] * chain % moduli)[:, None] * minors[i]) % p
            if i:
                chain = chain * h[:, i, i - 1] % moduli
    return minors[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact polynomial of a scatter matrix, highest power first; each prime is a Spark row."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The coefficients are sums of products of roots, which are at most (1 + trace / size) ** size.
    moduli = primes(size * (trace // size + 2).bit_length() + 2)
    shared = spark.sparkContext.broadcast(matrix)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = polynomials_modulo(shared.value, np.asarray(batch.column(0)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.int64()))], names=["p", "c"])

    rows = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(min(len(moduli), 8 + size // 16))
    total, product = np.zeros(size + 1, object), 1
    for row in rows.mapInArrow(solve, "p long, c array<long>").collect():
        step = (np.array(row.c, object) - total) * pow(product, -1, row.p) % row.p
        total, product = total + step * product, product * row.p
    return [int(c) - product if 2 * c > product else int(c) for c in total]


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in polynomial:
        total = total * at + c
    return total


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many of the polynomial's roots, which are all real, are greater than ``at``."""
    moved = list(polynomial)
    for end in range(len(moved) - 1, 0, -1):
        for i in range(1, end + 1):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in itertools.pairwise(signs))


def greatest_roots(polynomial: list[int], count: int) -> list[int]:
    """The greatest roots, without zeros, in units of 2**-ROOT_BITS and rounded up."""
    while polynomial[-1] == 0:
        polynomial = polynomial[:-1]
    fine = [c << ROOT_BITS * i for i, c in enumerate(polynomial)]
    top, found = (-polynomial[1] if len(polynomial) > 1 else 0) << ROOT_BITS, []
    for number in range(min(count, len(polynomial) - 1)):
        low, high, above, below = 0, found[-1] if found else top, number, len(polynomial) - 1
        while high - low > 1:
            middle = (low + high) // 2
            if above == number and below == number + 1:
                # One root is left, so the sign of the polynomial tells its side.
                more = number + ((_value(fine, middle) < 0) == (number % 2 == 0) and _value(fine, middle) != 0)
            else:
                more = _roots_above(fine, middle)
            if more > number:
                low, below = middle, more
            else:
                high, above = middle, more
        found.append(high)
    return found


def component(matrix: np.ndarray, root: int, earlier: list[np.ndarray]) -> np.ndarray:
    """The unit vector that the matrix stretches by ``root``, at right angles to earlier ones."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        a = (matrix << ROOT_BITS) - np.diag([root] * size).astype(object)
        a = np.vectorize(Decimal, otypes=[object])(a)
        tiny, order = Decimal(root) / Decimal(10)**(DIGITS - 10), np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.multiply.outer(a[k + 1:, k], a[k, k + 1:])
        vector = np.array([Decimal(int(v)) for v in np.random.default_rng(len(earlier)).integers(-999, 999, size)], object)
        for _ in range(3):
            vector = vector[order]
            for k in range(size):
                vector[k] -= a[k, :k] @ vector[:k] if k else 0
            for k in reversed(range(size)):
                vector[k] = (vector[k] - (a[k, k + 1:] @ vector[k + 1:] if k + 1 < size else 0)) / a[k, k]
            for _, other in itertools.product(range(2), earlier):
                vector = vector - (vector @ other) * other
            vector = vector / (vector @ vector).sqrt()
    return vector


@dataclass(frozen=True)
class Whitening:
    """Components fitted on ``n`` distinct vectors with the given ``sums`` of entries."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def of(self, units: Column) -> Column:
        """For vectors of :func:`whole_units`: their ``whitened`` values, one for each component, and
        ``deviation``, the squared distance from the mean times n**2 (null over 63 bits)."""
        n, sums, turn = self.n, self.sums, (self.components / self.deviations[:, None]).T

        @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
        def whiten(vectors: pa.Array) -> pa.Array:
            rows = _matrix(vectors)
            reach = n * max(int(np.abs(rows.astype(np.float64)).max(initial=0)), 1) + max(map(abs, sums), default=0)
            exact = np.int64 if rows.size == 0 or reach**2 * rows.shape[1] < 2**62 else object
            centred = rows.astype(exact) * n - np.array(sums, exact) if rows.size else np.empty((0, len(sums)))
            squares = [int(s) if s < 2**63 else None for s in (centred * centred).sum(1)]
            return pa.StructArray.from_arrays(
                [pa.array(squares, pa.int64()), pa.array(list(centred.astype(np.float64) / n @ turn), pa.list_(pa.float64()))],
                names=["deviation", "whitened"])
        return whiten(units)


def fit(vectors: DataFrame, components: int) -> tuple[Whitening | None, DataFrame]:
    """The whitening of the distinct vectors in the column ``units``, and these vectors.

    Without any spread there is no whitening."""
    spark, path, longest = vectors.sparkSession, new_run_folder(vectors.sparkSession, "whitening"), Observation()
    (vectors.where("units is not null").select("units").distinct()
     .observe(longest, F.max(F.size("units")).alias("size")).write.parquet(path))
    size = longest.get["size"] or 0
    distinct = spark.read.parquet(path).where(F.size("units") == size)
    digits = (distinct.mapInArrow(_sum_moments, "at long, digit long, n long")
              .groupBy("at", "digit").agg(F.sum("n").alias("n")).collect())
    total = np.zeros((size + 1)**2, object)
    for row in digits:
        total[row.at] += row.n << DIGIT_BITS * row.digit
    total = total.reshape(size + 1, size + 1)
    n, sums = int(total[0, 0]), total[0, 1:]
    scatter = n * total[1:, 1:] - np.multiply.outer(sums, sums)
    if not scatter.any():
        return None, distinct
    found, roots = [], greatest_roots(characteristic_polynomial(spark, scatter), components)
    for root in roots:
        found.append(component(scatter, root, found))
    trace = int(np.trace(scatter)) << ROOT_BITS
    return Whitening(n, sums, np.array(found, np.float64), np.array([(r / 2**ROOT_BITS)**0.5 / n for r in roots]),
                     np.array([r / trace for r in roots])), distinct


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of the column ``whitened`` and the identity."""
    value = [F.col("whitened")[i] for i in range(components)]
    found = whitened.agg(*[F.covar_pop(value[i], value[j]) for i in range(components) for j in range(i + 1)]).first()
    same = [float(i == j) for i in range(components) for j in range(i + 1)]
    return max(abs(a - b) for a, b in zip(found, same))
