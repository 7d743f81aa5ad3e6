"""k-means on whole-number vectors, exact in every round.

Vectors are cut into blocks of two dimensions.  Few distinct pairs of numbers occur
in a block, so each chunk of vectors is stored as dictionaries of these subvectors
and one code per block, without loss.  A round computes the distance of every
subvector to the centroids once and adds up the partial distances by code.  A
chunk's dictionaries are never larger than the chunk, so nothing grows with the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dayloom.llm.tables import map_batches
from dayloom.session import materialize

BLOCK = 2
# Numbers from here on are refused: their squared distances might not fit 64 bits.
LIMIT = 1 << 27
CHUNK = "ids binary, codes binary, subvectors binary, starts binary"


def usable(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors of the right length without null, endless or huge numbers."""
    small = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < LIMIT)  # NaN is above all numbers
    kept = vectors.where((F.size("embedding") == dimensions) & small)
    return kept.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def chunks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The vectors' rounded numbers, one row per chunk: ids, codes, distinct subvectors, first code of each block."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers = np.floor(scale * batch.column(1).flatten().to_numpy()).astype(np.int64).reshape(-1, dimensions)
            codes, subvectors, starts = [], [], [0]
            for block in range(0, dimensions, BLOCK):
                part = numbers[:, block : block + BLOCK]
                keys, inverse = np.unique((part + LIMIT) @ (2 * LIMIT) ** np.arange(part.shape[1]), return_inverse=True)
                distinct = np.zeros((len(keys), BLOCK), np.int64)
                distinct[inverse, : part.shape[1]] = part
                codes.append(inverse + starts[-1])
                subvectors.append(distinct)
                starts.append(starts[-1] + len(keys))
            ids = batch.column(0).fill_null(0).to_numpy().astype("<i8")
            row = [ids, np.stack(codes).astype("<i4"), np.concatenate(subvectors).astype("<i4"), np.array(starts[:-1], "<i4")]
            yield pa.record_batch([pa.array([a.tobytes()]) for a in row], ["ids", "codes", "subvectors", "starts"])

    return map_batches(vectors, encode, CHUNK)


def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk its ids, codes, subvectors and starts, and every vector's cluster and squared distance."""
    k, dimensions = centroids.shape
    blocks = -(-dimensions // BLOCK)
    padded = np.zeros((k, blocks * BLOCK), np.int64)
    padded[:, :dimensions] = centroids
    padded = padded.reshape(k, blocks, BLOCK)
    for row in batch.to_pylist():
        ids = np.frombuffer(row["ids"], "<i8")
        codes = np.frombuffer(row["codes"], "<i4").reshape(blocks, -1)
        subvectors = np.frombuffer(row["subvectors"], "<i4").reshape(-1, BLOCK).astype(np.int64)
        starts = np.frombuffer(row["starts"], "<i4")
        block = np.repeat(np.arange(blocks), np.diff([*starts, len(subvectors)]))
        partial = ((subvectors[:, None] - padded[:, block].transpose(1, 0, 2)) ** 2).sum(axis=2)
        distances = np.zeros((len(ids), k), np.int64)
        for code in codes:
            distances += partial[code]
        cluster = distances.argmin(axis=1)  # the first of equals
        yield ids, codes, subvectors, starts, cluster, distances[np.arange(len(ids)), cluster]


def moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors, or as it was without any."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            for ids, codes, subvectors, starts, cluster, _ in assigned(batch, centroids):
                cells = np.bincount((codes * k + cluster).ravel(), minlength=len(subvectors) * k).reshape(-1, k, 1)
                added = np.add.reduceat(cells * subvectors[:, None], starts)  # block, cluster, dimension
                total[:, :dimensions] += added.transpose(1, 0, 2).reshape(k, -1)[:, :dimensions]
                total[:, dimensions] += np.bincount(cluster, minlength=k)
        at = np.arange(total.size, dtype=np.int32)
        yield pa.record_batch([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    found = map_batches(table, sums, "at int, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    total = np.zeros((k, dimensions + 1), dtype=object)
    for at, value in found.collect():  # one number per centroid and dimension
        total.flat[at] = int(value)
    new = centroids.copy()
    for cluster in np.flatnonzero(total[:, dimensions]):
        new[cluster] = total[cluster, :dimensions] // total[cluster, dimensions]
    return new


def clustered(vectors: DataFrame, k: int, rounds: int, dimensions: int, scale: int, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) by squared Euclidean distance.

    Every number x becomes the whole number floor(scale * x).  The first centroids are
    the ``k`` vectors (all, if fewer) whose ids have the smallest hashes with ``seed``.
    Returns ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` (sums
    of the distances; null if they do not fit 64 bits) and ``centroid_sha256`` (of the
    final centroid's numbers, joined by commas).

    Left out are null vectors, those of another length and those with a null, NaN,
    infinite or huge number (scaled, from 2**27 on).  Repeated ids are vectors of their
    own.  An empty table gives an empty result.
    """
    kept = usable(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "embedding").limit(k).collect()
    centroids = np.floor(scale * np.array([r.embedding for r in first]).reshape(-1, dimensions)).astype(np.int64)
    table = materialize(chunks(kept, dimensions, scale), "subvector-codes")
    for _ in range(rounds if first else 0):
        centroids = moved(table, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, *_, cluster, distance in assigned(batch, centroids):
                columns = [pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    found = materialize(map_batches(table, label, "vec_id long, cluster int, distance long"), "clusters")
    per_cluster = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    inertia = {cluster: int(total) for cluster, total in per_cluster}  # one row per cluster
    inertia[None] = sum(inertia.values())
    inertia = {cluster: total if total < 1 << 63 else None for cluster, total in inertia.items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, inertia.get(c), inertia[None], digest) for c, digest in enumerate(digests)]
    facts = kept.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
