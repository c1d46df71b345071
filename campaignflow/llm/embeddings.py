"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared only with vectors of the same label. Each vector has a home cell (the nearest
centroid) and also visits every cell that could be home to a vector within the similarity bound, so
the cells lose no pair: the result is that of comparing all pairs of a label.

* Null, zero or non-finite vectors and rows without a label are linked with nothing.
* Equal vectors are compared once and counted with their copies.
* Shorter vectors are padded with zeros.
* An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.components import connected_components
from campaignflow.llm.linking import LinkedRows
from campaignflow.llm.storage import read_corpus_table, staged

MIN_COSINE = 0.93
CELLS = 8
#: Rows of one role in a block of a cell; larger cells are a grid of such blocks.
BLOCK_ROWS = 4096
#: The centroids are fitted on at most this many vectors, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
_TILE = 1024


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a list column without nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centroids(rows: np.ndarray, cells: int = CELLS, rounds: int = 15) -> np.ndarray:
    """Spherical k-means over unit vectors: centroids are the directions of their members' sums."""
    centroids = np.unique(rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)], axis=0)
    for _ in range(rounds):
        home = (rows @ centroids.T).argmax(axis=1)
        sums = np.array([rows[home == c].sum(axis=0) for c in range(len(centroids))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centroids)
    return centroids


def visited_cells(rows: np.ndarray, centroids: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and the cells (a boolean matrix) where a similar vector can have its home.

    A vector within the angle t of x has its home in c only if x lies at most the angle t beyond
    every plane that separates c from another centroid.
    """
    near = rows @ centroids.T
    reach = math.sqrt(max(0.0, 1 - min_cosine**2)) if min_cosine > 0 else 1.0
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    visits = np.ones(near.shape, bool)
    for other in range(len(centroids)):
        visits &= near[:, [other]] - near <= reach * apart[other] + 1e-9
    home = near.argmax(axis=1)
    visits[np.arange(len(rows)), home] = True
    return home, visits


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, cells: int = CELLS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    ``n_links`` counts the other rows within ``min_cosine``; ``component_id`` is the smallest vec_id
    reachable by links; that one representative of each group is ``kept``.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<float>"), "label")
    comparable = _usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable = vectors.where(comparable)
    width = usable.agg(F.max(F.size("embedding"))).first()[0]
    nothing = [F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")]
    if width is None:
        return vectors.select("vec_id", *nothing, F.lit(True).alias("kept"))
    padding = F.array_repeat(F.lit(0.0).cast("float"), F.lit(width) - F.size("embedding"))
    usable = usable.withColumn("embedding", F.concat("embedding", padding))
    distinct = staged(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    centroids = fit_centroids(_matrix(sample.column(0)), cells)

    found = staged(_compare(_deal(distinct, centroids, min_cosine), min_cosine), "similar")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    grouped = (
        distinct.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = usable.join(grouped, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    unlinked = vectors.where(~comparable).select("vec_id", *nothing)
    return linked.unionByName(unlinked).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _deal(distinct: DataFrame, centroids: np.ndarray, min_cosine: float) -> DataFrame:
    """Rows for the blocks (label, cell, i, j): home rows of part i against visitors of part j."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, visits = visited_cells(_matrix(batch.column("embedding")), centroids, min_cosine)
                row, cell = np.nonzero(visits)
                columns = [c.take(pa.array(row)) for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                    [*batch.schema.names, "cell", "home"],
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema)
    visits = staged(distinct.mapInArrow(assign, f"{schema}, cell int, home boolean"), "visits")
    sizes = visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    dealt = visits.join(sizes, ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    across = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    homes = dealt.where("home").withColumn("j", across).withColumn("i", F.col("own"))
    visitors = dealt.withColumn("home", F.lit(False)).withColumn("i", across).withColumn("j", F.col("own"))
    return homes.unionByName(visitors).drop("own", "parts")


def _compare(dealt: DataFrame, min_cosine: float) -> DataFrame:
    """(id, links, root): links found for a row in one block, and the group root it has there."""

    def compare(table: pa.Table) -> pa.Table:
        home = table.column("home").to_numpy()
        order = np.argsort(~home, kind="stable")
        cut = int(home.sum())
        rows = _matrix(table.column("embedding"))[order]
        ids, copies = (table.column(c).to_numpy()[order] for c in ("id", "copies"))
        linked = LinkedRows(len(ids))
        for a in range(0, cut, _TILE):
            end = min(a + _TILE, cut)
            near = (rows[a:end] @ rows[cut:].T >= min_cosine) & (ids[a:end, None] != ids[None, cut:])
            linked.links[a:end] = near @ copies[cut:]
            i, j = np.nonzero(near)
            linked.add(a + i, cut + j)
        some = (linked.links > 0) | (linked.roots != np.arange(len(ids)))
        return pa.table({"id": ids[some], "links": linked.links[some], "root": ids[linked.roots[some]]})

    return dealt.groupBy("label", "cell", "i", "j").applyInArrow(compare, "id bigint, links bigint, root bigint")


def near_duplicate_vectors_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    columns = "vec_id bigint, embedding array<float>, label int"
    return near_duplicate_vectors(read_corpus_table(spark, warehouse, "embeddings", columns))
