"""Exact top-k search by inner product with vector-approximation files.

Vectors are dealt into blocks, queries into blocks of their own, and every pair
of blocks is one small task.  A task cuts each dimension into equal cells and
first scans the cell numbers only: they bound every score from both sides.
Exact vectors are then read in the order of their upper bounds until no bound
left can reach the k-th score found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialize

#: Vectors and queries in a task at most, about.
VECTORS, QUERIES = 8192, 1024
CELLS = 64
#: Exact vectors read between two looks at the bounds.
READ = 64


def block_top_k(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, query: np.ndarray, own_rows: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the places of its k best vectors but itself, best first, and their scores.

    Scores are whole numbers below 2**53, so equal ones are equal; the smaller
    id comes first then.
    """
    low = vectors.min(0)
    width = np.maximum((vectors.max(0) - low) / CELLS, 1e-9)
    cells = np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8)
    middle = query @ ((cells + 0.5) * width + low).T
    spread = np.abs(query) @ (width / 2) * (1 + 1e-9) + 1e-3
    out = []
    for q in range(len(query)):
        # one more, as the query itself may be among them
        reach = min(k + 1, len(vectors))
        certain = np.partition(middle[q], -reach)[-reach] - spread[q]
        order = np.flatnonzero(middle[q] + spread[q] >= certain)
        order = order[np.argsort(-middle[q][order], kind="stable")]
        best, score = np.zeros(0, int), np.zeros(0)
        for i in range(0, len(order), READ):
            if len(best) == k and middle[q][order[i]] + spread[q] < score[-1]:
                break
            some = order[i : i + READ]
            some = some[rows[some] != own_rows[q]]
            best, score = np.append(best, some), np.append(score, vectors[some] @ query[q])
            first = np.lexsort((rows[best], ids[best], -score))[:k]
            best, score = best[first], score[first]
        out.append((q, best, score))
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, id, score`` of each query's k best vectors; both inputs have ``row, id, vector``.

    Components are turned into ``floor(scale * x)``; the score is the inner
    product.  A query is not compared with the vector of its own ``row``.
    Vectors are compared with those of their length.  Rows whose vector is
    null or empty or holds a null or non-finite component take no part.  Ties
    go to the smaller id, then the smaller row.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    parts, sides = (max(1, -(-df.count() // n)) for df, n in ((vectors, VECTORS), (queries, QUERIES)))
    dealt = vectors.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(parts)), "side": F.explode(F.sequence(F.lit(0), F.lit(sides - 1)))})
    asked = queries.withColumns({"side": F.pmod(F.xxhash64("row"), F.lit(sides)).cast("int"), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))})

    def search(own: pa.Table, ask: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and ask.num_rows:
            ids, rows, ask_ids, ask_rows = (t[c].to_numpy() for t in (own, ask) for c in ("id", "row"))
            for q, best, score in block_top_k(_matrix(own, scale), ids, rows, _matrix(ask, scale), ask_rows, k):
                found.append((np.full(len(best), ask_rows[q]), np.full(len(best), ask_ids[q]), ids[best], rows[best], score.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(["query_row", "query_id", "id", "row", "score"], columns, strict=True)))

    keys = ["size", "side", "block"]
    local = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_row long, query_id long, id long, row long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def numbered(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``row, id, vector`` with a number for each row that stays the same."""
    return materialize(df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")))


def _usable(df: DataFrame) -> DataFrame:
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where("id is not null and size(vector) > 0").where(~bad).withColumn("size", F.size("vector"))


def _matrix(table: pa.Table, scale: float) -> np.ndarray:
    flat = table["vector"].combine_chunks()
    flat = (pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat).flatten()
    return np.floor(scale * flat.to_numpy(zero_copy_only=False).astype(np.float64)).reshape(table.num_rows, -1)
