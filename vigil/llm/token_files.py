"""Document lengths in flat token files without an index.

A token file is a bare sequence of little-endian token ids in which an end token
closes every document.  Files are cut into blocks that tasks search on their own;
prefix scans over the blocks' summaries then number the documents and join those
that cross block bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import Workspace

BLOCK_TOKENS = 1 << 22


def document_lengths(files: DataFrame, end_token: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """Find every document of the token files.

    ``files`` has file (a URI that executors can open) and tokens (its length);
    ``width`` is the bytes of a token id.  Returns file, document (from 0, in file
    order), start and n_tokens (without the end token) and ended (false for tokens
    after the last end token).  Empty documents count; empty and null files have none.
    """
    work = Workspace(files.sparkSession, "token_files")
    files = files.select("file", F.col("tokens").cast("long").alias("tokens")).where("file is not null and tokens > 0").distinct()
    blocks = files.withColumn("block", F.explode(F.expr(f"sequence(0, (tokens - 1) div {block})")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, tokens, k in zip(*(batch.column(x).to_pylist() for x in ("file", "tokens", "block"))):
                system, path = FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(min(block, tokens - k * block) * width, k * block * width), f"<u{width}")
                ends = np.flatnonzero(ids == end_token) + k * block
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([tokens]), pa.array([k], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["file", "tokens", "block", "ends"])

    width_ = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = work.store(blocks.repartition(width_, "file", "block").mapInArrow(run, "file string, tokens long, block long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "block", "tokens", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = summary.select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carry"))
    placed = found.join(carried, ["file", "block"])
    starts = F.expr("transform(ends, (x, i) -> struct(earlier + i as document, if(i = 0, carry, ends[i - 1]) + 1 as start, x as end))")
    whole = placed.select("file", F.explode(starts).alias("d")).select("file", "d.document", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"), F.lit(True).alias("ended"))
    tail = summary.groupBy("file").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.max("tokens").alias("tokens"))
    return whole.union(tail.where("start < tokens").select("file", "document", "start", F.col("tokens") - F.col("start"), F.lit(False)))
