"""Token files: the ids of all documents in order of their ids, in compressed, checksummed blocks.

A file is a Parquet table, so Spark writes and reads it on any store and repeats what a lost executor
had written. Each row is a run of whole documents: ``part`` is the partition that wrote it and
``before`` the number of ids that partition wrote before it; ``doc_ids`` and ``lengths``
name its documents, ``payload``, ``sizes`` and ``checks`` hold its blocks (see :mod:`readerscope.llm.token_codec`).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope.llm import token_codec
from readerscope.llm.tokens import encoder

IDS_PER_RUN = 3_000_000
_SCHEMA = ("part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary, "
           "sizes array<long>, checks array<long>")


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode each row of ``docs`` (doc_id, text), null as empty, add ``end_id`` and write the file to a new folder.

    Rows go by doc_id, rows without one first; rows that share an id go by text.
    """
    def runs(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, before, held, doc_ids, total, part = encoder(vocabulary), 0, [], [], 0, 0

        def finished() -> pd.DataFrame:
            ids = np.concatenate(held)
            payload, sizes, checks = token_codec.encode(ids)
            return pd.DataFrame({"part": [part], "before": [before], "n_ids": [len(ids)], "doc_ids": [doc_ids],
                                 "lengths": [[len(h) for h in held]], "payload": [payload], "sizes": [sizes],
                                 "checks": [checks]})

        for frame in frames:
            for doc_id, ids, part in zip(frame["doc_id"], encode(frame["text"], end_id), frame["part"], strict=True):
                held.append(ids)
                doc_ids.append(None if doc_id is None else int(doc_id))
                total += len(held[-1])
                if total >= IDS_PER_RUN:
                    yield finished()
                    before, held, doc_ids, total = before + total, [], [], 0
        if held:
            yield finished()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id())
     # Ids travel as text: pandas would round large numbers in a batch with a null.
     .withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(runs, _SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of a token file, from its decoded ids.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    def documents(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = token_codec.decode(row.payload, row.sizes, row.checks, row.n_ids).astype("<u4")
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if d != d else d for d in row.doc_ids], "Int64"),
                    "start": earlier[row.part] + row.before + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths, strict=True)]})

    file = spark.read.schema(_SCHEMA).parquet(path)
    # One row per partition that wrote the file.
    parts = {r["part"]: r["n"] for r in file.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    earlier, total = {}, 0
    for part in sorted(parts):
        earlier[part] = total
        total += parts[part]
    return file.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
