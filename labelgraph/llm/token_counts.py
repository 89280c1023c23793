"""How many tokens each text has, for budgets and length limits.

Only lengths leave the Python workers. A worker encodes runs of rows that hold
about the same number of bytes, whatever the number of rows, and a very long
text in pieces cut where no token can span the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from labelgraph.llm.word_tokens import count_tokens, text_runs


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    No begin, end or padding tokens are added and nothing is truncated. A null
    text counts as empty: no bytes, no tokens. Repeated rows and null ids come
    back as they are, and other columns of ``docs`` are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, texts in text_runs(batch):
                yield pa.RecordBatch.from_arrays([
                    run["doc_id"],
                    pc.fill_null(pc.binary_length(run["text"]), 0).cast(pa.int64()),
                    pa.array(count_tokens(tokenizer, texts), pa.int64()),
                ], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
