"""A state folder that is used again takes in every file that arrives."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from aerolake.llm.exact_dedup import deduplicate_files


def test_old_files_that_arrive_later(spark, tmp_path):
    folder, state = tmp_path / "documents", str(tmp_path / "state")
    folder.mkdir()
    pq.write_table(pa.table({"doc_id": [1, 2], "text": ["a", "b"]}), folder / "new.parquet")
    assert deduplicate_files(spark, str(folder), state).count() == 2
    pq.write_table(pa.table({"doc_id": [3, 4], "text": ["b", "c"]}), folder / "old.parquet")
    month_ago = time.time() - 30 * 86400
    os.utime(folder / "old.parquet", (month_ago, month_ago))
    found = deduplicate_files(spark, str(folder), state).select("doc_id", "keep_id", "group_size")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 3, 2), (3, 3, 2), (4, 4, 1)]
