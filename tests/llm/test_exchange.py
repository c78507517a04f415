from collections import Counter

import numpy as np

from flowwarden.llm import exchange
from flowwarden.llm.arrays import pack, unpack

RECORD_DTYPE = np.dtype([("key", "i8"), ("id", "i4")])


def test_packing_round_trip():
    for records in (
        np.zeros(0, RECORD_DTYPE),
        np.array([(-(2**63), 1), (7, -1)], RECORD_DTYPE),
    ):
        assert unpack(pack(records), RECORD_DTYPE).tolist() == records.tolist()


def test_finds_duplicate_keys_across_partitions_and_distributes_skewed_key(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(exchange, "BUCKET_RECORDS", 200)
    record_dtype = RECORD_DTYPE

    def extract_records(batch):
        return np.rec.fromarrays(
            [column.to_numpy() for column in batch.columns], dtype=record_dtype
        )

    keyed_df = spark.range(9000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 8991) key", "id"
    )
    duplicates_df = exchange.find_duplicate_key_records(
        keyed_df.union(keyed_df), extract_records, RECORD_DTYPE, 9000
    )
    rows = duplicates_df.selectExpr("id", "spark_partition_id() AS task").collect()
    assert {row.id for row in rows} == {
        *range(0, 9000, 3),
        *range(9),
        *range(8991, 9000),
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
