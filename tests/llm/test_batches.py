"""How many rows a Python worker gets at once."""

import pyarrow as pa

from orderflow.llm.batches import BATCH_BYTES, add_text_columns


def test_long_texts_reach_workers_in_small_batches(spark):
    """40 MB of text in one task: batches follow the size of the texts, not only their number."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 2000, 1, 1).selectExpr("id", "repeat(cast(id % 10 as string), 20000) as text")
    found = add_text_columns(texts, "n bigint", lambda some: [(len(t),) for t in some], ["id"])

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    assert found.where("n = 20000").count() == 2000
    assert max(r.bytes for r in texts.mapInArrow(sizes, "bytes bigint").collect()) < 2 * BATCH_BYTES
