import pyarrow as pa

from trinket.llm import batches


def test_long_text_batches_respect_size_limit_and_preserve_row_count(spark):
    def measure_batches(batch_iter):
        for batch in batch_iter:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    spark.conf.unset(batches.BATCH_BYTES_CONFIG_KEY)
    batches.limit_arrow_batch_size(spark)
    texts = spark.range(0, 200, 1, 1).selectExpr("rpad(id, 100000, 'x') AS text")
    row_counts, sizes = zip(
        *texts.mapInArrow(measure_batches, "rows bigint, size bigint").collect()
    )
    assert sum(row_counts) == 200 and max(sizes) < 1.1 * batches.BATCH_BYTES


def test_preserves_configured_batch_size_limit(spark, configure):
    batches.limit_arrow_batch_size(spark)
    configure({batches.BATCH_BYTES_CONFIG_KEY: "32m"})
    batches.limit_arrow_batch_size(spark)
    assert spark.conf.get(batches.BATCH_BYTES_CONFIG_KEY) == "32m"
