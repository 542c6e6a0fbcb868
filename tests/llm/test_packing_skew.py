import pytest
from pyspark.sql import functions as F

from searchlake.llm.packing import pack_pieces
from tests.support import ADVERSARIAL_SPARK_CONFIG, settings


@pytest.mark.parametrize("doc_id", ["id", "bigint(NULL)"])
def test_equal_length_chunks_do_not_cause_partition_skew(spark, doc_id):
    chunks_df = spark.range(8000).selectExpr(
        f"{doc_id} AS doc_id", "0 AS piece", "2L AS length"
    )
    with settings(spark, ADVERSARIAL_SPARK_CONFIG):
        packed_df = pack_pieces(chunks_df, 8)
        packed_pdf = packed_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert sorted(packed_pdf.sequence_id * 8 + packed_pdf.offset) == list(
        range(0, 16_000, 2)
    )
    assert packed_pdf.task.value_counts().max() < 8000 / 3
