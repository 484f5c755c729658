"""Tests that encoding keeps off-heap memory usage low regardless of the number of texts per task."""

import pyarrow as pa

import corpus_pipeline
from wildtally.llm import byte_bpe


def test_pipeline_limits_encoder_batch_size(spark, monkeypatch):
    original_encode = byte_bpe._encode_batches

    def encode_with_size_check(*args):
        *encoder_args, batches = args
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from original_encode(*encoder_args, [batch])

    monkeypatch.setattr(byte_bpe, "_encode_batches", encode_with_size_check)
    columns = [
        "id AS doc_id",
        "repeat('owl ', 5000) AS text",
        "'en' AS lang",
        "'web' AS source",
    ]
    encoded_df = corpus_pipeline.encode(
        spark, spark.range(600, numPartitions=1).selectExpr(*columns), ""
    )
    assert encoded_df.filter("round_trips").count() == 600


def test_codec_is_cached_per_worker():
    tokenizer_json = byte_bpe.load_tokenizer().to_str()
    assert byte_bpe._get_codec(tokenizer_json) is byte_bpe._get_codec(tokenizer_json)
