"""Tests that passes over cached vectors stream bounded batches regardless of partition size."""

from tabcluster.operators import points


def test_cached_vectors_are_streamed_in_bounded_batches(spark, monkeypatch):
    original_unpack = points._unpack
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def unpack_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from original_unpack([batch])

    monkeypatch.setattr(points, "_unpack", unpack_with_size_check)
    original_value = spark.conf.get(config_key)
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 20) AS vector"
    )
    with points.Points.of(df, "vector").cached() as cached:
        assert cached.fold(lambda vectors, _: {"rows": len(vectors)}) == {
            "rows": 100_000
        }
    assert spark.conf.get(config_key) == original_value
