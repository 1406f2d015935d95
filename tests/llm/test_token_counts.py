import base64

from threadlens.llm.token_counts import encoded_lengths, length_histogram


def test_every_limit_matches_a_plain_count(spark, pick):
    lengths = [pick.choice([0, 1, 5, 9, 40]) for _ in range(500)] + [1000]
    rows = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "length long")).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        assert r.documents == lengths.count(r.length) and r.documents_over == sum(n > r.length for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.length)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths) == sum(lengths) - r.lost_tokens
        assert abs(r.quantile - sum(n <= r.length for n in lengths) / len(lengths)) < 1e-12


def test_lengths_with_a_vocabulary_of_bytes_and_one_pair(spark, tmp_path):
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    long = "ab abc " * 30_000
    docs = spark.createDataFrame([(None,), ("",), ("ab",), ("é ab",), (long,)], "text string")
    found = sorted(r.length for r in encoded_lengths(docs, str(tmp_path / "ranks")).collect())
    assert found == [0, 0, 1, 4, 150_000]
    assert length_histogram(encoded_lengths(docs.limit(0), str(tmp_path / "ranks"))).count() == 0
