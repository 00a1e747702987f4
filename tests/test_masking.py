"""Pseudonymisation and masking examples."""

import hashlib

from pyspark.sql import functions as F

from paylake.functions.masking import hash_national_id, mask_account, normalise_national_id

TEST_SALT = "test_salt_for_unit_tests"


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v"))).first()[0]


def test_hash_is_salted_sha256(spark):
    got = _one(spark, lambda c: hash_national_id(c, TEST_SALT), "1234567890123")
    assert got == "dcf00600bf49a03e0480fab6f9877a8996f4ced0ca7c25fb174c4a784ed5050d"
    assert got == hashlib.sha256(f"{TEST_SALT}1234567890123".encode()).hexdigest()
    assert len(got) == 64 and got == got.lower() and "1234567890123" not in got


def test_hash_properties(spark):
    df = spark.createDataFrame([("9876543210987",), ("9876543210987",), ("1111111111111",),
                                ("2222222222222",), (None,)], "v string")
    hashes = [r[0] for r in df.select(hash_national_id(F.col("v"), TEST_SALT)).collect()]
    assert hashes[0] == hashes[1] and hashes[2] != hashes[3] and hashes[4] is None
    a = _one(spark, lambda c: hash_national_id(c, "saltA"), "1234567890123")
    b = _one(spark, lambda c: hash_national_id(c, "saltB"), "1234567890123")
    assert a != b


def test_account_mask(spark):
    vals = ["TH1234567890", "TH9876543210", "TH0000000001", "TH0000000002", "TH1111119999", "TH2222229999",
            "12", "", None, "abcdé"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(mask_account(F.col("v"))).collect()]
    assert got[0] == "****7890" and len(got[1]) == 8 and got[2] != got[3] and got[4] == got[5]
    assert got[6:] == ["****12", "****", None, "****bcdé"]


def test_normalise_requested_ids(spark):
    vals = ["5-3938-69995-33-1", " 5495696174899 ", "123", "12345678901234", None, "549569617489x"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(normalise_national_id(F.col("v"))).collect()]
    assert got == ["5393869995331", "5495696174899", None, None, None, None]
