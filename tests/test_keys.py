"""Short keys that stand for customer ids."""

from pyspark.sql import functions as F

from wardrobe.functions.keys import packed_buyer, unpacked_buyer


def test_packed_buyers_come_back(spark):
    # Made-up ids: hex digits in two cases, and texts as long as a packed id or longer.
    ids = ["ab" * 32, "AB" * 32, "cd" * 32, "", "x", "y" * 31, "y" * 32, "z" * 64, "ab" * 16, "\u00e9" * 16]
    packed = packed_buyer(F.col("id"))
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed.alias("k"), unpacked_buyer(packed).alias("back"))
    found = rows.collect()
    assert [r.back for r in found] == [i.lower() for i in ids]
    assert len({bytes(r.k) for r in found}) == len(ids) - 1
    assert len(found[0].k) == 32
