"""Column functions: exact parsing, month labels in any zone, rendering."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from chainscope.functions import (
    epoch_to_month, format_two_decimals, hex_payload_bits, parse_wei, wei_text_is_valid, wei_to_ether,
)


def test_wei_texts(spark):
    texts = ["7", "+7", " 7 ", "007", "1.5", "1e18", "", "1_0", "0x10", "7.0", "+-7", "-7", "+ 7",
             "9" * 38, "9" * 39, "0" + "9" * 38, None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [(r.v, r.ok, r.wei) for r in df.select("v", wei_text_is_valid("v").alias("ok"),
                                                 parse_wei("v").alias("wei")).collect()]
    expected_valid = {"7": 7, "+7": 7, " 7 ": 7, "007": 7, "9" * 38: int("9" * 38), "0" + "9" * 38: int("9" * 38)}
    for v, ok, wei in got:
        if v in expected_valid:
            assert ok and wei == Decimal(expected_valid[v]), v
        else:
            assert not ok and wei is None, v


def test_month_labels_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1498865400,), (1514764799,), (1514764800,)], "ts bigint")
    expected = [("06/2017", "07/2017"), ("12/2017", "12/2017"), ("01/2018", "01/2018")]
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [(r.u, r.l) for r in df.select(epoch_to_month("ts").alias("u"),
                                                 epoch_to_month("ts", "Europe/London").alias("l")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected, zone


def test_two_decimals_round_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234567.891,), (0.0,)], "x double")
    assert [r.t for r in df.select(format_two_decimals("x").alias("t")).collect()] == \
        ["0.12", "2.67", "1234567.89", "0.00"]


def test_hex_bits_and_ether(spark):
    df = spark.createDataFrame([("0xabc", Decimal(20000000000)), ("", Decimal(1)), (None, None)], "h string, w decimal(38,0)")
    got = df.select(hex_payload_bits("h").alias("b"), wei_to_ether("w").alias("e")).collect()
    assert [r.b for r in got] == [12, 0, None]
    assert got[0].e == 2e-08 and got[1].e == 1e-18 and got[2].e is None


def test_ether_is_the_nearest_double(spark):
    wei = Decimal("19110713823161336892288")
    got = spark.range(1).select(wei_to_ether(F.lit(wei).cast("decimal(38,0)")).alias("e")).first().e
    assert got == float("19110.713823161336892288")


def test_object_store_settings_keep_tls_on_by_default():
    from chainscope.session import object_store_settings
    conf = object_store_settings("http://store:9000", "made-up-key", "made-up-secret")
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"


def test_integers_end_with_their_last_digit(spark):
    from chainscope.functions.amounts import parse_plain_long, parse_wei
    row = spark.createDataFrame([("5\n",)], "t string").select(parse_wei("t").alias("a"), parse_plain_long("t").alias("b")).first()
    assert tuple(row) == (None, None)
