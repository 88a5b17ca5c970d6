"""Parsing, hashing and masking expressions on small hand-made rows, odd ones included."""

import datetime as dt
import os
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.hashing import sha256_hex, token
from ledgerlake.functions.parse import clean_text, is_plain_number, parse_amount, parse_feed_timestamp, pct
from ledgerlake.plans.privacy import mask_email, mask_phone, pan_token


def test_parse_amount_handles_landed_text(spark):
    rows = [("1,234.50",), (" 761.19 ",), ("",), ("   ",), (None,), ("abc",), ("-5",), ("\t12\n",), ("9999999",),
            ("0.00",), ("12,34,567.00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").select(parse_amount("a")).collect()]
    assert got == [Decimal("1234.50"), Decimal("761.19"), None, None, None, None, Decimal("-5.00"),
                   Decimal("12.00"), Decimal("9999999.00"), Decimal("0.00"), Decimal("1234567.00")]


def test_parse_feed_timestamp_layouts(spark):
    rows = [("2026-01-02 03:04:05",), ("2026/01/02 03:04",), ("02-01-2026 03:04",), ("2026-01-02",),
            ("99-99-9999",), ("2026-02-30 10:00:00",), ("31-01-2026",), (None,), ("  2026-01-02 03:04:05 ",)]
    df = spark.createDataFrame(rows, "t string").select(F.date_format(parse_feed_timestamp("t"), "yyyy-MM-dd HH:mm:ss"))
    got = [r[0] for r in df.collect()]
    assert got == ["2026-01-02 03:04:05", "2026-01-02 03:04:00", "2026-01-02 03:04:00", "2026-01-02 00:00:00",
                   None, None, None, None, "2026-01-02 03:04:05"]


def test_clean_text_and_plain_numbers(spark):
    df = spark.createDataFrame([(" a ",), ("\tb\n",), ("  ",), (None,), ("+1.5",), ("1e5",), ("1,0",)], "v string")
    got = df.select(clean_text("v").alias("c"), is_plain_number("v").alias("n")).collect()
    assert [r.c for r in got] == ["a", "b", None, None, "+1.5", "1e5", "1,0"]
    assert [r.n for r in got] == [False, False, False, False, True, False, False]


def test_pct_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (1, 0), (3, 32)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 33.33, None, 9.38]


def test_hashes_match_python(spark):
    df = spark.createDataFrame([("a@b.com",), (None,), ("é",)], "v string")
    got = [r[0] for r in df.select(sha256_hex("v")).collect()]
    assert got[0] == hashlib.sha256(b"a@b.com").hexdigest()
    assert got[1] is None
    assert got[2] == hashlib.sha256("é".encode()).hexdigest()
    tok = df.select(token(F.col("v"), "k")).first()[0]
    assert tok == hashlib.sha256(b"k|a@b.com").hexdigest()[:16]


def test_masks_keep_shape_and_hide_values(spark):
    # made-up contact details for the test
    rows = [(" User.Name@Mail.Example ", "+91 98765 43210", "abcde1234f"), ("no-at-sign", "9876543210", None),
            (None, None, "ABCDE1234F")]
    df = spark.createDataFrame(rows, "e string, p string, pan string")
    got = df.select(mask_email(F.col("e"), "s").alias("e"), mask_phone(F.col("p")).alias("p"),
                    pan_token(F.col("pan"), "s").alias("pan")).collect()
    local = hashlib.sha256(b"s|user.name").hexdigest()[:16]
    assert got[0].e == f"{local}@mail.example"
    assert got[0].p == "XXXXXX3210" and got[1].p == "XXXXXX3210"
    assert got[1].e is None and got[2].e is None and got[2].p is None
    assert got[0].pan == got[2].pan
    assert len(got[0].pan) == 10 and got[0].pan[:5].isalpha() and got[0].pan[5:9].isdigit() and got[0].pan[9].isalpha()
    assert got[1].pan is None


def test_dates_parse_in_utc(spark):
    d = spark.createDataFrame([("2026-06-30 23:30:00",)], "t string").select(
        F.to_date(parse_feed_timestamp("t"))).first()[0]
    assert d == dt.date(2026, 6, 30)


def test_sizing_conf_scales_with_input():
    from ledgerlake.session import sizing_conf
    small, big = sizing_conf(10 ** 6, 8), sizing_conf(100 * 2 ** 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // (256 << 20)


def test_shared_dir_in_a_session_without_a_checkpoint_folder(tmp_path):
    import subprocess
    import sys
    import textwrap
    code = textwrap.dedent("""
        import sys
        sys.path.insert(0, %r)
        from pyspark.sql import SparkSession
        from ledgerlake.session import new_run_dir, shared_dir
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate())
        first = shared_dir(spark)
        assert not first.startswith("file:") and first == shared_dir(spark)
        a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
        assert a != b and a.startswith(first + "/job/run-")
        spark.range(3).write.parquet(a)
        assert spark.read.parquet(a).count() == 3
        print("ok")
    """) % os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]
