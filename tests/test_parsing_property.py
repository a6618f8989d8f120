"""Parsing agrees with a literal Python reading of the rules on random, odd-looking cells."""

import random

from tallyhouse.functions.parsing import parse_plain_decimal, parse_whole_number
from tests import brute

ALPHABET = "0123456789  +-.,eE\tx"


def cells(seed: int, n: int) -> list:
    rng = random.Random(seed)
    out = [None, "", " ", "-", "+", ".", "0", "-0.005", "99999999.994", "99999999.995", "9223372036854775808"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 14))))
    return out


def test_parsers_match_python_rules(spark):
    values = cells(11, 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: (r["w"], r["d"]) for r in df.select("i", parse_whole_number("t").alias("w"), parse_plain_decimal("t").alias("d")).collect()}
    for i, v in enumerate(values):
        # Spark trims Java white space; the Python rules strip the same ASCII set here.
        assert got[i] == (brute.whole(v), brute.price(v)), repr(v)
