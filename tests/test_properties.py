"""Laws checked on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.config import REQUIRED_HEADERS
from shelfscope.functions.dates import parse_period
from shelfscope.sources.headers import validate_headers

EXTRA = ["Region", "Cadena", "Precio Promedio", "Observaciones"]
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    kept=st.lists(st.sampled_from(REQUIRED_HEADERS), unique=True),
    extra=st.lists(st.sampled_from(EXTRA), unique=True),
    order=st.randoms(use_true_random=False),
    pads=st.lists(st.sampled_from(["", " ", "  "]), min_size=30, max_size=30),
)
def test_reordering_or_padding_headers_never_changes_the_verdict(spark, kept, extra, order,
                                                                 pads):
    plain = list(kept) + list(extra)
    shuffled = plain[:]
    order.shuffle(shuffled)
    padded = [pads[i] + h + pads[-1 - i] for i, h in enumerate(shuffled)]
    rows = [("plain.xlsx", "Ventas", i + 1, h) for i, h in enumerate(plain)]
    rows += [("moved.xlsx", "Ventas", i + 1, h) for i, h in enumerate(padded)]
    df = spark.createDataFrame(rows, "source_file string, sheet string, position int, "
                                     "header string")
    out = {r.source_file: r for r in validate_headers(df).collect()}
    missing = [h for h in REQUIRED_HEADERS if h not in kept]
    if plain:
        assert out["plain.xlsx"].missing == missing
        assert out["plain.xlsx"].accepted == (not missing)
        assert out["moved.xlsx"].accepted == out["plain.xlsx"].accepted
        assert out["moved.xlsx"].missing == out["plain.xlsx"].missing
        assert sorted(out["moved.xlsx"].extra) == sorted(extra)


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1900, 3, 1), max_value=dt.date(2999, 12, 31)),
                min_size=1, max_size=20))
def test_every_spelling_of_a_date_parses_to_it(spark, dates):
    epoch = dt.date(1899, 12, 30)
    rows = []
    for d in dates:
        rows += [(d, d.isoformat()), (d, f"{d.isoformat()} 00:00:00"),
                 (d, f" {(d - epoch).days} ")]
    df = spark.createDataFrame(rows, "want date, text string")
    got = df.select("want", parse_period(F.col("text")).alias("got")).collect()
    assert all(r.want == r.got for r in got)
