"""The field parsers against plain-Python versions on generated text, odd characters included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sunledger.functions import parsing
from test_members import p_date, p_dec, p_id

# Characters that real fields and junk are made of, with a tab and non-ASCII digits.
ALPHABET = "0123456789 \t.-+eEx/:n a" + "١٢٣９０"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12),
                  st.from_regex(r"\A[ \t]{0,3}-?[0-9]{1,20}(\.[0-9]{0,3})?[ \t]{0,3}\Z"),
                  st.from_regex(r"\A(1[89]|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\Z"),
                  st.from_regex(r"\A[+-]?[0-9]{0,4}\.?[0-9]{0,3}([eE][+-]?[0-9]{1,3})?\Z"))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", parsing.parse_id("v").alias("i"), parsing.parse_decimal("v").alias("d"),
                    parsing.parse_compact_date("v").alias("t")).collect()
    for row in got:
        v = row["v"]
        assert row["i"] == p_id(v), v
        assert row["d"] == p_dec(v), v
        assert row["t"] == p_date(v), v
