"""Renames apply to the original names all at once: generated rename lists never chain."""

from hypothesis import given, settings
from hypothesis import strategies as st

from adsentry.operators.export import parse_renames

NAMES = st.sampled_from(["a", "b", "c", "d", " a ", ""])
PAIRS = st.lists(st.tuples(NAMES, NAMES, st.sampled_from([":", "::", ""])), max_size=6)


@settings(max_examples=200, deadline=None)
@given(PAIRS)
def test_parse_keeps_only_well_formed_pairs(pairs):
    spec = ",".join(f"{old}{sep}{new}" for old, sep, new in pairs)
    got = parse_renames(spec)
    want = {}
    for old, sep, new in pairs:
        if sep == ":" and old.strip() and new.strip():
            want[old.strip()] = new.strip()
    assert got == want


def test_renames_never_chain(spark):
    from adsentry.operators.export import rename_columns

    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, parse_renames("a:b,b:c,c:a"))
    assert out.columns == ["b", "c", "a"] and tuple(out.collect()[0]) == (1, 2, 3)
