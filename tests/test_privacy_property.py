"""The privacy policy against a plain-Python statement of its rules, on generated rows."""

from frames import frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adsentry.operators.privacy import ALLOWED_COUNTRIES, CONVERSION_FLAGS, apply_privacy

COUNTRIES = st.sampled_from(["us", "ca", "de", "zz", "", "US", None])
FLAG = st.sampled_from([0, 1, None])

ROW = st.fixed_dictionaries({
    "country": COUNTRIES,
    "region": st.sampled_from(["ct", "va", "ny", "", None]),
    "network_id": st.sampled_from([1, 211, None]),
    "device_dnt": FLAG,
    "zipcode": st.sampled_from(["12345-6789", "A1B 2C3", "1", "", None]),
    "device_geo_lat": st.sampled_from([1.5, None]),
    "device_geo_long": st.sampled_from([-2.5, None]),
    # Made-up addresses, hashes and agents for the test.
    "ip_address": st.sampled_from(["10.0.0.1", None]),
    "ip_address_sha256": st.sampled_from(["h1", None]),
    "user_agent": st.sampled_from(["agent", None]),
    **{flag: FLAG for flag in CONVERSION_FLAGS},
})


def _model(row: dict) -> dict:
    country = row["country"]
    restricted = (country is None or country not in ALLOWED_COUNTRIES or row["network_id"] == 211
                  or row["device_dnt"] == 1)
    zipcode = row["zipcode"]
    if zipcode is not None and country == "us":
        zipcode = zipcode[:5]
    elif zipcode is not None and country == "ca":
        zipcode = zipcode[:3]
    no_geo = restricted or (country == "us" and (row["region"] or "") in ("ct", "va", ""))
    converted = any(row[f] == 1 for f in CONVERSION_FLAGS)
    ip = row["ip_address_sha256"] if converted else (None if restricted else row["ip_address"])
    return {
        "zipcode": zipcode,
        "device_geo_lat": None if no_geo else row["device_geo_lat"],
        "device_geo_long": None if no_geo else row["device_geo_long"],
        "ip_address": ip,
        "user_agent": None if restricted else row["user_agent"],
    }


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_policy_matches_its_rules(spark, rows):
    keyed = [{**r, "auction_id": str(i)} for i, r in enumerate(rows)]
    out = {r.auction_id: r.asDict() for r in apply_privacy(frame(spark, "auction_log", keyed)).collect()}
    for r in keyed:
        got = {k: out[r["auction_id"]][k] for k in ("zipcode", "device_geo_lat", "device_geo_long", "ip_address",
                                                     "user_agent")}
        assert got == _model(r), r
