"""Fuzzy port-to-city matching against a brute-force comparison of every pair in each state."""

from __future__ import annotations

from starmart.plans import matching


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return cur[-1] if a else len(b)


def test_matches_spelling_variants(spark):
    # Made-up port labels and city names with typos, accents and punctuation.
    ports = spark.createDataFrame(
        [("P1", "SAINT LOUISVILLE", "AA"), ("P2", "O'BRIEN FALLS", "AA"), ("P3", "SAN JOSE", "BB"),
         ("P4", "FORT WORTHTON", "BB"), ("P5", "NOWHERE", "AA"), ("P6", "RIVERDALE", None)],
        "code string, city string, state_code string",
    )
    demographics = spark.createDataFrame(
        [("St. Louisvile", "AA"), ("OBrien Falls", "AA"), ("San José", "BB"), ("Ft Worthton", "BB"),
         ("Elsewhere", "AA"), ("Riverdale", "CC")],
        "city string, state_code string",
    )
    got = {r.code: r.demo_city for r in matching.port_city_fuzzy_match(ports, demographics).collect()}
    assert got == {"P1": "St. Louisvile", "P2": "OBrien Falls", "P3": "San José", "P4": "Ft Worthton"}


def test_blocking_finds_every_close_pair(spark, sf001):
    from starmart import jobs

    port_cities = jobs._port_cities(spark, sf001)
    demographics = jobs.source(spark, sf001, "demographics")
    got = {r.code: r.distance for r in matching.port_city_fuzzy_match(port_cities, demographics).collect()}
    norm_ports = port_cities.where("state_code is not null").select(
        "code", "state_code", matching.normalise_name("city").alias("n")
    ).collect()
    norm_cities = demographics.select("state_code", matching.normalise_name("city").alias("n")).distinct().collect()
    by_state: dict = {}
    for c in norm_cities:
        by_state.setdefault(c.state_code, []).append(c.n)
    for p in norm_ports:
        best = None
        for n in by_state.get(p.state_code, []):
            d = _levenshtein(p.n, n)
            if 1 - d / max(len(p.n), len(n), 1) >= matching.MIN_SIMILARITY:
                best = d if best is None else min(best, d)
        if best is not None:
            assert got[p.code] == best, p
