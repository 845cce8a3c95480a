from agrolake.plans import sites


def test_spellings_of_one_site(spark):
    uses = [("g", n) for n in ["San José"] * 3 + ["SAN JOSE"] * 3 + ["san  josé"] * 2 + ["San\tJosé ", "Peña", "PENA",
            "Penã ", " ", "", None, "Sano José"]] + [("h", "san jose")]
    got = {(r.domain, r.grafia): (r.nombre, r.filas) for r in
           sites.name_map_rows(spark.createDataFrame(uses, "domain string, grafia string")).collect()}
    assert got == {
        ("g", "San José"): ("SAN JOSE", 3), ("g", "SAN JOSE"): ("SAN JOSE", 3), ("g", "san  josé"): ("SAN JOSE", 2),
        ("g", "San\tJosé "): ("SAN JOSE", 1), ("g", "Peña"): ("PENA", 1), ("g", "PENA"): ("PENA", 1),
        ("g", "Penã "): ("PENA", 1), ("g", "Sano José"): ("Sano José", 1), ("h", "san jose"): ("san jose", 1)}
