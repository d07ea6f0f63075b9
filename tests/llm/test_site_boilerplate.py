"""Site-relative line frequencies against a plain recount."""

from collections import Counter, defaultdict

from tillroll.llm.site_boilerplate import drop_boilerplate


def expected(rows, ratio, least):
    pages, seen = Counter(), defaultdict(Counter)
    for site, text in rows:
        pages[site] += 1
        seen[site].update({line.strip(" ") for line in (text or "").split("\n")} - {""})
    gone = {s: {x for x, k in c.items() if k >= least and k > ratio * pages[s]} for s, c in seen.items()}
    out = []
    for site, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip(" ") not in gone[site]]
        out.append((site, None if text is None else "\n".join(kept), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_above_the_ratio_go_on_their_site_only(spark):
    rows = [("a", f"Menu\nstory {i}\n\n Menu \nshared") for i in range(8)]
    rows += [("b", f"other {i}\nMenu" if i < 3 else f"other {i}") for i in range(40)]
    rows += [(None, "Cookies"), (None, "Cookies"), (None, "Cookies\nx"), ("a", None), ("c", ""), ("c", "lone"), ("c", "long " * 50_000)]
    pages = spark.createDataFrame([(s, t, 1) for s, t in rows], "source string, text string, n_dropped_lines int")
    got = [(r.source, r.text, r.n_dropped_lines) for r in drop_boilerplate(pages, ratio=0.25, least_pages=3).collect()]
    assert sorted(got, key=str) == expected(rows, 0.25, 3)
    assert drop_boilerplate(pages.limit(0)).count() == 0


def test_footers_of_one_section_of_a_mixed_site_go(spark):
    # Made-up pages: 10 of 600 have the footer, 4 quote the same passage.
    texts = [f"story {i}" + "\nMentions légales" * (i % 60 == 0) + "\na quoted passage" * (i % 150 == 1) for i in range(600)]
    pages = spark.createDataFrame([("a", t) for t in texts], "source string, text string")
    got = {r.text for r in drop_boilerplate(pages).collect()}
    assert got == {t.replace("\nMentions légales", "") for t in texts}
