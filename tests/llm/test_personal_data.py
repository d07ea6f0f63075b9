"""Personal data: patterns against plain ones, the network's slopes, and what it adds on texts it has not seen."""

import random
import re

import numpy as np

from tillroll.llm import character_tagger as tagger
from tillroll.llm.personal_data import KINDS, find_personal_data, learn_tagger, pattern_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def by_plain_patterns(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            out.append((*m.span(), k))
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_patterns():
    rng = random.Random(6)
    for alphabet, size in (("a1.2@+- 3(4)é.0", 40), ("0123456789 -", 60), ("ab.@", 30), ("25.1 ", 25)):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(size)))
            assert pattern_spans(text) == by_plain_patterns(text)
    for long in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "@" * 50_000):  # no time beyond a single pass
        pattern_spans(long)


def test_slopes_match_differences():
    rng = np.random.default_rng(0)
    weights = {k: w.astype(np.float64) for k, w in tagger.new_weights(3, 3).items()}
    seen, tags = rng.integers(0, 9, (5, 2)), rng.integers(0, 3, (5, 2))
    weights["follow"] += rng.standard_normal((3, 3))
    _, found = tagger.slopes(weights, seen, tags)
    for name, w in weights.items():
        for _ in range(8):
            at = (int(rng.integers(0, min(9, w.shape[0]))), int(rng.integers(0, w.shape[1])))
            old, losses = w[at], []
            for d in (1e-5, -1e-5):
                w[at] = old + d
                losses.append(tagger.slopes(weights, seen, tags)[0])
            w[at] = old
            assert abs((losses[0] - losses[1]) / 2e-5 - found[name][at]) < 1e-6


def made_up_text(rng, value):
    words = lambda: " ".join(rng.choice("the of and tion ing read over many some quite".split()) for _ in range(rng.randrange(3, 30)))
    return f"{words()} {value} {words()}, section 4.{rng.randrange(9)} of {rng.randrange(1990, 2030)} {words()}"


def test_network_finds_other_formats(spark):
    rng = random.Random(8)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    phone = lambda: f"({number(3)}) {number(3)}-{number(4)}"
    mail = lambda sign: f"{rng.choice(['ann', 'bo', 'eve.x'])}.{number(2)}{sign}mail{number(1)}.example.com"
    known = [made_up_text(rng, rng.choice([f"+1 {phone()}", mail("@"), f"10.{number(2)}.7.9", "item 12345"])) for _ in range(1200)]
    weights = learn_tagger(spark.createDataFrame([(x,) for x in known], "text string"))
    odd = [None, "", "no numbers at all", "é" * 500 + " 7 " + "x" * 500, "12 " * 40_000]
    new = [made_up_text(rng, phone()) for _ in range(60)] + [made_up_text(rng, mail(" @ ")) for _ in range(60)]
    clean = [made_up_text(rng, "and nothing else") for _ in range(100)]
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(odd + new + clean + odd)], "doc_id long, text string, PERSONAL int")
    rows = {r.doc_id: r for r in find_personal_data(docs, weights=weights).collect()}
    found = lambda a, b, kind: sum(any(s.kind == kind for s in rows[i].personal) for i in range(a, b))
    assert len(rows) == docs.count()
    assert found(5, 65, "phone") >= 48 and found(65, 125, "email") >= 48
    assert sum(len(rows[i].personal) for i in [*range(5), *range(125, 225)]) == 0
    for r in rows.values():
        patterns = [(s.start, s.end, KINDS.index(s.kind)) for s in r.personal if s.by_pattern]
        assert patterns == pattern_spans(r.text or "")
    assert find_personal_data(docs.limit(0)).count() == 0
