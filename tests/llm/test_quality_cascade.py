"""Quality cascade against a plain recount of every measure."""

import re
from collections import Counter

from tillroll.llm.quality_cascade import MEASURES, RULES, apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts made up for the test.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three",
    "the cat sat on the mat and then the cat sat on the mat again today",
    "Ünïcode wörds über älles\nsame line here\nsame line here\n\n\nsame line here \nten eleven twelve",
    "<a> | # $ % & * > < | <b> || ## $$ %% ^ a b c",
    "a\x0bb\x0cc\rd\x1ce\x85f g " * 3,
    "x" * 600_000 + " tail word",
    "spam spam " * 300,
    "A plain sentence of eleven words that no rule should ever reject.",
    "l1 word\nl1 word\nl2 word\nl2 word\nl2 word\nl1 word\nten more words to pass the length rule of the cascade",
]


def recount(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def frame(spark, texts):
    rows = [(i, x, "seen before", i % 2) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "id long, text string, rejected_by string, N_WORDS long")


def test_measures_match_a_recount(spark):
    rows = apply_rules(frame(spark, TEXTS * 2), report=True).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert tuple(row[name] for name in MEASURES) == recount((TEXTS * 2)[row.id])


def test_order_of_rules_never_changes_what_is_kept(spark):
    names = [rule.name for rule in RULES]
    verdicts = [
        {r.id: r.rejected_by is None for r in apply_rules(frame(spark, TEXTS), order=order).collect()}
        for order in (names, names[::-1], None)
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert not verdicts[0][0] and not verdicts[0][9] and verdicts[0][10]


def test_empty_table(spark):
    out = apply_rules(frame(spark, TEXTS).limit(0), report=True)
    assert out.count() == 0 and set(MEASURES) < set(out.columns)
