"""Line removal and quality cutoffs against plain Python versions of their rules."""

import math
import random

from fleetgauge.llm import line_dedup, quality_rules


def without_repeats(texts: dict[int, str]) -> dict[int, tuple[str, int]]:
    """Each text without the lines of windows that an earlier text, or an earlier place in the same one, has."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, covered = text.split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line.strip()]
        for a, b, c in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[i].strip() for i in (a, b, c))
            if window in seen:
                covered.update(range(a, c + 1))
            seen.add(window)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in covered), len(covered)
    return out


def test_line_removal_equals_plain_rule(spark):
    generator = random.Random(8)
    texts = {i: "\n".join(generator.choice(["a", "b", " a", "c d", "", "e", "f", " "]) for _ in range(generator.randint(0, 14)))
             for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeats(docs).collect()}
    assert found == without_repeats(texts)
    assert sum(n > 0 for _, n in found.values()) > 50


def best_cutoffs(rows: list[dict], most_rejected: float = 0.02, error: float = 0.05) -> dict:
    """The cutoff of each language and rule: the best of those up to the first that may reject too many good texts."""
    rate, strata, chosen = most_rejected / len(quality_rules.RULES), {r["lang"] for r in rows}, {}
    for stratum in strata:
        good, bad = ([r for r in rows if r["lang"] == stratum and r["quality"] == q] for q in (1, 0))
        for rule, cuts in quality_rules.RULES.items():
            best = 0, None
            for cut in cuts:
                hits, caught = (sum(r[quality_rules.PREFIX + rule] > cut for r in some) for some in (good, bad))
                chance = sum(math.comb(len(good), k) * rate**k * (1 - rate)**(len(good) - k) for k in range(hits + 1))
                if hits > rate * len(good) or chance > error / len(quality_rules.RULES) / len(strata):
                    break
                gain = caught / len(bad) - hits / len(good)
                if caught and (best[1] is None or gain > best[0]):
                    best = gain, cut
            if best[1] is not None:
                chosen[stratum, rule] = best[1]
    return chosen


def test_cutoffs_equal_exact_bounds(spark):
    generator = random.Random(4)
    rows = []
    for lang, count in (("en", 3000), ("de", 1600), ("fr", 100)):
        for _ in range(count):
            quality = int(generator.random() < 0.9)
            tail = 0.001 if quality else 0.5
            rows.append({"lang": lang, "quality": quality} | {
                quality_rules.PREFIX + rule: generator.random() if generator.random() < tail else 0.0 for rule in quality_rules.RULES})
    measured = spark.createDataFrame([tuple(r.values()) for r in rows], list(rows[0]))
    found = {(r["stratum"], r["rule"]): r["cutoff"] for r in quality_rules.choose_cutoffs(measured, "lang", "quality").collect()}
    assert found == best_cutoffs(rows)
    assert {lang for lang, _ in found} == {"en", "de"}
