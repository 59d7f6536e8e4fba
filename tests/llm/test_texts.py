"""Quality rules, repeated passages, near duplicates and packing against plain Python versions."""

import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from fuelbeam.llm.copies import near_copies
from fuelbeam.llm.packing import pack_documents, pack_items
from fuelbeam.llm.quality import measure_quality
from fuelbeam.llm.queries import pack_texts
from fuelbeam.llm.repeats import remove_repeats
from fuelbeam.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from pyspark.sql import Row
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, row string, n_words string, fingerprint string"


def _passage(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


# Made-up texts: shared passages, copies, blanks, odd white space, one long repetitive text.
TEXTS = [
    (1, f"Intro one\n{_passage(0, 30)} end", "a"),
    (2, f"other words here {_passage(0, 30)}\tmore text follows", "a"),
    (3, f"short share {_passage(5, 19)} stop", "a"),
    (4, f"{_passage(10, 25)} {_passage(100, 40)}", "b"),
    (5, f"{_passage(100, 40)}   {_passage(3, 22)}", None),
    (6, "x " * 500, "b"),
    (7, None, "a"),
    (8, "", "a"),
    (9, " \n\t ", None),
    (10, f"Intro one\n{_passage(0, 30)} end", "a"),
    (10, f"Intro one\n{_passage(0, 30)} end", "a"),
    (11, "Größe # 5 % <b> und die " * 4 + "\nline\nline\nline", "c"),
    (None, f"unknown {_passage(100, 25)}", "c"),
    (12, f"{_passage(200, 3000)} {_passage(0, 30)}", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results and internal columns must not disturb a job.
    return spark.createDataFrame([(*t, "kept", "kept", "kept") for t in TEXTS], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return (text or "").encode().split()


def _without_repeats(texts, span=20):
    """What is left of each document, by remembering every window in order."""
    seen, left = set(), {}
    for doc_id, text in sorted({t[:2] for t in texts}, key=lambda t: (t[0] is None, t[0] or 0)):
        words, gone = _words(text), set()
        for i in range(len(words) - span + 1):
            window = tuple(words[i : i + span])
            if window in seen:
                gone.update(range(i, i + span))
            seen.add(window)
        left[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return left


def test_repeated_passages(docs, empty):
    expected = _without_repeats(TEXTS)
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert _words(r["text"]) == expected[r["doc_id"]], r["doc_id"]
        assert r["n_removed"] == r["n_words"] - len(expected[r["doc_id"]])
        assert r["row"] == "kept"
    assert {r["doc_id"]: r["text"] for r in rows}[7] is None
    untouched = {r["doc_id"]: r["text"] for r in rows}[3]
    assert untouched == TEXTS[2][1]
    assert remove_repeats(empty).count() == 0


def test_quality_counts(docs, empty):
    texts = {t[0]: t[1] for t in TEXTS}
    rows = measure_quality(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words = _words(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if _words(x)]
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(repeated))
        assert r["word_chars"] == sum(len(w.decode()) for w in words)
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))
        assert not (r["base_failed"] and r["kept"])
    assert measure_quality(empty).count() == 0


def test_clean_text_of_any_language_is_kept(spark):
    polish = (  # invented
        "Wczoraj rano poszliśmy nad rzekę, żeby zobaczyć nowy most. Pogoda była piękna, choć wiatr wiał mocno. Dzieci "
        "biegały po łące, a dziadek opowiadał historie sprzed wojny. Potem kupiliśmy chleb, ser i jabłka na targu. "
        "Wieczorem ugotowaliśmy zupę, usiedliśmy przy stole i długo rozmawialiśmy o planach na lato. Nikt nie chciał "
        "iść spać, bo księżyc świecił jasno nad ogrodem."
    )
    rows = spark.createDataFrame([("pl", polish), (None, polish), ("en", polish)], "lang string, text string")
    assert {r["lang"]: r["kept"] for r in measure_quality(rows).collect()} == {"pl": True, None: True, "en": False}
    assert measure_quality(rows.drop("lang")).where("kept").count() == 3


def test_quality_runs_no_python(docs):
    plan = measure_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.split("Exchange RoundRobin")[0]


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, empty):
    near = [(20 + i, f"{_passage(5000, 400)} tail{i}", "n") for i in range(30)]
    more = docs.unionByName(spark.createDataFrame([(*t, "", "", "") for t in near], DOCS))
    texts = [*TEXTS, *near]
    prints = [(t[0], _plain_fingerprint(t[1])) for t in texts]
    groups = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    groups[i] = groups[j] = min(groups[i], groups[j])
    least = {}
    for (doc_id, _), g in zip(prints, groups):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    expected = sorted((str(d), f"{p:016x}", least.get(g)) for (d, p), g in zip(prints, groups))
    found = sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in simhash_groups(more).collect())
    assert found == expected
    # One row of each group stays, whatever the ids.
    kept = drop_near_duplicates(more)
    assert kept.columns == more.columns
    first = {g: min((t[0] is None, t[0] or 0) for t, h in zip(texts, groups) if h == g) for g in groups}
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == sorted(first.values())
    assert simhash_groups(empty).count() == drop_near_duplicates(empty).count() == 0


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(1, _passage(0, 300)), (2, f"{_passage(0, 300)} end"), (2, _passage(900, 300)), (None, _passage(0, 300)), (None, _passage(2000, 300))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in (rows[0], rows[2], rows[4]))


def test_fingerprint_of_short_texts():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_packing(docs, empty):
    length = F.length(F.coalesce("text", F.lit(""))) + 1
    rows = pack_documents(docs, 700, length, group_rows=5).collect()
    placed = Counter()
    bins = {}
    for r in rows:
        placed[r["doc_id"]] += r["part_length"]
        bins.setdefault(r["bin"], []).append((r["bin_start"], r["part_length"]))
    assert placed == Counter({d: sum(len(t or "") + 1 for e, t, _ in TEXTS if e == d) for d, _, _ in TEXTS})
    for parts in bins.values():
        end = 0
        for start, size in sorted(parts):
            assert start == end
            end += size
        assert end <= 700
    assert pack_documents(empty, 700, length).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    # 60 and 50 open bins; 40 fits the first exactly, 30 conflicts with nothing and goes beside 50.
    assert pack_items([(60, 1, 1), (50, 2, 2), (40, 3, 3), (30, 4, 4)], 100) == [(0, 0), (1, 0), (0, 60), (1, 50)]
    # Copies of one text never meet.
    assert len({b for b, _ in pack_items([(10, None, 7)] * 5, 100)}) == 5
    assert pack_items([], 100) == []


def test_near_copies_never_share_a_sequence(spark):
    # Made-up copies of one text with another last word or other case, two of them without an id.
    texts = [f"{_passage(0, 400)} tail{i}" for i in range(6)] + [f"{_passage(0, 400)} TAIL0", "ÄÖÜ ß", "äöü\n ß"]
    # Five words changed: nine in ten shingles are still shared.
    texts.append(" ".join(f"new{i}" if i % 80 == 40 else f"w{i}" for i in range(400)))
    rows = [(None if i in (2, 3) else i, t, f"s{i}", "", "", "") for i, t in enumerate(texts)]
    places = pack_texts(spark.createDataFrame(rows, DOCS)).collect()
    assert len(places) == len(texts)
    bins = Counter(r["bin"] for r in places if r["part_length"] > 100)
    assert len(bins) == 8
    assert len({r["bin"] for r in places if r["part_length"] < 100}) == 2


def test_near_copies_match_a_comparison_of_all_pairs():
    draw = random.Random(2)
    originals = [[f"o{n}w{i}" for i in range(draw.randint(1, 80))] for n in range(8)]
    texts = ["", " \n", "one two", "one  two", "one", *(_passage(i * 4, 60) for i in range(30))]
    for _ in range(250):  # made-up copies with some words changed or cut off
        words = list(draw.choice(originals))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
            words[draw.randrange(len(words))] = f"new{draw.randrange(40)}"
        texts.append(" ".join(words[: draw.randint(len(words) * 3 // 4, len(words))]))
    split = [t.split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    groups = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 5 * len(a & b) >= 4 * len(a | b) and groups[i] != groups[j]:
                groups = [groups[i] if g == groups[j] else g for g in groups]
    found = near_copies(pa.array(texts))
    sizes = Counter(groups)
    assert [f is None for f in found] == [sizes[g] == 1 for g in groups]
    assert len(set(zip(found, groups))) == len(sizes)
    assert len({f for f in found if f is not None}) == sum(n > 1 for n in sizes.values())


def test_frequent_source_never_shares_a_bin():
    items = [(10 + i % 7, 1 if i % 3 else 2 + i, None) for i in range(60)]
    places = pack_items(items, 100)
    assert len({b for (b, _), item in zip(places, items) if item[1] == 1}) == 40
    assert len({b for b, _ in places}) == 40
