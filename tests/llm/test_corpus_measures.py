"""Mixing, source divergence and token alignment against plain Python versions."""

import itertools
import os
import random
import re
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import pytest
from fuelbeam.llm.alignment import align_documents, byte_level_alphabet
from fuelbeam.llm.divergence import audit_sources
from fuelbeam.llm.mixing import fit_budget, mix_sources
from pyspark.sql import functions as F

# "size", "pairs" and "term" are also names inside the jobs.
DOCS = "doc_id long, text string, lang string, source string, size string, pairs string, term string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over a small vocabulary; blanks, nulls, copies, one long text, marks of the tokenizers themselves."""
    draw = random.Random(5)
    words = "the of Straße naïve 東京 run RUN price's x9y a-b tokenization élan zz #".split()
    made = [
        (i, " ".join(draw.choices(words[: 4 + i % 10], k=draw.randint(0, 40))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "é", None]))
        for i in range(150)
    ]
    odd = ["  two  spaces ", "line\n\nbreak \t tab", "<|endoftext|> </s> <0x41>", "a ▁ mark", "\x1c control", " ", "", None, "the " * 5000]
    made += [(1000 + i, text, "fr", "odd") for i, text in enumerate(odd)]
    return made + [made[3], (None, "the of", "en", "s1"), (7, None, "xx", None)] + [(2000 + i, "the same text of many", "en", "s1") for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "?", "?", "?") for r in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_budgets_are_met_as_nearly_as_sizes_allow():
    draw = random.Random(3)
    for seed in range(400):
        sizes = draw.sample(range(30), draw.randint(1, 4))
        counts = [draw.randint(1, 3) for _ in sizes]
        budget = draw.randint(0, sum(s * c for s, c in zip(sizes, counts)))
        sums = [sum(s * n for s, n in zip(sizes, taken)) for taken in itertools.product(*[range(c + 1) for c in counts])]
        taken = fit_budget(sizes, counts, budget, seed)
        assert all(0 <= n <= c for n, c in zip(taken, counts))
        assert abs(sum(s * n for s, n in zip(sizes, taken)) - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_are_met_exactly():
    sizes = [10_000_000, *range(1, 3000)]
    counts = [1, *(max(1, 10**7 // s**2) for s in sizes[1:])]
    budget = sum(s * c for s, c in zip(sizes, counts)) // 3
    assert sum(s * n for s, n in zip(sizes, fit_budget(sizes, counts, budget))) == budget


def test_mixture(docs, rows):
    n_words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    found = mix_sources(docs, n_words, weights=(3, 1, 2), share=1.5).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    whole = Counter()
    for _, text, _, source in rows:
        whole[source] += len((text or "").encode().split())
    names = sorted(whole, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    targets, left = {}, 1.5 * sum(whole.values())
    while True:  # share out, fix what is above its limit, share the rest again
        unit = left / sum(weights[s] for s in names if s not in targets)
        above = [s for s in names if s not in targets and unit * weights[s] > 2 * whole[s]]
        if not above:
            break
        targets |= {s: 2.0 * whole[s] for s in above}
        left -= sum(2 * whole[s] for s in above)
    targets |= {s: unit * weights[s] for s in names if s not in targets}
    for source in names:
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {whole[source]}
        assert own[0]["target"] == pytest.approx(targets[source])
        fewest = int(targets[source] // whole[source])
        sums = {fewest * whole[source]}
        for r in own:
            sums |= {s + r["size"] for s in sums}
        missed = abs(sum(r["size"] * r["times"] for r in own) - targets[source])
        assert missed <= min(abs(s - targets[source]) for s in sums) + 0.5
        assert all(fewest <= r["times"] <= fewest + 1 and r["times"] <= 2 for r in own)
    assert sorted(found, key=str) == sorted(mix_sources(docs.repartition(5), n_words, weights=(3, 1, 2), share=1.5).collect(), key=str)


def _divergences(rows, most_terms):
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    counts, in_docs = {}, {}
    for _, text, lang, source in rows:
        words = [w.translate(lower) for w in terms.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
        in_docs.setdefault(lang or "", Counter()).update(set(words))
    for lang in in_docs:
        kept = [w for w, n in in_docs[lang].items() if n >= 3]
        sources = [s for other, s in counts if other == lang]

        def shares(uses):
            base = sum(uses[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (uses[w] + 1) // base for w in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o) for o in sources if o != s]
            beyond = [(-((p[s][w] - q[w]) ** 2 // q[w]), w) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(beyond)[:most_terms])):
                yield from ((lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("most_terms", [200, 3])
def test_source_divergence(docs, rows, most_terms):
    found = audit_sources(docs, most_terms=most_terms).collect()
    assert sorted(map(tuple, found)) == sorted(_divergences(rows, most_terms))


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _alignments(rows, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    alphabet = byte_level_alphabet()

    def placed(parts):
        ends = list(itertools.accumulate(len(raw) for _, raw in parts))
        return [(end - len(raw), end, i) for end, (i, raw) in zip(ends, parts)]

    found = []
    for doc_id, text, *_ in rows:
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        raw = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            found.append((doc_id, [], [], [], []))
            continue
        a, b = placed(a), placed(b)
        ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        links, at = [], 0
        for start, end, i in a:
            while b[at][1] <= start:
                at += 1
            links += [(i, j) for other, _, j in itertools.takewhile(lambda t: t[0] < end, b[at:])]
        groups = [([], []) for _ in ends]
        for side, tokens in enumerate((a, b)):
            for _, end, i in tokens:
                groups[bisect_left(ends, end)][side].append(str(i))
        found.append((doc_id, a, b, groups, links))
    held = Counter(link for *_, links in found for link in set(links))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    for doc_id, a, b, groups, links in found:
        text = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        best = sum(held[link] == highest[link[0]] for link in links)
        digest = sha256(text.encode()).hexdigest() if text else ""
        yield doc_id, len(a), len(b), len(groups), len(links), best, sum(held[link] for link in links), digest


@pytest.mark.parametrize("most_pairs", [1_000_000, 0])
def test_token_alignment(docs, rows, files, most_pairs):
    found = align_documents(docs, *files, most_pairs=most_pairs).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _alignments(rows, files)))


def test_empty_tables(empty, files):
    assert mix_sources(empty, F.length("text"), weights=(1,)).count() == 0
    assert audit_sources(empty).count() == 0
    assert align_documents(empty, *files).count() == 0
